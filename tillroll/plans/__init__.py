"""Ready-made queries per business domain.

The query functions of ``retail``, ``web``, ``ledger``, ``weekly``, ``subs``,
``delivery`` and ``models`` take ``(spark, root)`` — a session and the folder
holding the input tables — and return a DataFrame.  Their DataFrame logic
lives in functions taking DataFrames (``*_frame`` and the ``loyalty``
functions), so it runs unchanged on any source.  ``*_SQL`` constants state
the result of a query in SQL, for testing it against another engine.
"""
