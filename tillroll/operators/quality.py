"""Data-quality audits: count rule violations, quarantine failing rows.

The audit groups identical rows once (``copies`` = how many times a row
occurs), which gives in one shuffle both the repeated-row count and a table
small enough to evaluate every rule on.  Row rules are predicates that are
true when a row breaks the rule; a NULL predicate means "not broken".
Rules over several rows (same key twice, overlaps, order) are evaluated on
the distinct rows with windows per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.sinks import write_table

REPEATED = "repeated_row"

#: Parts into which the rows of one value are split when they look up a large table.
SLICES = 16


def any_null(cols: Sequence[str]) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()


def group_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of ``copies`` (NULLs compare equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def flag_rules(grouped: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``broken``: the names of the rules each distinct row breaks.

    ``repeated_row`` is added for rows with more than one copy.
    """
    marks = [F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules.items()]
    marks.append(F.when(F.col("copies") > 1, F.lit(REPEATED)))
    return grouped.withColumn("broken", F.filter(F.array(*marks), lambda x: x.isNotNull()))


def violation_counts(flagged: DataFrame, rule_names: Sequence[str],
                     distinct_rules: Sequence[str] = ()) -> DataFrame:
    """One row per rule with its ``violations``.

    Rules in ``distinct_rules`` count each distinct row once; the others
    count every copy.  ``repeated_row`` counts the copies beyond the first.
    """
    aggs = []
    for name in rule_names:
        hit = F.array_contains("broken", name)
        if name == REPEATED:
            weight = F.col("copies") - 1
        elif name in distinct_rules:
            weight = F.lit(1)
        else:
            weight = F.col("copies")
        aggs.append(F.coalesce(F.sum(F.when(hit, weight).otherwise(0)), F.lit(0)).cast("long").alias(name))
    wide = flagged.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}`" for n in rule_names)
    return wide.select(F.expr(f"stack({len(rule_names)}, {stack}) as (rule, violations)"))


def clean_rows(flagged: DataFrame, columns: Sequence[str], ignore: Sequence[str] = (REPEATED,)) -> DataFrame:
    """One copy of every distinct row that breaks no rule except those in ``ignore``."""
    remaining = F.filter("broken", lambda x: ~x.isin(*ignore)) if ignore else F.col("broken")
    return flagged.filter(F.size(remaining) == 0).select(*columns)


def quarantined_rows(flagged: DataFrame, columns: Sequence[str], ignore: Sequence[str] = (REPEATED,)) -> DataFrame:
    """Distinct rows breaking a rule that is not in ``ignore``, with ``copies`` and all ``broken`` rule names.

    With the same ``ignore``, every distinct row is either here or among ``clean_rows``.
    """
    return flagged.filter(F.exists("broken", lambda x: ~x.isin(*ignore))).select(*columns, "copies", "broken")


def sliced(rows: DataFrame, column: str, by: str) -> DataFrame:
    """Deal the rows out by ``column`` and a ``_slice`` of ``by``, so that the rows of a very common value go to several tasks.

    Grouping whole rows and looking up ``column`` then need no further shuffle.  The number of partitions is given:
    small ones would be joined by their compressed size, which says little about rows that are kept in memory.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("_slice", F.pmod(F.xxhash64(by), F.lit(SLICES)).cast("int")).repartition(partitions, column, "_slice")


def with_references(grouped: DataFrame, references: Mapping[str, tuple[str, DataFrame, str]],
                    large: str | None = None) -> tuple[DataFrame, dict[str, Column], list[str]]:
    """Look up ``{rule: (column, other table, its key)}``; the rows are ``sliced`` by the column of the ``large`` rule.

    Returns the rows with a marker per rule, a predicate per rule that holds for values the other table lacks, and the markers' names.
    """
    broken = {}
    for rule, (column, other, key) in references.items():
        known = other.select(F.col(key).alias(f"_{rule}")).filter(F.col(f"_{rule}").isNotNull()).distinct()
        same = F.col(column) == F.col(f"_{rule}")
        if rule == large:  # only the other table's values are held in memory, the rows pass by unsorted
            known = known.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))).hint("shuffle_hash")
            same = same & (F.col("_slice") == F.col("_part"))
        grouped = grouped.join(known, same, "left").drop("_part")
        broken[rule] = F.col(column).isNotNull() & F.col(f"_{rule}").isNull()
    return grouped, broken, [f"_{rule}" for rule in references]


@dataclass(frozen=True)
class TableRules:
    """What must hold for the rows of a table.

    ``rules`` are predicates that are true for a row that breaks them, ``references`` are values that another table must
    have, as ``{rule: (column, other table, its key)}``.  ``report`` lists the rules to count, in order.  Rows that
    break only rules in ``tolerated`` are clean.  ``large`` names a rule whose other table is large, and a column by which
    the rows of one value can be split.
    """

    name: str
    rows: DataFrame
    rules: Mapping[str, Column]
    report: Sequence[str]
    references: Mapping[str, tuple[str, DataFrame, str]] = field(default_factory=dict)
    tolerated: Sequence[str] = (REPEATED,)
    large: tuple[str, str] | None = None

    def flagged(self) -> DataFrame:
        """The distinct rows with their ``copies`` and the rules they break."""
        rule, by = self.large or (None, None)
        rows = sliced(self.rows, self.references[rule][0], by) if rule else self.rows
        grouped, missing, markers = with_references(group_copies(rows), self.references, rule)
        return flag_rules(grouped, {**self.rules, **missing}).drop(*markers, "_slice")


def write_audited(flagged: DataFrame, columns: Sequence[str], out: str, name: str, version: str, tolerated: Sequence[str] = (REPEATED,),
                  clean_name: str | None = None) -> DataFrame:
    """Write ``<name>_audit``, ``<name>_clean`` and ``<name>_quarantine``; return the audited rows as written."""
    stored = flagged.sparkSession.read.parquet(write_table(flagged, out, f"{name}_audit", version))
    write_table(clean_rows(stored, columns, tolerated), out, clean_name or f"{name}_clean", version)
    write_table(quarantined_rows(stored, columns, tolerated), out, f"{name}_quarantine", version)
    return stored


def audit_tables(tables: Sequence[TableRules], out: str, version: str) -> DataFrame:
    """``table_name, rule, violations`` of several tables; each is grouped once, and written clean and quarantined."""
    counts = []
    for t in tables:
        stored = write_audited(t.flagged(), t.rows.columns, out, t.name, version, t.tolerated)
        counts.append(violation_counts(stored, t.report).select(F.lit(t.name).alias("table_name"), "rule", "violations"))
    return reduce(DataFrame.unionByName, counts)


def audit_sequence(df: DataFrame, key: str, time: str, arrival: str | None = None) -> DataFrame:
    """Flag rows whose ``time`` repeats within ``key``, or goes backwards in ``arrival`` order.

    Adds ``repeated_time`` (another row of the key has the same time) and,
    when ``arrival`` is given, ``out_of_order`` (the time is earlier than the
    time of the key's previous row by arrival).  Both are windows per key.
    """
    from pyspark.sql import Window

    same = Window.partitionBy(key, time)
    out = df.withColumn("repeated_time", F.count(F.lit(1)).over(same) > 1)
    if arrival:
        prev = F.lag(time).over(Window.partitionBy(key).orderBy(arrival))
        out = out.withColumn("out_of_order", F.coalesce(F.col(time) < prev, F.lit(False)))
    return out
