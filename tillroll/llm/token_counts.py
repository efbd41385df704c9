"""Token counts of whole texts without building their token ids.

A byte-level tokenizer never joins text across a single space that stands
between two visible characters, so a text is the sum of the stretches between
such spaces.  A task counts the pieces of each distinct stretch once, joins
these counts to the frequencies of the stretches in each document, and adds.
Frequent stretches stay in a bounded table for later batches.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.common import Shared, keyed_texts, map_texts

#: Characters that some tokenizer or Python might take for white space or a control; a cut never touches one.
_SOLID = r"[^\s\x00-\x20\x7f-\xa0 ᠎ -‏ -  -⁤　﻿]"
_CUT = re.compile(f"(?<={_SOLID}) (?={_SOLID})")

#: Stretches whose counts a task remembers; beyond that it starts the table anew.
_REMEMBERED = 400_000

_ENCODED_AT_ONCE = 20_000


class _Counter:
    """A tokenizer, and the counts of the stretches that it has seen."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_str(tokenizer), {}

    def pieces(self, stretches: list[str]) -> list[int]:
        """How many pieces each stretch has."""
        return [len(x) for k in range(0, len(stretches), _ENCODED_AT_ONCE)
                for x in self.tokenizer.encode_batch_fast(stretches[k : k + _ENCODED_AT_ONCE], add_special_tokens=False)]


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``tokenizer_file`` is a byte-level BPE in the tokenizers JSON format.
    Counts equal those of the library's encoding without added special
    tokens; special strings inside a text count as the library takes them by
    default.  A null text counts as empty (0 tokens); repeated rows each get a row.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = Shared(docs.sparkSession, file.read(), _Counter)

    def count(ids: list, texts: list) -> dict:
        pieces, known = counter.get().pieces, counter.get().known
        cut = [_CUT.split(text) for text in texts]
        heads = pieces([x[0] for x in cut])
        frequencies = [Counter(x[1:]) for x in cut]
        if len(known) > _REMEMBERED:
            known.clear()
        new = list(set().union(*frequencies).difference(known))
        known.update(zip(new, pieces([" " + x for x in new])))
        totals = [head + sum(known[x] * n for x, n in f.items()) for head, f in zip(heads, frequencies)]
        return {"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array([len(x.encode()) for x in texts], pa.int64()),
                "n_tokens": pa.array(totals, pa.int64())}

    counted = map_texts(keyed_texts(docs, id_col, text_col), count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
