"""Find secrets in texts, with a random forest that removes false positives.

Two patterns propose candidates: what is given to the name of a secret, as in
``api_key=...``, ``"password": "..."`` or ``Authorization: Bearer ...``, and long
runs of the characters that keys are made of, wherever they stand.  Each
becomes a few numbers: its length, how often the kind of character changes,
how much of it dictionary words cover, the path it stands in, and the words
before it.  A random forest trained on labelled findings decides about every
candidate.

Where no reviewed findings are at hand, the forest learns from ``examples``: random keys and passwords,
and harmless numbers, identifiers and paths, each in many surroundings.  Keys stand behind all sorts of names
there, so the forest also knows a key by its looks.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from bisect import bisect_left

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import Shared, one_by_one, pin

FEATURES = ("length", "changes of kind", "distinct characters", "share of digits", "share of hexadecimal digits", "dictionary coverage",
            "path separators", "is assigned", "is quoted", "previous word in dictionary", "name of a secret", "name of a password",
            "previous word", "word before it")

#: A run with a digit or a capital after a small letter; ``=`` only pads its end.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/\-])(?=[A-Za-z_+/\-]*(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9_+/\-]{12,}(?:={1,2}(?![A-Za-z0-9_+/=\-]))?")
#: What follows ``=``, ``:`` or the word Bearer, without quotes and the scheme of an authorization.
_GIVEN = re.compile(r"""(?:[=:]>?[ \t]*["']?(?:(?:[Bb]earer|[Bb]asic|[Tt]oken)[ \t]+)?|[Bb]earer[ \t]+)([^\s"'`=:,;&#|<>(){}\[\]]{6,}(?:={1,2}(?![\w+/=%.\-]))?)""")
_LOGIN = re.compile(r"://[^\s/:@]*$")
_WORD = re.compile(r"[^\W\d_]+")
_BUCKETS = 32

#: Names that people give to secrets, alone or joined as in ``apikey``; what follows them is a candidate even if it is short.
SECRET_NAMES = ("api", "auth", "credential", "key", "secret", "token", "bearer")
#: Those whose values may be plain words or short numbers.
PASSWORDS = ("passwd", "password", "pwd", "pass", "secret")
_NAMED = re.compile(f"(?:{'|'.join(sorted({*SECRET_NAMES, *PASSWORDS}, key=len, reverse=True))})+s?")

#: Reviewed findings the forest is trained on at most, chosen by hash, and made-up ones.
TRAINING_ROWS, EXAMPLES = 20_000, 6_000

_FOUND = "array<struct<start: int, length: int, features: array<double>>>"


def frequent_words(texts: DataFrame, text_col: str = "text", share: float = 0.001) -> list[str]:
    """A dictionary: the words of four letters and more that stand in two texts and in ``share`` of all texts at least.

    There can't be more of them than a text has different words on average, divided by ``share``.  Letters next to digits
    and joining signs are no words: they may be parts of keys.
    """
    words = F.array_distinct(F.split(F.lower(text_col), r"[^\p{L}\p{N}_+/=\-]+"))
    least = max(2, texts.count() * share)
    counted = texts.select(F.explode(words).alias("word")).filter(F.col("word").rlike(r"^\p{L}{4,}$")).groupBy("word").count()
    return sorted(r["word"] for r in counted.filter(F.col("count") >= least).select("word").collect())


class Dictionary(frozenset):
    """Words and the length of the longest one."""

    @property
    def longest(self) -> int:
        if not hasattr(self, "_longest"):
            self._longest = max(map(len, self), default=0)
        return self._longest


def _covered(value: str, dictionary: Dictionary) -> float:
    """Share of the characters under dictionary words, longest first from the left."""
    value, at, covered = value.lower(), 0, 0
    while at < len(value):
        size = next((n for n in range(min(dictionary.longest, len(value) - at), 3, -1) if value[at : at + n] in dictionary), 0)
        covered += size
        at += size or 1
    return covered / len(value)


def _kind(character: str) -> int:
    return 0 if character.islower() else 1 if character.isupper() else 2 if character.isdigit() else 3


def _given(match: re.Match) -> tuple[int, str]:
    """Length of the value in a match of ``_GIVEN`` and the name it is given to, if that is the name of a secret; else 0."""
    text, value, start = match.string, match.group(1), match.start()
    before, between = text[max(0, start - 200) : start], text[start : match.start(1)]
    if between == ":" and "@" in value and _LOGIN.search(before):
        return value.rindex("@"), "password"
    scheme = between.strip("=:> \t\"'").lower()
    word = (["", *_WORD.findall(before)])[-1]
    name = "bearer" if scheme == "bearer" else next((n for n in (word.lower(), re.findall(r"[A-Z]?[a-z]*$", word)[0].lower()) if _NAMED.fullmatch(n)), "")
    if between[-1] not in "'\"":
        value = value.rstrip(".!?")
    return (len(value), name) if name and len(value) >= 6 else (0, "")


def findings(text: str | None, dictionary: Dictionary) -> list[dict]:
    """Candidates of a text, with the values of ``FEATURES``."""
    text, found = text or "", []
    named = {(m.start(1), m.start(1) + n): name for m in _GIVEN.finditer(text) for n, name in [_given(m)] if n}
    spans, starts = list(named), [start for start, _ in named]
    for match in _CANDIDATE.finditer(text):
        last = bisect_left(starts, match.end()) - 1
        if last < 0 or spans[last][1] <= match.start():
            named[match.span()] = ""
    for (start, end), name in sorted(named.items()):
        value = text[start:end]
        before = text[max(0, start - 200) : start]
        path = re.search(r"[^\s\"'=]*$", before).group() + value
        sign = before.rstrip("'\" ")[-1:]
        words = [w.lower() for w in _WORD.findall(before)[-2:]]
        previous, second = (["", ""] + words)[-1], (["", ""] + words)[-2]
        kinds = [_kind(c) for c in value]
        found.append({"start": start, "length": len(value), "features": [
            float(len(value)), sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value), len(set(value)) / len(value),
            kinds.count(2) / len(value), sum(c in "0123456789abcdefABCDEF" for c in value) / len(value), _covered(value, dictionary),
            float(path.count("/") + path.count("\\")), float(2 if sign == "=" else sign == ":"), float(before[-1:] in ("'", '"')),
            float(previous in dictionary), float(bool(name)), float(name.endswith(PASSWORDS)),
            float(zlib.crc32(previous.encode()) % _BUCKETS), float(zlib.crc32(second.encode()) % _BUCKETS)]})
    return found


def examples(dictionary: Dictionary, count: int = EXAMPLES, seed: int = 7) -> list[tuple[list[float], bool]]:
    """Made-up findings as ``features, is_secret``: about half are secrets."""
    rng = random.Random(seed)
    known = rng.sample(sorted(dictionary), min(len(dictionary), 2000))
    small, capital, digit = string.ascii_lowercase, string.ascii_uppercase, string.digits

    def word() -> str:
        if known and rng.random() < 0.5:
            return rng.choice(known)
        return "".join(rng.choice("bcdfglmnprstvw") + rng.choice("aeiou") + rng.choice(("", "", "n", "r", "s")) for _ in range(rng.randint(2, 4)))

    def key() -> str:
        letters = rng.choice(("0123456789abcdef", "0123456789ABCDEF", small + capital + digit, small + capital + digit, small + capital + digit + "+/",
                              capital + digit, capital + "234567", capital + "234567", small + digit, small + capital))
        # Many services put the same few letters before all their keys.
        prefix = rng.choice(("", "", "", "".join(rng.choices(capital, k=rng.randint(2, 4))), "".join(rng.choices(small, k=rng.randint(2, 4))) + rng.choice("_-")))
        return prefix + "".join(rng.choices(letters, k=rng.choice((16, 20, 24, 26, 32, 40, 43, 64, rng.randint(14, 80))))) + rng.choice(("", "", "", "=", "=="))

    def password() -> str:
        return "".join(word() for _ in range(rng.randint(1, 4))) + "".join(rng.choices(digit + small, k=rng.randint(0, 4)))

    def harmless() -> str:
        number = str(rng.randint(0, 10 ** rng.randint(1, 4)))
        some = [word() for _ in range(rng.randint(2, 5))]
        return rng.choice((
            str(rng.randint(10**11, 10**19)), f"{rng.randint(1990, 2040)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{number}", "-".join(some), "_".join([*some, number]),
            "/".join([*some, number]), some[0] + "".join(w.title() for w in some[1:]), "".join(w.title() for w in some) + number,
            some[0].upper() + some[1] + number, some[0].upper() + "_" + some[1].upper() + number, some[0] + "/" + number + "/" + "-".join(some[1:])))

    out = []
    while len(out) < count:
        name = rng.choice((*SECRET_NAMES, "api_key", "secretKey", "AUTH_TOKEN")), rng.choice(("password", "passwd", "pwd", "pass", "DB_PASSWORD", "secret"))
        other = rng.choice((word(), word() + "_" + word(), "".join(rng.choices(small, k=rng.randint(1, 5)))))
        given = rng.choice(('{} = "{}"', "{}={}", "{}='{}'", '"{}": "{}"', "{}: {}"))
        quoted = rng.choice(('{} = "{}"', "{}={}", "{}='{}'", '"{}": "{}"'))
        kind = rng.random()
        if kind < 0.42:
            value = key()
            text = rng.choice((given.format(name[0], value), given.format(other, value), given.format(other, value), f"{word()} {value} {word()}",
                               f"https://{word()}/{word()}?{other}={value}&x=1", f"Authorization: Bearer {value}"))
        elif kind < 0.52:
            value = password()
            text = rng.choice((quoted.format(name[1], value), f"https://{word()}:{value}@{word()}/"))
        elif kind < 0.62:
            value = rng.choice((word(), word() + word(), word() + "-" + word()))
            text = f"{rng.choice(('the ', 'The ', ''))}{rng.choice(('key', 'secret', 'token', 'password', 'keys'))}: {value} {word()}"
        else:
            value = harmless()
            text = rng.choice((given.format(other, value), f"{word()} {value} {word()}", f"{word()} {word()} {value}. {word()}", f"see /{value} {word()}",
                               f"{word()} #{value}, {word()}"))
        whole = f"{word()} {word()} {text} {word()}"
        place = whole.index(value)
        inside = (f for f in findings(whole, dictionary) if f["start"] < place + len(value) and f["start"] + f["length"] > place)
        out += [(f["features"], kind < 0.52) for f in inside]
    return out[:count]


def with_findings(docs: DataFrame, dictionary: list[str], out: str, text_col: str = "text") -> DataFrame:
    """Add ``out``, the candidates of every text; null and empty texts have none."""
    words = Shared(docs.sparkSession, dictionary, Dictionary)

    def compute(texts: pa.Array) -> pa.Array:
        known = words.get()
        return pa.array([findings(x, known) for x in one_by_one(texts)], pa.list_(pa.struct([
            ("start", pa.int32()), ("length", pa.int32()), ("features", pa.list_(pa.float64()))])))

    return docs.withColumn(out, F.arrow_udf(compute, _FOUND)(F.col(text_col)))


def confirmed(found: DataFrame, dictionary: list[str], reviewed: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """The rows of ``found`` that a forest takes for secrets, with ``probability``.

    It learns from ``examples`` and from ``reviewed`` findings, which have ``features`` and ``is_secret``.
    """
    labelled = found.sparkSession.createDataFrame(examples(Dictionary(dictionary)), "features array<double>, is_secret boolean")
    if reviewed is not None:
        chosen = reviewed.filter("is_secret is not null").orderBy(F.xxhash64("features"), "is_secret").limit(TRAINING_ROWS)
        labelled = labelled.union(chosen.select("features", F.col("is_secret").cast("boolean")))
    rows = pin(labelled.select(array_to_vector("features").alias("x"), F.col("is_secret").cast("double").alias("y")).coalesce(2))
    # Each task that trains holds a histogram of all open nodes, which the last setting bounds.
    forest = RandomForestClassifier(featuresCol="x", labelCol="y", numTrees=30, maxDepth=8, maxBins=32, seed=7, maxMemoryInMB=8).fit(rows)
    scored = forest.transform(found.withColumn("x", array_to_vector("features")))
    return scored.withColumn("probability", vector_to_array("probability")[1]).filter(F.col("probability") > threshold).drop(
        "x", "rawPrediction", "prediction")


def _exploded(docs: DataFrame, dictionary: list[str], *keys: str) -> DataFrame:
    found = with_findings(docs.select(*keys, "text"), dictionary, "found")
    return pin(found.select(*keys, F.explode("found").alias("f")).select(*keys, "f.*"))


def secrets(docs: DataFrame, dictionary: list[str], reviewed: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, length, probability`` of every secret, with its place in characters.

    ``dictionary`` holds ordinary words, see ``frequent_words``; ``reviewed`` holds labelled findings (``features, is_secret``), if there
    are any.  Null and empty texts have no secrets.
    """
    found = _exploded(docs.withColumn("doc_id", F.col("doc_id").cast("long")), dictionary, "doc_id")
    return confirmed(found, dictionary, reviewed).select("doc_id", "start", "length", "probability")


def without_secrets(docs: DataFrame, dictionary: list[str], reviewed: DataFrame | None = None, mark: str = "[SECRET]") -> DataFrame:
    """All rows of ``docs`` with ``mark`` in place of every secret in ``text``; other columns stay as they are.

    Places belong to a text, not to a row: copies share them, and reading ``docs`` again in another order changes nothing.
    """
    texts = docs.withColumn("_text_key", F.md5("text"))
    found = _exploded(texts, dictionary, "_text_key")
    spans = confirmed(found, dictionary, reviewed).groupBy("_text_key").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("_spans"))

    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, cut in zip(one_by_one(texts), one_by_one(spans)):
            for span in reversed(cut or []):
                text = text[: span["start"]] + mark + text[span["start"] + span["length"] :]
            out.append(text)
        return pa.array(out, pa.string())

    text = F.arrow_udf(redact, "string")(F.col("text"), F.col("_spans"))
    return texts.join(spans, "_text_key", "left").withColumn("text", text).select(*docs.columns)
