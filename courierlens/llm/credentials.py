"""Find credentials in texts, with built-in column functions only.

Three patterns name the usual shapes.  Besides, every long run of key-like
characters is measured: a window slides over it, the counts of the characters
inside are updated as one enters and one leaves, and the run is reported when
the Shannon entropy of its most random window is high for its character class.
An allow-list suppresses known harmless shapes among these.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pattern, the group whose length counts, and its least length, in the order in which spans at one place are listed.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
MEASURED = "entropy"

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Character classes from narrow to wide, with the bits per character that a window of the class must reach.
CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[0-9A-Z]+$", 3.6), (r"^[0-9a-z]+$", 3.6), (r"", 3.9))
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUID
    r"(?i)example|^sha(1|256|384|512)-",  # documentation keys, integrity digests
    r"^[^0-9]*$",  # words without digits
    r"^[^A-Za-z]*$",  # numbers, dates, rules
)

_SPAN = "struct<start:bigint,end:bigint,rank:int,kind:string>"
_FIRST_CODE, _LAST_CODE = ord("+"), ord("z")


def _found(text: Column, pattern: str, group: int) -> Column:
    """``start, end, value, part`` of each match, in characters.

    The pieces between the matches give the places: a match starts after all earlier pieces and matches.
    """
    pieces, matches, parts = (
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    )
    gaps = F.arrays_zip(F.transform(pieces, F.length).alias("gap"), F.transform(matches, F.length).alias("own"))
    starts = F.aggregate(
        F.slice(gaps, F.lit(1), F.size(matches)),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("starts")),
        lambda a, g: F.struct(
            (a["at"] + g["gap"] + g["own"]).cast("bigint").alias("at"), F.array_append(a["starts"], (a["at"] + g["gap"]).cast("bigint")).alias("starts")
        ),
        lambda a: a["starts"],
    )
    rows = F.transform(
        F.arrays_zip(starts.alias("start"), matches.alias("value"), parts.alias("part")),
        lambda m: F.struct(m["start"].alias("start"), (m["start"] + F.length(m["value"])).cast("bigint").alias("end"), m["value"].alias("value"), m["part"].alias("part")),
    )
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,value:string,part:string>>"))


def _at_least(length: int) -> Callable[[Column], Column]:
    return lambda match: F.length(match["part"]) >= length


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _spans(matches: Column, kind: str, rank: int) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind")))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest entropy, in bits per character, of all windows of a string of key-like characters; 0 if it is shorter."""
    weight = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 1)])
    slots = F.transform(F.split(value, ""), lambda c: F.ascii(c) - _FIRST_CODE)
    letters = F.filter(slots, lambda s: s >= 0)

    def moved(acc: Column, step: Column) -> Column:
        enter, leave = step["enter"], step["leave"]
        counts = acc["counts"]
        gained, lost = counts[enter], counts[F.greatest(leave, F.lit(0))]
        drift = F.when(enter == leave, 0.0).otherwise(
            weight[gained + 1] - weight[gained] + F.when(leave >= 0, weight[F.greatest(lost - 1, F.lit(0))] - weight[lost]).otherwise(0.0)
        )
        mass = acc["mass"] + drift
        return F.struct(
            F.transform(counts, lambda n, k: n + (k == enter).cast("int") - (k == leave).cast("int")).alias("counts"),
            mass.alias("mass"),
            F.when(step["full"], F.greatest(acc["best"], F.lit(log2(window)) - mass / window)).otherwise(acc["best"]).alias("best"),
        )

    steps = F.transform(
        letters,
        lambda s, i: F.struct(
            s.alias("enter"), F.when(i >= window, F.get(letters, i - window)).otherwise(-1).alias("leave"), (i >= window - 1).alias("full")
        ),
    )
    start = F.struct(
        F.array_repeat(F.lit(0), _LAST_CODE - _FIRST_CODE + 1).alias("counts"), F.lit(0.0).alias("mass"), F.lit(0.0).alias("best")
    )
    return F.aggregate(steps, start, moved, lambda a: a["best"])


def _random_looking(value: Column) -> Column:
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(value.rlike(pattern), bits).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return F.when(allowed, False).otherwise(window_entropy(value) >= least)


def _with_spans(documents: DataFrame) -> DataFrame:
    """``row`` (all given columns), ``text`` and its ``spans``."""
    texts = documents.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        texts = texts.withColumn(kind, _found(F.col("text"), pattern, group))
        texts = texts.withColumn(kind, _spans(F.filter(kind, _at_least(least)), kind, rank))
    texts = texts.withColumn("named", F.concat(*PATTERNS)).withColumn("runs", _found(F.col("text"), CANDIDATE, 0))
    fresh = F.filter("runs", lambda m: ~F.exists("named", lambda s: (s["start"] <= m["start"]) & (s["end"] >= m["end"])))
    measured = _spans(F.filter(fresh, lambda m: _random_looking(m["value"])), MEASURED, len(PATTERNS))
    return texts.select("row", "text", F.array_sort(F.concat("named", measured)).cast(f"array<{_SPAN}>").alias("spans"))


def scan(documents: DataFrame) -> DataFrame:
    """``doc_id, spans(start, end, rank, kind)``: the credentials in each text, by start and then pattern.

    Places count characters from 0, ``end`` excluded.  Runs found by their entropy
    are added unless a pattern covers them.  A NULL or empty text has no spans;
    repeated rows each give a row; other columns are ignored.
    """
    return _with_spans(documents.select("doc_id", "text")).select("row.doc_id", "spans")


def mask_texts(documents: DataFrame) -> DataFrame:
    """The same rows and columns with every credential in ``text`` masked; a NULL text stays NULL."""
    cleaned = F.when(F.col("row.text").isNotNull(), masked(F.col("text"), F.col("spans")))
    return _with_spans(documents).select(*[cleaned.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])


def masked(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """``text`` with every span, or chain of overlapping spans, replaced by ``mask``."""
    span = "struct<start:bigint,end:bigint>"
    merged = F.aggregate(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))),
        F.array().cast(f"array<{span}>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.array_append(
                F.slice(done, F.lit(1), F.size(done) - 1),
                F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")),
            ),
        ).otherwise(F.array_append(done, s)),
    )
    edges = F.concat(
        F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.lit(0).cast("bigint").alias("end"))), merged,
        F.array(F.struct(F.length(text).cast("bigint").alias("start"), F.lit(0).cast("bigint").alias("end"))),
    )
    kept = F.zip_with(
        F.slice(edges, F.lit(1), F.size(edges) - 1), F.slice(edges, F.lit(2), F.size(edges) - 1),
        lambda a, b: text.substr((a["end"] + 1).cast("int"), (b["start"] - a["end"]).cast("int")),
    )
    return F.when(F.size(spans) > 0, F.array_join(kept, mask)).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def build_credential_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in the ``documents`` table: counts per pattern, a digest of their places, and all spans."""
    found = scan(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [F.size(F.filter("spans", _of_kind(k))).cast("bigint").alias(f"n_{k}") for k in PATTERNS]
    named = F.filter("spans", lambda s: s["kind"] != MEASURED)
    return found.select("doc_id", *counts, F.sha2(_listed(named), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
