"""Document quality as a hierarchical empirical Bayes estimate.

A naive Bayes classifier turns the look of a text into a likelihood ratio.  The
prior it meets is not the same everywhere: each site (host) and each part of a
site (path) has its own share of good documents, estimated from what its
documents look like and from labels.  Sparse sites and paths shrink toward the
level above them; how strongly is learned from how much the sites differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.llm.shared import fold, slices, stage

FEATURES = ("words", "word_length", "symbols", "capitals", "digits", "variety", "lines")
BINS = 12
# Documents say less than their features taken as independent: the log ratio is divided by this.
TEMPER = 2.0
# A ratio never outweighs this much prior.
MOST_EVIDENCE = 12.0

_KIND = np.array([1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b > 32 and not (97 <= b <= 122 or b >= 128) else 0 for b in range(256)])


def looks(text: bytes | None) -> list[int]:
    """Bin number of each feature of a text; a text without words is in bin 0 throughout."""
    words = text.split() if text else []
    if not words:
        return [0] * len(FEATURES)
    _, capitals, digits, symbols = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=4).tolist()
    share = lambda part, whole: 1 + min(BINS - 2, int(-log(max(part, 0.01) / whole, 2))) if part else BINS - 1
    lines = text.split(b"\n")
    return [
        1 + min(BINS - 2, len(words).bit_length() - 1), 1 + min(BINS - 2, len(text) // len(words) // 2),
        share(symbols, len(text)), share(capitals, len(text)), share(digits, len(text)),
        1 + min(BINS - 2, int((BINS - 2) * len(set(words)) / len(words))), 1 + min(BINS - 2, int((BINS - 2) * len(set(lines)) / len(lines))),
    ]


def _looked_at(documents: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            bins = pa.array([looks(t) for t in texts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "host", "path")), bins], ["doc_id", "host", "path", "bins"])

    return documents.mapInArrow(run, "doc_id bigint, host string, path string, bins array<int>")


def _shrunk(groups: DataFrame, above: Column) -> DataFrame:
    """Adds ``prior`` to ``groups(good, n)``: its share of good documents, drawn toward ``above``.

    The weight of ``above``, in documents, comes from how much more the groups
    differ than chance would make them (method of moments).
    """
    share = F.col("good") / F.col("n")
    spread = groups.withColumn("_above", above).agg(
        F.sum(F.col("n") * (share - F.col("_above")) ** 2).alias("seen"), F.sum(F.col("_above") * (1 - F.col("_above"))).alias("chance"),
        F.sum("n").alias("n"), F.avg(F.col("_above") * (1 - F.col("_above"))).alias("one"),
    ).first()
    between = max(0.0, ((spread["seen"] or 0.0) - (spread["chance"] or 0.0)) / (spread["n"] or 1))
    weight = min(1e6, max(1.0, (spread["one"] or 0.0) / between - 1)) if between else 1e6
    return groups.withColumn("weight", F.lit(float(weight))).withColumn("prior", (F.col("good") + weight * above) / (F.col("n") + weight))


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents(doc_id, text, host, path)``.

    ``labels(doc_id, quality)`` teach what good (1) and bad (0) documents look like;
    other labels are ignored, and a document with both counts as bad.  ``score`` is the probability of a good document.  A
    NULL host or path is a site of its own; without labels every score is 0.5.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *[F.col(c).cast("string").alias(c) for c in ("host", "path")])
    seen = stage(_looked_at(texts), "quality-features")
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("double").alias("good"))

    counts = seen.join(known, "doc_id").select("good", F.posexplode("bins").alias("feature", "bin")).groupBy("feature", "bin").agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")
    ).collect()  # at most features x bins rows
    good, bad = (sum(r[k] for r in counts if r["feature"] == 0) for k in ("good", "bad"))
    ratio = [[0.0] * BINS for _ in FEATURES]
    for r in counts:
        ratio[r["feature"]][r["bin"]] = (log((r["good"] + 0.5) / (good + 0.5 * BINS)) - log((r["bad"] + 0.5) / (bad + 0.5 * BINS))) / TEMPER
    table = F.array(*[F.array(*map(F.lit, row)) for row in ratio])
    evidence = F.aggregate(F.transform("bins", lambda b, i: table[i][b]), F.lit(0.0), lambda a, x: a + x)
    base = (good + 1) / (good + bad + 2)
    odds = lambda p: F.log(p / (1 - p))
    chance = lambda logit: 1 / (1 + F.exp(-logit))

    # A document counts for its site by its label, or else by what its look makes of the global prior.
    bounded = F.greatest(F.lit(-MOST_EVIDENCE), F.least(F.lit(MOST_EVIDENCE), evidence))
    judged = seen.select("doc_id", "host", "path", bounded.alias("evidence")).join(known, "doc_id", "left")
    judged = judged.withColumn("good", F.coalesce("good", chance(F.col("evidence") + odds(F.lit(base)))))
    paths = stage(judged.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count("*").alias("n")), "quality-sites")
    hosts = _shrunk(paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), F.lit(base))
    hosts = hosts.select(F.col("host").alias("_host"), F.col("prior").alias("_above"), *[F.col(c).alias(f"host_{c}") for c in ("good", "n", "weight")])
    priors = _shrunk(paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))), F.col("_above"))
    priors = priors.select(F.col("host").alias("_host"), F.col("path").alias("_path"), *[F.col(c).alias(f"path_{c}") for c in ("good", "n", "weight")], "host_good", "host_n", "host_weight")
    # The prior of a document comes from the others of its site: its own look and label must not count twice.
    without = lambda level, above: (F.col(f"{level}_good") - F.col("good") + F.col(f"{level}_weight") * above) / (F.col(f"{level}_n") - 1 + F.col(f"{level}_weight"))
    prior = without("path", without("host", F.lit(base)))
    posterior = chance(F.col("evidence") + odds(F.greatest(F.lit(1e-3), F.least(F.lit(1 - 1e-3), prior))))
    return (
        judged.join(priors, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
        .select("doc_id", posterior.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def build_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels.  A source is a site, its languages are its parts."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)
    found = classify(documents, labels)
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")
