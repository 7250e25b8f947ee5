"""Find benchmark passages in documents with a prefix-filtered set join.

A passage is a window of consecutive words of a benchmark item.  For a text to
contain a window it must contain all of the window's shingles, so looking for
one of them is enough to find every candidate: the one that is rarest in the
documents.  A candidate must then fit its place in the text (length and position)
and is compared word by word.

The documents are read once.  A bitmap of the benchmark's shingles
picks the stretches of text in which each shingle may be one of the benchmark's;
only those stretches leave the scan, so the join's size follows the overlap, not
the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.llm.shared import IdFilter, WordHashes, alnum_words, shingle_hashes, slices, stage

WINDOW = 10
SHINGLE = 5


def _windows(benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """``item_id, size, passage, shingle_size, shingles(text, hash)`` for each distinct window of each item."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part, texts in slices(batches):
            out: list[dict] = []
            for item, text in zip(part.column("item_id").to_pylist(), texts, strict=True):
                words = alnum_words(text)
                size = min(window, len(words))
                step = min(shingle, size)
                for start in range(len(words) - size + 1 if words else 0):
                    own = words[start : start + size]
                    out.append(
                        {
                            "item_id": item, "size": size, "passage": b" ".join(own).decode(), "shingle_size": step,
                            "shingles": [b" ".join(own[i : i + step]).decode() for i in range(size - step + 1)],
                            "hashes": shingle_hashes(hashes.of(own), step).view(np.int64).tolist(),
                        }
                    )
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema(
        [("item_id", pa.string()), ("size", pa.int32()), ("passage", pa.string()), ("shingle_size", pa.int32()), ("shingles", pa.list_(pa.string())), ("hashes", pa.list_(pa.int64()))]
    )
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
        .mapInArrow(run, "item_id string, size int, passage string, shingle_size int, shingles array<string>, hashes array<bigint>")
        .distinct()
    )


def _stretches(documents: DataFrame, sizes: dict[int, int], known: IdFilter) -> DataFrame:
    """``doc_id, n_words, stretches(start, step, words)``: where a text may hold benchmark passages.

    ``sizes`` maps each shingle size to the shortest window made of such shingles.
    """

    def of(words: list[bytes], hashes: WordHashes) -> list[dict]:
        coded, out = hashes.of(words), []
        for step, shortest in sizes.items():
            hit = known.has(shingle_hashes(coded, step)) if len(words) >= step else np.zeros(0, bool)
            if not hit.any():
                continue
            edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
            for first, after in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                if after - first >= shortest - step + 1:
                    out.append({"start": first, "step": step, "words": [w.decode() for w in words[first : after + step - 1]]})
        return out

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part, texts in slices(batches):
            split = [alnum_words(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, split), pa.int64()), pa.array([of(w, hashes) for w in split], stretch)],
                ["doc_id", "n_words", "stretches"],
            )

    stretch = pa.list_(pa.struct([("start", pa.int64()), ("step", pa.int32()), ("words", pa.list_(pa.string()))]))
    return documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, stretches array<struct<start:bigint,step:int,words:array<string>>>"
    )


def find(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for each document: its words, those inside a benchmark passage, the items found.

    ``benchmark(item_id, text)`` items are cut into windows of ``window`` words; a
    shorter item is one window.  NULL and empty texts have no words and hit
    nothing; items without words are ignored, items without an id count as hits
    but are not listed.  Rows that repeat a doc_id are one document whose row
    gives the words of its longest text and the hits of all of them; so are all rows without one.
    """
    windows = stage(_windows(benchmark, window, shingle), "benchmark-windows")
    sizes = {r["shingle_size"]: r["size"] for r in windows.groupBy("shingle_size").agg(F.min("size").alias("size")).collect()}
    known = IdFilter.build(windows.select(F.explode("hashes").alias("hash")).distinct(), "hash")
    texts = stage(_stretches(documents, sizes, known), "benchmark-stretches")

    runs = texts.select("doc_id", F.explode("stretches").alias("s")).select("doc_id", "s.start", "s.step", "s.words")
    places = runs.select(
        "doc_id", "start", "step", "words", F.expr("explode(sequence(0, size(words) - step))").alias("at")
    ).withColumn("shingle", F.expr("array_join(slice(words, at + 1, step), ' ')"))
    rarity = places.groupBy("step", "shingle").agg(F.count("*").alias("n"))

    # The necessary prefix of each window: its rarest shingle, first in the window among equals.
    in_window = windows.select("item_id", "size", "passage", F.col("shingle_size").alias("step"), F.posexplode("shingles").alias("offset", "shingle"))
    prefix = (
        in_window.join(rarity, ["step", "shingle"])
        .groupBy("size", "passage", "step")
        .agg(F.min(F.struct("n", "offset", "shingle")).alias("rarest"))
        .select("size", "passage", "step", "rarest.offset", "rarest.shingle")
    )
    fits = (F.col("at") >= F.col("offset")) & (F.col("at") - F.col("offset") + F.col("size") <= F.size("words"))
    same = F.expr("array_join(slice(words, at - offset + 1, size), ' ') = passage")
    hits = (
        places.join(prefix, ["step", "shingle"])
        .where(fits)
        .where(same)
        .select("doc_id", (F.col("start") + F.col("at") - F.col("offset")).alias("first"), "size", "passage")
        .distinct()
    )
    hits = stage(hits, "benchmark-hits")

    # Words covered: a document's passages merged from left to right.
    spans = hits.groupBy("doc_id", "first").agg(F.max("size").alias("size")).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "size"))).alias("spans"))
    covered = spans.select(
        "doc_id",
        F.expr(
            """aggregate(spans, struct(0L AS hit, 0L AS reached), (a, s) -> struct(
                 a.hit + greatest(0L, s.first + s.size - greatest(a.reached, s.first)) AS hit, greatest(a.reached, s.first + s.size) AS reached)).hit"""
        ).alias("n_hit"),
    )
    named = hits.select("doc_id", "passage").distinct().join(windows.select("passage", "item_id").distinct(), "passage")
    items = named.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    found = covered.withColumnRenamed("doc_id", "id").join(items.withColumnRenamed("doc_id", "named"), F.col("id").eqNullSafe(F.col("named")))
    return (
        texts.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
        .join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("items", F.expr("CAST(array() AS array<string>)")).alias("items")
        )
    )


def build_benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the ``documents`` table."""
    found = find(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
