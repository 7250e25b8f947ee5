"""The documents that rank highest for each item of a query set, by exact integer term weights.

Items are taken in blocks of bounded size.  For a block, one pass over the texts
counts in how many documents its terms occur, and a second one scores: a task lays the
impacts of some documents out as a dense tile (documents by terms), each tile of items
as another (terms by items), and multiplies them.  All factors are whole numbers and a
tile has so few terms that every sum stays below 2**53, so double precision gives the exact
result.  Each task hands on its best documents per item only, ties in order of their id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlens.llm.shared import alnum_words, slices, stage

TOP = 20
# Terms and items of a block, about; one item with more terms is a block of its own.
BLOCK_TERMS, BLOCK_ITEMS = 1_000_000, 10_000
# Terms and items of a tile.
TILE_TERMS, TILE_ITEMS = 4096, 128
EXACT = 2**53
# No term's impact on a document reaches this.
MAX_IMPACT = 1_000_000
# Groups that the tasks' best documents of an item are merged in first.
MERGE_GROUPS = 64


@dataclass
class Tile:
    """Weights of ``terms`` (places in the block's vocabulary) for the items from ``first`` to ``last``; laid out when used."""

    first: int
    last: int
    terms: np.ndarray
    row: np.ndarray
    column: np.ndarray
    weight: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros((len(self.terms), self.last - self.first))
        out[self.row, self.column] = self.weight
        return out


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term, n``: how often each item of ``items(item_id, text)`` holds each of its terms; repeated rows count once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            for item, text in zip(part.column("item_id").to_pylist(), texts, strict=True):
                found = Counter(alnum_words(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(found), pa.string()), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                    ["item_id", "term", "n"],
                )

    rows = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    return rows.mapInArrow(run, "item_id string, term binary, n bigint").groupBy("item_id", "term").agg(F.sum("n").alias("n"))


def _term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each term of ``vocabulary``."""
    # Two numbers more than terms: documents and their terms with repeats.
    size = len(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)
        for _, texts in slices(batches):
            for text in texts:
                words = alnum_words(text)
                if words:
                    counts[size:] += 1, len(words)
                    held = vocabulary.keys() & set(words)
                    counts[[vocabulary[w] for w in held]] += 1
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(counts[some])], ["at", "n"])

    rows = documents.select("text").mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size + 2, np.int64)
    counts[rows["at"].to_numpy()] = rows["n"].to_numpy()
    return int(counts[size]), int(counts[size + 1]), counts[:size]


def tiles(item: np.ndarray, term: np.ndarray, weight: np.ndarray) -> list[Tile]:
    """Cut the (item, term, weight) entries of a block into tiles in which all sums of weights times impacts stay exact."""
    out, n_items = [], int(item.max(initial=-1)) + 1
    for first in range(0, n_items, TILE_ITEMS):
        last = min(first + TILE_ITEMS, n_items)
        own = np.flatnonzero((item >= first) & (item < last))
        own = own[np.argsort(term[own], kind="stable")]
        known, row = np.unique(term[own], return_inverse=True)
        start = 0
        while start < len(known):
            end = min(start + TILE_TERMS, len(known))
            while True:
                lo, hi = np.searchsorted(row, (start, end))
                column, weights = item[own[lo:hi]] - first, weight[own[lo:hi]]
                if np.bincount(column, weights).max() * MAX_IMPACT < EXACT:
                    break
                if end - start == 1:
                    raise ValueError("an item repeats one term too often for exact scores")
                end = start + (end - start) // 2
            out.append(Tile(first, last, known[start:end], row[lo:hi] - start, column, weights))
            start = end
    return out


def best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores above 0, equal scores by ascending id; no tie at the edge is lost."""
    at = np.flatnonzero(scores > 0)
    if len(at) > top:
        edge = np.partition(scores[at], len(at) - top)[len(at) - top]
        at = at[scores[at] >= edge]
    return at[np.lexsort((ids[at], -scores[at]))[:top]]


def _block_scores(documents: DataFrame, entries: pa.Table, top: int) -> DataFrame:
    """``item_id, doc_id, score``: the best documents of each task for the items of one block."""
    names = entries["item_id"].unique().to_pylist()
    place = {name: i for i, name in enumerate(names)}
    vocabulary = {t: i for i, t in enumerate(entries["term"].unique().to_pylist())}
    n_docs, n_terms, df = _term_counts(documents, vocabulary)
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in df], np.int64)
    item = np.array([place[i] for i in entries["item_id"].to_pylist()], np.int64)
    term = np.array([vocabulary[t] for t in entries["term"].to_pylist()], np.int64)
    cut = tiles(item, term, weights[term] * entries["n"].to_numpy())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in names]
        edges = np.ones(len(names), np.int64)
        for part, texts in slices(batches):
            row, at, tf, lengths = [], [], [], np.zeros(len(texts), np.int64)
            for r, text in enumerate(texts):
                words = alnum_words(text)
                lengths[r] = len(words)
                held = Counter(i for i in map(vocabulary.get, words) if i is not None)
                row += [r] * len(held)
                at += held
                tf += held.values()
            if not at:
                continue
            row, at, tf = (np.array(x, np.int64) for x in (row, at, tf))
            m = 75 + (25 * lengths * n_docs) // n_terms
            impact = (1_000_000_000 * tf) // (1000 * tf + 12 * m[row])
            ids = part.column("doc_id").to_numpy()
            scores = np.zeros((len(texts), len(names)), np.int64)
            for tile in cut:
                column = np.searchsorted(tile.terms, at)
                known = tile.terms[np.minimum(column, len(tile.terms) - 1)] == at
                impacts = np.zeros((len(texts), len(tile.terms)))
                impacts[row[known], column[known]] = impact[known]
                scores[:, tile.first : tile.last] += (impacts @ tile.dense()).astype(np.int64)
            # A document can only take a place whose score it reaches.
            for i in np.flatnonzero(scores.max(axis=0) >= edges).tolist():
                own = np.flatnonzero(scores[:, i] >= edges[i])
                all_ids, all_scores = np.concatenate((leaders[i][0], ids[own])), np.concatenate((leaders[i][1], scores[own, i]))
                kept = best(all_scores, all_ids, top)
                leaders[i] = all_ids[kept], all_scores[kept]
                if len(kept) == top:
                    edges[i] = all_scores[kept[-1]]
        found = np.repeat(np.arange(len(names)), [len(ids) for ids, _ in leaders])
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[i] for i in found], pa.string()), *[pa.array(np.concatenate([np.empty(0, np.int64), *x])) for x in zip(*leaders, strict=True)]],
            ["item_id", "doc_id", "score"],
        )

    return documents.mapInArrow(run, "item_id string, doc_id bigint, score bigint")


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents for each item of ``items(item_id, text)``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Documents without a term (NULL, empty), documents that score 0 and items
    without a term give no rows.  Rows without an id are left out on both sides.
    Repeated documents are ranked one by one; repeated item rows count once, and texts under one item id are one item.
    """
    kind = items.schema["item_id"].dataType
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    terms = stage(item_terms(items), "item-terms")
    size = terms.agg(F.count("*").alias("terms"), F.count_distinct("item_id").alias("items")).first()
    blocks = max(-(-size["terms"] // BLOCK_TERMS), -(-size["items"] // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        entries = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "term").toArrow()
        if entries.num_rows:
            scored = _block_scores(documents, entries, top)
            found = scored if found is None else found.unionByName(scored)
    if found is None:
        found = documents.where("false").select(F.lit(None).cast("string").alias("item_id"), "doc_id", F.lit(0).cast("bigint").alias("score"))
    # Thousands of tasks send documents for one item, so these are merged in two steps.
    order = [F.desc("score"), F.asc("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))
    for keys in (["item_id", group], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return found.select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")


def build_lexical_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
