"""Helpers of the text jobs: streaming texts through tasks, word hashes, stored stages, fixed-size id filters and components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.session import work_dir

# Rows whose texts are held as Python objects at a time inside a task.
SLICE_ROWS = 256
# Entries of a task's word cache; a full cache stops growing, it never changes a result.
CACHE_WORDS = 400_000

# A-Z to a-z, all other bytes as they are (so UTF-8 stays intact).
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# The same, with every ASCII byte that is neither a digit nor a letter turned into a space.
LOWER_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def alnum_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(LOWER_WORDS).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased."""
    return text.translate(LOWER).split() if text else []


class WordHashes(dict):
    """64-bit hash of each word, remembered for words seen before."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < CACHE_WORDS:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes; order matters."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mixed(total + np.uint64(size))


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut Arrow batches into short ones, each with its texts as UTF-8 bytes."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            yield part, part.column(text).cast(pa.binary()).to_pylist()


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so later steps neither recompute it nor
    depend on the executor that made it."""
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


class IdFilter:
    """A bitmap of 64-bit keys: it may keep a key that was not put in, and never loses one."""

    def __init__(self, bits: np.ndarray, log2_bits: int):
        self.bits, self.log2_bits = bits, log2_bits

    @classmethod
    def build(cls, keys: DataFrame, column: str, log2_bits: int | None = None) -> IdFilter:
        """Fill the bitmap from a long column; at most 2**log2_bits / 8 bytes reach the driver.

        By default the keys are counted and get some 16 bits each, up to 2**30 bits together; ``keys`` should be stored then.
        """
        if log2_bits is None:
            log2_bits = min(30, max(20, (16 * keys.count()).bit_length()))
        slot = F.shiftrightunsigned(F.col(column), 64 - log2_bits)
        rows = (
            keys.where(F.col(column).isNotNull())
            .select(slot.alias("slot"))
            .groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(((1 << log2_bits) // 32768 + 2, 4096), np.uint8)
        for bucket, part in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist(), strict=True):
            bits[bucket] = np.frombuffer(part, np.uint8)
        return cls(bits.reshape(-1), log2_bits)

    def has(self, keys: np.ndarray) -> np.ndarray:
        # Spark numbers buckets from 1, with position 0 of bucket 1 holding value 1; value 0 sits at the end of bucket 0.
        slot = (keys >> np.uint64(64 - self.log2_bits)).astype(np.int64)
        at = np.where(slot > 0, slot - 1 + 32768, 0)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def union_find(size: int) -> tuple[list[int], Callable[[int], int]]:
    """Parents of ``size`` nodes and the function that finds a node's root."""
    parent = list(range(size))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    return parent, root


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Positions of the links (a, b) that are enough to keep the same groups: fewer than ``size`` of them."""
    parent, root = union_find(size)
    kept = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append(i)
    return np.array(kept, np.int64)


def components(links: DataFrame) -> DataFrame:
    """Groups of linked ids: ``id, component`` (smallest id reachable) for every id in ``links(a, b)``.

    Each round hangs all neighbours of a node under its smallest one, first the
    larger neighbours, then the smaller ones; the number of rounds grows with
    the logarithm of the longest chain.  It ends when a round changes nothing.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = stage(ordered, "links"), None
    while True:
        seen = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            return state.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = seen
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        state = stage(
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))).distinct(),
            "links",
        )
