"""Group documents whose sets of word n-grams overlap, by a blocked product of the document by n-gram incidence.

Similar sets differ in few n-grams.  Cut into more parts than that, by ranges of
n-gram hashes, two similar sets have a part that is the same in both.  So:

1. one pass notes, in a table of bounded size, which parts occur more than once in the corpus;
2. each text gives its set's size, a fingerprint and, as its index, those of its
   parts that occur elsewhere too;
3. equal sets are one class from here on, whatever their number;
4. classes of similar size that share an index entry form a family: no similar pair
   crosses families;
5. within a family, overlap counts are accumulated as a product of sparse
   incidence blocks, rarest n-grams first; pairs that can no longer reach the
   size-derived bound are discarded on the way, and only enough links to span each
   group are kept.

A part holds several n-grams, so texts that have little in common hardly ever share
one, however large the corpus is.  Where the table is too small for a corpus, more
index entries are stored, but no more texts are compared.

Large families are cut into blocks of rows and every two blocks meet in their
own task, so neither a task nor the output grows with the square of a family.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.llm.shared import (
    IdFilter,
    WordHashes,
    components,
    forest,
    mixed,
    shingle_hashes,
    slices,
    spaced_words,
    stage,
)

NGRAM = 3
PERCENT = 90
# A block of rows in the product: documents and n-grams at most (one longer document is a block of its own).
BLOCK_DOCUMENTS = 1000
BLOCK_NGRAMS = 1_000_000
# n-grams of a strip of the product.
STRIP = 4096
# The table of repeated index entries has at most 2**30 bits, and its tasks add up parts of this many.
COUNT_BITS = 30
COUNT_PART = 1 << 16
# Index entries that a task counts before it hands its counts on.
COUNTED_ENTRIES = 4_000_000
# n-grams of the smallest part that is an index entry: the first of these numbers that leaves enough parts.
PART_NGRAMS = (4, 2, 1)
# Levels (see signatures) that rank all n-grams alike, so that their hashes decide.
ALIKE = np.full(1 << 15, 0x11, np.uint8)


def ngram_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct n-gram hashes, ascending; a text of fewer words is one n-gram."""
    return np.unique(shingle_hashes(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)


def repeated_entries(documents: DataFrame, ngram: int, percent: int) -> np.ndarray:
    """A bitmap of the index entries that are made more than once; its length is a power of two.  Others may share their bits."""
    characters = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(COUNT_BITS, max(16, (characters // 4).bit_length()))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = WordHashes(), [], 0

        def parts() -> pa.RecordBatch:
            slots = np.concatenate(held)
            held.clear()
            slots.sort()
            edges = np.searchsorted(slots, np.arange((1 << bits) // COUNT_PART + 1, dtype=np.uint64) * COUNT_PART)
            numbers = np.flatnonzero(np.diff(edges))
            places = (slots % COUNT_PART).astype(np.uint16)
            found = [places[lo:hi].tobytes() for lo, hi in zip(edges[numbers], edges[numbers + 1], strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(found, pa.binary())], ["part", "places"])

        for _, texts in slices(batches):
            own = [(index_entries(ngram_set(hashes.of(spaced_words(t)), ngram), percent) >> np.uint64(64 - bits)).astype(np.uint32) for t in texts]
            held += own
            size += sum(map(len, own))
            if size > COUNTED_ENTRIES:
                yield parts()
                size = 0
        if size:
            yield parts()

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        again: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, places in zip(batch.column("part").to_pylist(), batch.column("places").to_pylist(), strict=True):
                found = np.bincount(np.frombuffer(places, np.uint16), minlength=COUNT_PART)
                seen, twice = np.packbits(found > 0), np.packbits(found > 1)
                again[part] = again[part] | twice | once[part] & seen if part in once else twice
                once[part] = once[part] | seen if part in once else seen
        for part, repeated in again.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([repeated.tobytes()], pa.binary())], ["part", "places"])

    kind = "part int, places binary"
    found = documents.select("text").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).toArrow()
    table = np.zeros(((1 << bits) // COUNT_PART, COUNT_PART // 8), np.uint8)
    for part, repeated in zip(found["part"].to_pylist(), found["places"].to_pylist(), strict=True):
        table[part] = np.frombuffer(repeated, np.uint8)
    return table.reshape(-1)


def signatures(grams: np.ndarray, percent: int, levels: np.ndarray) -> np.ndarray:
    """Index entries of a set: its rarest n-grams, as many as any similar set must share one of.

    ``levels`` tells how common n-grams are whose hash begins with each number, from 0 (in one text at most) to 15, two
    in a byte.  An n-gram that is found in no other text is left out.  Each entry is made for the set's own size band and the next
    larger one; bands are so wide that two similar sets lie in the same or in neighbouring ones.
    """
    slots = (grams >> np.uint64(64 - len(levels).bit_length())).astype(np.int64)
    often = levels[slots >> 1] >> (4 * (slots & 1)).astype(np.uint8) & 15
    rarest = np.argsort(often, kind="stable")[: len(grams) - -(-percent * len(grams) // 100) + 1]
    shared = grams[rarest[often[rarest] > 0]]
    band = floor(log(len(grams)) / -log(percent / 100) + 1e-9)
    return np.concatenate([mixed(shared ^ mixed(np.uint64([b]))) for b in (band, band + 1)])


@lru_cache(maxsize=1000)
def _cuts(band: int, percent: int) -> tuple[int, np.ndarray, np.uint64]:
    """Largest set of a size band, the hashes at which sets are cut for it, and the band's own hash."""
    largest = int((100 / percent) ** (band + 1)) + 1
    differing = 2 * largest * (100 - percent) // (100 + percent)
    parts = differing + differing // 8 + 2
    return largest, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts), mixed(np.uint64([band]))[0]


def index_entries(grams: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of a set (ascending): any similar set has one of them too.

    The set is cut by ranges of hashes into more parts than n-grams in which a
    similar set can differ, once for its own size band and once for the next larger
    one.  Parts of four n-grams or more are entries.  If there are so few that they may
    all differ, smaller parts are too, and at last the n-grams that :func:`signatures` selects.
    """
    size = len(grams)
    if not size:
        return grams
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams)])
    band = floor(log(size) / -log(percent / 100) + 1e-9)
    entries, enough = [], True
    for b in (band, band + 1):
        largest, cuts, salt = _cuts(b, percent)
        edges = np.concatenate([[0], np.searchsorted(grams, cuts), [size]])
        held = edges[1:] - edges[:-1]
        needed = (size + min(largest, 100 * size // percent)) * (100 - percent) // (100 + percent) + 1
        for least in PART_NGRAMS:
            kept = held >= least
            if np.count_nonzero(kept) >= needed:
                break
        else:
            enough = False
        totals = sums[edges]
        entries.append(mixed((totals[1:] - totals[:-1])[kept] ^ salt))
    return np.concatenate(entries if enough else [*entries, signatures(grams, percent, ALIKE)])


def repeated_only(entries: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """The entries that ``repeated``, a table of :func:`repeated_entries`, has."""
    slots = (entries >> np.uint64(61 - (len(repeated).bit_length() - 1))).astype(np.int64)
    return entries[repeated[slots >> 3] << (slots & 7).astype(np.uint8) & 128 > 0]


def _profiles(documents: DataFrame, ngram: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, print_a, print_b, signatures`` of each text."""
    # A broadcast is held once by each worker; inside the function the table would be held twice.
    repeated = documents.sparkSession.sparkContext.broadcast(repeated_entries(documents, ngram, percent))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part, texts in slices(batches):
            sets = [ngram_set(hashes.of(spaced_words(t)), ngram) for t in texts]
            prints = np.array([(s.sum(), mixed(s ^ np.uint64(0x5851F42D4C957F2D)).sum()) for s in sets], np.uint64).view(np.int64)
            signed = [repeated_only(index_entries(s, percent), repeated.value).view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, signed)])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(signed))),
                ],
                ["doc_id", "n_shingles", "print_a", "print_b", "signatures"],
            )

    return documents.mapInArrow(run, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, signatures array<bigint>")


def _sets_of(documents: DataFrame, wanted: IdFilter, ngram: int) -> DataFrame:
    """``doc_id, grams`` of the documents that may be in ``wanted``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False).view(np.uint64)
            for part, texts in slices([batch.filter(pa.array(wanted.has(keys)))]):
                sets = [ngram_set(hashes.of(spaced_words(t)), ngram).view(np.int64) for t in texts]
                ends = np.cumsum([0, *map(len, sets)])
                grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), grams], ["doc_id", "grams"])

    keyed = documents.withColumn("key", F.xxhash64("doc_id"))
    return keyed.mapInArrow(run, "doc_id bigint, grams array<bigint>")


def _shared_signatures(classes: DataFrame, shared: IdFilter) -> DataFrame:
    """``class_id, signature``: the signatures of each class that other classes may have too."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch.column("signatures")
            found = signed.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(batch.column("class_id").to_numpy(zero_copy_only=False), signed.value_lengths().to_numpy(zero_copy_only=False))
            keep = shared.has(found.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(owner[keep]), pa.array(found[keep])], ["class_id", "signature"])

    return classes.select("class_id", "signatures").mapInArrow(run, "class_id bigint, signature bigint")


def overlaps(left: list[np.ndarray], right: list[np.ndarray], percent: int = 0) -> np.ndarray:
    """Sizes of the intersections of the left with the right sets that may reach ``percent`` of the union; other entries may be too small.

    That is the product of the sets' incidence matrices.  Columns are the n-grams that both sides hold, rarest first; they
    are taken in strips, and after each strip rows are left out whose pairs can no longer reach their bounds.
    """
    counts = np.zeros((len(left), len(right)), np.float32)
    sides = [np.concatenate([np.empty(0, np.uint64), *sets]) for sets in (left, right)]
    both = np.intersect1d(*sides)
    often = np.zeros(len(both), np.int64)
    entries = []
    for values, sets in zip(sides, (left, right), strict=True):
        rows = np.repeat(np.arange(len(sets)), [*map(len, sets)])
        at = np.minimum(np.searchsorted(both, values), max(len(both) - 1, 0))
        known = both[at] == values if len(both) else np.zeros(len(values), bool)
        often += np.bincount(at[known], minlength=len(both))
        entries.append((at[known], rows[known]))
    place = np.empty(len(both), np.int64)
    place[np.argsort(often, kind="stable")] = np.arange(len(both))
    ordered = []
    for at, rows in entries:
        order = np.argsort(place[at], kind="stable")
        ordered.append((place[at][order], rows[order]))
    # n-grams of each set that later strips may still add.
    ahead = [np.bincount(rows, minlength=len(sets)) for (_, rows), sets in zip(ordered, (left, right), strict=True)]
    sizes = np.array([*map(len, left)])[:, None] + np.array([*map(len, right)])[None, :]
    needed = percent * sizes / (100 + percent)
    alive = [np.ones(len(sets), bool) for sets in (left, right)]
    for start in range(0, len(both), STRIP):
        strips = []
        for side, (at, rows) in enumerate(ordered):
            lo, hi = np.searchsorted(at, (start, start + STRIP))
            strip = np.zeros((len(ahead[side]), min(STRIP, len(both) - start)), np.float32)
            strip[rows[lo:hi], at[lo:hi] - start] = 1
            ahead[side] = ahead[side] - np.bincount(rows[lo:hi], minlength=len(ahead[side]))
            strips.append(strip[alive[side]])
        counts[np.ix_(*alive)] += strips[0] @ strips[1].T
        if start + STRIP < len(both):
            possible = counts + np.minimum(ahead[0][:, None], ahead[1][None, :]) + 1e-3 >= needed
            alive = [alive[0] & possible.any(axis=1), alive[1] & possible.any(axis=0)]
            if not alive[0].any():
                break
    return counts


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that span the groups of similar sets within each ``(family, low, high)`` pair of blocks."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        block = table.column("block").to_numpy()
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        grams = table.column("grams").combine_chunks()
        ends, values = grams.offsets.to_numpy(), grams.values.to_numpy().view(np.uint64)
        sets = [values[ends[i] : ends[i + 1]] for i in range(len(ids))]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        common = overlaps([sets[i] for i in left], [sets[i] for i in right], percent).astype(np.int64)
        sizes = np.diff(ends)
        total = sizes[left][:, None] + sizes[right][None, :] - common
        x, y = np.nonzero(100 * common >= percent * total)
        x, y = left[x], right[y]
        x, y = x[x != y], y[x != y]
        kept = forest(x, y, len(ids))
        return pa.table({"a": pa.array(ids[x[kept]], pa.int64()), "b": pa.array(ids[y[kept]], pa.int64())})

    return members.groupBy("family", "low", "high").applyInArrow(run, "a bigint, b bigint")


def group_similar(documents: DataFrame, ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each document; similar documents share a component, named by its smallest id.

    Documents are similar when 100 * intersection >= ``percent`` * union of their
    sets of word ``ngram``-grams.  A text without words (NULL, empty, blank) is
    similar to nothing; rows without a doc_id are left out; rows that repeat a
    doc_id each give a row and count as linked.
    """
    if not 0 < percent < 100:
        raise ValueError("percent must lie between 0 and 100")
    documents = documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").where("doc_id IS NOT NULL")
    profiles = stage(_profiles(documents, ngram, percent), "ngram-profiles")
    prints = ["n_shingles", "print_a", "print_b"]
    filled = profiles.where("n_shingles > 0")
    classes = filled.groupBy(*prints).agg(F.min("doc_id").alias("class_id"), F.first("signatures").alias("signatures"))

    signed = classes.select("class_id", F.explode("signatures").alias("signature"))
    shared = signed.groupBy("signature").agg(F.min("class_id").alias("first"), F.max("class_id").alias("last")).where("first < last")
    shared = stage(shared.drop("last"), "ngram-signatures")
    again = _shared_signatures(classes, IdFilter.build(shared, "signature"))
    related = again.join(shared, "signature").where("class_id <> first").select("class_id", "first").distinct()
    families = stage(components(related.select(F.col("class_id").alias("a"), F.col("first").alias("b"))), "ngram-families")

    # Blocks of rows within a family, by both its documents and its n-grams.
    sized = families.join(filled.select(F.col("doc_id").alias("id"), "n_shingles").distinct(), "id")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_NGRAMS)).cast("int").alias("blocks")
    )
    wanted = IdFilter.build(families.select(F.xxhash64("id").alias("key")), "key")
    members = (
        _sets_of(documents, wanted, ngram)
        .join(families.join(blocks, "component"), F.col("doc_id") == F.col("id"))
        .select("doc_id", "grams", F.col("component").alias("family"), F.expr("pmod(xxhash64(doc_id), blocks)").cast("int").alias("block"), "blocks")
    )
    met = members.select(
        "doc_id", "grams", "family", "block", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")
    ).select("doc_id", "grams", "family", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    groups = components(_links(met, percent))

    named = classes.select(*prints, "class_id").join(groups, F.col("class_id") == F.col("id"), "left")
    named = named.select(*prints, F.coalesce("component", "class_id").alias("component_id"))
    return profiles.join(named, prints, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def build_ngram_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar texts in the ``documents`` table."""
    return group_similar(spark.read.parquet(f"{root}/documents.parquet"))
