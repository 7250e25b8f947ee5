"""Pack tokenised documents into as few fixed-length sequences as possible, with a grouping genetic algorithm.

A solution is a set of sequences (groups of documents), not a list of documents.
Crossover injects whole well-filled sequences of one parent into another, drops
the sequences that now hold a document twice, and puts the displaced documents
where they fit best.  Documents are dealt into blocks; several islands evolve
solutions of each block, pass their best on to their neighbour after each epoch
and finally settle on one.  Documents of sequences with room left are dealt into new,
fewer blocks, until one block takes them all or repacking no longer fills them better.
"""

from __future__ import annotations

import codecs
import os
import random
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from courierlens.llm.shared import slices, stage

SEQUENCE = 2048
VOCABULARY = "byte_bpe_50k.json"
SEPARATOR = b"\0\0\0\0"
CACHED_WORDS = 800_000
CACHED_RUNS = 50_000
# How byte-level vocabularies cut a text, for Latin, Greek and Cyrillic letters, digits, common punctuation and ASCII white space.
_MARKS = r"!-/:-@\[-`{-~\u00a1-\u00a9\u00ab-\u00b1\u00b4\u00b6-\u00b8\u00bb\u00bf\u00d7\u00f7\u2010-\u2027\u20ac"
_LETTERS = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02c1\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481"
RUNS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[{_MARKS}]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
# The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, the others follow from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [byte for byte in range(256) if byte not in _PRINTED]
WRITTEN = "".join(chr(byte if byte in _PRINTED else 256 + _OTHERS.index(byte)) for byte in range(256))

BLOCK = 2000
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
OFFSPRING = 8
# Sequences filled less than this are taken apart and packed again in the next round.
WELL_FILLED = 0.999
# A round that leaves more than this share of its documents in such sequences is the last but one.
STALLED = 0.9


def merged(model: BPE, run: str) -> bytes:
    """Ids of a run of :data:`RUNS`."""
    found = [token.id for token in model.tokenize(codecs.charmap_decode(run.encode(), "strict", WRITTEN)[0])]
    return struct.pack(f"<{len(found)}I", *found)


class Tokens(dict):
    """Token ids, as little-endian 32-bit integers, of a word after a space; remembered for words seen before."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._spaced = False
        # Cutting a text takes the tokenizer longer than merging its bytes, so common characters are cut here.
        cut, self._model = self._tokenizer.pre_tokenizer, self._tokenizer.model
        self._plain = isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space and not self._tokenizer.normalizer and isinstance(self._model, BPE)
        # Neither refers to this object, so all its memory is free as soon as it is dropped.
        self.merge = partial(merged, self._model)
        self._unspaced = lru_cache(CACHED_RUNS)(self.merge)

    def encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_runs(self, text: str) -> bytes:
        """Ids of a text, run by run unless it has characters that only the tokenizer can tell apart."""
        runs = RUNS.findall(text) if self._plain else []
        if "".join(runs) != text:
            return self.encode(text)
        if len(runs) == 1:
            return self.merge(text)
        return b"".join([self[run[1:]] if run[0] == " " and not run.isspace() else self._unspaced(run) for run in runs])

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            self._spaced = True  # white space after the space: its tokens depend on what stands before
            return b""
        plain = self._plain and word.isascii() and word.isalpha()
        ids = self.merge(f" {word}") if plain else self.encode_runs(f" {word}")
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        """Ids of a whole text.  A token never reaches over the start of a space that follows a word, so words are encoded one by one."""
        if not text:
            return b""
        if any(token in text for token in self._special):
            return self.encode(text)
        first, *words = text.split(" ")
        self._spaced = False
        ids = b"".join(map(self.__getitem__, words))
        return self.encode_runs(text) if self._spaced else self.encode_runs(first) + ids


@lru_cache(maxsize=1)
def tokens_of(vocabulary: str) -> Tokens:
    """The tokens of a vocabulary, shared by the tasks that a worker process runs one after the other, until it places pieces."""
    return Tokens(vocabulary)


def pieces(documents: DataFrame, vocabulary: str, length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids`` of every document.

    A document is its tokens and one separator (id 0); a NULL or empty text is the
    separator alone.  Only documents over ``length`` tokens are cut: all pieces but
    the first are full.  ``vocabulary`` is a file that every executor can open.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
        tokens = tokens_of(vocabulary)
        for part, texts in slices(batches):
            out: list[tuple] = []
            for doc, text in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                ids = tokens.of(text.decode("utf-8", "replace") if text else None) + SEPARATOR
                total = len(ids) // 4
                edges = [0, *range(total % length or length, total + 1, length)] if total > length else [0, total]
                for number, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    own = ids[4 * start : 4 * end]
                    out.append((doc, number, start, end - start, zlib.crc32(own), np.frombuffer(own, "<i4") if with_ids else None))
            columns = list(zip(*out, strict=True))[: len(kinds)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 6 if with_ids else 5]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())][: len(names)]
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(run, schema)


def best_fit(bins: list[list[int]], free: list[int], items: Iterable[int], sizes: list[int], capacity: int) -> None:
    """Add each item to the fullest bin that still takes it, or to a new one.  Bins are found by a bitmap of their free space."""
    at: dict[int, list[int]] = {}
    for b, room in enumerate(free):
        at.setdefault(room, []).append(b)
    rooms = sum(1 << room for room in at)
    for item in items:
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = at[room].pop()
            if not at[room]:
                del at[room]
                rooms ^= 1 << room
            bins[b].append(item)
        else:
            b, room = len(bins), capacity
            bins.append([item])
            free.append(room)
        room -= size
        free[b] = room
        if room not in at:
            at[room] = []
            rooms |= 1 << room
        at[room].append(b)


def exact_fit(order: list[int], sizes: list[int], capacity: int) -> list[list[int]]:
    """Pack items bin by bin, filling each to the brim where one or two of the items left can do that.

    Sizes that are left are the bits of ``held``, and of ``mirrored`` counted from the other end; one shift lays them
    over each other so that pairs of sizes with a given sum meet.
    """
    at: dict[int, list[int]] = {}
    for item in reversed(order):
        at.setdefault(sizes[item], []).append(item)
    held, mirrored, out = sum(1 << s for s in at), sum(1 << (capacity - s) for s in at), []

    def take(size: int) -> None:
        nonlocal held, mirrored, room
        out[-1].append(at[size].pop())
        room -= size
        if not at[size]:
            del at[size]
            held ^= 1 << size
            mirrored ^= 1 << (capacity - size)

    while held:
        out.append([])
        room = capacity
        take(held.bit_length() - 1)
        while fitting := held & ((1 << (room + 1)) - 1):
            if fitting >> room:
                take(room)
                break
            # The more even pair first: small items are kept for later bins.
            pairs = held & (mirrored >> (capacity - room)) & ((1 << (room // 2 + 1)) - 1)
            if room % 2 == 0 and pairs >> (room // 2) and len(at[room // 2]) < 2:
                pairs ^= 1 << (room // 2)
            size = (pairs or fitting).bit_length() - 1
            take(size)
    return out


def fitness(solution: list[list[int]], sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then the more uneven filling: it leaves room that can be used."""
    return -len(solution), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in solution)


def crossover(one: list[list[int]], two: list[list[int]], sizes: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    """Inject some of the best filled bins of ``one`` into ``two`` and repair the rest."""
    ranked = sorted(one, key=lambda b: -sum(sizes[i] for i in b))
    injected = [b for b in ranked[: max(1, len(ranked) // 2)] if rng.random() < 0.5] or ranked[:1]
    taken = {i for b in injected for i in b}
    kept = [list(b) for b in two if taken.isdisjoint(b)]
    held = taken.union(*kept)
    displaced = sorted((i for i in range(len(sizes)) if i not in held), key=lambda i: (-sizes[i], i))
    child = [list(b) for b in injected] + kept
    best_fit(child, [capacity - sum(sizes[i] for i in b) for b in child], displaced, sizes, capacity)
    return child


def evolve(elites: list[list[list[int]]], sizes: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    """One epoch of one island: the best solution bred from ``elites`` and fresh ones."""
    population = list(elites)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    least = -(-sum(sizes) // capacity)
    if len(population) < POPULATION:
        population.append(exact_fit(order, sizes, capacity))
    while len(population) < POPULATION and min(map(len, population)) > least:
        fresh: list[list[int]] = []
        best_fit(fresh, [], sorted(order, key=lambda i: -sizes[i] * rng.uniform(0.8, 1)), sizes, capacity)
        population.append(fresh)
    scored = [(fitness(s, sizes, capacity), s) for s in population]
    for _ in range(OFFSPRING):
        scored.sort(key=lambda x: x[0], reverse=True)
        if len(scored[0][1]) <= least:
            break
        one, two = rng.sample(scored[:POPULATION], 2)
        child = crossover(one[1], two[1], sizes, capacity, rng)
        scored[-1] = (fitness(child, sizes, capacity), child)
    return max(scored, key=lambda x: x[0])[1]


KEYS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PLANNED = "block bigint, island int, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, plan int, settled boolean, offset bigint"


def _epoch(rows: DataFrame, capacity: int, seed: int) -> DataFrame:
    """Evolve every ``(block, island)``; ``role`` numbers the solutions that came to it, ``plan`` is the bin in each."""

    def run(table: pa.Table) -> pa.Table:
        # All texts are tokenised; what follows, joins included, needs the memory.
        tokens_of.cache_clear()
        pa.default_memory_pool().release_unused()
        table = table.sort_by([("role", "ascending"), ("doc_id", "ascending"), ("piece", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        role, plan = table.column("role").to_numpy(), table.column("plan").to_numpy()
        n = int((role == role[0]).sum())
        table = table.slice(0, n)
        sizes = table.column("length").to_pylist()
        elites: list[list[list[int]]] = []
        for at in range(0, len(role), n):
            if plan[at] >= 0:
                bins: dict[int, list[int]] = {}
                for i, b in enumerate(plan[at : at + n].tolist()):
                    bins.setdefault(b, []).append(i)
                elites.append(list(bins.values()))
        block, island = table.column("block")[0].as_py(), table.column("island")[0].as_py()
        solution = evolve(elites, sizes, capacity, random.Random(f"{seed}/{block}/{island}"))
        filled = [sum(sizes[i] for i in b) for b in solution]
        opened = {b for b, size in enumerate(filled) if size < WELL_FILLED * capacity}
        number, settled, offset = [0] * n, [True] * n, [0] * n
        for b, own in enumerate(solution):
            at = 0
            for i in own:
                number[i], settled[i], offset[i] = b, b not in opened, at
                at += sizes[i]
        out = table.select(["block", "island", *KEYS])
        for name, column, kind in (("plan", number, pa.int32()), ("settled", settled, pa.bool_()), ("offset", offset, pa.int64())):
            out = out.append_column(name, pa.array(column, kind))
        return out

    return rows.groupBy("block", "island").applyInArrow(run, _PLANNED)


def pack(sized: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Place the rows of ``sized``, a table of :func:`pieces`: adds ``sequence_id`` and ``offset``.

    Lengths lie between 1 and ``capacity``.  Offsets of a sequence are gapless from
    0.  Repeated rows are placed one by one; an empty table gives an empty result.
    """
    full = sized.where(F.col("length") == capacity).select(
        *KEYS, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    done, left, level = [full], sized.where(F.col("length") < capacity).select(*KEYS), 0
    count, stalled = left.count(), False
    while count:
        blocks = -(-count // BLOCK)
        islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))
        state = left.select(
            F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(blocks)).alias("block"), islands.alias("island"), *KEYS,
            F.lit(0).alias("role"), F.lit(-1).alias("plan"),
        )
        for epoch in range(EPOCHS):
            evolved = _epoch(state, capacity, epoch)
            if epoch + 1 < EPOCHS:  # each island keeps its elite and passes it on to the next one
                state = evolved.select("block", F.explode(F.array(*[F.struct(F.pmod(F.col("island") + r, F.lit(ISLANDS)).alias("island"), F.lit(r).alias("role")) for r in (0, 1)])).alias("to"), *KEYS, "plan").select("block", "to.*", *KEYS, "plan")
        placed = stage(_epoch(evolved.select("block", F.lit(0).alias("island"), *KEYS, F.col("island").alias("role"), "plan"), capacity, EPOCHS), "packed")
        last = blocks == 1 or stalled
        final = F.lit(last) | F.col("settled")
        number = F.shiftleft(F.lit(level).cast("bigint"), 56) + F.shiftleft(F.col("block"), 20) + F.col("plan")
        done.append(placed.where(final).select(*KEYS, number.alias("sequence_id"), "offset"))
        left, level = placed.where(~final).select(*KEYS), level + 1
        before, count = count, 0 if last else left.count()
        stalled = count > STALLED * before
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """Tokenise and pack ``documents(doc_id, text)``: one row per piece with its place and its token ``ids``.

    The ids of a sequence's pieces, in order of ``offset``, are the sequence.
    ``vocabulary`` defaults to the 50k byte-level vocabulary in the folder named by TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    # Documents may share a doc_id or have none, so pieces are placed under a key of their own.
    cut = stage(pieces(documents, vocabulary, capacity, with_ids=True).withColumn("key", F.monotonically_increasing_id()), "pieces")
    placed = pack(cut.withColumn("doc_id", F.col("key")), capacity).select(F.col("doc_id").alias("key"), "sequence_id", "offset")
    return cut.join(placed, "key").select(*KEYS, "sequence_id", "offset", "ids")


def build_packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens: the place and checksum of every piece."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet")).drop("ids")
