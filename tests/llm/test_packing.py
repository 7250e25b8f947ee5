"""Packing: token ids against the reference tokenizer, exact coverage of all documents, and few sequences."""

from __future__ import annotations

import os
import random
import weakref
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from courierlens.llm import packing

TEXTS = [
    None, "", " ", "  two  spaces ", "it's  a\n \n b\t c\r\n", "a    b  ", "don't 'stop' 12 3é 你好 🙂 x", "\n\n end \n", "<|endoftext|> word", "a<|endoftext|>  b",
    "Wort " * 5000, "x" * 9000,
]


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_hold_the_tokenizers_ids(documents):
    reference = tokenizer()
    rows = packing.pieces(documents(list(enumerate(TEXTS))), os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), with_ids=True).collect()
    by_doc = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.length == len(r.ids) and r.start == sum(map(len, by_doc[r.doc_id])) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc[r.doc_id].append(r.ids)
    for i, text in enumerate(TEXTS):
        ids = reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum(by_doc[i], []) == ids
        assert [len(p) for p in by_doc[i]][1:] == [2048] * (-(-len(ids) // 2048) - 1)


def test_common_characters_are_cut_without_the_tokenizer(monkeypatch):
    """Plain texts are cut by a pattern of our own; it must agree with the tokenizer on any mix of characters."""
    reference, rng = tokenizer(), random.Random(5)
    tokens = packing.Tokens(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    characters = [*map(chr, range(0x490)), *map(chr, range(0x2000, 0x2030)), "字", "🙂", "\u3000"]
    common = "ab1., \n\t'srelvtmd’éж-\""
    texts = ["".join(rng.choice(characters if i % 3 == 0 and rng.random() < 0.5 else common) for _ in range(rng.randint(1, 14))) for i in range(6000)]
    for text in texts:
        assert tokens.of(text) == np.array(reference.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)
    monkeypatch.setattr(packing.Tokens, "encode", None)
    assert tokens.of("Unseen wordings, unseen; they're  «là»\n\nжизнь 2048.")


def test_placing_pieces_frees_the_known_words():
    class Rows:
        def groupBy(self, *_):
            return self

        def applyInArrow(self, run, _):
            return run

    tokens = packing.tokens_of(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    tokens.of("some words to know")
    known = weakref.ref(tokens)
    del tokens
    columns = {**dict.fromkeys(["block", "island", *packing.KEYS, "role"], [0, 0]), "doc_id": [1, 2], "length": [60, 40], "plan": [-1, -1]}
    placed = packing._epoch(Rows(), 100, 0)(pa.table(columns))
    assert placed.column("plan").to_pylist() == [0, 0] and placed.column("offset").to_pylist() == [0, 60]
    assert known() is None


def test_packing_is_complete_and_tight(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 300)
    rng = random.Random(2)
    rows = [(i, 0, 0, rng.choice([rng.randint(1, 2048), rng.randint(1, 600), 2048]), 7) for i in range(1500)] + [(1, 0, 0, 5, 7)] * 3
    placed = packing.pack(spark.createDataFrame(rows, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in placed) == sorted(rows)
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.01 * sum(r[3] for r in rows) / 2048 + 1


def fewest(sizes, capacity):
    """Bins of an optimal packing, by a search over all sets of items: per set, the fewest bins and the least used last one."""
    best = {0: (0, capacity)}
    for held in range(1, 1 << len(sizes)):
        options = []
        for i, size in enumerate(sizes):
            if held >> i & 1:
                bins, used = best[held ^ (1 << i)]
                options.append((bins, used + size) if used + size <= capacity else (bins + 1, size))
        best[held] = min(options)
    return best[(1 << len(sizes)) - 1][0]


def test_small_inputs_are_packed_optimally():
    rng = random.Random(4)
    for _ in range(25):
        sizes = [rng.randint(1, rng.choice([30, 60, 100])) for _ in range(rng.randint(1, 11))]
        found = packing.evolve([], sizes, 100, rng)
        assert sorted(i for b in found for i in b) == list(range(len(sizes))) and all(sum(sizes[i] for i in b) <= 100 for b in found)
        assert len(found) == fewest(sizes, 100)


def test_documents_that_cannot_share_a_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 50)
    rows = [(i, 0, 0, 1100, 7) for i in range(120)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")).collect()
    assert len({r.sequence_id for r in placed}) == 120


def test_crossover_keeps_every_document():
    rng = random.Random(1)
    sizes = [rng.randint(1, 90) for _ in range(60)]
    parents = []
    for _ in range(2):
        order = rng.sample(range(60), 60)
        bins: list[list[int]] = []
        packing.best_fit(bins, [], order, sizes, 100)
        parents.append(bins)
    child = packing.crossover(*parents, sizes, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(60)) and all(sum(sizes[i] for i in b) <= 100 for b in child)


def test_sequences_hold_the_documents_tokens(documents):
    reference = tokenizer()
    # Made-up documents: repeated and missing ids, and one that is longer than a sequence.
    rows = [(1, "one text"), (1, "another text"), (1, "one text"), (None, "no id"), (None, "none either"), (2, "long " * 5000)]
    placed = packing.pack_documents(documents(rows)).collect()
    sequences = defaultdict(list)
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(sequences[r.sequence_id]) and r.length == len(r.ids)
        sequences[r.sequence_id] += r.ids
    whole = [(r.doc_id, r.ids) for r in placed if r.doc_id != 2] + [(2, sum((r.ids for r in sorted(placed, key=lambda r: r.piece) if r.doc_id == 2), []))]
    expected = [(i, reference.encode(t, add_special_tokens=False).ids + [0]) for i, t in rows]
    assert sorted(whole, key=str) == sorted(expected, key=str)


def test_empty_table(documents):
    assert packing.pack_documents(documents([])).collect() == []
