"""Groups of similar texts against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np

from courierlens.llm import overlap
from courierlens.llm.shared import spaced_words


def shingles(text, size=3):
    words = spaced_words(text.encode() if text else None)
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute(rows, size=3, percent=90):
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up(seed=3):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcde") for _ in range(3))
    rows = []
    for base in (1, 3, 9, 21, 60, 200, 700):
        text = [word() for _ in range(base)]
        for _ in range(14):
            copy = list(text)
            for _ in range(rng.randint(0, max(1, base // 60))):
                copy[rng.randrange(base)] = word()
            rows.append(" ".join(copy[rng.randint(0, 1) :]))
    rows += [None, "", "  \t", rows[-1].upper(), "a b c", "c a b"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def test_matches_all_pairs(documents):
    rows = made_up()
    assert found(overlap.group_similar(documents(rows))) == brute(rows)


def test_five_word_passages_at_80_percent(documents, monkeypatch):
    monkeypatch.setattr(overlap, "COUNT_BITS", 16)  # n-grams share counts
    rows = made_up(5) + [(1000, " ".join(f"w{i % 997}" for i in range(60_000))), (1001, " ".join(f"w{i % 997}" for i in range(7, 60_000)))]
    assert found(overlap.group_similar(documents(rows), ngram=5, percent=80)) == brute(rows, 5, 80)


def test_index_drops_ngrams_of_one_text_only():
    grams = np.sort(overlap.mixed(np.arange(1, 101, dtype=np.uint64)))
    levels = np.zeros(1 << 15, np.uint8)
    assert len(overlap.signatures(grams, 90, levels)) == 0
    levels[:] = 0x11  # two entries of four bits, each of level 1: found in two texts
    assert len(overlap.signatures(grams, 90, levels)) == 2 * 11


def test_families_cut_into_blocks(documents, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_DOCUMENTS", 4)
    rows = made_up(4)
    assert found(overlap.group_similar(documents(rows))) == brute(rows)


def test_empty_and_repeated_rows(documents):
    assert overlap.group_similar(documents([])).collect() == []
    rows = overlap.group_similar(documents([(2, "a b c d"), (2, "a b c d"), (1, "z"), (None, "z")])).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 1), (2, 2, 2), (2, 2, 2)]


def test_overlap_counts():
    rng = np.random.default_rng(1)
    left, right = ([np.unique(rng.integers(0, 9000, n).astype(np.uint64)) for n in sizes] for sizes in ((0, 5, 6000), (1, 8000)))
    assert overlap.overlaps(left, right).tolist() == [[len(np.intersect1d(a, b)) for b in right] for a in left]


def test_pairs_that_reach_their_bound_are_counted_in_full(monkeypatch):
    monkeypatch.setattr(overlap, "STRIP", 16)
    rng = np.random.default_rng(2)
    base = np.arange(300, dtype=np.uint64)
    sets = [np.unique(np.concatenate((rng.permutation(base)[: rng.integers(150, 300)], rng.integers(300, 900, 20).astype(np.uint64)))) for _ in range(40)]
    others = [*sets, np.unique(rng.integers(0, 5000, 1000).astype(np.uint64))]  # the last one is like none of them
    counts = overlap.overlaps(others, sets, 70)
    close = [[100 * len(np.intersect1d(a, b)) >= 70 * len(np.union1d(a, b)) for b in sets] for a in others]
    real = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in others])
    assert np.array_equal(counts[close], real[close]) and (counts <= real).all() and (counts < real).any()


def test_similar_sets_share_an_index_entry_and_others_do_not():
    rng = np.random.default_rng(6)
    draw = lambda n: rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    for percent in (30, 80, 90):
        for size in [*range(1, 40), 90, 300, 1000]:
            base = np.unique(draw(size))
            # The most that a similar set may lack and have in addition.
            lacking = int(rng.integers(0, size * (100 - percent) // 100 + 1))
            more = max(0, (size - lacking) * 100 // percent - size)
            other = np.unique(np.concatenate((rng.permutation(base)[lacking:], draw(more))))
            assert 100 * len(np.intersect1d(base, other)) >= percent * len(np.union1d(base, other))
            assert len(np.intersect1d(overlap.index_entries(base, percent), overlap.index_entries(other, percent)))
    # Texts that have little in common are not compared, so a large corpus does not grow into one family.
    common = draw(40)
    sets = [np.unique(np.concatenate((common, draw(300)))) for _ in range(200)]
    entries = np.concatenate([np.unique(overlap.index_entries(s, 90)) for s in sets])
    assert len(np.unique(entries)) == len(entries)
