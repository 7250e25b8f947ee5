"""Score the toxicity of texts after undoing obfuscated spelling.

Writers hide words by look-alike characters, separators, spaces and repeated
letters.  Such a token is read as a noisy channel's output: a lattice holds the
letters each character may stand for, and the Viterbi path with the best sum of
channel and character-model costs is the restored text.  The character model
comes from the whole corpus.  Restored words and word beginnings are then weighed
by how much more often they occur in documents labelled toxic.

Texts are only ever split into tokens.  Each different token of the corpus is decoded
once, gets the weight of its most telling restored word, and is looked up in the
texts again.  Counts, decoded tokens and weights stay in tables.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from math import log
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.llm.language import gram_counts
from courierlens.llm.shared import CACHE_WORDS, IdFilter, fold, slices, stage

# Letters that a character is used for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
SEPARATORS = ".-_*~'"
# Channel costs in nats: a look-alike, a dropped separator, a dropped repeat, a restored space.
SWAP, DROP, REPEAT, SPACE = 1.0, 0.5, 0.7, 2.0
EDGE = ".,;:!?\"'()[]{}<>*%&#$|~-_+=/\\@€"

# Labelled documents that are learned from.
MAX_LABELLED = 400_000
BEGINNINGS = (3, 4, 5, 6, 7, 8)
# Standard errors taken off the weight of a feature.
CAUTION = 2.0
# A smaller weight is no evidence.
LEAST = 0.5
# So many features at most are sent to all tasks; more are joined by a shuffle.
SENT_FEATURES = 500_000
# Parts of the labelled documents: the chance of a toxic document by evidence is fitted on evidence from the other parts.
PARTS = 4
# Tokens that are decoded together.
DECODED = 4_000
BIN = 0.25

_LETTER = rf"(?:[^\W_]|[{re.escape(''.join(LOOKALIKES))}])"
_SPACED = re.compile(rf"(?<!\S)(?:{_LETTER}\s+){{2,}}{_LETTER}(?!\S)")
_DOUBLED = re.compile(r"(.)\1")


def readings(token: str) -> tuple[str, ...]:
    """A token without the symbols around it, and with those that may be letters: "$tupid" against "stupid!!"."""
    return tuple(dict.fromkeys((token.strip(EDGE), token.rstrip(".,;:!?\"')]}>*%&#|").lstrip("\"'([{<*#.,;:"))))


class Asked(set):
    """Stands in for n-gram counts and notes which n-grams a decoder asks for; that does not depend on the counts."""

    def get(self, gram: int, default: int) -> int:
        self.add(gram)
        return default


class Restorer:
    """Viterbi decoder of obfuscated tokens under a character model given as n-gram counts.

    ``total`` is the number of letters counted, if ``grams`` does not hold all of them.
    """

    def __init__(self, grams: dict[int, int] | Asked, total: int = 0):
        self.grams = grams
        self.total = total or sum(n for code, n in grams.items() if code < 1 << 21) or 1

    def cost(self, before: int, last: int, letter: int) -> float:
        """Cost of ``letter`` after two others (0: a word's edge), backing off to shorter contexts."""
        pair = self.grams.get(last << 21 | letter, 0)
        backed = (pair + 30 * (self.grams.get(letter, 0) + 1) / self.total) / (self.grams.get(last, self.total if not last else 0) + 30)
        if not last:
            return -log(backed)
        seen = self.grams.get((before << 21 | last) << 21 | letter, 0)
        return -log((seen + 10 * backed) / (self.grams.get(before << 21 | last, 0) + 10))

    def restore(self, token: str, spaced: bool = False) -> str:
        """Most likely plain text of a token; ``spaced``: its letters stood apart, so it may hold several words."""
        # A state is the last two letters written; it keeps its cheapest path as a linked list.
        states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        previous = ""
        for c in token:
            options = [(c, 0.0)] if c.isalpha() else [(x, SWAP) for x in LOOKALIKES.get(c, "")]
            if c in SEPARATORS or not options:
                options.append(("", DROP))
            if c == previous:
                options.append(("", REPEAT))
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (before, last), (cost, path) in states.items():
                for letter, price in options:
                    if not letter:
                        steps = [((before, last), cost + price, path)]
                    else:
                        x = ord(letter)
                        steps = [((last, x), cost + price + self.cost(before, last, x), (path, letter))]
                        if spaced and last:
                            steps.append(((0, x), cost + price + SPACE + self.cost(before, last, 0) + self.cost(0, 0, x), ((path, " "), letter)))
                    for state, total, way in steps:
                        if state not in after or total < after[state][0]:
                            after[state] = total, way
            states, previous = after, c
        end = min(states, key=lambda s: (states[s][0] + (self.cost(*s, 0) if s[1] else 0.0), s))
        path, out = states[end][1], []
        while path:
            path, letter = path
            out.append(letter)
        return "".join(reversed(out))


def key_of(token: str) -> str | None:
    """What a token counts as: itself without the symbols around it, or with them if they may be letters; None without a letter."""
    plain, *more = readings(token)
    key = token if more else plain
    return key if any(map(str.isalpha, key)) else None


class Keys(dict):
    """What ``value`` makes of each token's key (None without one), remembered for tokens seen before."""

    def __init__(self, value: Callable[[str], Any] = str):
        super().__init__()
        self.value = value

    def __missing__(self, token: str) -> Any:
        key = key_of(token)
        value = None if key is None else self.value(key)
        if len(self) < CACHE_WORDS:
            self[token] = value
        return value

    def of(self, text: bytes | None) -> set:
        """Values of a text's keys, also of words spelled with white space after each letter: these keys begin with a space."""
        if not text:
            return set()
        text = text.decode("utf-8", "replace").lower()
        tokens = text.split()
        found = set(map(self.__getitem__, set(tokens)))
        found.discard(None)
        if b"\1\1\1" in bytes(map((1).__eq__, map(len, tokens))):  # else no letters stand apart
            found.update(self.value(f" {''.join(spaced[0].split())}") for spaced in _SPACED.finditer(text))
        return found


def is_plain(word: str) -> bool:
    """Whether a word is nothing but letters and needs no decoding; doubled letters may hide another word."""
    return word.isalpha() and not _DOUBLED.search(word)


def plain_words(key: str, restorer: Restorer) -> list[str]:
    """Possible plain words of a key."""
    if key[0] == " ":
        # All symbols may be letters, also those at the end: "i d ! o t" against "i d i o t !".
        letters = key[1:]
        found = [w for x in dict.fromkeys((letters, *readings(letters))) if x for w in restorer.restore(x, spaced=True).split()]
    elif is_plain(key):
        found = [key]
    else:
        # Doubled letters may be right as they are.
        plain, *_ = read = readings(key)
        found = [*([plain] if plain.isalpha() else []), *map(restorer.restore, read)]
    return [w for w in dict.fromkeys(found) if w]


def _vocabulary(texts: DataFrame) -> DataFrame:
    """``key, odd, counts``: every different key of ``texts(text, label)``, whether it needs decoding, and the documents that hold it by label.

    Labels are numbers from 0 to ``2 * PARTS - 1``; texts without one only add their keys.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = Keys(), [Counter() for _ in range(2 * PARTS + 1)]

        def rows() -> Iterator[pa.RecordBatch]:
            for label, own in enumerate(counts):
                columns = [pa.array(own, pa.string()), pa.array([not is_plain(k) for k in own], pa.bool_()), pa.array([label] * len(own), pa.int32()), pa.array(own.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "odd", "label", "n"])
                own.clear()

        for part, own in slices(batches):
            for label, text in zip(part.column("label").to_pylist(), own, strict=True):
                counts[2 * PARTS if label is None else label].update(keys.of(text))
            if sum(map(len, counts)) > CACHE_WORDS:
                yield from rows()
        yield from rows()

    of = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
    found = texts.select("text", "label").mapInArrow(run, "key string, odd boolean, label int, n bigint")
    return found.groupBy("key", "odd").agg(F.array(*map(of, range(2 * PARTS))).alias("counts"))


def decoded(keys: DataFrame, counts: DataFrame) -> DataFrame:
    """``key, words``: the possible plain words of each row of ``keys(key)``, under the letter n-grams ``counts(gram, n)``.

    Keys are decoded in groups of limited size; a group gets the counts of the n-grams that its keys may ask for.
    """
    letters = counts.where(F.col("gram") < 1 << 21).agg(F.sum("n")).first()[0] or 1
    groups = max(1, -(-keys.count() // DECODED))
    grouped = keys.select(F.pmod(F.xxhash64("key"), F.lit(groups)).cast("int").alias("group"), "key")

    def ask(table: pa.Table) -> pa.Table:
        asked = Asked()
        restorer = Restorer(asked, total=1)
        for key in table.column("key").to_pylist():
            plain_words(key, restorer)
        return pa.table({"group": pa.array([table.column("group")[0].as_py()] * len(asked), pa.int32()), "gram": pa.array(asked, pa.int64())})

    def decode(table: pa.Table, known: pa.Table) -> pa.Table:
        restorer = Restorer(dict(zip(known.column("gram").to_pylist(), known.column("n").to_pylist(), strict=True)), letters)
        keys = table.column("key").to_pylist()
        return pa.table({"key": pa.array(keys, pa.string()), "words": pa.array([plain_words(k, restorer) for k in keys], pa.list_(pa.string()))})

    known = grouped.groupBy("group").applyInArrow(ask, "group int, gram bigint").join(counts, "gram").select("group", "gram", "n")
    return grouped.groupBy("group").cogroup(known.groupBy("group")).applyInArrow(decode, "key string, words array<string>")


def features(word: Column) -> Column:
    """A word and its beginnings (marked by a dash)."""
    return F.concat(F.array(word), *[F.when(F.length(word) >= n, F.array(F.concat(F.left(word, F.lit(n)), F.lit("-")))).otherwise(F.array().cast("array<string>")) for n in BEGINNINGS])


def key_weights(vocabulary: DataFrame, words: DataFrame, sizes: list[int]) -> DataFrame:
    """``key, weights`` of every key whose most telling feature speaks for a toxic document.

    The first weight comes from all labelled documents, the others leave out one part of them each.  ``sizes`` counts the documents by label.
    """
    plain = vocabulary.where("NOT odd").select("key", "counts", F.col("key").alias("word"))
    odd = vocabulary.where("odd").join(words, "key").select("key", "counts", F.explode("words").alias("word"))
    held = stage(plain.unionByName(odd), "plain-words")
    counts = lambda kind: F.array(*[F.col("counts")[2 * p + kind] for p in range(PARTS)]).alias("counts")
    featured = lambda kind: held.select("key", counts(kind), F.explode(features(F.col("word"))).alias("feature"))
    sums = lambda name: F.array(*[F.sum(F.col("counts")[p]) for p in range(PARTS)]).alias(name)

    def weight(left_out: int | None, clean: bool) -> Column:
        parts = [p for p in range(PARTS) if p != left_out]
        n = sum((F.col("toxic")[p] for p in parts), F.lit(0.5))
        # Without the clean documents: the largest weight that any number of them gives.
        given = [sum((F.coalesce(F.col("clean")[p], F.lit(0)) for p in parts), F.lit(0.5))] if clean else [F.lit(m + 0.5) for m in range(3)]
        n_toxic, n_clean = (sum(sizes[2 * p + kind] for p in parts) for kind in (1, 0))
        return F.greatest(F.lit(0.0), *[F.log(n / (n_toxic + 1)) - F.log(m / (n_clean + 1)) - CAUTION * F.sqrt(1 / n + 1 / m) for m in given])

    names = [f"w{i}" for i in range(PARTS + 1)]
    weights = lambda clean: [weight(p, clean).alias(name) for p, name in zip((None, *range(PARTS)), names, strict=True)]
    # Features that no count of clean documents makes telling are left out first.
    toxic = featured(1).where(F.exists("counts", lambda n: n > 0)).groupBy("feature").agg(sums("toxic"))
    toxic = stage(toxic.where(F.greatest(*weights(False)) > LEAST), "toxic-features")
    wanted = toxic.select("feature")
    wanted = F.broadcast(wanted) if toxic.count() <= SENT_FEATURES else wanted
    found = stage(featured(0).join(wanted, "feature").select("key", "feature", "counts"), "known-features")
    telling = toxic.join(found.groupBy("feature").agg(sums("clean")), "feature").select("feature", *weights(True)).where(F.greatest(*names) > LEAST)
    return found.select("key", "feature").join(telling, "feature").groupBy("key").agg(F.array(*[F.max(w) for w in names]).alias("weights"))


def _evidence(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """``doc_id, evidence`` of each text: per kind of ``weights``, that of its most telling key; 0 without any."""
    coded = stage(weights.select(F.xxhash64("key").alias("code"), "weights").groupBy("code").agg(F.first("weights").alias("weights")), "telling-keys")
    known = IdFilter.build(coded, "code")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Keys(lambda key: xxhash.xxh64_intdigest(key.encode("utf-8", "replace"), 42))  # as Spark's xxhash64
        for part, own in slices(batches):
            found = [np.fromiter(codes.of(text), np.uint64) for text in own]
            every = np.concatenate([np.empty(0, np.uint64), *found])
            held = known.has(every)
            ends = np.concatenate(([0], np.cumsum(held)))[np.cumsum([0, *map(len, found)])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(every[held].view(np.int64)))], ["doc_id", "codes"])

    read = stage(texts.select("doc_id", "text").mapInArrow(run, "doc_id bigint, codes array<bigint>").withColumn("row", F.monotonically_increasing_id()), "text-keys")
    best = F.array(*[F.max(F.col("weights")[i]) for i in range(PARTS + 1)])
    found = read.select("row", F.explode("codes").alias("code")).join(coded, "code").groupBy("row").agg(best.alias("evidence"))
    return read.join(found, "row", "left").select("doc_id", F.coalesce("evidence", F.array(*[F.lit(0.0)] * (PARTS + 1))).alias("evidence"))


def _logistic(bins: list[tuple[float, float, float]]) -> tuple[float, float]:
    """Slope and offset of the chance of a toxic document by evidence, from (evidence, toxic, clean) counts; slightly shrunk."""
    if not bins:
        return 0.0, -2.0
    x, toxic, clean = (np.array(c, float) for c in zip(*bins, strict=True))
    beta, design, n = np.zeros(2), np.stack([x, np.ones_like(x)], axis=1), toxic + clean
    loss = lambda b: np.logaddexp(0, design @ b) @ n - toxic @ (design @ b) + 0.05 * b @ b
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (toxic - n * p) - 0.1 * beta
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-8:
            step /= 2
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents(doc_id, text)``.

    ``labels(doc_id, toxic)`` are learned from, at most ``max_labelled`` of them, in
    order of a hash; other values than 0 and 1 are ignored, and a document that has
    both counts as toxic.  A text without words has the score of a text without
    evidence.  Repeated rows each give a row.
    """
    texts = documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int"))
    known = stage(known.withColumn("label", 2 * F.col("part") + F.col("toxic")), "labelled")
    sizes = [0] * (2 * PARTS)
    for row in known.groupBy("label").count().collect():
        sizes[row["label"]] = row["count"]

    counts = stage(gram_counts(texts.select("text", F.lit("all").alias("lang"))).select("gram", "n"), "character-model")
    labelled = F.broadcast(known)  # bounded by max_labelled
    vocabulary = stage(_vocabulary(texts.join(labelled, "doc_id", "left")), "vocabulary")
    words = stage(decoded(vocabulary.where("odd").select("key"), counts), "decoded-tokens")
    found = stage(_evidence(texts, key_weights(vocabulary, words, sizes)), "toxicity")

    # The evidence on a labelled document that comes from the other parts.
    bins = (
        found.join(labelled, "doc_id")
        .groupBy(F.round(F.col("evidence")[F.col("part") + 1] / BIN).alias("bin"))
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    slope, offset = _logistic([(r["bin"] * BIN, r["toxic"], r["clean"]) for r in bins.collect()])
    return found.select("doc_id", (1 / (1 + F.exp(-(F.col("evidence")[0] * slope + offset)))).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def build_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)
    found = score(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")
