"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent character n-grams (one to
three letters, with word ends).  A text gets the language whose profile ranks
its own most frequent n-grams most alike: the sum of rank differences, with the
profile's length as the penalty for an n-gram that the profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlens.llm.shared import fold, slices

PROFILE_SIZE = 400
# More distinct labels than this are no language codes; learning then stops with an error.
MAX_LANGUAGES = 1000
# Distinct n-grams that a task counts before it hands its counts on.
COUNTED_GRAMS = 400_000
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the text's n-grams of 1 to 3 letters, ascending, and how often each occurs.

    Case is ignored; anything but letters ends a word.  An n-gram may hold a word's start or end, never both sides of a gap.
    """
    if not text:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    points = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.concatenate(([0], np.where(_letters()[points], points, 0), [0])).astype(np.uint64)
    points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    one, two, three = points, points[:-1] << np.uint64(21) | points[1:], None
    three = two[:-1] << np.uint64(21) | points[2:]
    inner = points[1:-1] != 0
    codes = np.concatenate((one[one != 0], two, three[inner]))
    codes = codes[codes != 0]
    return np.unique(codes, return_counts=True)


def ranked(text: bytes | None, size: int) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first; ties in order of their codes."""
    codes, counts = ngrams(text)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def gram_counts(documents: DataFrame) -> DataFrame:
    """``lang, gram, n``: how often each n-gram occurs in all rows of ``documents(text, lang)`` that name a language.

    Every whole text is counted; tasks add up their own counts before the shuffle.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size_held = 0

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            codes, inverse = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
            return codes, np.bincount(inverse, np.concatenate([n for _, n in parts])).astype(np.int64)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                codes, counts = merged(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"]
                )

        for part, texts in slices(batches):
            by_lang: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for lang, text in zip(part.column("lang").to_pylist(), texts, strict=True):
                by_lang.setdefault(lang, []).append(ngrams(text))
            for lang, parts in by_lang.items():
                held[lang] = [merged(held.get(lang, []) + parts)]
            size_held = sum(len(parts[0][0]) for parts in held.values())
            if size_held > COUNTED_GRAMS:
                yield from rows()
                held = {}
        yield from rows()

    return (
        documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select("text", F.col("lang").cast("string").alias("lang"))
        .mapInArrow(count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )


def learn(documents: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Profile of each language from all rows of ``documents(text, lang)`` that name one.

    Only ``size`` n-grams a language reach the driver.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = gram_counts(documents).select("lang", "gram", place.alias("place")).where(F.col("place") <= size).limit(MAX_LANGUAGES * size + 1).collect()
    if len(rows) > MAX_LANGUAGES * size:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; is this the language column?")
    profiles: dict[str, list[int]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(documents: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE, carry: str | None = None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``documents(doc_id, text)``.

    ``score`` is 1 less the out-of-place distance's share of the largest possible
    one.  A text that is NULL or has no letter, or any text when there are no
    profiles, is 'und' with score 0.  Ties go to the first language by name.
    ``carry`` names a column that is handed through beside the result.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for grams in profiles.values() for g in grams], np.int64).view(np.uint64))
    ranks = np.full((len(names), len(known) + 1), size, np.int64)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(known, np.array(profiles[name], np.int64).view(np.uint64))] = np.arange(len(profiles[name]))

    def predict(text: bytes | None) -> tuple[str, float]:
        grams = ranked(text, size)
        if not len(grams) or not names:
            return UNDETERMINED, 0.0
        at = np.searchsorted(known, grams)
        at = np.where(known[np.minimum(at, len(known) - 1)] == grams, at, len(known))
        theirs = ranks[:, at]
        apart = np.where(theirs == size, size, np.abs(theirs - np.arange(len(grams)))).sum(axis=1)
        best = int(apart.argmin())
        return names[best], 1.0 - float(apart[best]) / (size * len(grams))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            langs, scores = zip(*map(predict, texts), strict=True)
            found = [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), *found], [*kept, "lang_pred", "score"])

    kept = ["doc_id", *([carry] if carry else [])]
    given = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *kept[1:])
    schema = given.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return given.mapInArrow(run, schema)


def training_rows(documents: DataFrame) -> DataFrame:
    """The documents that profiles may be learned from: two of three folds."""
    return documents.where(fold(F.col("doc_id"), 3) != 1)


def build_language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fold."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    found = identify(documents, learn(training_rows(documents)))
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")
