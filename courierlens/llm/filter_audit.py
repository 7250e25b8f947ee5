"""How text filters interact: what each removes, and what it removes for nothing, in every order of the filters.

Which of its filters a document fails is one of a few combinations.  Documents are
counted by part of the corpus and combination, so the orders are only played
through for those cells: each cell is folded over every order, which gives one set of
counts per order and step, and the cells of a part are merged by adding these sets
element by element.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.llm.shared import stage

FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text (NULL: empty) fails the filters that look at it alone.

    A: under 200 words; B: fewer than half of the words are distinct; C: over 2 %
    capital letters A-Z; D: holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, good, toxic`` of each row of ``documents(doc_id, text, source)``.

    ``mask`` has bit i set if the document fails filter i of ``FILTERS``.  The last
    one, E, is failed by a text that a document of smaller id has too; rows without an
    id are compared with nothing, and rows that repeat an id do not fail for each other.
    ``good`` and ``toxic`` tell whether any row of ``labels`` for the id says 1.
    """
    alone = text_failures(F.col("text"))
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(alone.values())), F.lit(0))
    facts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
    )
    facts = stage(facts, "filter-failures")
    # The join key holds the id too, so thousands of copies of one text spread over all tasks.
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").withColumn("is_first", F.lit(True))
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return facts.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left").select(
        "part", (F.col("mask") + F.when(copy, 1 << len(alone)).otherwise(0)).alias("mask"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
    )


def audit(masks: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """Counts for every ``part``, order of the filters and step in it, from rows ``part, mask, good, toxic``.

    ``kept`` documents pass this step and all before it, ``removed`` ones go here,
    ``redundant`` ones fail here but went earlier, ``unique_fails`` fail this filter
    only; ``good_lost`` and ``toxic_lost`` are the good and the toxic ones among the
    removed.  ``shapley`` is what the step's filter removes in all orders together.
    An empty table has no parts, so it gives no rows.
    """
    if not 1 <= len(filters) <= 6:
        raise ValueError("between one and six filters can be played through in every order")
    cells = masks.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.sum(F.col("good").cast("bigint")).alias("good"), F.sum(F.col("toxic").cast("bigint")).alias("toxic")
    )
    orders = F.array(*[F.array(*[F.lit(i) for i in order]) for order in permutations(range(len(filters)))])
    kind = "array<struct<order:int,filter:int," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"

    def step(order: Column, number: Column) -> tuple[Column, ...]:
        """The counts of this cell, if the filters ``before`` ran already."""

        def add(state: Column, i: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1), i)
            fails, gone = F.col("mask").bitwiseAND(bit) != 0, F.col("mask").bitwiseAND(state["before"]) != 0
            count = lambda condition, column="n": F.when(condition, F.col(column)).otherwise(F.lit(0).cast("bigint"))
            counts = (
                count(~fails & ~gone), count(fails & ~gone), count(fails & gone), count(F.col("mask") == bit),
                count(fails & ~gone, "good"), count(fails & ~gone, "toxic"),
            )
            row = F.struct(number.alias("order"), i.alias("filter"), *[c.alias(name) for c, name in zip(counts, COUNTS, strict=True)])
            return F.struct(state["before"].bitwiseOR(bit).alias("before"), F.concat(state["steps"], F.array(row)).alias("steps"))

        start = F.struct(F.lit(0).alias("before"), F.array().cast(kind).alias("steps"))
        return F.aggregate(order, start, add, lambda state: state["steps"])

    folded = cells.select("part", F.flatten(F.transform(orders, step)).alias("steps"))
    # A part has at most one cell per combination of failures, 2 ** len(filters).
    total = lambda a, b: F.struct(a["order"].alias("order"), a["filter"].alias("filter"), *[(a[c] + b[c]).alias(c) for c in COUNTS])
    lists = folded.groupBy("part").agg(F.collect_list("steps").alias("cells"))
    merged = lists.select(
        "part", F.aggregate(F.slice("cells", 2, 1 << len(filters)), F.col("cells")[0], lambda a, b: F.zip_with(a, b, total)).alias("steps")
    )
    zero = F.lit(0).cast("bigint")

    def removed_by(i: int) -> Column:
        return F.aggregate("steps", zero, lambda s, x: s + F.when(x["filter"] == i, x["removed"]).otherwise(zero))

    names = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    return merged.select("part", F.array(*map(removed_by, range(len(filters)))).alias("shapley"), F.posexplode("steps").alias("at", "s")).select(
        "part", names[F.col("s.order")].alias("filter_order"), (F.col("at") % len(filters) + 1).cast("int").alias("step"),
        *[F.col(f"s.{c}").alias(c) for c in COUNTS], F.col("shapley")[F.col("s.filter")].alias("shapley"),
    )


def build_filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interactions of the five text filters over the ``documents`` table, per source."""
    return audit(failures(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")))
