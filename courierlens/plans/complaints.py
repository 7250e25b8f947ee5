"""Combinations of satisfaction complaints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.rules import CUSTOMER_CSAT_REASONS, MERCHANT_CSAT_REASONS
from courierlens.sources import read_source

CUSTOMER_FLAGS = sorted(flag for flag, _ in CUSTOMER_CSAT_REASONS)
MERCHANT_FLAGS = sorted(flag for flag, _ in MERCHANT_CSAT_REASONS)


def flag_combinations(responses: DataFrame, flags: Sequence[str]) -> DataFrame:
    """``flags, size, responses, only_these`` for every set of ``flags`` that some response gives together.

    Exact repeated rows count once.  A response is the set of its flags, written as the bits of a number; responses
    are counted per number first, so only as many rows as there are such sets are spread over their subsets.
    """
    mask = sum((F.when(F.col(flag) == 1, 1 << i).otherwise(0) for i, flag in enumerate(flags)), F.lit(0))
    # Rows are told apart by a digest, so their free text is not shuffled.
    distinct = responses.select(mask.alias("mask"), F.sha2(F.to_json(F.struct("*")), 256).alias("row")).where("mask > 0").distinct()
    counts = distinct.groupBy("mask").agg(F.count("*").alias("n"))
    subsets = counts.selectExpr("mask", "n", "explode(filter(sequence(1, mask), s -> s & mask = s)) AS subset")
    sums = subsets.groupBy("subset").agg(F.sum("n").alias("responses"), F.sum(F.when(F.col("subset") == F.col("mask"), F.col("n")).otherwise(0)).alias("only_these"))
    names = F.concat_ws(",", *[F.when(F.col("subset").bitwiseAND(1 << i) != 0, flag) for i, flag in enumerate(flags)])
    return sums.select(names.alias("flags"), F.bit_count("subset").alias("size"), "responses", "only_these")


def complaint_combinations(customer_nps: DataFrame, merchant_nps: DataFrame) -> DataFrame:
    """Responses behind every set of satisfaction complaints, per audience."""
    parts = [("Customer", customer_nps, CUSTOMER_FLAGS), ("Merchant", merchant_nps, MERCHANT_FLAGS)]
    customer, merchant = (flag_combinations(df, flags).select(F.lit(name).alias("report_for"), "*") for name, df, flags in parts)
    return customer.unionByName(merchant)


def build_complaint_combinations(spark: SparkSession, root: str) -> DataFrame:
    return complaint_combinations(read_source(spark, root, "customer_nps"), read_source(spark, root, "merchant_nps"))


def _sql(name: str, table: str, flags: Sequence[str]) -> str:
    lists = ", ".join(f"CASE WHEN {flag} = 1 THEN {i} END" for i, flag in enumerate(flags))
    names = ", ".join(f"'{flag}'" for flag in flags)
    return f"""
SELECT '{name}' AS report_for, array_to_string(list_transform(list_filter(range(0, {len(flags)}), lambda i: (s >> i) & 1 = 1), lambda i: [{names}][i + 1]), ',') AS flags,
       CAST(bit_count(s) AS INTEGER) AS size, count(*) AS responses, count(*) FILTER (m = s) AS only_these
FROM (SELECT CAST(list_sum(list_transform(list_filter([{lists}], lambda i: i IS NOT NULL), lambda i: 1 << i)) AS BIGINT) AS m FROM (SELECT DISTINCT * FROM {table}) t) r
JOIN range(1, {1 << len(flags)}) g(s) ON m & s = s
GROUP BY s"""


COMPLAINT_COMBINATIONS_SQL = _sql("Customer", "customer_nps", CUSTOMER_FLAGS) + "\nUNION ALL\n" + _sql("Merchant", "merchant_nps", MERCHANT_FLAGS)
