"""How long issues stay open, with unfinished issues counted as such."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlens.plans.common import as_of_literal, sql_as_of
from courierlens.plans.issues import CURRENT_ENRICHED_ISSUES_SQL, build_current_enriched_issues
from courierlens.rules import DEFAULT_AS_OF

DAY = 86_400_000_000  # microseconds


def resolution_curve(current_enriched: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Share of issues still open after each day, per final category (product-limit estimate).

    An issue that is still open at ``as_of`` has been seen for its age so far and
    no longer.  At every age at which issues were solved, the share falls by the
    part of those that had reached that age.  Ages are put in order within one day
    of a category at a time; only counts and products per day are summed up over the days.
    """
    now = as_of_literal(as_of)
    solved = F.coalesce((F.col("custom_issue_status") == "Solved") & (F.col("resolution_date") <= now), F.lit(False))
    age = F.greatest(F.lit(0), F.timestamp_diff("MICROSECOND", F.col("issue_created_at"), F.when(solved, F.col("resolution_date")).otherwise(now)))
    issues = current_enriched.where(F.col("issue_created_at") <= now).select("issue_id", "final_group", solved.alias("solved"), age.alias("age")).distinct()
    # A day includes the ages that reach its end exactly.
    ages = issues.groupBy("final_group", "age").agg(F.count("*").alias("n"), F.count_if("solved").alias("solved")).withColumn("day", F.ceil(F.col("age") / DAY).cast("int"))

    upto = Window.partitionBy("final_group").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("final_group")
    totals = ages.groupBy("final_group", "day").agg(F.sum("n").alias("n"))
    totals = totals.select(F.col("final_group").alias("_group"), F.col("day").alias("_day"), (F.sum("n").over(whole) - F.sum("n").over(upto) + F.col("n")).alias("reached"))
    younger = F.coalesce(F.sum("n").over(Window.partitionBy("final_group", "day").orderBy("age").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    steps = ages.withColumn("younger", younger).join(totals, F.col("final_group").eqNullSafe(F.col("_group")) & (F.col("day") == F.col("_day")))
    falls = steps.groupBy("final_group", "day").agg(F.product(1 - F.col("solved") / (F.col("reached") - F.col("younger"))).alias("left"), F.sum("solved").alias("solved"))

    last = ages.groupBy("final_group").agg(F.max(F.floor(F.col("age") / DAY)).cast("int").alias("last"))
    none = F.lit(0).cast("bigint")
    days = last.select("final_group", F.explode(F.sequence(F.lit(0), "last")).alias("day"), F.lit(1.0).alias("left"), none.alias("solved"), none.alias("n"))
    # An issue of age 2.5 days is at risk on days 0 to 2.
    seen = ages.groupBy("final_group", F.floor(F.col("age") / DAY).cast("int").alias("day")).agg(F.lit(1.0).alias("left"), none.alias("solved"), F.sum("n").alias("n"))
    rows = days.unionByName(falls.withColumn("n", none)).unionByName(seen).groupBy("final_group", "day").agg(
        F.product("left").alias("left"), F.sum("solved").alias("solved"), F.sum("n").alias("n")
    )
    curve = rows.select(
        "final_group", "day", (F.sum("n").over(whole) - F.sum("n").over(upto) + F.col("n")).alias("at_risk"),
        F.sum("solved").over(upto).alias("solved"), F.product("left").over(upto).alias("open_share"),
    )
    # The day in which the oldest issue ends is not complete.
    return curve.where("at_risk > 0")


def build_resolution_curve(spark: SparkSession, root: str) -> DataFrame:
    return resolution_curve(build_current_enriched_issues(spark, root))


RESOLUTION_CURVE_SQL = f"""
WITH i AS (
  SELECT DISTINCT issue_id, final_group, ok, greatest(0, epoch_us(CASE WHEN ok THEN resolution_date ELSE {sql_as_of()} END) - epoch_us(issue_created_at)) AS age
  FROM (SELECT *, COALESCE(custom_issue_status = 'Solved' AND resolution_date <= {sql_as_of()}, FALSE) AS ok FROM ({CURRENT_ENRICHED_ISSUES_SQL}) e) s
  WHERE issue_created_at <= {sql_as_of()}),
ages AS (SELECT final_group, age, count(*) FILTER (ok) AS d, sum(count(*)) OVER (PARTITION BY final_group ORDER BY age DESC) AS r FROM i GROUP BY 1, 2),
days AS (SELECT final_group, unnest(range(0, max(age) // {DAY} + 1)) AS day FROM i GROUP BY 1),
risk AS (SELECT days.final_group, day, count(*) AS at_risk
         FROM days JOIN i ON i.final_group IS NOT DISTINCT FROM days.final_group AND age >= day * {DAY} GROUP BY 1, 2)
SELECT risk.final_group, CAST(day AS INTEGER) AS day, at_risk, CAST(COALESCE(sum(d), 0) AS BIGINT) AS solved, COALESCE(product(1 - d / r), 1) AS open_share
FROM risk LEFT JOIN ages ON ages.final_group IS NOT DISTINCT FROM risk.final_group AND age <= day * {DAY}
GROUP BY risk.final_group, day, at_risk
"""
