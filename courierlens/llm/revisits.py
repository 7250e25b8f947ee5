"""Resolve "not modified" revisit records of a web archive to the full responses they stand for.

A revisit holds headers but no body.  Its body is that of the latest earlier full
response for the same page, provided that the validators (entity tag, modification
date, payload digest) agree.  The headers a "not modified" answer may change
replace those of the response.

The as-of join works in slices of time: within a slice by a window, and across
slices by one summary row each, so the captures of a very popular page are
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600
VALIDATORS = ("etag", "last-modified", "payload-digest")
# Headers that a "not modified" answer updates in the stored response.
PERMITTED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

_HEADERS = "map<string,string>"


def canonical_url(url: Column) -> Column:
    """One spelling for a page: no scheme, fragment, ``www.``, default port or closing slash; host in lower case; parameters in order."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://", ""), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: p != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lowered(headers: Column) -> Column:
    """Headers with names in lower case; the first of equal names counts."""
    entries = F.map_entries(F.coalesce(headers, F.map_from_arrays(F.array(), F.array()).cast(_HEADERS)))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.filter(entries, lambda e: F.lower(e["key"]) == n)[0]["value"]))


def resolve(records: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``record_id, url_key, outcome, response_id, headers`` of each revisit in ``records``.

    ``records(record_id, url, captured_at, kind, headers)`` has kinds 'response' and
    'revisit'; others are ignored.  Earlier means a smaller (captured_at, record_id).
    ``outcome`` is 'resolved' if a validator is given on both sides and none differs,
    'changed' if one differs, 'unverified' if none can be compared, and 'missing'
    without an earlier response.  Only a resolved revisit has a ``response_id`` and
    merged headers; the others keep their own.  A record without a URL or a time is
    'missing'; repeated revisits each give a row.
    """
    known = records.where(F.col("kind").isin("response", "revisit")).select(
        F.col("record_id").cast("bigint").alias("record_id"), canonical_url(F.col("url")).alias("url_key"),
        F.col("captured_at").cast("timestamp").alias("at"), (F.col("kind") == "response").alias("full"), _lowered(F.col("headers")).alias("headers"),
    )
    usable = F.col("url_key").isNotNull() & F.col("at").isNotNull()
    known = known.withColumn("slice", F.floor(F.unix_seconds("at") / slice_seconds))
    response = F.when(F.col("full") & usable, F.struct("record_id", "headers"))
    by_slice = Window.partitionBy("url_key", "slice").orderBy("at", "record_id", F.col("full").desc())
    near = known.withColumn("near", F.last(response, ignorenulls=True).over(by_slice.rowsBetween(Window.unboundedPreceding, -1)))

    summary = known.where(usable).groupBy("url_key", "slice").agg(F.max_by(response, F.when(F.col("full"), F.struct("at", "record_id"))).alias("latest"))
    before = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    far = summary.select("url_key", "slice", F.last("latest", ignorenulls=True).over(before).alias("far"))

    found = near.where(~F.col("full")).join(far, ["url_key", "slice"], "left").withColumn("from", F.when(usable, F.coalesce("near", "far")))
    # Weak comparison, as for any "not modified" answer: W/"x" and "x" name the same page.
    strong = lambda value: F.regexp_replace(value, r"^\s*W/", "")
    pairs = [(strong(F.col("headers")[v]), strong(F.col("from.headers")[v])) for v in VALIDATORS]
    differ = F.lit(False)
    agree = F.lit(False)
    for own, theirs in pairs:
        differ, agree = differ | F.coalesce(own != theirs, F.lit(False)), agree | F.coalesce(own == theirs, F.lit(False))
    outcome = F.when(F.col("from").isNull(), "missing").when(differ, "changed").when(agree, "resolved").otherwise("unverified")
    updates = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED))
    kept = F.map_filter("from.headers", lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "outcome", F.when(resolved, F.col("from.record_id")).alias("response_id"),
        F.when(resolved, F.map_concat(kept, updates)).otherwise(F.col("headers")).alias("headers"),
    )
