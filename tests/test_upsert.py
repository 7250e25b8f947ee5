"""The current-issues upsert: any split and order of the feed gives the same table; re-merging changes nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from courierlens.plans.issues import issue_current_state, upsert_current_issues
from courierlens.sources import read_source, schema_of
from courierlens.sources.logs import ChangeLog
from tests.conftest import data_dir
from tests.oracle import diff, spark_rows


def test_upsert_in_parts_equals_whole_feed(spark):
    feed = read_source(spark, data_dir("odd"), "issues")
    log = ChangeLog(tempfile.mkdtemp(prefix="courierlens-upsert-", dir="/tmp"), schema_of("issues"), ["issue_id"])
    late, early = feed.where(F.col("last_status_updated_at") >= "2023-06-01"), feed.where(F.col("last_status_updated_at") < "2023-06-01")
    upsert_current_issues(late, log)  # newer updates first: older rows must not replace them
    table = upsert_current_issues(early, log)
    want = issue_current_state(feed)
    assert not diff(spark_rows(table), spark_rows(want))
    batches = log.next_batch(spark)
    again = upsert_current_issues(feed, log)
    assert not diff(spark_rows(again), spark_rows(want))
    assert log.log(spark).where(F.col("_batch") == batches).count() == 0
