"""Versioned complaints snapshot: the feed merged in as the next version."""

import os

from pyspark.sql import functions as F

from casegrid.operators import feed
from casegrid.sources.tables import read_table
from tests.helpers import assert_same_rows, data_dir, rows_of_spark


def test_merge_writes_the_next_version(spark, scratch):
    src = data_dir("sf0.01")
    complaints = read_table(spark, src, "complaints")
    changes = read_table(spark, src, "complaint_feed")
    root = os.path.join(scratch, "complaints")
    complaints.write.parquet(os.path.join(root, "version=0"))
    assert feed.merge_feed_into_snapshot(spark, root, changes) == 1
    want = feed.complaint_snapshot_merge(complaints, changes).drop("source")
    assert_same_rows(rows_of_spark(feed.read_snapshot(spark, root)), rows_of_spark(want), "merged")
    # The previous version is still there, untouched.
    old = spark.read.parquet(os.path.join(root, "version=0"))
    assert old.count() == complaints.count()
    # Merging the same feed again changes nothing but the version number.
    assert feed.merge_feed_into_snapshot(spark, root, changes) == 2
    assert_same_rows(rows_of_spark(feed.read_snapshot(spark, root)), rows_of_spark(want), "again")
    assert feed.read_snapshot(spark, root).where(F.col("id").isNull()).count() == 0
