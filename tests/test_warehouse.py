"""Sink round trips in fresh folders: reruns, empty days, untouched
neighbouring days, rejected loads, staged CSV dialect and file routing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from casegrid.sources.warehouse import (
    LoadRejected, read_dimension, read_fact, write_dimension_day, write_fact,
)

DIM = ("id string, description string, address string, type string, total_likes bigint, "
       "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz")


def day_rows(spark, day, ids, **overrides):
    base = dt.datetime.fromisoformat(f"{day} 00:00:00")
    rows = []
    for i in ids:
        row = {"id": i, "description": f"text {i}", "address": "Street 1", "type": "public",
               "total_likes": 1, "created_at": base - dt.timedelta(days=3),
               "updated_at": base + dt.timedelta(hours=1), "deleted_at": None}
        row.update(overrides)
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, DIM)


def test_dimension_day_overwrite_and_neighbours(spark, scratch):
    write_dimension_day(day_rows(spark, "2024-01-01", ["a", "b"]), scratch, "dim_complaints", "2024-01-01")
    write_dimension_day(day_rows(spark, "2024-01-02", ["c"]), scratch, "dim_complaints", "2024-01-02")
    # Rerun of day 2 with other rows replaces only day 2.
    write_dimension_day(day_rows(spark, "2024-01-02", ["d", "e"]), scratch, "dim_complaints", "2024-01-02")
    got = read_dimension(spark, scratch, "dim_complaints", "2024-01-01", "2024-01-02")
    assert sorted((r.id, str(r.updated_date)) for r in got.collect()) == [
        ("a", "2024-01-01"), ("b", "2024-01-01"), ("d", "2024-01-02"), ("e", "2024-01-02")]
    # Day 2 again with no rows empties it; day 1 stays.
    empty = day_rows(spark, "2024-01-02", ["x"]).where(F.lit(False))
    assert write_dimension_day(empty, scratch, "dim_complaints", "2024-01-02") == 0
    got = read_dimension(spark, scratch, "dim_complaints", "2024-01-01")
    assert sorted(r.id for r in got.collect()) == ["a", "b"]


def test_rejected_loads_keep_the_partition(spark, scratch):
    write_dimension_day(day_rows(spark, "2024-01-01", ["a"]), scratch, "dim_complaints", "2024-01-01")
    with pytest.raises(LoadRejected):
        write_dimension_day(day_rows(spark, "2024-01-01", ["z"], created_at=None), scratch,
                            "dim_complaints", "2024-01-01")
    with pytest.raises(LoadRejected):
        other_day = day_rows(spark, "2024-01-05", ["y"])
        write_dimension_day(other_day, scratch, "dim_complaints", "2024-01-01")
    got = read_dimension(spark, scratch, "dim_complaints", "2024-01-01", "2024-01-01")
    assert [r.id for r in got.collect()] == ["a"]


def test_boundary_times_belong_to_their_day(spark, scratch):
    day = "2024-01-01"
    rows = [day_rows(spark, day, ["start"], updated_at=dt.datetime(2024, 1, 1, 0, 0, 0)),
            day_rows(spark, day, ["end"], updated_at=dt.datetime(2024, 1, 1, 23, 59, 59, 999999))]
    write_dimension_day(rows[0].unionByName(rows[1]), scratch, "dim_complaints", day)
    with pytest.raises(LoadRejected):
        next_midnight = day_rows(spark, day, ["next"], updated_at=dt.datetime(2024, 1, 2))
        write_dimension_day(next_midnight, scratch, "dim_complaints", day)


def test_dimension_read_needs_a_first_day(spark, scratch):
    write_dimension_day(day_rows(spark, "2024-01-01", ["a"]), scratch, "dim_complaints", "2024-01-01")
    with pytest.raises(ValueError):
        read_dimension(spark, scratch, "dim_complaints", None)


def test_fact_overwrite_replaces_everything(spark, scratch):
    schema = "admin_id bigint, news_id bigint, updated_at timestamp_ntz"
    stamp = dt.datetime(2024, 1, 1)
    f1 = spark.createDataFrame([(1, 1, stamp), (1, 2, stamp)], schema)
    f2 = spark.createDataFrame([(2, 3, stamp)], schema)
    assert write_fact(f1, scratch, "news_facts") == 2
    assert write_fact(f2, scratch, "news_facts") == 1
    assert [r.news_id for r in read_fact(spark, scratch, "news_facts").collect()] == [3]
    with pytest.raises(LoadRejected):
        write_fact(spark.createDataFrame([(1, 9, None)], schema), scratch, "news_facts")
    assert [r.news_id for r in read_fact(spark, scratch, "news_facts").collect()] == [3]
