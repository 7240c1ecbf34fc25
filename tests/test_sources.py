"""Source conformance (as applied to database reads) and concurrent job
submission."""

import datetime as dt

import pytest

from casegrid.plans.daily import in_parallel
from casegrid.sources.schemas import SOURCE_SCHEMAS
from casegrid.sources.tables import conform, hash_slices


def test_conform_matches_names_ignoring_case_and_casts(spark):
    # Made-up rows shaped like a database result: upper-case names, int ids,
    # string timestamps and an extra column.
    raw = spark.createDataFrame(
        [(1, 2, "Roads", 3, "pothole", 7, "2024-01-01 10:00:00.123456", "2024-01-02 00:00:00", None, "x")],
        "ID int, ADMIN_ID int, TITLE string, CATEGORY_ID int, EXTRA string, TOTAL_LIKES int, "
        "CREATED_AT string, UPDATED_AT string, DELETED_AT string, OTHER string")
    out = conform(raw, SOURCE_SCHEMAS["news"])
    assert out.columns == ["id", "admin_id", "category_id", "title", "total_likes",
                           "created_at", "updated_at", "deleted_at"]
    assert dict(out.dtypes)["id"] == "bigint" and dict(out.dtypes)["created_at"] == "timestamp_ntz"
    row = out.first()
    assert row.created_at == dt.datetime(2024, 1, 1, 10, 0, 0, 123456) and row.deleted_at is None


def test_in_parallel_keeps_order_and_raises():
    assert in_parallel(lambda x: x * x, range(10), max_workers=4) == [x * x for x in range(10)]

    def boom(x):
        if x == 3:
            raise ValueError("made-up failure for the test")
        return x

    with pytest.raises(ValueError):
        in_parallel(boom, range(6), max_workers=3)


def test_jdbc_sources_are_read_in_slices(spark, monkeypatch):
    """The slicing plan of a JDBC extraction, with the database reads
    replaced by reads of the sample tables."""
    from casegrid.sources import tables as tables_module
    from tests.helpers import data_dir

    calls = []

    def fake_read(spark_, url, name, **kw):
        calls.append((name, kw))
        if kw.get("query"):
            column = kw["query"].split("MIN(")[1].split(")")[0]
            return tables_module.read_table(spark_, data_dir("sf0.001"), name).selectExpr(
                f"min({column}) AS lo", f"max({column}) AS hi")
        return tables_module.read_table(spark_, data_dir("sf0.001"), name)

    monkeypatch.setattr(tables_module, "read_jdbc_table", fake_read)
    out = tables_module.read_jdbc_sources(spark, "jdbc:made-up://db", {"user": "made-up"}, slices=4,
                                          session_init="SET made_up_snapshot = 1")
    assert sorted(out) == sorted(tables_module.OPERATIONAL_TABLES)
    sliced = {name: kw for name, kw in calls if kw.get("partition_column")}
    assert dict(calls)["complaints"]["predicates"] == tables_module.hash_slices("CRC32(id)", 4)
    assert sliced["complaint_processes"]["num_partitions"] == 4
    assert sliced["users"]["lower_bound"] <= sliced["users"]["upper_bound"]
    assert "categories" not in sliced
    assert all(kw["properties"]["sessionInitStatement"] == "SET made_up_snapshot = 1" for _, kw in calls)


def test_hash_slices_hold_every_row_once(spark):
    assert hash_slices("h", 2) == ["COALESCE(MOD(MOD(h, 2) + 2, 2), 0) = 0", "COALESCE(MOD(MOD(h, 2) + 2, 2), 0) = 1"]
    rows = spark.createDataFrame([(None,), (-2**63,), (2**63 - 1,)] + [(i,) for i in range(-20, 20)], "h bigint")
    parts = [[r.h for r in rows.where(slice_).collect()] for slice_ in hash_slices("h", 5)]
    assert sorted(sum(parts, []), key=repr) == sorted((r.h for r in rows.collect()), key=repr)
    assert None in parts[0] and all(len(part) >= 8 for part in parts)
