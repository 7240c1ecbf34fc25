"""Strict reloads of a filled warehouse, and loads that stop half way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casegrid.plans import daily
from casegrid.sources import warehouse
from casegrid.sources.schemas import DIMENSION_TABLES, OPERATIONAL_TABLES, SOURCE_SCHEMAS
from casegrid.sources.tables import read_tables
from tests.helpers import data_dir

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3)]


def user_tables(spark, users):
    rows = [(n, "name", None, phone, dt.datetime(2024, 1, 1) if created else None, dt.datetime(2024, 3, day, 5), None)
            for n, (day, phone, created) in enumerate(users)]
    tables = {t: spark.createDataFrame([], SOURCE_SCHEMAS[t]) for t in OPERATIONAL_TABLES}
    return tables | {"users": spark.createDataFrame(rows, SOURCE_SCHEMAS["users"])}


def test_rejected_days_keep_their_rows_and_stop_no_others(spark, scratch):
    # Phones are made up for this test.
    tables = user_tables(spark, [(1, "0811", True), (1, "08-11", True), (2, "0812", True), (2, "n/a", False),
                                 (3, "0813", False), (3, "0814", True)])
    daily.load_source_days(tables, scratch, "dim_users")
    want = [("dim_users", DAYS[0], "rejected", 1), ("dim_users", DAYS[1], "loaded", 1), ("dim_users", DAYS[2], "rejected", 0)]
    for _ in range(2):
        assert [tuple(r) for r in daily.warehouse_reload(spark, tables, scratch).collect()] == want
    with pytest.raises(warehouse.LoadRejected, match="dim_users 2024-03-01: invalid phones.*dim_users 2024-03-03: NULL in created_at"):
        daily.warehouse_reload(spark, tables, scratch, raise_rejections=True)
    assert [r.id for r in warehouse.read_dimension(spark, scratch, "dim_users", DAYS[0]).orderBy("id").collect()] == [0, 2]


@pytest.mark.parametrize("stop_at", ["writing", "checking", "publishing"])
def test_a_load_killed_at_any_point_leaves_the_earlier_rows(spark, scratch, monkeypatch, stop_at):
    first = user_tables(spark, [(1, "0811", True), (2, "0812", True)])
    second = user_tables(spark, [(1, "0813", True), (1, "0814", True)])
    daily.load_source_days(first, scratch, "dim_users")

    def stop(*args, **kwargs):
        raise RuntimeError("killed")

    with monkeypatch.context() as patched:
        if stop_at == "writing":
            broken = F.when(F.col("id") == 1, F.raise_error(F.lit("killed"))).otherwise(F.col("name"))
            second["users"] = second["users"].withColumn("name", broken)
        else:
            patched.setattr(warehouse, {"checking": "_written", "publishing": "_publish"}[stop_at], stop)
        with pytest.raises(Exception, match="killed"):
            daily.load_source_days(second, scratch, "dim_users")
    phones = warehouse.read_dimension(spark, scratch, "dim_users", DAYS[0]).select("telephone_number").collect()
    assert sorted(r[0] for r in phones) == [811, 812]


def test_reload_covers_every_day_of_every_source(spark, scratch):
    tables = read_tables(spark, data_dir("sf0.001"), OPERATIONAL_TABLES)
    rows = daily.warehouse_reload(spark, tables, scratch).collect()
    sources = ["complaints", "users", "admins", "complaint_processes", "news"]
    days = {t: tables[s].where("updated_at is not null").select(F.to_date("updated_at")).distinct().count()
            for t, s in zip(["dim_complaints", "dim_users", "dim_admins", "dim_complaint_processes", "dim_news"], sources)}
    assert {t: sum(r.table_name == t for r in rows) for t in DIMENSION_TABLES} == days
