"""Physical plan checks: day filters reach the Parquet scan, dimension reads
prune partitions, projections are pruned, and Python runs only in the
model call."""

import os

from casegrid.operators import replies
from casegrid.operators.dimension_rows import dim_complaints_rows
from casegrid.plans.facts import complaint_facts
from casegrid.sources.tables import read_tables
from casegrid.sources.warehouse import read_dimension, write_dimension_days
from tests.helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_slice_filter_is_pushed_to_the_scan(spark):
    t = read_tables(spark, data_dir("sf0.01"), ["complaints"])
    plan = plan_of(dim_complaints_rows(t["complaints"], "2024-06-20"))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in plan
    assert "LessThan(updated_at" in plan


def test_dimension_read_prunes_partitions(spark, scratch):
    t = read_tables(spark, data_dir("sf0.001"), ["complaints"])
    write_dimension_days(dim_complaints_rows(t["complaints"], None), scratch, "dim_complaints")
    df = read_dimension(spark, scratch, "dim_complaints", "2024-06-01", "2024-06-10", ["id", "description"])
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(updated_date" in plan
    assert "ReadSchema: struct<id:string,description:string>" in plan
    assert ">= 2024-06-01)" in plan


def test_facts_stay_in_the_jvm_and_prune_columns(spark):
    t = read_tables(spark, data_dir("sf0.01"), ["complaints", "complaint_processes", "users", "admins"])
    plan = plan_of(complaint_facts(t["complaints"], t["complaint_processes"], t["users"], t["admins"],
                                   "2024-06-20"))
    assert not any(node in plan for node in PYTHON_NODES)
    # The description column never enters the fact's shuffles.
    assert "description" not in plan


def test_only_the_model_call_runs_python(spark, scratch):
    t = read_tables(spark, data_dir("sf0.001"), ["complaints", "reply_requests"])
    resolved = replies.resolve_requests(t["reply_requests"], replies.suggestion_lookup(t["complaints"]))
    assert not any(node in plan_of(resolved) for node in PYTHON_NODES)
    assert not any(node in plan_of(replies.reply_prompts(resolved)) for node in PYTHON_NODES)
    drafts = replies.draft_replies(t["reply_requests"], replies.suggestion_lookup(t["complaints"]),
                                   lambda: (lambda p: "ok"), os.path.join(scratch, "g"))
    assert not any(node in plan_of(drafts) for node in PYTHON_NODES)
