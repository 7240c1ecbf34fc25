"""Reply drafting with a fake model: lookups, prompts, one call per distinct
prompt, resumption, not-found requests kept away from the model."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from casegrid.operators import replies


def echo_factory():
    # A made-up model for the tests: answers with the prompt's length and
    # fails on prompts that mention "explode".
    def generate(prompt):
        if "explode" in prompt:
            raise RuntimeError("model failure for the test")
        return f"reply:{len(prompt)}"
    return generate


def inputs(spark):
    t = dt.datetime(2024, 5, 1, 10)
    old = dt.datetime(2024, 1, 1, 10)
    complaints = spark.createDataFrame([
        ("C-1", "road broken", t), ("2", "no water", t), ("C-3", "", t), ("C-4", None, t),
        ("C-5", "old one", old), ("C-6", "please explode", t), ("C-7", "road broken", t),
    ], "id string, description string, updated_at timestamp_ntz")
    requests = spark.createDataFrame([
        (1, "C-1"), (2, "C-1"), (3, "C-2"), (4, "2"), (5, "C-3"), (6, "C-4"), (7, "C-5"),
        (8, " C-1"), (9, "c-1"), (10, None), (11, ""), (12, "C-6"), (13, "C-7"),
    ], "request_id bigint, complaint_id string")
    return complaints, requests


def test_reply_suggestions(spark, scratch):
    complaints, requests = inputs(spark)
    out_path = os.path.join(scratch, "generated")
    got = {r.request_id: r for r in replies.reply_suggestions(
        requests, complaints, echo_factory, out_path, cutoff="2024-04-17").collect()}
    found = {k for k, r in got.items() if r.found}
    assert found == {1, 2, 3, 12, 13}
    for k, r in got.items():
        if k not in found:
            assert r.complaint is None and r.reply == replies.NOT_FOUND_REPLY
    assert got[1].reply == got[2].reply == got[13].reply  # equal descriptions, equal prompts
    assert got[3].complaint == "no water"
    assert got[12].reply == replies.MODEL_FAILED_REPLY
    generated = spark.read.parquet(out_path)
    # Three distinct prompts, one call each; the failure is recorded.
    assert generated.count() == 3
    assert generated.where(F.col("error").isNotNull()).count() == 1
    # A rerun sends only the prompt that failed; a working model then answers it.
    def working_factory():
        return lambda prompt: "second try"

    again = replies.reply_suggestions(requests, complaints, working_factory, out_path, cutoff="2024-04-17")
    assert {r.request_id: r.reply for r in again.collect()} == {
        k: "second try" if k == 12 else r.reply for k, r in got.items()}
    assert spark.read.parquet(out_path).count() == 4
    # With every prompt answered, the model is called for none.
    replies.reply_suggestions(requests, complaints, echo_factory, out_path, cutoff="2024-04-17").collect()
    assert spark.read.parquet(out_path).count() == 4


def test_killed_run_keeps_its_replies(spark, scratch):
    calls, out_path = os.path.join(scratch, "calls"), os.path.join(scratch, "replies")
    os.makedirs(calls)

    def factory(most):
        # A made-up model that leaves a file for each call; its service is gone after ``most`` calls.
        def make():
            if len(os.listdir(calls)) >= most:
                raise RuntimeError("model service is gone, for the test")

            def generate(prompt):
                with open(os.path.join(calls, f"{prompt}-{len(os.listdir(calls))}"), "w"):
                    return prompt.upper()
            return generate
        return make

    prompts = spark.createDataFrame([(f"p{i}",) for i in range(40)] * 2, "prompt string")
    with pytest.raises(Exception, match="model service is gone"):
        replies.batch_generate(prompts, factory(15), out_path, max_concurrency=1, prompts_at_once=5)
    kept = spark.read.parquet(out_path).count()
    assert 15 <= kept == len(os.listdir(calls)) < 40
    got = replies.batch_generate(prompts, factory(1000), out_path, max_concurrency=1, prompts_at_once=5)
    assert {r.prompt: r.reply for r in got.collect()} == {f"p{i}": f"P{i}" for i in range(40)}
    assert len(os.listdir(calls)) == 40


def test_quoted_drafts(spark, scratch):
    complaints, requests = inputs(spark)
    got = {r.request_id: r for r in replies.quoted_reply_drafts(
        requests, complaints, echo_factory, os.path.join(scratch, "drafts")).collect()}
    assert len(got) == 13 and {k for k, r in got.items() if r.found} == {1, 2, 3, 12, 13}
    template = replies.SUGGESTED_ANSWER_TEMPLATE
    assert got[3].prompt == template.before + "no water" + template.after
    assert got[3].quoted_reply == f"> reply:{len(got[3].prompt)}"
    assert got[4].prompt is None and got[4].quoted_reply == f"> {replies.NOT_FOUND_REPLY}"


def test_prompts_and_json(spark, scratch):
    complaints, requests = inputs(spark)
    resolved = replies.resolve_requests(requests, replies.suggestion_lookup(complaints, "2024-04-17"))
    tpl = replies.ReplyTemplate("B:", ":A")
    prompts = {r.request_id: r.prompt for r in replies.reply_prompts(resolved, tpl).collect()}
    assert prompts[3] == "B:no water:A" and set(prompts) == {1, 2, 3, 12, 13}
    sugg = replies.reply_suggestions(requests, complaints, echo_factory, os.path.join(scratch, "g"),
                                     cutoff="2024-04-17")
    payloads = {r.request_id: json.loads(r.payload) for r in replies.reply_json_export(sugg).collect()}
    assert payloads[10] == {"hasil": replies.NOT_FOUND_REPLY, "complaint": None}
    assert payloads[3]["complaint"] == "no water"


def test_lookup_set_newest_version_and_cap(spark):
    rows = [("C-1", "v1", dt.date(2024, 4, 20), dt.datetime(2024, 4, 20, 5)),
            ("C-1", "v2", dt.date(2024, 5, 2), dt.datetime(2024, 5, 2, 5)),
            ("C-2", None, dt.date(2024, 4, 17), dt.datetime(2024, 4, 17, 0)),
            ("C-3", "old", dt.date(2024, 4, 16), dt.datetime(2024, 4, 16, 23))]
    dims = spark.createDataFrame(rows, "id string, description string, updated_date date, updated_at timestamp_ntz")
    got = {r.id: (r.description, r.updated_date) for r in replies.reply_lookup_set(dims, "2024-04-17").collect()}
    assert got == {"C-1": ("v2", dt.date(2024, 5, 2)), "C-2": (None, dt.date(2024, 4, 17))}
    assert replies.reply_lookup_capped(replies.reply_lookup_set(dims, "2024-04-17"), 1).count() == 1


def test_complaint_lookup_exact_match(spark):
    versions = spark.createDataFrame([
        ("C-1", "old", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 1)),
        ("C-1", "new", dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 1)),
    ], "id string, description string, updated_date date, updated_at timestamp_ntz")
    requests = spark.createDataFrame([(1, "C-1"), (2, "c-1"), (3, None), (4, ""), (5, "C-1")],
                                     "request_id bigint, complaint_id string")
    got = {r.request_id: (r.found, r.description) for r in replies.complaint_lookup(requests, versions).collect()}
    assert got == {1: (True, "new"), 2: (False, None), 3: (False, None), 4: (False, None), 5: (True, "new")}
