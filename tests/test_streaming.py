"""Streaming jobs fed file by file in arrival order, stopped half way and
restarted; the final tables must equal the batch results."""

import os

import pyarrow.parquet as pq

from casegrid.operators.feed import complaint_current_state
from casegrid.sources.schemas import SOURCE_SCHEMAS
from casegrid.sources.tables import read_table
from casegrid.streaming import jobs
from tests.helpers import assert_same_rows, data_dir, rows_of_spark


def split_by_arrival(table_file, out_dir, order_col, pieces):
    """Write the table as ``pieces`` files in arrival order (test input)."""
    os.makedirs(out_dir)
    t = pq.read_table(table_file).sort_by(order_col)
    step = (t.num_rows + pieces - 1) // pieces
    for i in range(pieces):
        pq.write_table(t.slice(i * step, step), os.path.join(out_dir, f"part-{i:03d}.parquet"))


def run_in_two_goes(spark, make_query, source_dir, name, first_files):
    """Process ``first_files`` files, stop, then restart and finish."""
    stream1 = (spark.readStream.schema(SOURCE_SCHEMAS[name]).option("maxFilesPerTrigger", 1)
               .parquet(source_dir))
    q = make_query(stream1, {"processingTime": "0 seconds"})
    while len(q.recentProgress) < first_files:
        q.awaitTermination(0.5)
    q.stop()
    stream2 = (spark.readStream.schema(SOURCE_SCHEMAS[name]).option("maxFilesPerTrigger", 1)
               .parquet(source_dir))
    make_query(stream2, {"availableNow": True}).awaitTermination()


def test_feed_upsert_survives_restart(spark, scratch):
    src = os.path.join(scratch, "feed")
    split_by_arrival(os.path.join(data_dir("sf0.01"), "complaint_feed.parquet"), src, "arrived_at", 6)
    target, ckpt = os.path.join(scratch, "current"), os.path.join(scratch, "ckpt")

    def make(stream, trigger):
        return jobs.feed_upsert_stream(stream, target, ckpt, trigger)

    run_in_two_goes(spark, make, src, "complaint_feed", 2)
    want = complaint_current_state(read_table(spark, data_dir("sf0.01"), "complaint_feed"))
    got = jobs.current_state(spark, target)
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want), "feed upsert")
    # Replaying everything from a lost checkpoint over the same target
    # leaves the table unchanged.
    jobs.feed_upsert_stream(spark.readStream.schema(SOURCE_SCHEMAS["complaint_feed"]).parquet(src),
                            target, os.path.join(scratch, "ckpt-again")).awaitTermination()
    assert_same_rows(rows_of_spark(jobs.current_state(spark, target).select(*want.columns)),
                     rows_of_spark(want), "feed upsert after replay")
    # Folding the batches into a base snapshot keeps the table the same.
    assert jobs.compact(spark, target) is not None
    assert_same_rows(rows_of_spark(jobs.current_state(spark, target).select(*want.columns)),
                     rows_of_spark(want), "feed upsert after compaction")


def test_daily_changes_count_each_change_once(spark, scratch):
    src = os.path.join(scratch, "feed")
    split_by_arrival(os.path.join(data_dir("odd"), "complaint_feed.parquet"), src, "arrived_at", 5)
    target, ckpt = os.path.join(scratch, "changes"), os.path.join(scratch, "ckpt")

    def make(stream, trigger):
        return jobs.feed_daily_changes_stream(stream, target, ckpt, trigger)

    run_in_two_goes(spark, make, src, "complaint_feed", 2)
    feed = read_table(spark, data_dir("odd"), "complaint_feed")
    feed.createOrReplaceTempView("feed_for_test")
    want = spark.sql("SELECT to_date(commit_ts) AS day, op, count(DISTINCT lsn) AS changes "
                     "FROM feed_for_test GROUP BY 1, 2")
    assert_same_rows(rows_of_spark(spark.read.parquet(target)), rows_of_spark(want), "daily changes")


def test_step_counts_stream(spark, scratch):
    src = os.path.join(scratch, "steps")
    split_by_arrival(os.path.join(data_dir("odd"), "complaint_processes.parquet"), src, "id", 4)
    target, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")

    def make(stream, trigger):
        return jobs.step_counts_by_day_stream(stream, target, ckpt, trigger)

    run_in_two_goes(spark, make, src, "complaint_processes", 1)
    steps = read_table(spark, data_dir("odd"), "complaint_processes")
    steps.createOrReplaceTempView("steps_for_test")
    want = spark.sql("SELECT to_date(created_at) AS day, lower(status) AS status, count(*) AS steps "
                     "FROM steps_for_test GROUP BY 1, 2")
    assert_same_rows(rows_of_spark(spark.read.parquet(target)), rows_of_spark(want), "step counts")


def test_reply_stream_answers_each_request_once(spark, scratch):
    from casegrid.operators import replies
    from tests.test_replies import echo_factory

    src = os.path.join(scratch, "requests")
    split_by_arrival(os.path.join(data_dir("odd"), "reply_requests.parquet"), src, "requested_at", 4)
    answers, generated, ckpt = (os.path.join(scratch, n) for n in ("answers", "generated", "ckpt"))
    lookup = replies.suggestion_lookup(read_table(spark, data_dir("odd"), "complaints"))

    def make(stream, trigger):
        return jobs.reply_requests_stream(stream, lookup, echo_factory, answers, generated, ckpt,
                                          trigger=trigger)

    run_in_two_goes(spark, make, src, "reply_requests", 2)
    got = jobs.answers(spark, answers)
    requests = read_table(spark, data_dir("odd"), "reply_requests")
    assert got.count() == requests.select("request_id").distinct().count()
    assert got.select("request_id").distinct().count() == got.count()
    batch = replies.resolve_requests(requests.dropDuplicates(["request_id"]), lookup)
    assert_same_rows(rows_of_spark(got.select("request_id", "complaint_id", "found", "complaint")),
                     rows_of_spark(batch), "reply stream")
    prompts = spark.read.parquet(generated)
    assert prompts.count() == prompts.select("prompt").distinct().count()


def test_upsert_compaction_between_runs(spark, scratch):
    src = os.path.join(scratch, "feed")
    split_by_arrival(os.path.join(data_dir("odd"), "complaint_feed.parquet"), src, "arrived_at", 5)
    target, ckpt = os.path.join(scratch, "current"), os.path.join(scratch, "ckpt")

    def stream():
        return (spark.readStream.schema(SOURCE_SCHEMAS["complaint_feed"]).option("maxFilesPerTrigger", 1)
                .parquet(src))

    q = jobs.feed_upsert_stream(stream(), target, ckpt, {"processingTime": "0 seconds"})
    while len(q.recentProgress) < 2:
        q.awaitTermination(0.5)
    q.stop()
    upto = jobs.compact(spark, target)
    assert upto is not None
    jobs.feed_upsert_stream(stream(), target, ckpt).awaitTermination()
    want = complaint_current_state(read_table(spark, data_dir("odd"), "complaint_feed"))
    got = jobs.current_state(spark, target).select(*want.columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), "upsert with compaction")


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    from casegrid.sources.tables import read_table
    from casegrid.streaming.runs import feed_stream_daily_changes_run
    source = data_dir("sf0.001")
    read_table(spark, source, "complaint_feed").repartition(3).write.parquet(f"{tmp_path}/complaint_feed.parquet")
    rows = [sorted(map(tuple, feed_stream_daily_changes_run(spark, d).collect())) for d in (source, str(tmp_path))]
    assert rows[0] and rows[0] == rows[1]


def test_small_files_share_a_batch(spark, tmp_path):
    from casegrid.streaming.runs import stream_of
    table = read_table(spark, data_dir("sf0.001"), "complaint_processes")
    table.repartition(5).write.parquet(f"{tmp_path}/complaint_processes.parquet")
    for size, batches in ((1 << 30, 1), (1, 5)):
        seen = []
        (stream_of(spark, str(tmp_path), "complaint_processes", size).writeStream.trigger(availableNow=True)
         .option("checkpointLocation", f"{tmp_path}/checkpoint-{size}")
         .foreachBatch(lambda batch, _: seen.append(batch.count())).start().awaitTermination())
        assert len(seen) == batches and sum(seen) == table.count()
