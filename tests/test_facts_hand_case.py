"""The two facts on a small hand-computed case: crossing midnight, label
case, tied steps, ids without prefix, a status that disagrees with the step
log, unknown users and admins, tied category totals."""

import datetime as dt

from casegrid.plans.facts import complaint_facts, news_facts

AUDIT = "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"


def ts(s):
    return dt.datetime.fromisoformat(f"2024-03-{s}")


def sources(spark):
    complaints = spark.createDataFrame([
        ("C-a1", 1, "d1", "a", "public", "Selesai", 1, ts("01 00:00"), ts("01 00:00"), None),
        ("C-Z1", 1, "d2", "a", "Public", "Ditolak", 1, ts("01 00:00"), ts("01 00:00"), None),
        ("77", 2, "d3", "a", "private", "Selesai", 1, ts("01 00:00"), ts("01 00:00"), ts("05 00:00")),
        ("C-b2", 3, "d4", "a", "private", "Pending", 1, ts("01 00:00"), ts("01 00:00"), None),
        ("C-c3", 99, "d5", "a", "public", "Pending", 1, ts("01 00:00"), ts("01 00:00"), None),
    ], "id string, user_id bigint, description string, address string, type string, status string, "
       "total_likes bigint, " + AUDIT)
    steps = spark.createDataFrame([
        (1, "C-a1", 1, "Verifikasi", ts("01 23:59")),
        (2, "C-a1", 2, "Selesai", ts("02 00:01")),
        (3, "C-Z1", 1, "Pending", ts("01 08:00")),
        (4, "C-Z1", 1, "Ditolak", ts("01 08:00")),
        (5, "77", 1, "Selesai", ts("01 09:00")),
        (6, "77", 9, "Verifikasi", ts("03 09:00")),
        (7, "C-c3", 1, "On Progress", ts("02 12:00")),
    ], "id bigint, complaint_id string, admin_id bigint, status string, created_at timestamp_ntz")
    users = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    admins = spark.createDataFrame([(1,), (2,)], "id bigint")
    categories = spark.createDataFrame([(1, "Health"), (2, "Education"), (3, "Defence"), (4, "Unused")],
                                       "id bigint, name string")
    news = spark.createDataFrame([
        (1, 1, 1, 3, ts("01 10:00")), (2, 2, 2, 1, ts("01 11:00")), (3, 1, 3, 3, ts("01 12:00")),
        (4, 9, 2, 1, ts("04 08:00")), (5, 1, 99, 50, ts("02 08:00")),
    ], "id bigint, admin_id bigint, category_id bigint, total_likes bigint, created_at timestamp_ntz")
    return complaints, steps, users, admins, news, categories


def test_complaint_facts_hand_case(spark):
    complaints, steps, users, admins, _, _ = sources(spark)
    rows = complaint_facts(complaints, steps, users, admins, "2024-03-10").collect()
    got = sorted((r.user_id, r.complaint_id, r.complaint_process_id, r.admin_id, r.process_time,
                  r.user_rejected_complaints, r.user_resolved_complaints, r.last_complaints) for r in rows)
    assert got == [
        (1, "C-Z1", 3, 1, 0.0, 1, 1, "C-Z1"),
        (1, "C-Z1", 4, 1, 0.0, 1, 1, "C-Z1"),
        (1, "C-a1", 1, 1, 1.0, 1, 1, "C-Z1"),
        (1, "C-a1", 2, 2, 1.0, 1, 1, "C-Z1"),
        (2, "C-77", 5, 1, -2.0, 0, 1, "77"),
    ]
    for r in rows:
        assert (r.total_complaints, r.sum_verification, r.sum_onprogress, r.sum_resolved,
                r.sum_rejected, r.sum_deleted, r.sum_public, r.sum_private) == (5, 1, 1, 1, 1, 1, 3, 2)
        assert r.updated_at == dt.datetime(2024, 3, 10)


def test_news_facts_hand_case(spark):
    _, _, _, admins, news, categories = sources(spark)
    rows = news_facts(news, categories, admins, "2024-03-10").collect()
    assert sorted(r.news_id for r in rows) == [1, 2, 3, 5]
    for r in rows:
        assert (r.least_followed_category, r.least_followed_category_likes) == ("Education", 2)
        assert (r.most_followed_category, r.most_followed_category_likes) == ("Health", 3)
        assert r.last_created_news == ts("04 08:00")


def test_news_facts_empty_without_known_category(spark):
    _, _, _, admins, news, categories = sources(spark)
    orphaned = news.withColumn("category_id", news.category_id + 1000)
    assert news_facts(orphaned, categories, admins, "2024-03-10").count() == 0
