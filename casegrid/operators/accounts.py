"""Accounts that belong to one citizen, linked by shared phones and emails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.functions.phones import phone_value
from casegrid.operators.components import connected_components
from casegrid.operators.skew import salted_join
from casegrid.sources.workspace import checkpointed


def account_links(users: DataFrame) -> DataFrame:
    """(a, b): each account with the smallest one that has the same phone or email.

    A phone shared by a million accounts gives a million links, not all pairs.
    """
    email = F.when(F.col("email") != "", F.concat(F.lit("email:"), F.lower("email")))
    phone = F.concat(F.lit("phone:"), phone_value("telephone_number").cast("string"))
    held = checkpointed(users.select(F.col("id").alias("a"), F.explode(F.array_compact(F.array(email, phone))).alias("contact")))
    shared = held.groupBy("contact").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last")
    return salted_join(held, shared, "contact").where("a != b").select("a", "b")


def linked_accounts(users: DataFrame, complaints: DataFrame) -> DataFrame:
    """user_id, person_id, accounts and complaints of every account.

    Accounts are linked by emails that are equal ignoring case, or by phones
    that are kept as the same integer; NULL and empty ones link nothing. Links
    carry over, however long the chain. The person is named by their smallest
    user id; ``accounts`` and ``complaints`` count all accounts of the person
    and what was filed from them, soft-deleted rows included.
    """
    groups = connected_components(account_links(users)).withColumnRenamed("node", "user_id")
    filed = complaints.groupBy("user_id").agg(F.count(F.lit(1)).alias("filed"))
    people = checkpointed(users.select(F.col("id").alias("user_id")).join(groups, "user_id", "left")
                          .join(filed, "user_id", "left")
                          .select("user_id", F.coalesce("component", "user_id").alias("person_id"), "filed"))
    totals = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"),
                                             F.coalesce(F.sum("filed"), F.lit(0)).alias("complaints"))
    return (salted_join(people.drop("filed"), totals, "person_id")
            .select("user_id", "person_id", "accounts", "complaints"))


# Follows links from every account, so it suits small tables only.
LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE contacts AS (
  SELECT id, 'e' || lower(email) AS contact FROM users WHERE email <> ''
  UNION SELECT id, 'p' || TRY_CAST(telephone_number AS BIGINT) FROM users
  WHERE regexp_full_match(telephone_number, '[08][0-9]*') AND TRY_CAST(telephone_number AS BIGINT) IS NOT NULL),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM contacts a JOIN contacts b USING (contact)),
reached(start, id) AS (
  SELECT id, id FROM users UNION SELECT r.start, l.b FROM reached r JOIN links l ON l.a = r.id),
people AS (SELECT start AS user_id, min(id) AS person_id FROM reached GROUP BY start),
filed AS (SELECT user_id, count(*) AS n FROM complaints GROUP BY user_id)
SELECT p.user_id, p.person_id, t.accounts, t.complaints FROM people p JOIN (
  SELECT person_id, count(*) AS accounts, CAST(coalesce(sum(n), 0) AS BIGINT) AS complaints
  FROM people LEFT JOIN filed USING (user_id) GROUP BY person_id) t USING (person_id)
"""
