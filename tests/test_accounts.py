"""Linked accounts on chains, shared hotlines and odd contacts."""

import random

from casegrid.operators import accounts

USERS = "id long, email string, telephone_number string"


def by_hand(users, filed):
    person = {u[0]: u[0] for u in users}
    keys = {u[0]: {k for k in ((u[1] or "").lower() or None, int(u[2]) if (u[2] or "").isdigit() and u[2][0] in "08" else None)
                   if k is not None} for u in users}
    holders = {}
    for user, own in keys.items():
        for key in own:
            holders.setdefault(key, []).append(user)
    changed = True
    while changed:
        changed = False
        for group in holders.values():
            least = min(person[u] for u in group)
            for u in group:
                if person[u] != least:
                    person[u], changed = least, True
    size = {p: [u for u in person if person[u] == p] for p in set(person.values())}
    return {(u, p, len(size[p]), sum(filed.count(x) for x in size[p])) for u, p in person.items()}


def test_accounts_link_over_chains_and_hotlines(spark):
    ids = random.Random(2).sample(range(1000, 9000), 600)
    # Contacts are made up for this test: a chain of 60 accounts, a hotline shared by 300, and odd ones.
    users = [(u, f"mail{n // 2}@x", f"08{(n + 1) // 2}") for n, u in enumerate(ids[:60])]
    users += [(u, None, "0811" if n % 2 else "811") for n, u in enumerate(ids[60:360])]
    users += [(u, " A@b" if n == 3 else ("A@b", "a@B")[n % 2] if n < 6 else "", "+62811" if n % 2 else "n/a") for n, u in enumerate(ids[360:])]
    filed = [*ids[:100], ids[0], ids[359], None, 5]
    complaints = spark.createDataFrame([(u,) for u in filed], "user_id long")
    got = accounts.linked_accounts(spark.createDataFrame(users, USERS), complaints).collect()
    assert {tuple(r) for r in got} == by_hand(users, filed) and len(got) == len(users)


def test_no_accounts(spark):
    empty = spark.createDataFrame([], USERS)
    assert accounts.linked_accounts(empty, spark.createDataFrame([(1,)], "user_id long")).count() == 0
