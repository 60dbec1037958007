"""Items shared by users against a count of every pair, with users who have very many items."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from ratewise.operators.similarity import most_shared


@pytest.mark.parametrize("busy", [0, 4, 500])
def test_most_shared_matches_a_count_of_every_pair(spark, busy):
    r = random.Random(7)
    has = {u: set(r.sample(range(40), r.randint(1, 6))) for u in range(60)}
    has |= {100: set(range(45)), 101: set(range(45)), 102: set(range(5, 30)), 103: {50}}  # two users have every item
    users = {i: {u for u, items in has.items() if i in items} for i in range(51)}
    shared = {}
    for items in has.values():
        for pair in permutations(items, 2):
            shared[pair] = shared.get(pair, 0) + 1
    want = set()
    for item in users:
        others = sorted((-n, len(users[b]), b) for (a, b), n in shared.items() if a == item)
        want |= {(item, b, -n, len(users[item]), size, rank) for rank, (n, size, b) in enumerate(others[:6], 1)}
    pairs = spark.createDataFrame([(u, i) for u, items in has.items() for i in items], "uid bigint, job_no bigint")
    got = most_shared(pairs, 6, busy=busy).select("job_no", "other", "shared", "users", "other_users", "rank").collect()
    assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_no_shared_items(spark):
    pairs = spark.createDataFrame([(1, 1), (2, 2)], "uid bigint, job_no bigint")
    assert most_shared(pairs).count() == 0 and most_shared(pairs.limit(0)).count() == 0
