"""Arrival times of news against a plain search in order of time."""

from __future__ import annotations

import heapq
import random
from datetime import datetime, timedelta, timezone

from amicus.operators.news import earliest_arrival

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
DAY = timedelta(hours=24)
PERIODS = "user_a bigint, user_b bigint, friends_from timestamp, friends_until timestamp"


def plain_arrival(periods, source):
    heard, queue = {}, [(START, source)]
    while queue:
        at, user = heapq.heappop(queue)
        if user in heard:
            continue
        heard[user] = at
        for a, b, begins, ends in periods:
            if user in (a, b):
                told = max(at, begins or at) + DAY
                if ends is None or told <= ends:
                    heapq.heappush(queue, (told, b if user == a else a))
    return heard


def arrivals(spark, users, periods, source=0):
    table = spark.createDataFrame([(u,) for u in users], "user_id bigint")
    found = earliest_arrival(table, spark.createDataFrame(periods, PERIODS), source, START)
    return {r.user_id: r.heard_at.astimezone(timezone.utc) for r in found.collect()}


def test_arrival_times_match_a_search_in_order_of_time(spark):
    rng = random.Random(3)
    periods = []
    for _ in range(90):
        a, b = sorted(rng.sample(range(40), 2))
        begins = rng.choice([None, START + timedelta(hours=rng.randint(-50, 200))])
        ends = rng.choice([None, (begins or START) + timedelta(hours=rng.randint(1, 90))])
        periods.append((a, b, begins, ends))
    want = plain_arrival(periods, 0)
    assert len(want) > 10
    assert arrivals(spark, range(40), periods) == want


def test_a_period_must_cover_the_whole_day_and_the_source_must_exist(spark):
    periods = [(0, 1, None, START + DAY), (0, 2, None, START + DAY - timedelta(microseconds=1))]
    assert arrivals(spark, [0, 1, 2], periods) == {0: START, 1: START + DAY}
    assert arrivals(spark, [0, 1, 2], []) == {0: START}
    assert arrivals(spark, [0, 1, 2], periods, source=9) == {}
