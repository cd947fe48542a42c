"""Visits, pairs, silences, trends, regions and earlier names, against plain Python on small random logs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest

from sightline.operators.aggregate import count_items
from sightline.operators.dedupe import dedupe_detections
from sightline.operators.dimension import item_counts_by_name
from sightline.operators.presence import item_trend, item_visits, items_seen_together, location_silences
from sightline.operators.regions import regions_above, top_items_per_region
from tests.frames import assert_same_rows, spark_rows

DDL = ("detection_oid bigint, geographical_location_oid bigint, item_name string, "
       "detected_at timestamp, received_at timestamp, confidence double")
START = datetime(2026, 4, 1, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)


def made_log(seed: int, rows: int = 150) -> list[tuple]:
    """A made-up log with distinct ids: many times lie minutes apart, on the hour or a microsecond off it."""
    rng = random.Random(seed)
    log = []
    for i in range(rows):
        at = START + MINUTE * (rng.choice([0, 1000, 1430, 2880]) + 5 * rng.randint(0, 25)) + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        log.append((i, rng.choice([None, 1, 1, 2]), rng.choice([None, "a", "b", "B", "é"]), rng.choice([at] * 9 + [None]), START, 0.5))
    return log


def frame(spark, log):
    return dedupe_detections(spark.createDataFrame(log, DDL).repartition(3))


def plain(value):
    return value.replace(tzinfo=None).isoformat() if isinstance(value, datetime) else round(value, 9) if isinstance(value, float) else value


def same(df, expected):
    assert_same_rows(spark_rows(df), [tuple(plain(v) for v in row) for row in expected])


@pytest.mark.parametrize("seed", range(4))
def test_visits(spark, seed):
    log, series, expected = made_log(seed), defaultdict(list), []
    for _, loc, item, at, *_ in log:
        if at:
            series[loc, item].append(at)
    for key, times in series.items():
        times.sort()
        begin = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or times[i] - times[i - 1] > 5 * MINUTE:
                expected.append((*key, times[begin], times[i - 1], i - begin))
                begin = i
    same(item_visits(frame(spark, log)), expected)


def test_a_visit_lasts_as_long_as_its_item_stays(spark):
    day = [(i, 1, "a", START + 5 * MINUTE * i, START, 0.5) for i in range(600)]
    same(item_visits(frame(spark, day)), [(1, "a", START, START + 5 * MINUTE * 599, 600)])
    same(item_visits(frame(spark, day), slot_seconds=301), [(1, "a", START, START + 5 * MINUTE * 599, 600)])
    with pytest.raises(ValueError, match="longer"):
        item_visits(frame(spark, day), slot_seconds=300)


@pytest.mark.parametrize("seed", range(3))
def test_items_seen_together(spark, seed):
    log, scenes = made_log(seed), defaultdict(set)
    for _, loc, item, at, *_ in log:
        if at and loc is not None:
            scenes[loc, (at - START) // (5 * MINUTE)].add(item)
    single = Counter(item for items in scenes.values() for item in items)
    pairs = Counter((a, b) for items in scenes.values() for a in items for b in items if (a is None, a or "") < (b is None, b or ""))
    expected = [(a, b, n, single[a], single[b], n * len(scenes) / (single[a] * single[b])) for (a, b), n in pairs.items()]
    same(items_seen_together(frame(spark, log)), expected)


@pytest.mark.parametrize("seed", range(3))
def test_silences(spark, seed):
    first, end = START, START + timedelta(days=4)
    log, times, expected = made_log(seed, 40), defaultdict(set), []
    rows = Counter(loc for _, loc, _, at, *_ in log if at and loc is not None and first <= at < end)
    for _, loc, _, at, *_ in log:
        if at and loc is not None and first <= at < end:
            times[loc].add(at)
    for loc, seen in times.items():
        seen = sorted(seen)
        length, start, stop = max(((b - a, a, b) for a, b in zip(seen, [*seen[1:], end])), key=lambda s: (s[0], first - s[1]))
        rate = rows[loc] / ((end - first) / MINUTE)
        expected.append((loc, start, None if stop == end else stop, rate * (length / MINUTE), seen[-1], rate * ((end - seen[-1]) / MINUTE)))
    same(location_silences(frame(spark, log), "2026-04-01", "2026-04-05"), expected)


def test_the_earliest_of_equal_silences_counts(spark):
    log = [(i, 1, "a", START + timedelta(hours=h), START, 0.5) for i, h in enumerate([0, 0, 30, 60, 66])]
    same(location_silences(frame(spark, log), "2026-04-01", "2026-04-05"),
         [(1, START, START + timedelta(hours=30), 5 * 30 / 96, START + timedelta(hours=66), 5 * 30 / 96)])


@pytest.mark.parametrize("seed", range(3))
def test_trend(spark, seed):
    log, days = made_log(seed), defaultdict(Counter)
    for _, loc, item, at, *_ in log:
        if at and 0 <= (at - START).days < 4:
            days[loc, item][(at - START).days] += 1
    expected = []
    for key, counts in days.items():
        rise = sum(Fraction(2 * day - 3, 10) * n for day, n in counts.items())
        expected.append((*key, sum(counts.values()), float(rise), "rising" if rise > 0 else "falling" if rise < 0 else "steady"))
    found = item_trend(frame(spark, log), "2026-04-01", 4)
    same(found, expected)
    assert all(str(r["slope"]) == "0.0" for r in found.where("trend = 'steady'").collect())


def test_regions_above_in_a_cycle(spark):
    tree = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (10, 11), (11, 12), (12, 10), (13, 10), (20, 99)],
                                 "region_oid long, parent_region_oid long")
    above = defaultdict(set)
    rows = regions_above(tree).collect()
    for region, other in rows:
        above[region].add(other)
    assert len(rows) == len(set(rows))
    assert above == {1: {1}, 2: {1, 2}, 3: {1, 2, 3}, 4: {1, 2, 3, 4}, 10: {10, 11, 12}, 11: {10, 11, 12},
                     12: {10, 11, 12}, 13: {10, 11, 12, 13}, 20: {20, 99}}


def test_top_items_per_region(spark):
    counts = count_items(frame(spark, made_log(5)))
    tree = {1: ("top", None), 2: (None, 1), 3: ("x", 4), 4: ("y", 3), 5: ("z", 77)}
    homes = {1: 3, 2: 50, 8: 5}
    expected_counts: dict = defaultdict(Counter)
    for loc, item, n in counts.collect():
        region, reached = homes.get(loc), {homes.get(loc)}
        while region in tree and tree[region][1] is not None and tree[region][1] not in reached:
            region = tree[region][1]
            reached.add(region)
        for one in reached:
            expected_counts[one][item] += n
    expected = []
    for region, items in expected_counts.items():
        name = tree[region][0] if region in tree else f"Unknown({'null' if region is None else region})"
        ranked = sorted(items.items(), key=lambda i: (-i[1], i[0] is None, i[0] or ""))[:3]
        expected += [(region, name, rank, item, n) for rank, (item, n) in enumerate(ranked, 1)]
    found = top_items_per_region(
        counts, spark.createDataFrame(list(homes.items()), "geographical_location_oid long, region_oid long"),
        spark.createDataFrame([(k, *v) for k, v in tree.items()], "region_oid long, region_name string, parent_region_oid long"), 3)
    same(found, expected)


@pytest.mark.parametrize("seed", range(3))
def test_counts_by_the_name_at_detection(spark, seed):
    rng, log = random.Random(seed), made_log(seed)
    locations = [(1, "one", 1), (1, "uno", 2), (3, "three", 3)]
    # Numbers and times disagree, some changes come twice, and some share a time.
    numbers = rng.sample(range(30), 8)
    updates = [(n, rng.choice([1, 2]), rng.choice(["N", "M", None, "uno"]), START + MINUTE * 5 * rng.choice([0, 3, 205, 290, 400])) for n in numbers]
    expected: Counter = Counter()
    for _, loc, item, at, *_ in log:
        if at:
            past = [(n, name) for n, of, name, since in updates if of == loc and since <= at]
            loaded = [(seq, name) for of, name, seq in locations if of == loc]
            name = max(past or loaded or [(0, f"Unknown({'null' if loc is None else loc})")], key=lambda c: c[0])[1]
            expected[loc, name, item] += 1
    found = item_counts_by_name(
        frame(spark, log), spark.createDataFrame(locations, "geographical_location_oid long, geographical_location string, load_seq long"),
        spark.createDataFrame(updates + updates[:3], "change_seq long, geographical_location_oid long, geographical_location string, changed_at timestamp"))
    same(found, [(*key, n) for key, n in expected.items()])
