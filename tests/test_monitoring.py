"""Unusual hours and confidence drift, against plain Python on small random logs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest

from sightline.operators.monitoring import confidence_drift, unusual_hours
from tests.frames import assert_same_rows, spark_rows
from tests.test_presence import DDL, frame, same

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
HOUR, WEEK = timedelta(hours=1), timedelta(weeks=1)


@pytest.mark.parametrize("seed", range(2))
def test_unusual_hours(spark, seed):
    rng, log = random.Random(seed), []
    for week in range(-1, 4):
        for hour in (0, 5, 167):
            for loc in (None, 1, 2):
                at = START + week * WEEK + hour * HOUR
                log += [(len(log) + i, loc, "a", at + timedelta(minutes=rng.randint(0, 59)), START, 0.5) for i in range(rng.choice([0, 2, 9, 20]))]
    log += [(10_000, 1, "a", None, START, 0.5), (10_001, 1, "a", START + 3 * WEEK, START, 0.5)]
    log = [(i, *row[1:]) for i, row in enumerate(log)]
    counts: dict = defaultdict(Counter)
    for _, loc, _, at, *_ in log:
        if loc is not None and at and START <= at < START + 3 * WEEK:
            counts[loc][(at - START) // HOUR] += 1
    expected = []
    for loc, seen in counts.items():
        for hour in range(3 * 168):
            usual = Fraction(sum(seen[(hour + w * 168) % 504] for w in (1, 2)), 2)
            if (seen[hour] - usual) ** 2 >= 9 * (usual + 1):
                expected.append((loc, START + hour * HOUR, seen[hour], float(usual)))
    assert expected and any(n == 0 for _, _, n, _ in expected)
    same(unusual_hours(frame(spark, log), "2026-03-02", weeks=3), expected)


@pytest.mark.parametrize("seed", range(2))
def test_confidence_drift(spark, seed):
    rng, sides, log = random.Random(seed), defaultdict(lambda: ([], [])), []
    for i in range(900):
        at = START + timedelta(hours=rng.randint(-5, 24 * 21 + 5))
        late = at >= START + 2 * WEEK
        loc = rng.choice([None, 1, 2, 3])
        score = rng.choice([None, 0.0, 1.0, 1.5, -1.0, 0.25, round(rng.random() ** (3 if late and loc == 1 else 1), 2)])
        if loc == 3 and late:
            score = None
        log.append((i, loc, "a", at, START, score))
        if START <= at < START + 3 * WEEK and score is not None and 0 <= score <= 1:
            sides[loc][late].append(score)
    expected = []
    for loc, (old, new) in sides.items():
        if old and new:
            share = lambda part, v: sum(x <= v for x in part) / len(part)
            distance = max(abs(share(old, v) - share(new, v)) for v in old + new)
            expected.append((loc, len(old), len(new), round(sum(old) / len(old), 9), round(sum(new) / len(new), 9), round(distance, 9),
                             distance > 1.63 * ((len(old) + len(new)) / (len(old) * len(new))) ** 0.5))
    assert len(expected) == 3
    for slots in (1, 7, 1000):
        found = confidence_drift(frame(spark, log), "2026-03-02", "2026-03-16", "2026-03-23", slots)
        assert_same_rows(spark_rows(found), expected)
    assert confidence_drift(spark.createDataFrame([], DDL), "2026-03-02", "2026-03-16", "2026-03-23").count() == 0
