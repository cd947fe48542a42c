"""Property tests against a brute-force ranking written in plain Python.

Random small logs with repeated ids, NULL ids, NULL locations and NULL or
case-variant items; the Spark result must equal the brute force whatever the
row order, partitioning or salt count.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sightline.operators.ranking import collect_top_items, flatten_top_items
from sightline.plans.top_items import item_counts, top_items_per_location

DDL = ("detection_oid bigint, geographical_location_oid bigint, item_name string, "
       "detected_at timestamp, received_at timestamp, confidence double")
LOC_DDL = "geographical_location_oid bigint, geographical_location string, load_seq bigint"

ids = st.one_of(st.none(), st.integers(0, 6))
locs = st.one_of(st.none(), st.integers(0, 3))
items = st.one_of(st.none(), st.sampled_from(["a", "A", "b", " b", "c", "", "é", "é"]))
rows = st.lists(st.tuples(ids, locs, items), min_size=0, max_size=25)


def nulls_last(value):
    return (value is None, value if value is not None else 0)


def brute_counts(log):
    best = {}
    for oid, loc, item in log:
        key = (nulls_last(loc), (item is None, item or ""))
        if oid not in best or key < best[oid][0]:
            best[oid] = (key, (loc, item))
    return Counter(pair for _, pair in best.values())


def brute_ranking(log, names, x):
    per_loc = defaultdict(list)
    for (loc, item), n in brute_counts(log).items():
        per_loc[loc].append((-n, (item is None, item or ""), item))
    out = Counter()
    for loc, entries in per_loc.items():
        label = names[loc] if loc in names else f"Unknown({'null' if loc is None else loc})"
        for rank, (_, _, item) in enumerate(sorted(entries)[:max(x, 0)], start=1):
            out[(label, rank, item)] += 1
    return out


def frame(spark, log, seed):
    shuffled = list(log)
    random.Random(seed).shuffle(shuffled)
    df = spark.createDataFrame([(o, l, i, None, None, None) for o, l, i in shuffled], DDL)
    return df.repartition(1 + seed % 4)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(log=rows, x=st.integers(-1, 4), seed=st.integers(0, 100), salts=st.integers(1, 5))
def test_ranking_equals_brute_force(spark, log, x, seed, salts):
    names = {0: "P", 1: None, 2: "P"}
    dim = spark.createDataFrame([(0, "old", 0), (0, "P", 1), (1, None, 2), (2, "P", 3)], LOC_DDL)
    expected = brute_ranking(log, names, x)
    plain = top_items_per_location(frame(spark, log, seed), dim, x)
    salted = top_items_per_location(frame(spark, log, seed + 1), dim, x, salts=salts)
    replayed = top_items_per_location(frame(spark, log + log, seed + 2), dim, x)
    assert Counter(tuple(r) for r in plain.collect()) == expected
    assert Counter(tuple(r) for r in salted.collect()) == expected
    assert Counter(tuple(r) for r in replayed.collect()) == expected


@SETTINGS
@given(log=rows, seed=st.integers(0, 100))
def test_counts_and_prefix_laws(spark, log, seed):
    counts = item_counts(frame(spark, log, seed))
    got = Counter({(r[0], r[1]): r[2] for r in counts.collect()})
    assert got == brute_counts(log)
    assert sum(got.values()) == len({oid for oid, _, _ in log})
    top2 = Counter(tuple(r) for r in flatten_top_items(collect_top_items(counts, 2)).collect())
    top3 = Counter(tuple(r) for r in flatten_top_items(collect_top_items(counts, 3)).collect())
    assert not (top2 - top3)
