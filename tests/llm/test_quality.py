"""Rule statistics against plain Python versions, and the forest on made-up rows with known outliers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sightline.llm.quality import IsolationForest, best_limit, fit_quality, judged, statistics, text_statistics, traits

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str) -> tuple:
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), sum(w in words[max(0, i - 32):i] for i, w in enumerate(words)))


texts = st.lists(st.sampled_from(["a", "b", "é#", "日本", " ", " ", "\n", "\t", "\r", "a b a b a b a b a b\n", " ", "$"]),
                 max_size=60).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(texts, min_size=1, max_size=5))
def test_statistics_equal_plain_counts(rows):
    encoded = [r.encode() for r in rows]
    offsets = np.append(0, np.cumsum([len(e) for e in encoded]))
    found = statistics(np.frombuffer(b"".join(encoded), dtype=np.uint8), offsets)
    assert list(zip(*(f.tolist() for f in found))) == [plain_statistics(r) for r in rows]


def test_forest_finds_outliers():
    draw = np.random.default_rng(1)
    rows = np.vstack([draw.normal(0, 1, (2000, 3)), draw.normal(9, 1, (40, 3))])
    anomaly = IsolationForest.fit(rows[:2000], rows.min(axis=0), rows.max(axis=0)).anomaly(rows)
    assert anomaly[2000:].min() > np.quantile(anomaly[:2000], 0.99)
    same = np.ones((50, 3))
    for part in (same, same[:1]):
        assert len(set(IsolationForest.fit(part, same[0], same[0]).anomaly(same))) == 1


def test_limit_mistakes_the_fewest_rows():
    assert best_limit(np.array([0.9, 0.8, 0.5, 0.4]), np.array([False, False, True, True])) == 0.65
    assert best_limit(np.array([0.9, 0.8]), np.array([True, True])) == np.inf
    # Equal values are rejected together or not at all.
    assert best_limit(np.array([0.9, 0.9, 0.9, 0.4]), np.array([False, True, True, True])) == np.inf
    assert best_limit(np.array([0.7, 0.7]), np.array([False, False])) == 0.7


def _prose(rng: random.Random, mark: str = "") -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) + mark for _ in range(rng.randint(25, 90)))


def test_junk_between_documents_is_rejected(spark):
    rng = random.Random(7)
    rows = [(i, _prose(rng, "###" if i % 10 == 0 else "")) for i in range(600)]
    odd = [(None, _prose(rng)), (1000, None), (1001, ""), (1002, "too short"), (1003, "buy this now " * 30), (1004, _prose(rng, "&&&"))]
    docs = spark.createDataFrame([(*r, 0) for r in rows + odd], "doc_id long, text string, n_words int").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(0, 300)] + [(None, 1), (5, None), (1003, 0)],
                                   "doc_id long, quality int")
    found = {r["doc_id"]: r for r in judged(text_statistics(docs), fit_quality(docs, labels)).collect()}
    assert len(found) == len(rows + odd)
    right = sum(found[i]["kept"] == (i % 10 > 0) for i in range(300, 600))
    assert right >= 295
    assert found[None]["kept"] and not found[1004]["kept"] and not found[1004]["base_failed"]
    assert all(found[i]["base_failed"] and not found[i]["kept"] for i in range(1000, 1004))


def test_without_labels_the_limits_alone_decide(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(40)))), (2, "short")], "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["doc_id"]: r["kept"] for r in judged(text_statistics(docs), model).collect()} == {1: True, 2: False}
    assert judged(text_statistics(docs.where("false")), model).count() == 0


def test_the_forest_counts_every_labelled_text(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, _prose(rng)) for i in range(700)], "doc_id long, text string").repartition(3)
    forest = fit_quality(docs, docs.selectExpr("doc_id", "1 quality")).forest
    rows = text_statistics(docs).select(*traits()).toPandas().to_numpy(dtype=float)
    assert (forest.count(rows).sum(axis=1) == 700).all()
    assert np.array_equal(forest.depths, IsolationForest.fit(rows, rows.min(axis=0), rows.max(axis=0)).depths)
