"""Runs of repeated words, against a search that compares every word with every other one."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sightline.llm.periodic_runs import Grammar, periodic_runs, run_digest, runs


def plain_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and period of each run, by start and period."""
    smallest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        first = 0
        for i, same in enumerate(equal):
            if not same:
                if i - first + period >= max(least, 2 * period):
                    smallest.setdefault((first, i + period), period)
                first = i + 1
    return sorted(((a, b - a, p) for (a, b), p in smallest.items()), key=lambda r: (r[0], r[2]))


periodic = st.builds(lambda head, part, times, cut: head + (part * times)[:len(part) * times - cut],
                     st.lists(st.integers(1, 3), max_size=6), st.lists(st.integers(1, 3), min_size=1, max_size=8),
                     st.integers(1, 9), st.integers(0, 3))


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(periodic, max_size=4), least=st.sampled_from([2, 12]))
def test_runs_equal_a_plain_search(parts, least):
    words = sum(parts, [])
    starts, stops, periods = runs(np.array([0, *words, 4]), len(words), least)
    assert list(zip((starts - 1).tolist(), (stops - starts).tolist(), periods.tolist())) == plain_runs(words, least)


@settings(max_examples=100, deadline=None)
@given(parts=st.lists(periodic, min_size=1, max_size=4), data=st.data())
def test_agreement_of_two_places(parts, data):
    words = [0, *sum(parts, []), 4]
    x, y = data.draw(st.lists(st.integers(0, len(words) - 1), min_size=2, max_size=2, unique=True))
    grammar = Grammar(np.array(words))
    right = next(n for n in range(len(words)) if max(x, y) + n == len(words) or words[x + n] != words[y + n])
    left = next(n for n in range(len(words)) if min(x, y) - n < 0 or words[x - n] != words[y - n])
    assert grammar.agreement(np.array([x]), np.array([y]), 1).tolist() == [right]
    assert grammar.agreement(np.array([x]), np.array([y]), -1).tolist() == [left]


def test_documents(spark):
    rng = random.Random(4)
    long = " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(30_000))
    texts = [(1, "x y z " * 5 + "end"), (2, "a\tb  a\nb " * 4), (3, None), (4, ""), (5, " \n"), (6, long + " q r" * 9),
             (None, "x y z " * 5 + "end"), (1, "x y z " * 5 + "end"), (7, "a b c d e f")]
    docs = spark.createDataFrame([(k, t, "other", 5) for k, t in texts], "doc_id long, text string, runs string, n_words int")
    rows = periodic_runs(docs.repartition(3)).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts)
    assert [tuple(r) for r in found[1]["runs"]] == [(0, 15, 3)] and found[1]["collapsed"] == "x y z end"
    assert found[None][1:] == found[1][1:]
    assert [tuple(r) for r in found[2]["runs"]] == [(0, 16, 2)] and found[2]["collapsed"] == "a b"
    assert [(found[k]["n_words"], found[k]["runs"], found[k]["collapsed"]) for k in (3, 4, 5)] == [(0, [], "")] * 3
    assert found[7]["collapsed"] == "a b c d e f"
    assert (30_000, 18, 2) in [tuple(r) for r in found[6]["runs"]] and found[6]["n_words"] == 30_018
    assert periodic_runs(docs.where("false")).count() == 0


def test_digest(spark):
    docs = spark.createDataFrame([(1, "u v " * 6 + "w " * 12), (2, "one word after another")], "doc_id long, text string")
    rows = {r["doc_id"]: tuple(r)[1:] for r in run_digest(periodic_runs(docs)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[1] == (2, 0, 12, 2, 6000, sha("0,12,2\n12,12,1\n"), sha("u v w"))
    assert rows[2] == (0, None, None, None, None, sha(""), sha("one word after another"))
