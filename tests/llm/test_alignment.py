"""Token alignment against a plain walk over both token lists, and pair bitmaps against counters."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightline.llm.alignment import PairBitmaps, align_tokens, alignment_digest, tokenizers

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.tuples(st.integers(0, 5), st.integers(0, 70)), st.integers(1, 9), max_size=80))
def test_bitmaps_count_documents_and_links(links):
    keys = sorted(links)
    pairs, documents = (np.array([k[i] for k in keys], dtype=np.int64) for i in (0, 1))
    made = PairBitmaps.of(pairs, documents, np.array([links[k] for k in keys], dtype=np.int64))
    found = PairBitmaps.from_bytes(made.to_bytes())
    assert found.document_counts(6).tolist() == [sum(p == i for p, _ in keys) for i in range(6)]
    scores = np.array([1, 10, 100, 1000, 10_000, 100_000])
    assert found.per_document(scores, 80).tolist() == [
        sum(int(scores[p]) * n for (p, d), n in links.items() if d == document) for document in range(80)]


def plain_links(text: str | None) -> tuple[list, list]:
    """The groups and links of a text, found by comparing all tokens' byte ranges."""
    known = tokenizers(*FILES)
    if not text:
        return [], []
    sides = []
    for ids, table in ((known.a.encode(" " + text, add_special_tokens=False).ids, known.bytes_a), (known.b.encode(text), known.bytes_b)):
        ends = np.cumsum([len(table[i]) for i in ids]).tolist()
        sides.append(list(zip(ids, [0, *ends], ends)))
        if b"".join(table[i] for i in ids) != (" " + text).encode():
            return [], []
    a, b = sides
    groups, start = [], 0
    for cut in sorted({end for *_, end in a} & {end for *_, end in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in sides))
        start = cut
    return groups, [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]


@pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="no vocabulary files")
def test_words_are_remembered_between_blocks():
    known, pieces = tokenizers(*FILES), [" remembered,", " it's", " <|endoftext|>", " na\u00efve"]
    first = known.encode(pieces)
    assert {" remembered", ",", " it"} <= known.words.known.keys()
    assert known.encode(pieces) == first
    assert first[0] == [known.a.encode(p, add_special_tokens=False).ids for p in pieces]


@pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="no vocabulary files")
def test_documents(spark):
    rng = random.Random(3)
    parts = ["the", "naïve", "日本語", "it's", "  ", "\n", "\t", "🎉", "1,234", "<|endoftext|>", "<0x41>", "</s>", "tokenization", " ", " ", " ", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 50))) for _ in range(60)] + [
        None, "", " ", "a▁b c", "same text", "same text", " leading and trailing ", "x" * 500]
    rows = [(i if i % 7 else None, t, 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int, groups string").repartition(3)
    expected, counts = [plain_links(t) for t in texts], Counter()
    for _, links in expected:
        counts.update(set(links))
    best: Counter = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    wanted = Counter()
    for (doc_id, *_), (groups, links) in zip(rows, expected):
        wanted[(doc_id, len(groups), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links),
                hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")] += 1
    found = alignment_digest(align_tokens(spark, docs, *FILES)).drop("n_a", "n_b")
    assert Counter(tuple(r) for r in found.collect()) == wanted
    assert not plain_links("a▁b c")[0] and plain_links("x" * 500)[0]


@pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="no vocabulary files")
def test_documents_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {tuple(r) for r in alignment_digest(align_tokens(spark, docs, *FILES)).collect()} == {
        (1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")}
    assert alignment_digest(align_tokens(spark, docs.where("false"), *FILES)).count() == 0
