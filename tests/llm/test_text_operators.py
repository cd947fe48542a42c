"""Operators on documents, against plain Python versions of the same rules."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_leaked, drop_near_duplicates
from sightline.llm import repeats
from sightline.llm.components import connected_components
from sightline.llm.credentials import find_secrets
from sightline.llm.decontamination import contained_items
from sightline.llm.membership import exact_filters, is_member
from sightline.llm.mixing import draw_shards, mix_report, mixed_documents, permuted, source_targets
from sightline.llm.near_duplicates import near_duplicates
from sightline.llm.placement import place_on_shards, slot_owners
from sightline.llm.privacy import find_personal_data, masked
from sightline.llm.repeats import Stretches, without_repeats
from sightline.llm.token_files import (END_ID, REMEMBERED_CHARS, WordTokenizer, documents_in, read_documents,
                                       read_sequences, write_token_files)
from sightline.llm.toxicity import fit, toxicity

SCHEMA = "doc_id long, text string, source string, slot string, spans string, n_chars long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict:
    long = words(1, 400)
    return {1: long, 2: long, 3: long.replace(" a", " b", 2), 4: long + " " + words(2, 400), 5: None, 6: "", 7: " \n\t",
            8: "One two", 9: "one TWO", 10: words(3, 60), 11: words(4, 5), 12: words(5, 30_000), 13: "é" * 150, 14: "é" * 90}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "x", "y", 0) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id", "s1", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_pairwise_comparison(docs, texts, empty):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    expected = {(i, len(sets[i]), group[i]) for i in sets} | {(None, 1, None)}
    assert {tuple(r) for r in near_duplicates(docs).collect()} == expected
    assert near_duplicates(empty).count() == 0


def test_pipeline_stages_treat_rows_without_an_id_and_repeats(spark, scratch):
    one, two, three = (words(i, 100) for i in (21, 22, 23))
    rows = [(None, one), (4, one), (4, one), (5, two), (None, three), (None, three + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted((r["doc_id"] or 0, r["text"][:200]) for r in kept) == [(0, three[:200]), (4, one[:200]), (5, two[:200])]
    spark.createDataFrame([(1, " ".join(three.split()[20:60]))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert [r["doc_id"] for r in drop_leaked(spark, docs.where("doc_id is null or doc_id = 5"), scratch).orderBy("doc_id").collect()] == [None, 5]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(10, 40)] + [(99, 98), (98, 99), (5, 5)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {**dict.fromkeys(range(10, 41), 10), 98: 98, 99: 98}


def without_repeats_by_scan(texts: dict) -> dict:
    seen, expected = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        expected[i] = bytes(b for b, g in zip(data, gone) if not g)
    return expected


def test_repeats_match_a_scan_of_all_strings(docs, texts, empty):
    found = {r["doc_id"]: bytes(r["kept"]) for r in without_repeats(docs).collect()}
    assert found == {**without_repeats_by_scan(texts), None: b"no id"}
    assert without_repeats(docs.unionByName(docs)).where("doc_id = 1 and n_removed = 0").count() == 2
    assert without_repeats(empty).count() == 0


def test_strings_at_the_start_after_an_empty_text():
    data = np.frombuffer(words(8, 200).encode()[:500], np.uint8)
    found = Stretches(data, np.array([0, 0, 500]))
    assert found.first[0] == 0 and found.last[-1] == 400 and set(found.text) == {1}


def test_repeats_after_an_empty_first_row(spark):
    passage = words(9, 60)[:150]
    rows = [(1, ""), (2, passage + words(10, 50)), (3, passage + words(11, 50))]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {1: 0, 2: 0, 3: 150}


def test_passage_in_many_surroundings(spark, monkeypatch):
    passage = words(12, 100)
    texts = {i: f"{words(100 + i, 30)} {passage} {words(200 + i, 30)}" for i in range(60)}
    everything = np.full(1 << 20, 2**64 - 1, np.uint64)
    rows = pa.record_batch([pa.array(texts), pa.array([0] * 60, pa.int32()), pa.array(texts.values())], ["doc_id", "version", "text"])
    pieces = pa.Table.from_batches(repeats._pieces(everything, everything, everything)([rows]))
    meeting = pieces.filter(pc.is_valid(pieces["piece"]))["shared"].to_pylist()
    assert len(set(meeting)) == len(meeting)
    monkeypatch.setattr(repeats, "ARRAY_PIECES", 10)
    docs = spark.createDataFrame([*texts.items(), *texts.items()], "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: bytes(r["kept"]) for r in without_repeats(docs).collect()}
    assert found == without_repeats_by_scan(texts)


def test_many_copies_of_one_string(monkeypatch):
    monkeypatch.setattr(repeats, "ARRAY_PIECES", 10)
    n = 25
    pieces = pa.table({"shared": [1] * n, "doc_id": range(n), "version": pa.array([0] * n, pa.int32()),
                       "start": pa.array([0] * n, pa.int32()), "piece": [b"x" * 100] * n})
    found = pa.Table.from_batches(repeats._match_pieces(pieces.to_batches(max_chunksize=4)))
    assert sorted(found["doc_id"].to_pylist()) == list(range(1, n))


def test_contained_items(spark, docs, texts, empty):
    inside = " ".join(texts[12].split()[20_000:20_030])
    changed = " ".join([*texts[12].split()[500:540], "other", "words"])
    items = spark.createDataFrame([(1, inside), (2, changed), (3, words(77, 30)), (4, None), (5, ""), (6, "one two"), (None, inside)],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contained_items(docs, items).collect()}
    assert found == {(12, 1), (12, 2), (8, 6), (9, 6)}
    assert contained_items(empty, items).count() == 0 == contained_items(docs, items.limit(0)).count()


def test_secrets(spark, empty):
    # Made-up credentials.
    rows = [(1, 'x password: "abc123" é token=abc'), (2, "AKIA" + "A1" * 8 + " " + "0af3" * 6), (3, None), (4, ""),
            (5, "key qZ8vT1xLw93KdPf0RmYb7u and 123456789012345678901234 and thisisjustaverylongword"), (1, "secret=token=x")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    result = [(r["doc_id"], [(s["kind"], s["start"], s["end"]) for s in r["secrets"]]) for r in found.collect()]
    assert sorted(result) == [(1, [("assign", 0, 14)]), (1, [("assign", 2, 19)]), (2, [("access", 0, 20), ("hex", 21, 45)]), (3, []),
                              (4, []), (5, [("random_text", 4, 26), ("hex", 31, 55)])]
    many = "token=abcdef " * 700
    spans = find_secrets(spark.createDataFrame([(1, many)], "doc_id long, text string")).first()["secrets"]
    assert [s["start"] for s in spans] == [13 * i for i in range(700)]
    assert find_secrets(empty).count() == 0


def test_personal_data_and_telling_words(spark, empty):
    # Made-up personal data.
    rows = [(i, f"{words(i, 20)} zorblax the a.b@mail.example.com now the end") for i in range(1, 5)]
    rows += [(i, f"{words(i, 20)} the end") for i in range(5, 15)]
    rows += [(20, "4111 1111 1111 1111 +1 (555) 010-9999 x 10.0.0.256 10.0.0.25"), (21, None), (22, ""), (None, "x@y.z")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    result = {r["doc_id"]: r["spans"] for r in found.collect()}
    assert [s["kind"] for s in result[20]] == ["ip", "card", "phone"]
    texts = dict(rows)
    assert {texts[1][s["start"]:s["end"]] for s in result[1]} == {"a.b@mail.example.com", "zorblax", "now"}
    assert result[6] == result[21] == result[22] == [] and len(result[None]) == 1
    shown = found.join(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").where("doc_id = 1") \
        .select(masked("text", "spans")).first()[0]
    assert shown.endswith("z- the [email]  the end")
    assert find_personal_data(empty).count() == 0


def test_telling_words_are_found_everywhere(spark):
    # Made-up personal data. The word is far from the address, and one document has it without the address.
    rows = [(i, f"Zorblax é {words(i, 100)} a.b@mail.example.com") for i in range(1, 6)]
    rows += [(6, "é zorblax it is, ZORBLAX"), *((i, words(i, 20)) for i in range(7, 40))]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[6]] == [("term", 0, 1), ("term", 2, 9), ("term", 17, 24)]
    assert all(("term", 0, 7) in {tuple(s) for s in found[i]} for i in range(1, 6))


def test_words_that_disclose_what_values_share(spark):
    # Made-up personal data. No address occurs twice, but "acme" goes with one domain and "reach" with any address.
    rows = [(i, f"{words(i, 20)} acme reach u{i}@one.example.com") for i in range(10)]
    rows += [(i, f"{words(i, 20)} reach u{i}@d{i}.example.com") for i in range(10, 20)]
    rows += [(i, f"{words(i, 20)} the end") for i in range(20, 100)]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    terms = {i: {t[s["start"]:s["end"]] for s in found[i] if s["kind"] == "term"} for i, t in rows}
    assert terms[3] == {"acme", "reach"} and terms[13] == {"reach"} and not terms[50]


def test_exact_filters_sort_out_mistaken_keys(spark):
    members, others = ([(i << 40) + j for i in range(1, 50)] for j in (1, 2))
    filters = exact_filters(*(spark.createDataFrame([(k,) for k in keys], "key long") for keys in (members, others)), "key")
    assert len(filters) > 1
    assert is_member(filters, np.array(members, np.uint64)).all() and not is_member(filters, np.array(others, np.uint64)).any()


def test_mix_comes_near_its_targets(spark, docs, empty):
    assert source_targets([100, 100, 0], [3, 1, 2], 1.5, 2.0) == [200.0, 100.0, 0.0]
    drawn = draw_shards([50, 0, 7], shard_slots=10)
    assert {s: sum(n for _, source, _, n in drawn if source == s) for s in (0, 2)} == {0: 50, 2: 7}
    assert sorted(permuted(range(37), [37] * 37, [5] * 37)) == list(range(37))
    rows = [(i, words(i, 50 + i), f"s{i % 3}") for i in range(90)] + [(91, None, None), (92, words(1, 900), None)]
    small = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mix_report(small, (3, 1, 2), block_words=16).collect()
    assert len(report) == 92 and all(r["taken"] <= 2 * r["size"] for r in report)
    for target in {r["target"] for r in report}:
        sources = {r["source_size"] for r in report if r["target"] == target}
        taken = sum(r["taken"] for r in report if r["target"] == target)
        assert abs(taken - target * len(sources)) <= 16 * len(sources)
    mixed = mixed_documents(small, (3, 1, 2), block_words=16)
    assert mixed.columns == small.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(r["taken"] for r in report)
    assert mix_report(empty, (3, 1, 2)).count() == 0


def test_shards_are_even_and_mostly_stay(docs, empty):
    names = [f"n{i}" for i in range(10)]
    before, after = slot_owners(names, 1009), slot_owners(names[:-1], 1009)
    assert {before.count(i) for i in range(10)} == {100, 101}
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 1009 * 0.1
    placed = place_on_shards(docs.unionByName(docs), "doc_id", names)
    assert placed.count() == 2 * docs.count()
    assert placed.where("doc_id = 1").select("shard").distinct().count() == 1
    assert place_on_shards(empty, "doc_id", names).count() == 0


def test_token_files_round_trip(spark, docs, texts, empty, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    files = write_token_files(docs, f"{scratch}/tokens", path, length=64)
    found = {doc_id: ids.tolist() for r in files.collect() for doc_id, ids in documents_in(r["file"])}
    everything = {**texts, None: "no id"}
    assert found == {i: [*plain.encode(t or "", add_special_tokens=False).ids, END_ID] for i, t in everything.items()}
    index = read_documents(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r["doc_id"] for r in index] == [None, *sorted(texts)]
    assert index[-1]["start"] + index[-1]["n_tokens"] == sum(map(len, found.values()))
    batch = read_sequences(files.first()["file"]).get_batch(0)
    assert batch.column(0).type.list_size == batch.column(1).type.list_size == 64
    write_token_files(empty, f"{scratch}/none", path)
    assert read_documents(spark, f"{scratch}/none").count() == 0


def test_long_pieces_are_encoded_but_not_remembered():
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    encoder = WordTokenizer(path)
    texts = ["short words and " + "\u65e5\u672c\u8a9e" * 500, "a" * 5000 + " short", ""]
    for text, encoded in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(encoded, "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert max(map(len, encoder.known)) <= REMEMBERED_CHARS


def test_words_are_remembered_without_what_follows_them():
    encoder = WordTokenizer(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    # Made-up mixes of what may part words or hold them together.
    parts = ["word", "na\u00efve", "it's", "'", "re", "  ", "\n", "\t", "1,234", "<|endoftext|>", "\u00a0", "\u3000", "\u1ebf", "\u200b", "(", *" " * 6]
    texts = [" word, word. word", *("".join(random.Random(i).choices(parts, k=i % 40)) for i in range(2000))]
    encoder.encode(texts[:1])
    assert set(encoder.known) == {" word", ",", "."}
    for text, encoded in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(encoded, "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_toxicity_learns_from_whole_texts():
    # Made-up words stand in for insults; they come only at the end of long texts.
    vocabulary = words(0, 500).split()
    texts = [" ".join(random.Random(i).choices(vocabulary, k=8000)) + (" you utter snotwaffle" if i % 4 == 0 else "") for i in range(40)]
    assert min(map(len, texts)) > 16_000
    model = fit(texts, [int(i % 4 == 0) for i in range(40)])
    assert b"snotwaffle" in model.toxic
    assert b"snotwaffle" not in model.ordinary


def test_toxicity_of_unseen_texts(spark):
    # Made-up words stand in for insults.
    vocabulary = words(0, 500).split()

    def sample(i: int) -> str:
        chosen = random.Random(i).choices(vocabulary, k=120)
        return " ".join([*chosen[:60], *(["grumblefuss", "you", "snotwaffle"] if i % 4 == 0 else []), *chosen[60:]])

    model = fit([sample(i) for i in range(400)], [int(i % 4 == 0) for i in range(400)])
    rows = [(i, sample(i)) for i in range(2000, 2080)] + [(1, None), (5, "")]
    scores = dict(spark.createDataFrame(rows, "id long, text string").select("id", toxicity("text", model)).collect())
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(2000, 2080)) >= 76
    assert 0 <= scores[1] == scores[5] < 0.5
    assert 0 < fit([], []).weights[-1] + 1 <= 1


def test_groups_of_texts_whose_sketches_differ_in_length(spark):
    """Sizes on both sides of 64, 128 and 256 shingles, above and below the similarity that links."""
    rows, expected = [], {}
    for size in (68, 132, 262):
        words = [f"w{size}x{i}" for i in range(size + 4)]
        for doc_id, kept in ((size * 10, size), (size * 10 + 1, size - 8), (size * 10 + 2, size * 3 // 4)):
            rows.append((doc_id, " ".join(words[:kept + 4])))
            linked = 100 * kept >= 80 * size or 100 * kept >= 80 * (size - 8)
            expected[doc_id] = size * 10 if linked else doc_id
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected
