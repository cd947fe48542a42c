"""Pipeline stages on documents with unusual columns, and row keys that outlast a change of parallelism."""

from __future__ import annotations

import os

from corpus_pipeline import drop_leaked, drop_near_duplicates, mix_sources, numbered
from sightline.llm.near_duplicates import near_duplicates
from sightline.sources.storage import storage_root


def test_row_keys_do_not_depend_on_later_parallelism(spark, scratch):
    spark.range(3000).selectExpr("id as doc_id", "repeat(cast(id as string), 20) as text").repartition(6).write.parquet(f"{scratch}/docs")
    rows, key = numbered(spark, spark.read.parquet(f"{scratch}/docs"))
    before = {r["doc_id"]: r[key] for r in rows.collect()}
    assert len(set(before.values())) == 3000
    setting = "spark.sql.files.maxPartitionBytes"
    earlier = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "4096")
        assert {r["doc_id"]: r[key] for r in rows.repartition(3).collect()} == before
    finally:
        spark.conf.set(setting, earlier)


def test_columns_of_any_name_come_through(spark, scratch):
    texts = {i: " ".join(f"w{i}x{k}" for k in range(40)) for i in range(4)}
    rows = [(i, t, "s", f"p{i}", 100 + i) for i, t in texts.items()] + [(9, texts[0], "s", "p9", 109)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, parts string, row_key long")
    spark.createDataFrame([(1, " ".join(texts[3].split()[5:30]))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = drop_near_duplicates(spark, docs, scratch)
    assert sorted(map(tuple, kept.collect())) == rows[:4]
    clean = drop_leaked(spark, kept, scratch)
    assert sorted(map(tuple, clean.collect())) == rows[:3]
    mixed = mix_sources(spark, clean, scratch)
    assert mixed.columns == docs.columns
    assert {(r["doc_id"], r["parts"], r["row_key"]) for r in mixed.collect()} <= {(i, f"p{i}", 100 + i) for i in range(3)}


def test_no_copies_of_texts_or_their_shingles_stay_in_storage(spark, scratch):
    shared = [f"w{k}" for k in range(60)]
    docs = spark.createDataFrame([(i, " ".join([*shared, f"own{i}"])) for i in range(6)], "doc_id long, text string")
    spark.createDataFrame([(1, " ".join(f"item{k}" for k in range(30)))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    folder = f"{storage_root(spark).removeprefix('file:')}/sightline"
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    assert {r["component_id"] for r in near_duplicates(docs).collect()} == {0}
    assert drop_leaked(spark, docs, scratch).count() == 6
    left = {name.rpartition("-")[0] for name in set(os.listdir(folder)) - before}
    assert "groups" in left
    assert not left & {"full-sets", "prefixes", "unsettled", "pairs", "numbered"}
