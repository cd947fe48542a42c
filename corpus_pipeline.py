"""From raw documents to token files for training.

Each stage takes a session, the documents that the stage before it kept, and the
folder of tables, and returns documents with the same columns. The last stage
returns where each document's tokens lie. ``run`` applies the stages in order and
writes each one's result as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import queries
from sightline.llm.decontamination import contained_items
from sightline.llm.mixing import mixed_documents
from sightline.llm.near_duplicates import near_duplicates
from sightline.llm.token_files import read_documents, write_token_files
from sightline.llm.toxicity import toxicity
from sightline.sources.storage import fresh_folder, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likelier not to be toxic, by a model fitted to the folder's labels."""
    return docs.where(toxicity("text", queries.toxicity_model(spark, sf_dir)) < 0.5)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    while name in docs.columns:
        name += "_"
    return name


def numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for each row, as ids may be missing or occur twice, and the key's name.

    The numbers depend on how the rows are dealt to tasks, so they are written down
    before anything relies on them.
    """
    key = unused_name(docs, "row_key")
    return materialize(docs.withColumn(key, F.monotonically_increasing_id()), spark, "numbered"), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, or any if none has an id."""
    rows, key = numbered(spark, docs)
    groups = near_duplicates(rows, key=key).select(F.col("doc_id").alias(key), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    first = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{key}")
    return rows.join(first, key, "left_semi").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item. Only the text decides, so its hash is the key and no copy is stored."""
    key = unused_name(docs, "text_key")
    rows = docs.withColumn(key, F.xxhash64("text"))
    leaked = contained_items(rows, queries.table(spark, sf_dir, "benchmark"), key=key).select(F.col("doc_id").alias(key))
    return rows.join(leaked.distinct(), key, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for, some documents twice and some in part."""
    return mixed_documents(docs, queries.SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to Arrow files in the shared folder and index them."""
    folder = fresh_folder(spark, "tokens")
    write_token_files(docs, folder, queries.tokenizer_file())
    return read_documents(spark, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
