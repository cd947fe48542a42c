"""Ready-made runs of the corpus operators over a folder of tables.

Each function takes a session and the folder, and returns the operator's result
over the whole table as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.alignment import align_tokens, alignment_digest
from sightline.llm.credentials import find_secrets, secret_digest
from sightline.llm.decontamination import contained_items
from sightline.llm.mixing import mix_report
from sightline.llm.near_duplicates import near_duplicates
from sightline.llm.placement import place_on_shards
from sightline.llm.privacy import find_personal_data, personal_digest
from sightline.llm.quality import fit_quality, judged, text_statistics
from sightline.llm.repeats import without_repeats
from sightline.llm.token_files import read_documents, write_token_files
from sightline.llm.toxicity import ToxicityModel, fit_sample, toxicity
from sightline.llm.vectors import nearest
from sightline.sources.storage import fresh_folder

#: Names of the shards that documents are placed on.
SHARDS = [f"shard-{i:03d}" for i in range(256)]
#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (3, 1, 2)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file that documents are encoded with, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document: ``doc_id``, ``slot`` and ``shard``."""
    return place_on_shards(table(spark, folder, "documents"), "doc_id", SHARDS).select("doc_id", "slot", "shard")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts, a checksum of the known shapes, and all spans."""
    return secret_digest(find_secrets(table(spark, folder, "documents")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes from each document."""
    return mix_report(table(spark, folder, "documents"), SOURCE_WEIGHTS)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, by the inner product of components in steps of 1/256."""
    vectors = table(spark, folder, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * 256).cast("double"))
    ).alias("embedding"))
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the token files, with a checksum of its ids."""
    out = fresh_folder(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), out, tokenizer_file())
    return read_documents(spark, out)


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing: a fifth of them, by the checksum of their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """A model fitted to labelled documents that are not held out."""
    labels = table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    return fit_sample(table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, and whether its label was held out of the training."""
    scored = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        toxicity("text", toxicity_model(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(table(spark, folder, "documents"))


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts, a checksum of what has a known shape, and all spans."""
    return personal_digest(find_personal_data(table(spark, folder, "documents")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occurred earlier."""
    return without_repeats(table(spark, folder, "documents")).drop("kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What quality rules count in each document, and whether it passes them and the forest fitted to the labels."""
    docs = table(spark, folder, "documents")
    found = judged(text_statistics(docs), fit_quality(docs, table(spark, folder, "labels")))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common these matches are."""
    return alignment_digest(align_tokens(spark, table(spark, folder, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model")))
