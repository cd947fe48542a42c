"""Mixing the sources of a corpus to target weights.

The words of each source are laid end to end and packed into blocks of fixed
length. Every output shard draws how many of its slots go to each source from a
multinomial distribution over what the sources still owe; the draws of all
shards together meet each source's target exactly. The slots of a source are
numbered across the shards, and a pseudorandom permutation of the source's block
numbers says which block fills which slot. Slots and blocks then meet in a join
on source and block number. No block is used again before all others have been.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sightline.sources.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block. A source's share of the mix is right to within half a block.
BLOCK_WORDS = 128
#: Blocks in an output shard: about 130 million words, or a gigabyte of text.
SHARD_SLOTS = 1 << 20
#: Slots listed by one row before they are dealt out to tasks.
SLOT_RUN = 1 << 13
#: Parts in which a source is numbered, so that a large source is numbered by many tasks.
PARTS = 4096
SEED = 20_240_229


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """How many words each source gives to the mix.

    ``share`` times all words are divided by weight. No source gives more than
    ``most`` times its size; what that leaves over is divided again by weight
    among the others, until no source is above its limit.
    """
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), [i for i, size in enumerate(sizes) if size]
    while open_:
        total = sum(weights[i] for i in open_)
        over = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not over:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in over:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in over)
        open_ = [i for i in open_ if i not in over]
    return targets


def draw_shards(slots: Sequence[int], shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> list[tuple[int, int, int, int]]:
    """Rows of shard, source, first slot of the source, and number of slots drawn.

    ``slots`` holds the number of slots that each source fills in all.
    """
    rng = np.random.Generator(np.random.PCG64(seed))
    left = np.array(slots, dtype=np.int64)
    first = np.zeros_like(left)
    rows, shard = [], 0
    while left.sum():
        need = min(shard_slots, int(left.sum()))
        drawn = np.zeros_like(left)
        while need:
            owed = left - drawn
            more = np.minimum(rng.multinomial(need, owed / owed.sum()), owed)
            drawn += more
            need -= int(more.sum())
        rows += [(shard, int(s), int(first[s]), int(drawn[s])) for s in np.flatnonzero(drawn)]
        first += drawn
        left -= drawn
        shard += 1
    return rows


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each seed, at ``index``.

    Four Feistel rounds permute the next power of four; results that fall outside
    the range are permuted again until they fall inside.
    """
    index, size, seed = (np.asarray(x).astype(np.uint64) for x in (index, size, seed))
    half = np.zeros_like(size)
    while (short := (np.uint64(1) << (half * np.uint64(2))) < size).any():
        half[short] += np.uint64(1)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.copy(), np.arange(len(index))
    while len(todo):
        h, m, s = half[todo], mask[todo], seed[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(1, 5):
            x = (right + s * np.uint64(4) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((x ^ (x >> np.uint64(32))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def _block_of(slot: pd.Series, blocks: pd.Series, source: pd.Series) -> pd.Series:
    turn, index = np.divmod(slot.to_numpy(), blocks.to_numpy())
    return pd.Series(permuted(index, blocks.to_numpy(), source.to_numpy() * 1_000_003 + turn))


def _text_key(text: str, source: str) -> Column:
    return F.xxhash64(F.col(text), F.col(source), F.col(text).isNull(), F.col(source).isNull())


def plan_mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, key: str = "doc_id",
             text: str = "text", source: str = "source", block_words: int = BLOCK_WORDS,
             shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Which parts of which documents the mix takes, and how often.

    Sources in code point order, null last, get ``weights`` in turn, repeating.
    Returns two frames. The first has a row per document: ``key``, ``text_key``,
    ``source``, ``size`` (words), ``source_size`` and ``target``. The second has a
    row for each slot and each document in the slot's block: ``shard``, ``slot``,
    ``key``, ``text_key``, ``from_word`` (from 0) and ``words``.

    Rows that repeat a key, source and text count once. Documents without words
    are in the first frame only. The figures kept on the driver are one row per
    source, and one per source and output shard.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(key).alias("key"), _text_key(text, source).alias("text_key"),
                        F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = materialize(sized.distinct().withColumn("part", F.pmod("text_key", F.lit(PARTS))), spark, "mix-sizes")

    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    per_source = sorted(((r["source"], r["size"]) for r in parts.groupBy("source").agg(
        F.sum("part_size").alias("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in per_source]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    blocks = [-(-size // block_words) for size in sizes]
    slots = [min(round(t * b / s), int(most * b)) if s else 0 for t, b, s in zip(targets, blocks, sizes)]
    sources = spark.createDataFrame(
        [(name, i, size, target, n) for i, ((name, size), target, n) in enumerate(zip(per_source, targets, blocks))],
        "source string, source_no int, source_size long, target double, blocks long")

    so_far = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(so_far), F.lit(0))) \
        .withColumnsRenamed({"source": "in_source", "part": "in_part"})
    before = Window.partitionBy("source", "part").orderBy("text_key", "key").rowsBetween(Window.unboundedPreceding, -1)
    laid = (sized.withColumn("in_part_start", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(parts, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("part") == F.col("in_part")))
            .withColumn("start", F.col("part_start") + F.col("in_part_start"))
            .select("key", "text_key", "source", "size", "start"))
    named = sources.withColumnRenamed("source", "of_source")
    laid = laid.join(named, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")

    pieces = (laid.where("size > 0")
              .withColumn("block", F.explode(F.sequence(
                  F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))))
              .withColumn("from_word", F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")))
              .withColumn("words", F.least("size", (F.col("block") + 1) * block_words - F.col("start")) - F.col("from_word"))
              .select("source_no", "block", "key", "text_key", "from_word", "words"))

    drawn = spark.createDataFrame(draw_shards(slots, shard_slots, seed),
                                  "shard int, source_no int, first long, n long").join(sources, "source_no")
    runs = drawn.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / SLOT_RUN)))) \
        .repartition("shard", "source_no", "run")
    filled = (runs.withColumn("slot", F.explode(F.sequence(
                  F.col("first") + F.col("run") * SLOT_RUN,
                  F.col("first") + F.least("n", (F.col("run") + 1) * SLOT_RUN) - 1)))
              .select("shard", "source_no", "slot", _block_of("slot", "blocks", "source_no").alias("block")))
    # Spark takes the slots for as small as the runs they come from, and would broadcast them.
    taken = filled.hint("merge").join(pieces, ["source_no", "block"]) \
        .select("shard", "slot", "key", "text_key", "from_word", "words")
    return laid.select("key", "text_key", "source", "size", "source_size", "target"), taken


def mix_report(docs: DataFrame, weights: Sequence[float], **options: object) -> DataFrame:
    """One row per document: how many of its words the mix takes, repeats counted.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target`` (words that the
    document's source gives to the mix) and ``taken``. ``options`` go to ``plan_mix``.
    """
    documents, taken = plan_mix(docs, weights, **options)
    words = taken.groupBy("key", "text_key").agg(F.sum("words").alias("taken")) \
        .withColumnsRenamed({"key": "of_key", "text_key": "of_text"})
    return documents.join(words, F.col("key").eqNullSafe(F.col("of_key")) & (F.col("text_key") == F.col("of_text")),
                          "left").select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                                         F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text",
                    source: str = "source", **options: object) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document that the mix takes in whole and more than once comes back that many
    times; of a document taken in part, the taken words come back with the white
    space before them. Documents that the mix leaves out, or that have no words, are gone.
    A column ``n_chars`` is set to the new text's length.
    """
    _, taken = plan_mix(docs, weights, key=key, text=text, source=source, **options)
    uses = taken.groupBy("key", "text_key", "from_word", "words").agg(F.count("*").alias("times"))
    parts = uses.groupBy("key", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("from_word", "words", "times"))).alias("mix_parts")) \
        .withColumnsRenamed({"key": "mix_of_key", "text_key": "mix_of_text"})
    rows = docs.dropDuplicates([key, source, text]).withColumn("mix_text_key", _text_key(text, source))
    rows = rows.join(parts, F.col(key).eqNullSafe(F.col("mix_of_key")) & (F.col("mix_text_key") == F.col("mix_of_text")))
    words = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    rows = rows.withColumn("mix_words", words).withColumn("mix_pass", F.explode(F.sequence(
        F.lit(1), F.array_max(F.transform("mix_parts", lambda p: p["times"])))))
    chosen = F.filter("mix_parts", lambda p: p["times"] >= F.col("mix_pass"))
    rows = rows.withColumn(text, F.array_join(F.flatten(F.transform(
        chosen, lambda p: F.slice("mix_words", (p["from_word"] + 1).cast("int"), p["words"].cast("int")))), ""))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length(text).cast("long"))
    return rows.select(*docs.columns)
