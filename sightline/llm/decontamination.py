"""Finding test items inside long documents.

Test items are grouped by size. For each group, documents are cut into windows
that overlap by half and are at most four times as long as the group's smallest
items, so an item and the window around it have a fair share of their word
shingles in common however long the document is. Items and windows are compared
by MinHash: for each of 64 orders of all shingles, by their first shingle. Pairs
that agree in any order are checked exactly: the item is contained when the window
has at least 80 % of the item's distinct shingles.

An item that is just contained agrees with its window in one order with a chance
of about a fifth, so one in a million such items goes unnoticed. Whole copies have
a chance of a quarter or more, and one in a hundred million goes unnoticed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.membership import bit_filter, may_contain
from sightline.llm.shingles import mixed, shingles, slices, words
from sightline.sources.storage import materialize

CONTAINED = 0.8
ORDERS = 64

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 31, ORDERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _size_group(shingle_count: np.ndarray) -> np.ndarray:
    """Items with 2**g to 2**(g + 1) - 1 shingles are in group g."""
    return np.frexp(np.maximum(shingle_count, 1).astype(float))[1] - 1


def _key(order: int, group: int | np.ndarray, least: np.ndarray) -> np.ndarray:
    return mixed(least.astype(np.uint64) + (np.uint64(order) << np.uint64(40)) + (np.asarray(group).astype(np.uint64) << np.uint64(52)))


def _item_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in slices(batch.column(1)):
            hashes, bounds = shingles(words(data, offsets))
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            rows = []
            for item, a, b in zip(batch.column(0)[first:last].to_pylist(), bounds[:-1], bounds[1:]):
                if b > a:
                    group = int(_size_group(np.array([b - a]))[0])
                    keys = [int(_key(k, group, (short[a:b] * _FACTORS[k]).min(keepdims=True)).view(np.int64)[0]) for k in range(ORDERS)]
                    rows.append((item, group, keys, np.unique(hashes[a:b]).view(np.int64).tolist()))
            if rows:
                item, group, keys, sets = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item, pa.int64()), pa.array(group, pa.int32()), pa.array(keys, pa.list_(pa.int64())),
                     pa.array(sets, pa.list_(pa.int64()))], ["item_id", "size_group", "keys", "item_set"])


def _windows(groups: list[int], first_bits: np.ndarray, second_bits: np.ndarray) -> object:
    """Emit the windows whose first shingle in some order may be an item's."""
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column(1)):
                hashes, bounds = shingles(words(data, offsets))
                ids, rows = batch.column(0)[first:last].to_pylist(), []
                short, sizes = (hashes >> np.uint64(32)).astype(np.uint32), np.diff(bounds)
                cuts = {}
                for group in groups:
                    half = 2 << group
                    blocks = -(-sizes // half)
                    text = np.repeat(np.arange(len(sizes)), blocks)
                    number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                    follows = np.append(text[1:] == text[:-1], False) if len(text) else np.zeros(0, bool)
                    cuts[group] = half, text, bounds[:-1][text] + number * half, follows, {}
                for order in range(ORDERS if len(short) else 0):
                    ranked = short * _FACTORS[order]
                    for group, (_, _, starts, follows, hits) in cuts.items():
                        least = np.minimum.reduceat(ranked, starts)
                        both = np.where(follows, np.minimum(least, np.append(least[1:], least[-1])), least)
                        keys = _key(order, group, both)
                        found = np.flatnonzero(may_contain(first_bits, keys))
                        for i in found[may_contain(second_bits, mixed(keys[found]))].tolist():
                            hits.setdefault(i, []).append(int(keys[i:i + 1].view(np.int64)[0]))
                for group, (half, text, starts, _, hits) in cuts.items():
                    for i, keys in hits.items():
                        end = min(starts[i] + 2 * half, bounds[text[i] + 1])
                        rows.append((ids[text[i]], group, int(starts[i] - bounds[text[i]]), keys,
                                     np.unique(hashes[starts[i]:end]).view(np.int64).tolist()))
                if rows:
                    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                        ["doc_id", "size_group", "at_word", "keys", "window_set"])
    return emit


def contained_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                    item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The test items that documents contain: ``doc_id``, ``item_id``, ``containment`` and ``at_word``.

    ``containment`` is the share of the item's distinct five-word shingles that one
    passage of the document has, 0.8 at least; ``at_word`` is where the passage's
    window begins. An item of fewer than five words is found only in a document that
    consists of it. Items without words and rows with a null id or text are not
    matched; a repeated row adds nothing.
    """
    spark = docs.sparkSession
    known = items.where(F.col(item_key).isNotNull()).select(F.col(item_key).cast("long"), F.coalesce(item_text, F.lit("")))
    tests = materialize(known.mapInArrow(
        _item_rows, "item_id long, size_group int, keys array<long>, item_set array<long>"), spark, "test-items")
    item_keys = tests.select("item_id", "size_group", F.explode("keys").alias("key"))
    groups = sorted(r[0] for r in tests.select("size_group").distinct().collect())

    def again(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(mixed(keys).view(np.int64))], ["key"])

    bits = bit_filter(item_keys, "key"), bit_filter(item_keys.select("key").mapInArrow(again, "key long"), "key")
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.coalesce(text, F.lit("")))
    windows = materialize(texts.mapInArrow(
        _windows(groups, *bits), "doc_id long, size_group int, at_word long, keys array<long>, window_set array<long>"),
        spark, "windows")
    place = ["doc_id", "size_group", "at_word"]
    pairs = windows.select(*place, F.explode("keys").alias("key")).join(
        item_keys.select("item_id", "key"), "key").select(*place, "item_id").distinct()
    share = F.size(F.array_intersect("item_set", "window_set")) / F.size("item_set")
    return (pairs.join(windows.drop("keys"), place).join(tests.select("item_id", "item_set"), "item_id")
            .withColumn("containment", share).where(F.col("containment") >= CONTAINED)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"),
                                              F.min_by("at_word", F.struct(-F.col("containment"), "at_word")).alias("at_word")))
