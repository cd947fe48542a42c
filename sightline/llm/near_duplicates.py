"""Groups of documents that share most of their word shingles.

Two documents are linked when the shingles they share are at least 80 % of those
that either has. To find the links without comparing all documents:

* Documents with equal shingle sets are one node of the graph.
* Every set is ordered from rare to frequent shingles by one order for all. Linked
  sets must share a shingle in their first fifth or so, their prefixes. A prefix
  that is longer by n - 1 shingles must share n. Each document takes the length at
  which its estimated candidates cost least, and a pair is compared only if it
  shares as many prefix shingles as the shorter of its two prefixes asks for.
* Each set has a sketch of one or two bits a shingle, which tell whether an odd number
  of shingles fell on them. Two sketches never differ in more bits than their sets do
  in shingles, so most pairs are ruled out before whole sets are brought together.
* Documents are first compared with the one leader that most of a few common prefix
  shingles name: a document with little wording of its own, as others are likeliest to be
  similar to it. This joins large groups of copies without pairing up their members.
* Only documents that are still in different groups are then paired up. A shingle that two
  prefixes share also tells how many shingles the sets can share at most, as those before it
  in one prefix only are in one set only. Pairs that cannot be similar enough are not made.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.components import connected_components
from sightline.llm.membership import bit_filter, may_contain
from sightline.llm.memory import returns_memory
from sightline.llm.shingles import mixed, shingle_sets, slices, words
from sightline.sources.storage import materialize, staged

#: Shared shingles in percent of all shingles of a pair.
SIMILARITY = 80
#: Counters for how often shingles occur, and the most shingles a pair may have to share.
COUNTER_BITS = 20
MOST_SHARED = 8
#: Cost of comparing two sets, in units of reading one entry of a prefix shingle's list.
COMPARE_COST = 20.0
#: Prefix shingles of a document that name its leader.
VOTES = 8

#: ``own`` is the share, in thousandths, of shingles that no other prefix has; ``places`` are the shingles' places in the ordered set.
PREFIXES = "node long, size int, shared int, own int, tokens array<long>, places array<int>"
SUMMARY = "doc_id long, n_shingles long, sum_a long, sum_b long, sketch array<long>, counter long, times long"


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, distinct shingles and their bounds, for ranges of a batch's rows."""
    ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
    for first, last, data, offsets in slices(batch.column(1)):
        yield ids[first:last], *shingle_sets(words(data, offsets))


def _sketches(hashes: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """For each set, the parity of the number of shingles on each of its bits. The number of words is a power of two."""
    sizes = np.diff(bounds)
    lengths = np.int64(1) << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    bit = (hashes & np.repeat(lengths * 64 - 1, sizes).astype(np.uint64)).astype(np.int64) + np.repeat(ends[:-1] * 64, sizes)
    odd = np.bincount(bit, minlength=ends[-1] * 64) & 1
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                    pa.array(np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)))


@returns_memory
def _summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's size, checksums and sketch, then rows with counts of shingles."""
    counters = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    names = ["doc_id", "n_shingles", "sum_a", "sum_b", "sketch", "counter", "times"]
    for batch in batches:
        for ids, hashes, bounds in _sets(batch):
            repeated, times = np.unique(hashes, return_counts=True)
            often = times > 1
            np.add.at(counters, (repeated[often] >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), times[often])
            sums = []
            for seed in (1, 2):
                total = np.concatenate([[0], np.cumsum(mixed(hashes, seed), dtype=np.uint64)]).astype(np.uint64)
                sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
            none = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(np.diff(bounds)), pa.array(sums[0]), pa.array(sums[1]),
                 _sketches(hashes, bounds), none, none], names)
    filled = np.flatnonzero(counters)
    none = pa.nulls(len(filled), pa.int64())
    yield pa.RecordBatch.from_arrays([none] * 4 + [pa.nulls(len(filled), pa.list_(pa.int64())), pa.array(filled), pa.array(counters[filled])], names)


def prefix_lengths(frequency: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set, how many shingles its prefix has and how many of them a partner must share.

    ``frequency`` holds the estimated frequencies of all sets' shingles, rare ones
    first within a set, which begins at ``starts``.
    """
    shortest = sizes - (sizes * SIMILARITY + 99) // 100 + 1
    total = np.concatenate([[0.0], np.cumsum(frequency)])
    best, shared = np.full(len(sizes), np.inf), np.ones(len(sizes), dtype=np.int64)
    for n in range(1, MOST_SHARED + 1):
        length = shortest + n - 1
        listed = total[np.minimum(starts + length, len(total) - 1)] - total[starts]
        cost = np.where(length <= sizes, listed * (1 + COMPARE_COST / n), np.inf)
        better = cost < best
        best[better], shared[better] = cost[better], n
    return shortest + shared - 1, shared


def _chosen(batches: Iterable[pa.RecordBatch], nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows whose ids the filter has, so that other texts are not hashed."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        yield batch.filter(pa.array(may_contain(nodes, mixed(ids.view(np.uint64)))))


def _prefixes(levels: np.ndarray, nodes: np.ndarray, common: np.ndarray | None) -> object:
    """Emit the prefixes of the chosen documents: a row per shingle, or per document with its shingles in ``common``."""
    @returns_memory
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chosen(batches, nodes):
            for ids, hashes, bounds in _sets(batch):
                sizes = np.diff(bounds)
                text = np.repeat(np.arange(len(ids)), sizes)
                level = levels[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                order = np.lexsort((hashes, level, text))
                length, shared = prefix_lengths(np.exp2(level[order].astype(float)), sizes, bounds[:-1])
                place = np.arange(len(hashes)) - bounds[:-1][text]
                keep = place < length[text]
                text, tokens = text[keep], hashes[order][keep]
                if common is None:
                    yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64))], ["token"])
                    continue
                found = may_contain(common, tokens)
                counts = np.bincount(text[found], minlength=len(ids))
                some = counts > 0
                ends = pa.array(np.concatenate([[0], np.cumsum(counts[some])]).astype(np.int32))
                own = (length - counts) * 1000 // np.maximum(sizes, 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), *(pa.array(x[some].astype(np.int32)) for x in (sizes, shared, own)),
                     pa.ListArray.from_arrays(ends, pa.array(tokens[found].view(np.int64))),
                     pa.ListArray.from_arrays(ends, pa.array(place[keep][found].astype(np.int32)))],
                    ["node", "size", "shared", "own", "tokens", "places"])
    return emit


def _full_sets(nodes: np.ndarray) -> object:
    @returns_memory
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chosen(batches, nodes):
            for ids, hashes, bounds in _sets(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    ["node", "set"])
    return emit


def _node_filter(nodes: DataFrame) -> np.ndarray:
    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(mixed(ids.view(np.uint64)).view(np.int64))], ["hash"])

    return bit_filter(nodes.mapInArrow(spread, "hash long"), "hash")


def _alike(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """``pairs`` without those whose sketches differ in more bits than similar sets do in shingles."""
    def folded(sketch: str, other: str) -> Column:
        half = (F.size(sketch) / 2).cast("int")
        return F.when(F.size(sketch) > F.size(other), F.zip_with(
            F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(sketch))

    def sketch(end: str) -> DataFrame:
        return sizes.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}"))

    apart = F.aggregate(F.zip_with(folded("sketch_a", "sketch_b"), folded("sketch_b", "sketch_a"),
                                   lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    return (pairs.join(sketch("a"), "a").join(sketch("b"), "b")
            .where(_sizes_agree("n_a", "n_b"))
            .where(apart * (100 + SIMILARITY) <= (F.col("n_a") + F.col("n_b")) * (100 - SIMILARITY))
            .select("a", "b").distinct())


def _linked(pairs: DataFrame, docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough. Sets are made for documents in likely pairs only."""
    with staged(_alike(pairs, sizes), "pairs") as likely:
        nodes = _node_filter(likely.select(F.explode(F.array("a", "b")).alias("node")))
        with staged(docs.mapInArrow(_full_sets(nodes), "node long, set array<long>"), "full-sets") as sets:
            shared = F.size(F.array_intersect("set_a", "set_b"))
            return materialize(
                likely.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
                .where(shared * 100 >= (F.size("set_a") + F.size("set_b") - shared) * SIMILARITY)
                .select("a", "b"), docs.sparkSession, "similar")


def _led(prefixes: DataFrame) -> DataFrame:
    """Pairs of a document (``a``) and its leader (``b``)."""
    mixed_tokens = F.transform("tokens", lambda t: F.struct(F.xxhash64(t).alias("order"), t.alias("token")))
    votes = prefixes.select("node", "own", F.explode(F.slice(F.array_sort(mixed_tokens), 1, VOTES)["token"]).alias("token"))
    first = F.struct("own", F.xxhash64("node").alias("order"), "node")
    leaders = votes.groupBy("token").agg(F.min(first)["node"].alias("leader"))
    return (votes.select("token", "node").join(leaders, "token")
            .groupBy("node", "leader").agg(F.count("*").alias("times"))
            .groupBy("node").agg(F.max_by("leader", F.struct("times", "leader")).alias("leader"),
                                 F.max("times").alias("times"), F.sum("times").alias("all_times"))
            .where("node <> leader and times * 2 >= all_times")
            .select(F.col("node").alias("a"), F.col("leader").alias("b")))


def _unsettled(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """The prefix shingles that documents in different groups share, a row per document."""
    listed = prefixes.join(groups, "node").select(
        "node", "label", F.posexplode(F.arrays_zip("tokens", "places")).alias("nth", "at")) \
        .select("node", "label", "nth", F.col("at.tokens").alias("token"), F.col("at.places").alias("place"))
    several = listed.groupBy("token").agg(F.min("label").alias("least"), F.max("label").alias("most")) \
        .where("least <> most").select("token")
    return (listed.select("token", "node", "nth", "place").join(several, "token")
            .join(prefixes.select("node", "size", "shared").join(groups, "node"), "node"))


def _unsettled_pairs(unsettled: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of documents in different groups whose prefixes allow them to be similar enough."""
    main = unsettled.groupBy("token", "label").agg(F.count("*").alias("n")) \
        .groupBy("token").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    unsettled = unsettled.join(main, "token")

    columns = ("node", "size", "shared", "label", "nth", "place")
    one = unsettled.where("label <> main").select("token", *[F.col(c).alias(f"{c}_a") for c in columns])
    other = unsettled.select("token", "main", *[F.col(c).alias(f"{c}_b") for c in columns])
    # Before this shingle the sets share at most the listed ones, and from it on at most what is left of either.
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))

    def enough(most_shared: Column) -> Column:
        return most_shared * (100 + SIMILARITY) >= F.col("sizes") * SIMILARITY

    return (one.join(other, "token")
            .where("label_a <> label_b and (label_b = main or node_a < node_b)")
            .where(_sizes_agree("size_a", "size_b"))
            .withColumns({"left": left, "sizes": F.col("size_a") + F.col("size_b")})
            .where(enough(F.least("nth_a", "nth_b") + F.col("left")))
            .groupBy(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
            .agg(F.count("*").alias("times"), F.min(F.least("shared_a", "shared_b")).alias("asked"),
                 F.min("left").alias("left"), F.first("sizes").alias("sizes"))
            .where("times >= asked").where(enough(F.col("times") + F.col("left") - 1)).select("a", "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    ``component_id`` is the smallest id that can be reached by links, the document's
    own included. Documents without words are linked with nothing. Rows that share
    an id are one document, linked by any of its texts. A row with a null id keeps
    its size, but takes no part and has a null component.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = rows.where("doc_id is not null")

    summary = materialize(known.mapInArrow(_summarise, SUMMARY), spark, "sets")
    levels = np.zeros(1 << COUNTER_BITS, dtype=np.int8)
    counted = summary.where("counter is not null").groupBy("counter").agg(
        F.ceil(F.log2(F.sum("times"))).cast("int").alias("level")).toPandas()
    levels[counted["counter"].to_numpy(np.int64)] = counted["level"].to_numpy(np.int64)

    sizes = summary.where("doc_id is not null").drop("counter", "times")
    same = ["n_shingles", "sum_a", "sum_b"]
    first = sizes.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    nodes = _node_filter(first.select("node"))
    common = known.mapInArrow(_prefixes(levels, nodes, None), "token long").groupBy("token").agg(
        F.count("*").alias("n")).where("n > 1")
    with staged(known.mapInArrow(_prefixes(levels, nodes, bit_filter(common, "token")), PREFIXES), "prefixes") as prefixes:
        groups = prefixes.select("node").distinct().withColumn("label", F.col("node"))
        groups = _merged(groups, _linked(_led(prefixes), known, sizes))
        with staged(_unsettled(prefixes, groups), "unsettled") as unsettled:
            groups = _merged(groups, _linked(_unsettled_pairs(unsettled), known, sizes))
    merged = first.select("node").distinct().join(groups, "node", "left").select("node", F.coalesce("label", "node").alias("label"))

    def equal(a: str) -> object:
        return F.col(a).eqNullSafe(F.col(f"of_{a}"))

    named = first.join(merged, "node").select(*[F.col(c).alias(f"of_{c}") for c in same], "label")
    found = sizes.join(named, [equal(c) for c in same], "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))
    unnamed = rows.where("doc_id is null").mapInArrow(_summarise, SUMMARY) \
        .where("n_shingles is not null").select(F.lit(None).cast("long").alias("doc_id"), "n_shingles", F.lit(None).cast("long").alias("component_id"))
    return found.unionByName(unnamed)


def _sizes_agree(a: str, b: str) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * SIMILARITY


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``label``) after joining those that ``links`` connect, under their smallest label."""
    def label(end: str) -> DataFrame:
        return groups.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}"))

    between = links.join(label("a"), "a").join(label("b"), "b").select(
        F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct()
    joined = connected_components(between).withColumnRenamed("node", "label")
    return materialize(groups.join(joined, "label", "left").select("node", F.coalesce("component", "label").alias("label")),
                       groups.sparkSession, "groups")
