"""Removing passages that occurred earlier in the corpus.

A byte is removed if it lies in a string of 100 bytes that also starts at an earlier
place: in a document with a smaller id, or earlier in the same document. This is
where the longest previous factor, the longest match with an earlier place, reaches
100. It is read off a suffix array: among the suffixes in order, the longest earlier
match of a suffix begins at the nearest smaller position before or after it. Suffixes
are compared on 100 bytes and, if these agree, by position. The nearest smaller
position is then the suffix's neighbour, and the match is long enough if their
100 bytes are equal.

One suffix array of the whole corpus would be far too large, so places that cannot
match are left out first:

* Each string of 100 bytes has an anchor, the piece of 32 bytes in it with the
  smallest hash. Equal strings have equal anchors. Neighbouring strings mostly share
  an anchor and form a stretch. Only stretches whose anchor occurs twice matter.
* A stretch that is equal to an earlier one is removed as a whole.
* The remaining stretches, where a repeated passage begins or ends, are cut into
  pieces whose strings share 69 bytes. Pieces with the same shared bytes go to one
  task, which builds a suffix array of their strings.
* Where very many stretches have one anchor, as at the edges of a licence text that many
  documents hold, they are cut into single strings, so that only equal strings go to
  one task. Each range of texts sends a string once, from its first place there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.membership import bit_filter, is_in, may_contain
from sightline.llm.memory import returns_memory
from sightline.llm.shingles import EXACT_VALUES, mixed, rolling, slices
from sightline.sources.storage import materialize

MATCH_BYTES = 100
ANCHOR_BYTES = 32
#: Strings of a stretch that go into one piece.
PIECE_STRINGS = 32
#: Pieces that enter one suffix array. Stretches of an anchor that has more of them are cut into single strings.
ARRAY_PIECES = 4000


class Stretches:
    """The stretches of several texts: anchors' hashes, contents' hashes, first and last strings, and texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.hash_of = rolling(data, EXACT_VALUES)
        self.anchors, self.contents = (np.zeros(0, np.uint64),) * 2
        self.first, self.last, self.text, self.at = (np.zeros(0, np.int64),) * 4
        if len(data) < MATCH_BYTES:
            return
        places = np.arange(len(data) - ANCHOR_BYTES + 1)
        grams = self.hash_of(places, places + ANCHOR_BYTES)
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
        span, width = MATCH_BYTES - ANCHOR_BYTES + 1, 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole = np.ones(len(at) + MATCH_BYTES, dtype=bool)
        for back in range(1, MATCH_BYTES):
            ends = offsets[1:] - back
            whole[ends[ends >= 0]] = False
        strings = np.flatnonzero(whole[:len(at)])
        if not len(strings):
            return
        new = np.ones(len(strings), dtype=bool)
        new[1:] = (np.diff(strings) != 1) | (np.diff(at[strings]) != 0)
        begins = np.flatnonzero(new)
        self.first, self.last = strings[begins], strings[np.append(begins[1:], len(strings)) - 1]
        self.at = at[self.first]
        self.anchors = mixed(grams[self.at])
        self.contents = self.hash_of(self.first, self.last + MATCH_BYTES)
        self.text = np.searchsorted(offsets, self.first, side="right") - 1


def _each(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Stretches]]:
    for batch in batches:
        for first, last, data, offsets in slices(batch.column(2)):
            yield batch.slice(first, last - first), data, offsets, Stretches(data, offsets)


@returns_memory
def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, _, found in _each(batches):
        yield pa.RecordBatch.from_arrays([pa.array(found.anchors.view(np.int64))], ["anchor"])


def _stretches(repeated: np.ndarray) -> object:
    @returns_memory
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, offsets, found in _each(batches):
            keep = np.flatnonzero(may_contain(repeated, found.anchors))
            text = found.text[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.anchors[keep].view(np.int64)), pa.array(found.contents[keep].view(np.int64)),
                 rows.column(0).take(pa.array(text)), rows.column(1).take(pa.array(text)),
                 pa.array((found.first[keep] - offsets[text]).astype(np.int32)),
                 pa.array((found.last[keep] - offsets[text]).astype(np.int32) + MATCH_BYTES)],
                ["anchor", "content", "doc_id", "version", "start", "stop"])
    return emit


def _place_keys(contents: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mixed(contents ^ mixed(doc_ids.astype(np.int64).view(np.uint64) + (starts.astype(np.uint64) << np.uint64(32))))


@returns_memory
def _first_places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, doc_ids, starts = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        keys = _place_keys(contents.view(np.uint64), doc_ids, starts)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["place"])


def _single_strings(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, found: Stretches, own: np.ndarray) -> pa.RecordBatch:
    """The strings of some stretches, each as a piece. One with an earlier copy among them has a null piece."""
    counts = found.last[own] - found.first[own] + 1
    text = np.repeat(found.text[own], counts)
    first = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(found.first[own], counts)
    hashes = found.hash_of(first, first + MATCH_BYTES)
    doc_ids, versions = (rows.column(i).to_numpy(zero_copy_only=False)[text] for i in (0, 1))
    start = first - offsets[text]
    order = np.lexsort((start, versions, doc_ids, hashes))
    hashes, doc_ids, versions, start, first = (x[order] for x in (hashes, doc_ids, versions, start, first))
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    least = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    copy = (doc_ids != doc_ids[least]) | (versions != versions[least]) | (start != start[least])
    # Copies need not meet, so they are spread by their place.
    shared = np.where(copy, _place_keys(hashes, doc_ids, start), mixed(hashes))
    keep, raw = np.flatnonzero(new | copy), data.tobytes()
    pieces = [None if c else raw[a:a + MATCH_BYTES] for a, c in zip(first[keep].tolist(), copy[keep].tolist())]
    return pa.RecordBatch.from_arrays(
        [pa.array(shared[keep].view(np.int64)), pa.array(doc_ids[keep], pa.int64()), pa.array(versions[keep], pa.int32()),
         pa.array(start[keep].astype(np.int32)), pa.array(pieces, pa.binary())], ["shared", "doc_id", "version", "start", "piece"])


def _pieces(anchors: np.ndarray, places: np.ndarray, crowded: np.ndarray) -> object:
    """Cut the stretches at the wanted places into pieces, counted from their anchors, or into strings at crowded anchors."""
    @returns_memory
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets, found in _each(batches):
            doc_ids = rows.column(0).to_numpy(zero_copy_only=False)[found.text]
            wanted = may_contain(places, _place_keys(found.contents, doc_ids, found.first - offsets[found.text]))
            wanted &= may_contain(anchors, found.anchors)
            single = wanted & may_contain(crowded, found.anchors)
            if single.any():
                yield _single_strings(rows, data, offsets, found, np.flatnonzero(single))
            keep = np.flatnonzero(wanted & ~single)
            nearest, farthest = ((found.at - x)[keep] // PIECE_STRINGS for x in (found.last, found.first))
            counts = farthest - nearest + 1
            of = np.repeat(keep, counts)
            number = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(nearest, counts)
            end = found.at[of] - number * PIECE_STRINGS
            first = np.maximum(found.first[of], end - PIECE_STRINGS + 1)
            stop = np.minimum(found.last[of], end) + MATCH_BYTES
            shared = mixed(found.hash_of(end, end - PIECE_STRINGS + 1 + MATCH_BYTES) + number.astype(np.uint64))
            raw, text = data.tobytes(), found.text[of]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shared.view(np.int64)), rows.column(0).take(pa.array(text)), rows.column(1).take(pa.array(text)),
                 pa.array((first - offsets[text]).astype(np.int32)),
                 pa.array([raw[a:b] for a, b in zip(first.tolist(), stop.tolist())], pa.binary())],
                ["shared", "doc_id", "version", "start", "piece"])
    return emit


def has_earlier_match(strings: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For rows of equally long byte strings, whether the string also starts at a smaller position."""
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), dtype=np.uint8)
    padded[:, :strings.shape[1]] = strings
    columns = padded.view(">u8").astype(np.uint64)
    order = np.lexsort((positions, *columns.T[::-1]))
    before, after = order[:-1], order[1:]
    longest = np.zeros(len(strings), dtype=bool)
    longest[after] = (columns[before] == columns[after]).all(axis=1) & (positions[before] < positions[after])
    # A string equal to its neighbour at the same position has the neighbour's match.
    for i in np.flatnonzero((columns[before] == columns[after]).all(axis=1) & (positions[before] == positions[after])):
        longest[order[i + 1]] = longest[order[i]]
    return longest


@returns_memory
def _match_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the strings that have an earlier match, for pieces sorted by shared bytes and place."""
    def matched(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        pieces = table["piece"].to_pylist()
        counts = np.array([len(p) for p in pieces]) - MATCH_BYTES + 1
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        of = np.repeat(np.arange(len(pieces)), counts)
        within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        begins = np.cumsum(counts + MATCH_BYTES - 1) - counts - MATCH_BYTES + 1
        strings = np.lib.stride_tricks.sliding_window_view(data, MATCH_BYTES)[begins[of] + within]
        start = table["start"].to_numpy()[of] + within
        documents = np.stack([table["doc_id"].to_numpy(), table["version"].to_numpy()])
        document = np.unique(documents, axis=1, return_inverse=True)[1].reshape(-1)
        found = has_earlier_match(strings, (document[of].astype(np.int64) << 32) + start)
        chosen = of[found]
        return pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks().take(pa.array(chosen)), table["version"].combine_chunks().take(pa.array(chosen)),
             pa.array(start[found].astype(np.int32)), pa.array(start[found].astype(np.int32) + MATCH_BYTES)],
            ["doc_id", "version", "start", "stop"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        copies = batch.filter(batch.column(4).is_null())
        if len(copies):
            stops = pa.array(copies.column(3).to_numpy() + np.int32(MATCH_BYTES))
            yield pa.RecordBatch.from_arrays([*copies.columns[1:4], stops], ["doc_id", "version", "start", "stop"])
        waiting.append(batch.filter(batch.column(4).is_valid()))
        table = pa.Table.from_batches(waiting)
        if len(table) >= ARRAY_PIECES:
            shared = table["shared"].to_numpy()
            done = int(np.flatnonzero(np.append(True, shared[1:] != shared[:-1]))[-1])
            cuts = np.flatnonzero(np.append(True, shared[1:done] != shared[:done - 1])) if done else np.zeros(0, np.int64)
            at = 0
            while at < done:
                later = cuts[cuts >= at + ARRAY_PIECES]
                end = int(later[0]) if len(later) else done
                yield matched(table.slice(at, end - at))
                at = end
            table = table.slice(done)
            if len(table) >= ARRAY_PIECES and all(len(p) == MATCH_BYTES for p in table["piece"].to_pylist()):
                # Copies of one string: later ones need only its first place.
                yield matched(table)
                table = table.slice(0, 1)
            waiting = table.to_batches()
    if waiting and sum(map(len, waiting)):
        yield matched(pa.Table.from_batches(waiting))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``version``, ``start`` and ``stop`` of passages with an earlier copy; they may overlap.

    Places are byte offsets in the UTF-8 text. ``version`` is a checksum of the text,
    which tells texts apart that share an id; they count as one document with the
    texts in the order of their checksums. Exact repeats of a row count once. Rows
    with a null id, and null and short texts, have no passages and match nothing.
    """
    spark = docs.sparkSession
    rows = (docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
            .select(F.col(key).cast("long").alias("doc_id"), text_version(text).alias("version"), F.col(text).alias("text")))
    place = "doc_id long, version int, start int"
    repeated = rows.mapInArrow(_anchors, "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    stretches = materialize(rows.mapInArrow(
        _stretches(bit_filter(repeated, "anchor")), f"anchor long, content long, {place}, stop int"), spark, "stretches")
    contents = materialize(stretches.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "version", "start")).alias("first"), F.count("*").alias("n")), spark, "contents")
    copies = (stretches.join(contents.where("n > 1").select("content", "first"), "content")
              .where(F.struct("doc_id", "version", "start") > F.col("first")).select("doc_id", "version", "start", "stop"))
    several = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("n").alias("stretches")).where("contents > 1")
    crowded = several.where(F.col("stretches") > ARRAY_PIECES)
    places = contents.join(several, "anchor").select("content", "first.doc_id", "first.start").mapInArrow(_first_places, "place long")
    pieces = rows.mapInArrow(_pieces(bit_filter(several, "anchor"), bit_filter(places, "place"), bit_filter(crowded, "anchor")),
                             f"shared long, {place}, piece binary")
    partly = pieces.repartition("shared").sortWithinPartitions("shared", "doc_id", "version", "start").mapInArrow(_match_pieces, f"{place}, stop int")
    return copies.unionByName(partly)


def text_version(text: str) -> object:
    return F.pmod(F.xxhash64(text), F.lit(2**31 - 1)).cast("int")


@returns_memory
def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch.column(i).to_pylist() for i in range(3))):
            data, merged = (text or "").encode("utf-8"), []
            for span in sorted((s["start"], s["stop"]) for s in spans or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((doc_id, len(data), len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                                         [pa.array([], k) for k in kinds], names)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    ``n_spans`` counts the removed runs of bytes, and ``kept`` is the rest. A run may
    begin or end inside a character, so ``kept`` is binary. See ``repeated_passages``
    for null ids, null texts and repeated rows.
    """
    spans = materialize(repeated_passages(docs, key, text).groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")), docs.sparkSession, "repeats")
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), text_version(text).alias("version"))
    # Only documents that may have such passages are dealt out anew to meet them.
    marked = F.xxhash64("doc_id", "version")
    affected = is_in(bit_filter(spans.select(marked.alias("hash")), "hash"), marked)
    cut = rows.where(affected).join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
    whole = rows.where(~affected).select("doc_id", "text", F.lit(None).cast(cut.schema["spans"].dataType).alias("spans"))
    return cut.unionByName(whole).mapInArrow(
        _kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
