"""Which tokens of two tokenizers cover the same bytes, and how often in the whole corpus.

Every text is encoded by a byte-level vocabulary (a) and by a piece vocabulary (b).
Two tokens are linked where their bytes overlap, and the places where tokens of both end
cut a text into groups. Pairs that many documents link are good translations of each
other, so each link is judged by the number of documents that hold its pair.

Documents are handled in blocks. A block keeps a compressed bitmap of its documents for
each pair of ids: the 16-bit words that are not zero. There is one such bitmap for each
binary digit of a pair's number of links in a document (``PairBitmaps``). Merged with OR,
a pair's planes tell in how many documents it is; weighted by their digits, they tell how
many links it has. Spark adds up the blocks' counts by pair and sends each block the
totals of its pairs, and the bitmaps tell which documents they belong to.

Both tokenizers begin a new token at a space between two visible characters, so texts
are encoded by the pieces between such places, and each piece once in a block.
"""

from __future__ import annotations

import gc
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.memory import returns_memory
from sightline.llm.token_files import WordTokenizer
from sightline.sources.storage import materialize

#: A block ends after so many characters or documents, or with a single longer text.
BLOCK_CHARACTERS = 1 << 21
BLOCK_DOCUMENTS = 1 << 16
#: Pieces that are encoded in one go.
ENCODED_PIECES = 1 << 13
#: Words whose ids of the byte-level vocabulary a worker remembers from one block to the next, about 45 MB.
REMEMBERED_WORDS = 300_000

_PIECES = re.compile(r"(?<=\S)(?= \S)").split
#: The place of the row that holds a block's bitmaps.
_BITMAPS = -1


def _byte_of_character() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: themselves if visible, else from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _piece_bytes(piece: str) -> bytes:
    return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()


class Tokenizers:
    """Both tokenizers, and the bytes that each of their tokens stands for."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # A block makes hundreds of thousands of lists of ids and no cycles, so searching for cycles often is in vain.
        gc.set_threshold(200_000, 50, 50)
        from sentencepiece import SentencePieceProcessor

        self.words = WordTokenizer(byte_level, REMEMBERED_WORDS, plain=True)
        self.a = self.words.tokenizer
        self.b = SentencePieceProcessor(model_file=pieces)
        known = _byte_of_character()
        entries = {i: token for token, i in self.a.get_vocab().items()}
        self.bytes_a = [bytes(known.get(c, 0x3F) for c in entries.get(i, "")) for i in range(max(entries) + 1)]
        self.bytes_b = [_piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of pieces that begin with a space. The piece vocabulary adds this space by itself."""
        a = self.words.encode(pieces)
        ids = np.frombuffer(b"".join(a), self.words.type).tolist()
        bounds = (_offsets(map(len, a)) // self.words.type.itemsize).tolist()
        return [ids[i:j] for i, j in zip(bounds, bounds[1:])], self.b.encode([p[1:] for p in pieces], num_threads=1)


@lru_cache(maxsize=1)
def tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """This process's tokenizers for two vocabulary files."""
    return Tokenizers(byte_level, pieces)


def _offsets(sizes: Iterable[int]) -> np.ndarray:
    return np.append(0, np.cumsum(np.fromiter(sizes, dtype=np.int64)))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@dataclass(frozen=True)
class AlignedPieces:
    """Pieces of text with their tokens' links.

    ``sizes`` has a row per piece: tokens of a and b, groups, and links. The links'
    pairs of ids follow each other in ``pairs`` as a * (size of vocabulary b) + b.
    ``groups`` writes each piece's groups as ``a1,a2|b1;``. A piece is not ``valid``
    if its tokens do not give back its bytes.
    """

    valid: np.ndarray
    sizes: np.ndarray
    pairs: np.ndarray
    groups: list[str]

    @classmethod
    def of(cls, pieces: list[str], known: Tokenizers) -> AlignedPieces:
        parts = [_align(pieces[i:i + ENCODED_PIECES], known) for i in range(0, len(pieces), ENCODED_PIECES)]
        return cls(np.concatenate([p.valid for p in parts]), np.concatenate([p.sizes for p in parts]),
                   np.concatenate([p.pairs for p in parts]), list(chain.from_iterable(p.groups for p in parts)))


def _align(pieces: list[str], known: Tokenizers) -> AlignedPieces:
    (a, b), valid = known.encode(pieces), np.ones(len(pieces), dtype=bool)
    text = "".join(pieces).encode()
    if any(b"".join(map(table.__getitem__, chain.from_iterable(side))) != text for side, table in ((a, known.bytes_a), (b, known.bytes_b))):
        valid = np.array([b"".join(map(known.bytes_a.__getitem__, x)) == b"".join(map(known.bytes_b.__getitem__, y)) == piece.encode()
                          for x, y, piece in zip(a, b, pieces)], dtype=bool)
        a, b = ([ids if v else [] for ids, v in zip(side, valid.tolist())] for side in (a, b))
    bounds_a, bounds_b = _offsets(map(len, a)), _offsets(map(len, b))
    ids_a, ids_b = (np.fromiter(chain.from_iterable(side), dtype=np.int64) for side in (a, b))
    # Ends of all tokens in the valid pieces' joined bytes, which are the same on both sides.
    ends_a = np.cumsum(known.sizes_a[ids_a])
    ends_b = np.cumsum(known.sizes_b[ids_b])
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    first = np.searchsorted(ends_b, np.append(0, ends_a[:-1])[:len(ends_a)], side="right")
    links = np.searchsorted(np.append(0, ends_b[:-1]), ends_a) - first
    pairs = np.repeat(ids_a * len(known.bytes_b), links) + ids_b[_ranges(first, links)]

    # Each id is written with what parts it from the next one: a comma within a side, or the side's end.
    size = max(len(known.bytes_a), len(known.bytes_b))
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[:len(g)] for g in (group_a, group_b))
    marks = np.concatenate([ids_a + size * last_a, ids_b + 2 * size * last_b])
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    names = _names(size)
    written = list(map(names.__getitem__, marks[order].tolist()))
    bounds = (bounds_a + bounds_b).tolist()
    groups = ["".join(written[i:j]) for i, j in zip(bounds, bounds[1:])]

    ends = np.append(0, group_a + 1)[bounds_a]
    sizes = np.column_stack([np.diff(bounds_a), np.diff(bounds_b), np.diff(ends), np.diff(np.append(0, np.cumsum(links))[bounds_a])])
    return AlignedPieces(valid, sizes, pairs, groups)


@lru_cache(maxsize=1)
def _names(size: int) -> list[str]:
    return [f"{i}{mark}" for mark in ",|;" for i in range(size)]


@dataclass(frozen=True)
class PairBitmaps:
    """For each pair the documents that hold it, one compressed bitmap per binary digit of its number of links.

    Entry i says that the 16 documents from 16 * ``words[i]`` on hold the pair number
    ``pairs[i]`` where ``bits[i]`` has a 1, with the digit ``planes[i]`` set in its number of links.
    """

    pairs: np.ndarray
    planes: np.ndarray
    words: np.ndarray
    bits: np.ndarray

    _TYPES = ("<u4", "u1", "<u2", "<u2")

    @classmethod
    def of(cls, pairs: np.ndarray, documents: np.ndarray, links: np.ndarray) -> PairBitmaps:
        """Bitmaps of distinct pairs and documents, by pair and document, with their numbers of links."""
        parts = []
        for plane in range(int(links.max(initial=0)).bit_length()):
            has = (links >> plane & 1).astype(bool)
            pair, document = pairs[has], documents[has]
            keys = pair * BLOCK_DOCUMENTS + (document >> 4)
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            parts.append((pair[starts], np.full(len(starts), plane), document[starts] >> 4,
                          np.bitwise_or.reduceat(1 << (document & 15), starts)))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * 4
        return cls(*(c.astype(t) for c, t in zip(columns, cls._TYPES)))

    def document_counts(self, size: int) -> np.ndarray:
        """In how many documents each of ``size`` pairs is."""
        keys = self.pairs.astype(np.int64) * BLOCK_DOCUMENTS + self.words
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)])
        merged = np.bitwise_or.reduceat(self.bits[order], starts) if len(starts) else self.bits
        return np.bincount(self.pairs[order][starts], np.bitwise_count(merged), minlength=size).astype(np.int64)

    def per_document(self, scores: np.ndarray, size: int) -> np.ndarray:
        """For each of ``size`` documents the sum over its links of their pairs' ``scores``."""
        total = np.zeros(size, dtype=np.int64)
        weighted = scores[self.pairs] << self.planes.astype(np.int64)
        for bit in range(16):
            has = np.flatnonzero(self.bits >> bit & 1)
            np.add.at(total, self.words[has].astype(np.int64) * 16 + bit, weighted[has])
        return total

    def to_bytes(self) -> bytes:
        return b"".join(c.tobytes() for c in (self.pairs, self.words, self.bits, self.planes))

    @classmethod
    def from_bytes(cls, data: bytes) -> PairBitmaps:
        n = len(data) // 9
        pairs, words, bits = (np.frombuffer(data, t, n, at * n) for t, at in (("<u4", 0), ("<u2", 4), ("<u2", 6)))
        return cls(pairs, np.frombuffer(data, "u1", n, 8 * n), words, bits)


_ALIGNED = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
    ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int64())), ("bitmaps", pa.binary())])


def _aligned_block(block: int, keys: list, texts: list[list[int]], aligned: AlignedPieces | None) -> Iterator[pa.RecordBatch]:
    """The rows of a block's documents, given as numbers of pieces, and the row with its bitmaps."""
    size = len(texts)
    document = np.repeat(np.arange(size), [len(t) for t in texts])
    piece = np.fromiter(chain.from_iterable(texts), dtype=np.int64, count=len(document))
    sizes, groups, pairs, counts, bitmaps = np.zeros((size, 4), dtype=np.int64), [""] * size, [], [], b""
    if aligned is not None:
        whole = np.ones(size, dtype=bool)
        whole[document[~aligned.valid[piece]]] = False
        for column in range(4):
            sizes[:, column] = np.bincount(document, aligned.sizes[piece, column], minlength=size)
        sizes[~whole] = 0
        groups = ["".join(map(aligned.groups.__getitem__, t))[:-1] if w else "" for t, w in zip(texts, whole.tolist())]
        kept = whole[document]
        held, times = np.unique(document[kept] * len(aligned.valid) + piece[kept], return_counts=True)
        document, piece = np.divmod(held, len(aligned.valid))
        links = aligned.sizes[piece, 3]
        pairs, number = np.unique(aligned.pairs, return_inverse=True)
        number = number[_ranges(np.append(0, np.cumsum(aligned.sizes[:, 3]))[piece], links)]
        keys_held = number * size + np.repeat(document, links)
        order = np.argsort(keys_held, kind="stable")
        keys_held, times = keys_held[order], np.repeat(times, links)[order]
        starts = np.flatnonzero(np.append(True, keys_held[1:] != keys_held[:-1])[:len(keys_held)])
        if len(starts):
            found = PairBitmaps.of(*np.divmod(keys_held[starts], size), np.add.reduceat(times, starts))
            counts, bitmaps = found.document_counts(len(pairs)), found.to_bytes()
        else:
            pairs = []
    for first in range(0, size, 1024):
        part = slice(first, min(size, first + 1024))
        n = part.stop - first
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, block)), pa.array(np.arange(first, part.stop), pa.int32()), pa.array(keys[part], pa.int64()),
             *(pa.array(sizes[part, c]) for c in range(4)), pa.array(groups[part], pa.string()),
             *(pa.nulls(n, _ALIGNED.field(c).type) for c in ("pairs", "documents", "bitmaps"))], schema=_ALIGNED)
    yield pa.RecordBatch.from_pylist([{"block": block, "place": _BITMAPS, "pairs": pairs, "documents": counts, "bitmaps": bitmaps}],
                                     schema=_ALIGNED)


@dataclass(frozen=True)
class Alignment:
    """The aligned documents, and the corpus-wide scores of their links.

    ``documents`` has a row for each input row: ``block`` and ``place``, which together
    name the row, ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``, the
    ids of each group as ``a1,a2|b1;a3|b2,b3``. ``scores`` has ``block`` and ``place``,
    ``n_best`` (links whose pair is in the most documents of all pairs with its id of a)
    and ``count_sum`` (over all links, the number of documents with their pair).
    """

    documents: DataFrame
    scores: DataFrame


def align_tokens(spark: SparkSession, docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id",
                 text: str = "text") -> Alignment:
    """Align the tokens of two tokenizers in every text of ``docs``.

    ``byte_level`` is the path of a vocabulary of the tokenizers library, ``pieces`` that
    of a sentencepiece model that puts a space before a text; the other one encodes the
    text with that space. A text that is null or empty, or that either tokenizer does
    not give back byte by byte, has no tokens and no links. Ids may be null or repeated;
    other columns are not read. The aligned documents are written to shared storage once.
    """
    @returns_memory
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = count(TaskContext.get().partitionId() << 32)
        keys, texts, waiting, number = [], [], 0, count()
        known: dict[str, int] = defaultdict(number.__next__)

        def finished() -> Iterator[pa.RecordBatch]:
            return _aligned_block(next(block), keys, texts, AlignedPieces.of(list(known), tokenizers(byte_level, pieces)) if known else None)

        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = value.as_py()
                keys.append(doc_id)
                texts.append(list(map(known.__getitem__, _PIECES(" " + value))) if value else [])
                waiting += len(value or "")
                if waiting >= BLOCK_CHARACTERS or len(keys) == BLOCK_DOCUMENTS:
                    yield from finished()
                    keys, texts, waiting, number = [], [], 0, count()
                    known = defaultdict(number.__next__)
        if keys:
            yield from finished()

    aligned = materialize(docs.select(F.col(key).cast("long"), text).mapInArrow(
        align, "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
               "pairs array<long>, documents array<long>, bitmaps binary"), spark, "aligned-tokens")
    blocks = aligned.where(F.col("place") == _BITMAPS)
    vocabulary = len(tokenizers(byte_level, pieces).bytes_b)
    held = blocks.select("block", F.explode(F.arrays_zip("pairs", "documents")).alias("p")).select("block", "p.pairs", "p.documents")
    counted = materialize(held.select(
        "block", F.col("pairs").alias("pair"), F.sum("documents").over(Window.partitionBy("pairs")).alias("documents")), spark, "pair-counts")
    # One row for each id of vocabulary a at most.
    highest = counted.groupBy(F.expr(f"pair div {vocabulary}").alias("a")).agg(F.max("documents").alias("highest"))
    judged = counted.withColumn("a", F.expr(f"pair div {vocabulary}")).join(F.broadcast(highest), "a").select(
        "block", "pair", "documents", (F.col("documents") == F.col("highest")).cast("long").alias("best"))

    def score(totals: pa.Table, bitmaps: pa.Table) -> pa.Table:
        found = PairBitmaps.from_bytes(bitmaps["bitmaps"][0].as_py())
        totals, size = totals.sort_by("pair"), (int(found.words.max(initial=0)) + 1) * 16
        best, total = (found.per_document(totals[c].to_numpy(), size) for c in ("best", "documents"))
        held_by = np.flatnonzero(total)
        return pa.table({"block": np.full(len(held_by), bitmaps["block"][0].as_py()), "place": pa.array(held_by, pa.int32()),
                         "n_best": best[held_by], "count_sum": total[held_by]})

    scores = judged.groupBy("block").cogroup(blocks.where(F.size("pairs") > 0).select("block", "bitmaps").groupBy("block")).applyInArrow(
        score, "block long, place int, n_best long, count_sum long")
    return Alignment(aligned.where(F.col("place") != _BITMAPS).drop("pairs", "documents", "bitmaps"), scores)


def alignment_digest(found: Alignment) -> DataFrame:
    """For each document its numbers of tokens, groups and links, its links' scores, and a checksum of its groups."""
    documents = found.documents.withColumn(
        "groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
    zero = F.lit(0).cast("long")
    return documents.join(found.scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
