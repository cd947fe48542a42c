"""Token ids in Arrow files of equal-length sequences.

The documents' ids, each document followed by an end id, form one stream in
``doc_id`` order. The stream is cut into sequences of fixed length and written as
Arrow files, one per range of documents. Each file has these columns:

* ``ids``: fixed-size list of unsigned 16-bit token ids
* ``mask``: fixed-size list of booleans, false only for the padding that fills a
  file's last sequence
* ``doc_ids`` and ``doc_ends``: for each document that ends in the sequence, its id
  and the position after its last token

Because all sequences have one length and buffers are not compressed, a reader
that maps a file into memory finds any sequence by its number without copying
or decoding. A table of files (``files``) lies beside them as Parquet.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_LENGTH = 2048
#: Sequences in a record batch: 1 MB of ids.
BATCH_SEQUENCES = 256
#: Id that ends each document.
END_ID = 0
#: Words whose ids a worker remembers, about 90 MB, and the most characters that such a word has.
REMEMBERED_WORDS = 500_000
REMEMBERED_CHARS = 32

#: Bytes of text that are encoded in one go, unless a single text is longer, and words that are joined for it.
ENCODED_BYTES = 1 << 22
JOINED_WORDS = 512

_SPACE = 0x20
#: Letters, digits, other ASCII characters, and bytes of all other characters.
_LETTER, _DIGIT, _OTHER, _LONG = range(4)
_KINDS = np.array([_LONG if b > 127 else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _OTHER for b in range(256)], dtype=np.uint8)
#: Whether a space belongs to what follows it, by the next two bytes: not if they begin another white-space character.
_JOINS_SPACE = np.ones((256, 256), dtype=bool)
_JOINS_SPACE[:_SPACE + 1] = False
for _first, _second in ((0xC2, 0x85), (0xC2, 0xA0), (0xE1, 0x9A), (0xE1, 0xA0), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80)):
    _JOINS_SPACE[_first, _second] = False


def words_apart(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts into words that byte-level BPE encodes by themselves, and tell where each text's words begin.

    Before it merges anything, it splits a text before a space that a visible
    character follows, and where a run of letters or of digits ends, whatever stands
    around these places.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    cut = np.zeros(len(data) + 1, dtype=bool)
    spaces = np.flatnonzero(data[:-1] == _SPACE)
    cut[spaces] = _JOINS_SPACE[data[spaces + 1], data[np.minimum(spaces + 2, len(data) - 1)]]
    kinds = _KINDS[data]
    cut[1:-1] |= (kinds[:-1] != kinds[1:]) & (kinds[:-1] < _OTHER) & (kinds[1:] < _LONG)
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    return words, np.searchsorted(cuts, offsets)


def encode_joined(tokenizer: Tokenizer, sizes: np.ndarray, words: list[str]) -> list[list[int]]:
    """The ids of each word. Those that begin with a space and a visible character are joined, which is faster.

    ``sizes`` has the number of bytes that each id stands for, which tells the words' ids apart.
    """
    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    found: list[list[int] | None] = [None] * len(words)
    joined = [i for i, w in enumerate(words) if w[0] == " " and not w[1:2].isspace() and len(w) > 1]
    for first in range(0, len(joined), JOINED_WORDS):
        places = joined[first:first + JOINED_WORDS]
        ids = encode(["".join([words[i] for i in places])])[0]
        ends, stops = np.cumsum(sizes[ids]), np.cumsum([len(words[i].encode()) for i in places])
        after = np.searchsorted(ends, stops) + 1
        # A vocabulary that lacks some bytes leaves them out.
        if after[-1] == len(ids) and (ends[after - 1] == stops).all():
            bounds = after.tolist()
            for i, start, stop in zip(places, [0, *bounds], bounds):
                found[i] = ids[start:stop]
    left = [i for i, ids in enumerate(found) if ids is None]
    for first in range(0, len(left), JOINED_WORDS):
        places = left[first:first + JOINED_WORDS]
        for i, ids in zip(places, encode([words[i] for i in places])):
            found[i] = ids
    return found


def bytes_per_id(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes each id stands for. Byte-level vocabularies write every byte as one character."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes


class WordTokenizer:
    """Encodes texts word by word and remembers the words' ids.

    Most words come again and again. Longer ones, as in scripts without spaces, are
    encoded each time and never remembered. Texts that hold one of the vocabulary's
    special tokens are encoded as a whole, unless these count as ``plain`` text.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS, plain: bool = False) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.sizes = bytes_per_id(self.tokenizer)
        self.type = np.dtype("<u2" if len(self.sizes) <= 1 << 16 else "<u4")
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """The ids of each text as little-endian numbers: of 16 bits, or of 32 if the vocabulary needs them (``type``)."""
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts
        words, bounds = words_apart(texts)
        coded = words.dictionary_encode()
        ids = self._ids(coded.dictionary.cast(pa.large_string()).to_pylist())
        numbers = coded.indices.to_numpy()
        found = [b"".join(map(ids.__getitem__, numbers[i:j].tolist())) for i, j in zip(bounds.tolist(), bounds[1:].tolist())]
        for special in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)).tolist():
                found[i] = self._packed(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids)
        return found

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        if len(self.known) > self.remembered // 2:
            # Words that come again soon move on to the new half; the others are forgotten next time.
            self.known, self.older = {}, self.known
        found = [self.known.get(w) or self.older.get(w) for w in words]
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, encode_joined(self.tokenizer, self.sizes, [words[i] for i in new])):
            found[i] = self._packed(ids)
        self.known.update((w, ids) for w, ids in zip(words, found) if len(w) <= REMEMBERED_CHARS)
        return found

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.type.itemsize == 2 else 'I'}", *ids)


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """This worker's tokenizer for the vocabulary file ``path``."""
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _tokenizers:
        made = WordTokenizer(path)
        if made.type.itemsize > 2:
            raise ValueError("ids of this vocabulary do not fit 16 bits")
        _tokenizers[path] = made
    return _tokenizers[path]


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` (``key``, ``text``) in parts of limited size."""
    number = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64) // ENCODED_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(batch)]
    return (batch.slice(i, j - i) for i, j in zip(bounds, bounds[1:]) if j > i)


def _schema(length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32()))])


class SequenceWriter:
    """Appends documents to one file, a full batch of sequences at a time."""

    def __init__(self, sink: pa.NativeFile, length: int) -> None:
        self.length, self.schema = length, _schema(length)
        self.out = pa.ipc.new_file(sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.waiting = self.written = 0
        self.ends: list[tuple[int | None, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.waiting += len(ids)
        self.ends.append((doc_id, self.waiting))
        if self.waiting >= self.length * BATCH_SEQUENCES:
            self._write(self.waiting // self.length)

    def _write(self, sequences: int) -> None:
        ids = np.concatenate(self.ids)
        for first in range(0, sequences, BATCH_SEQUENCES):
            n = min(BATCH_SEQUENCES, sequences - first)
            start, stop = first * self.length, (first + n) * self.length
            values = np.zeros(n * self.length, dtype=np.uint16)
            part = ids[start:stop]
            values[:len(part)] = part
            ended = [(d, e - start) for d, e in self.ends if start < e <= stop]
            rows = np.array([(e - 1) // self.length for _, e in ended], dtype=np.int64)
            offsets = pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, x) for x in (
                pa.array([d for d, _ in ended], pa.int64()),
                pa.array([e - r * self.length for (_, e), r in zip(ended, rows.tolist())], pa.int32()))]
            self.out.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(values), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(n * self.length) < len(part)), self.length),
                *lists], schema=self.schema))
        done = sequences * self.length
        self.ids, self.ends = [ids[done:]], [(d, e - done) for d, e in self.ends if e > done]
        self.waiting = max(0, self.waiting - done)

    def close(self) -> None:
        if self.waiting:
            self._write(-(-self.waiting // self.length))
        self.out.close()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!//)", "file:///", path)) if "://" in path or path.startswith("file:") \
        else (fs.LocalFileSystem(), path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode ``docs`` and write them to the new folder ``folder``; return the table of files.

    ``folder`` must be reachable by all executors. ``tokenizer`` is the path of a
    vocabulary file of the tokenizers library. A null text counts as empty, so each
    document has at least its end id; null ids come first, and rows that share an id
    are ordered by their text. A task that runs twice writes two files, of which
    the table names one.

    The table has a row per file: ``file``, ``part`` (the order of the files),
    ``documents`` and ``tokens``.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = word_tokenizer(tokenizer), TaskContext.get().partitionId()
        writer, documents, tokens, sink = None, 0, 0, None
        path = f"{folder}/part-{number:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for doc_id, encoded in chain.from_iterable(
                    zip(part.column(0).to_pylist(), encoder.encode(part.column(1))) for part in _parts(batch)):
                if writer is None:
                    system, local = _open(path)
                    system.create_dir(local.rpartition("/")[0], recursive=True)
                    sink = system.open_output_stream(local)
                    writer = SequenceWriter(sink, length)
                ids = np.append(np.frombuffer(encoded, dtype="<u2"), np.uint16(END_ID))
                writer.add(doc_id, ids)
                documents, tokens = documents + 1, tokens + len(ids)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [path], "part": pa.array([number], pa.int32()),
                                              "documents": [documents], "tokens": [tokens]})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    files = (rows.repartitionByRange("key").sortWithinPartitions("key", "text")
             .mapInArrow(write, "file string, part int, documents long, tokens long"))
    files.write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_sequences(file: str) -> pa.ipc.RecordBatchFileReader:
    """Open a token file. Local files are mapped into memory, and their sequences are not copied."""
    system, path = _open(file)
    return pa.ipc.open_file(pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path))


def documents_in(file: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a token file in order, each with its ids."""
    reader, begun = read_sequences(file), []
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        ids = batch.column(0).values.to_numpy()
        length, at = batch.column(0).type.list_size, 0
        for row, (doc_ids, ends) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
            for doc_id, end in zip(doc_ids, ends):
                stop = row * length + end
                yield doc_id, np.concatenate([*begun, ids[at:stop]])
                begun, at = [], stop
        begun.append(ids[at:])


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the token files in ``folder``.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32``, the checksum of the ids as little-endian
    32-bit numbers.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for doc_id, ids in documents_in(file):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("file", "first").repartition("file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
