"""Finding personal data, and the wording that gives it away.

Mail addresses, IP addresses, card numbers and phone numbers are found by their
shape. Masking them is not enough where the words around them are telling: if most
documents with an unusual word also mention one address, the word discloses the
address. A word may also disclose a part that many values share, such as a mail domain
or the first digits of a number, or that there is a value of some kind. All these are
called entities here.

The corpus says how many documents have a word, an entity, and both. A word is telling
if it gives away a good part of the information that an entity holds, and if the corpus
bears this out: the information that the two have in common, summed over all documents,
must exceed what it takes to name one of all pairs of documents. Telling words are
reported in all documents, also in those without the entity, so that they can be
generalised or removed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sightline.llm.membership import bit_filter, exact_filters, is_member, may_contain
from sightline.llm.shingles import mixed, slices, words
from sightline.sources.storage import materialize

KINDS = ("email", "ip", "card", "phone")
#: A word discloses an entity if it gives away at least this share of the entity's information.
DISCLOSED = 0.5
#: Pairs of entities and words that are summed in one go.
PAIRS_AT_ONCE = 1_000_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs: a number that does not go on as an address is not tried again from its other digits.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the personal data in ``text``, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return found


def _entities(text: str, kind: str, start: int, end: int) -> tuple[str, ...]:
    """What a word may disclose about a protected value: its kind, the part it shares with others, and the value.

    The shared part is a mail domain, the first three parts of an IP address, the six
    digits of a card's issuer, or a phone number without its last seven digits.
    """
    value = text[start:end]
    if kind == "email":
        value = value.lower()
        shared = value.partition("@")[2]
    elif kind == "ip":
        shared = value.rpartition(".")[0]
    else:
        value = _NO_DIGIT.sub("", value)
        shared = value[:6] if kind == "card" else value[:-7]
    return kind, f"{kind}:{shared}:", f"{kind}={value}"


def _hashes(values: list[str]) -> np.ndarray:
    """Each value's hash as a word of its own."""
    encoded = pa.array(values, pa.string())
    hashes = [words(data, offsets).hashes for _, _, data, offsets in slices(encoded)]
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def _found_entities(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and hash of each entity in ``texts``, once per text."""
    own = [sorted({e for span in personal_spans(t) for e in _entities(t, *span)}) if t else [] for t in texts]
    return np.repeat(np.arange(len(own)), [len(e) for e in own]), _hashes([e for entities in own for e in entities])


def _count_entities(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each entity, how many of a batch's documents have it."""
    for batch in batches:
        hashes, times = np.unique(_found_entities(batch.column(0).to_pylist())[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times)], ["entity", "entity_documents"])


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and hash of each distinct word of the texts, in order of the texts."""
    found = words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(found.bounds))
    first = np.sort(np.unique(found.hashes ^ mixed(text.astype(np.uint64)), return_index=True)[1])
    return text[first], found.hashes[first]


def _pair_words(recurring: np.ndarray) -> object:
    """For each recurring entity and each word, how many documents have both, summed over part of a batch."""
    def summed(entities: list[np.ndarray], terms: list[np.ndarray]) -> pa.RecordBatch:
        entity, word = np.concatenate(entities), np.concatenate(terms)
        _, first, times = np.unique(word ^ mixed(entity), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(entity[first].view(np.int64)), pa.array(word[first].view(np.int64)), pa.array(times)], ["entity", "word", "both"])

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, entities = _found_entities(batch.column(0).to_pylist())
            keep = may_contain(recurring, entities)
            having, bounds = np.unique(text[keep], return_index=True)
            own = np.split(entities[keep], bounds[1:])
            waiting: tuple[list, list] = ([], [])
            size = 0
            for first, last, data, offsets in slices(batch.column(0).take(pa.array(having))):
                of, terms = _distinct_words(data, offsets)
                cuts = np.searchsorted(of, np.arange(last - first + 1))
                for i in range(last - first):
                    for entity in own[first + i]:
                        waiting[1].append(terms[cuts[i]:cuts[i + 1]])
                        waiting[0].append(np.full(len(waiting[1][-1]), entity))
                        size += len(waiting[1][-1])
                        if size >= PAIRS_AT_ONCE:
                            yield summed(*waiting)
                            waiting, size = ([], []), 0
            if size:
                yield summed(*waiting)
    return pair


def _count_words(wanted: np.ndarray) -> object:
    """For each wanted word, how many documents of a batch have it."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: Counter = Counter()
            for _, _, data, offsets in slices(batch.column(0)):
                found = _distinct_words(data, offsets)[1]
                hashes, times = np.unique(found[may_contain(wanted, found)], return_counts=True)
                totals.update(dict(zip(hashes.view(np.int64).tolist(), times.tolist())))
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.int64())],
                                             ["word", "word_documents"])
    return count


def _clear(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[str, int, int]]) -> np.ndarray:
    """Which of the places from ``starts`` to ``ends`` touch none of the spans."""
    if not spans:
        return np.ones(len(starts), dtype=bool)
    begins, stops = np.array(sorted(s[1:] for s in spans)).T
    reach = np.concatenate([[0], np.maximum.accumulate(stops)])
    return reach[np.searchsorted(begins, ends)] <= starts


def _find(telling: list[np.ndarray]) -> object:
    """Personal data and all places of telling words."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out = batch.column(1), []
            for first, last, data, offsets in slices(texts):
                found = words(data, offsets)
                keep = np.flatnonzero(is_member(telling, found.hashes))
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                cuts = np.searchsorted(keep, found.bounds)
                for i, text in enumerate(texts.slice(first, last - first).to_pylist()):
                    spans = personal_spans(text or "")
                    own = keep[cuts[i]:cuts[i + 1]]
                    starts, ends = (characters[x[own]] - characters[offsets[i]] for x in (found.starts, found.stops))
                    clear = _clear(starts, ends, spans)
                    spans += [("term", a, b) for a, b in zip(starts[clear].tolist(), ends[clear].tolist())]
                    out.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], ["doc_id", "spans"])
    return find


def _discloses(both: Column, entity: Column, word: Column, documents: int, disclosed: float) -> Column:
    """Whether a word discloses an entity, from the numbers of documents with both, the entity, the word, and of all."""
    def bits(found: Column, having: Column, of: Column) -> Column:
        return F.when(found > 0, found * F.log2(found * float(documents) / (having * of.cast("double")))).otherwise(0.0)

    without_entity, without_word = documents - entity, documents - word
    common = (bits(both, entity, word) + bits(entity - both, entity, without_word)
              + bits(word - both, without_entity, word) + bits(without_word - entity + both, without_entity, without_word))
    given = F.log2(both * float(documents) / (entity * word.cast("double")))
    return (given > 0) & (given >= disclosed * F.log2(documents / entity)) & (common > 2 * math.log2(max(documents, 1)))


def telling_words(texts: DataFrame, disclosed: float = DISCLOSED) -> tuple[DataFrame, DataFrame]:
    """Hashes of the words of the column ``text`` that disclose an entity, and of other words that were considered."""
    spark = texts.sparkSession
    entities = materialize(texts.mapInArrow(_count_entities, "entity long, entity_documents long").groupBy("entity").agg(
        F.sum("entity_documents").alias("entity_documents")).where("entity_documents > 1"), spark, "entities")
    documents = texts.count()

    def telling_if(word_documents: str) -> Column:
        return _discloses(F.col("both"), F.col("entity_documents"), F.col(word_documents), documents, disclosed)

    # A word is in no fewer documents than it shares with the entity. If it would not be telling even then, it need not be counted.
    pairs = materialize(
        texts.mapInArrow(_pair_words(bit_filter(entities, "entity")), "entity long, word long, both long")
        .groupBy("entity", "word").agg(F.sum("both").alias("both")).where("both > 1").join(entities, "entity")
        .where(telling_if("both")), spark, "word-entities")
    counts = materialize(texts.mapInArrow(_count_words(bit_filter(pairs, "word")), "word long, word_documents long")
                         .groupBy("word").agg(F.sum("word_documents").alias("word_documents")), spark, "word-counts")
    telling = materialize(pairs.join(counts, "word").where(telling_if("word_documents"))
                          .select("word").distinct(), spark, "telling-words")
    return telling, counts.select("word").join(telling, "word", "left_anti")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       disclosed: float = DISCLOSED) -> DataFrame:
    """One row per document: ``key`` and ``spans``, structs of ``kind``, ``start`` and ``end`` in characters.

    Spans of the kinds ``email``, ``ip``, ``card`` and ``phone`` come first, in this
    order and by start, then those of kind ``term``: telling words, wherever they
    occur. A null text counts as empty; repeated rows are reported, and counted, each.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    telling = exact_filters(*telling_words(rows.select("text"), disclosed), "word")
    return rows.mapInArrow(_find(telling), "doc_id long, spans array<struct<kind:string,start:int,end:int>>") \
        .withColumnRenamed("doc_id", key)


def masked(text: str | Column, spans: str | Column) -> Column:
    """``text`` without the ``spans`` found in it.

    Personal data becomes its kind in brackets. A telling word is generalised to
    its first letter and a dash if it is longer than three letters, and removed otherwise.
    """
    @F.pandas_udf(StringType())
    def mask(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for value, own in zip(texts, found):
            pieces, done = [], 0
            for s in sorted(own if value is not None and own is not None else [], key=lambda s: (s["start"], -s["end"])):
                if s["start"] < done:
                    continue
                word = value[s["start"]:s["end"]]
                shown = f"[{s['kind']}]" if s["kind"] != "term" else f"{word[0]}-" if len(word) > 3 else ""
                pieces += [value[done:s["start"]], shown]
                done = s["end"]
            out.append(value if value is None else "".join([*pieces, value[done:]]))
        return pd.Series(out, dtype=object)

    return mask(text, spans)


def personal_digest(found: DataFrame) -> DataFrame:
    """Counts, span lists and a checksum of the data found by shape, from the result of ``find_personal_data``."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
