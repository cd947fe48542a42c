"""Finding credentials in text: known shapes, and strings that look random.

Three shapes are always reported: assignments to a password-like name, access
keys, and long runs of hexadecimal digits. Other strings are judged by their
entropy: a window slides over each candidate string, the number of times each
character occurs in the window is kept up to date as one character enters and
one leaves, and the string is reported when some window is more random than its
character class allows. Strings that match an allow list are left alone.

All work is done by built-in column functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A keyword, a separator and a value; values below six characters do not count.
ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 6
#: 20 characters or more. The first AKIA of a run has the longest rest, so asking for the length here loses nothing.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
#: Whole runs of 24 digits or more.
HEX_RUN = r"[0-9a-f]{24,}"


@dataclass(frozen=True)
class CharacterClass:
    """Strings of one alphabet, and how random a window of them may be."""

    kind: str
    pattern: str
    alphabet: str
    window: int
    max_bits: float


DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A window of random characters has about 3.2 bits a character for hexadecimal digits and 4.1 for the larger alphabet.
CLASSES = (
    CharacterClass("random_hex", r"(?<![A-Za-z0-9+/_-])[0-9A-Fa-f]{16,}(?![A-Za-z0-9+/_-])", DIGITS + "ABCDEFabcdef", 16, 2.9),
    CharacterClass("random_text", r"[A-Za-z0-9+/_-]{20,}", DIGITS + UPPER + LOWER + "+/_-", 20, 3.75),
)

#: Harmless strings: numbers, words and names joined by punctuation, and UUIDs.
ALLOWED = (
    r"^[0-9_+/-]+$",
    r"^[A-Za-z_+/-]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
)

_CHUNK = 256
_SCALE = 1 << 16


def _starts(found: Column, gaps: Column) -> Column:
    """Offsets of the matches ``found``, given the pieces of text between them.

    Offsets are summed in chunks, so the work stays near-linear in the number of matches.
    """
    empty = F.array().cast("array<int>")

    def one(acc: Column, i: Column) -> Column:
        start = acc["at"] + F.length(F.get(gaps, i))
        return F.struct((start + F.length(F.get(found, i))).alias("at"),
                        F.array_append(acc["starts"], start).alias("starts"))

    def chunk(acc: Column, c: Column) -> Column:
        last = F.least(F.size(found), (c + 1) * _CHUNK) - 1
        done = F.aggregate(F.sequence(c * _CHUNK, last),
                           F.struct(acc["at"].alias("at"), empty.alias("starts")), one)
        return F.struct(done["at"].alias("at"), F.array_append(acc["chunks"], done["starts"]).alias("chunks"))

    chunks = F.aggregate(
        F.sequence(F.lit(0), F.floor((F.size(found) - 1) / _CHUNK).cast("int")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("chunks")), chunk)["chunks"]
    return F.when(F.size(found) > 0, F.flatten(chunks)).otherwise(empty)


def _add_spans(df: DataFrame, text: str, name: str, pattern: str) -> DataFrame:
    """Add ``name``: the matches of ``pattern`` as structs of start, end and value."""
    df = df.withColumn(f"{name}_found", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    df = df.withColumn(f"{name}_gaps", F.when(F.size(f"{name}_found") > 0, F.split(text, pattern, -1)))
    df = df.withColumn(f"{name}_starts", _starts(F.col(f"{name}_found"), F.col(f"{name}_gaps")))
    spans = F.zip_with(f"{name}_starts", f"{name}_found", lambda start, value: F.struct(
        start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")))
    return df.withColumn(name, spans).drop(f"{name}_found", f"{name}_gaps", f"{name}_starts")


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Bits a character of the most random window of ``value``.

    With n(c) the number of times c occurs in a window of w characters, the
    entropy is log2(w) - sum(n(c) log2 n(c)) / w. Only the two counts that a step
    changes enter the new sum, which is kept in whole units of 1/65536.
    ``value`` must have at least ``window`` characters, all of them in ``alphabet``.
    """
    terms = F.array(*[F.lit(round(n * math.log2(n) * _SCALE) if n else 0) for n in range(window + 1)])

    def counted(counts: Column, total: Column, char: Column, by: int) -> tuple[Column, Column]:
        at = F.instr(F.lit(alphabet), char)
        old = F.element_at(counts, at)
        changed = F.concat(F.slice(counts, F.lit(1), at - 1), F.array(old + by),
                           F.slice(counts, at + 1, F.lit(len(alphabet))))
        return changed, total + F.get(terms, old + by) - F.get(terms, old)

    def enter(acc: Column, i: Column) -> Column:
        counts, total = counted(acc["counts"], acc["total"], F.substring(value, i, F.lit(1)), 1)
        return F.struct(counts.alias("counts"), total.alias("total"), total.alias("least"))

    def slide(acc: Column, i: Column) -> Column:
        added = enter(acc, i)
        counts, total = counted(added["counts"], added["total"], F.substring(value, i - window, F.lit(1)), -1)
        return F.struct(counts.alias("counts"), total.alias("total"), F.least(acc["least"], total).alias("least"))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0).alias("total"),
                     F.lit(0).alias("least"))
    first = F.aggregate(F.sequence(F.lit(1), F.lit(window)), start, enter)
    rest = F.when(F.length(value) > window, F.sequence(F.lit(window + 1), F.length(value))) \
        .otherwise(F.array().cast("array<int>"))
    return F.lit(math.log2(window)) - F.aggregate(rest, first, slide)["least"] / (_SCALE * window)


def _suspect(c: CharacterClass, allowed: tuple[str, ...]) -> Callable[[Column], Column]:
    """Whether a candidate is new, not allowed, and more random than its class may be."""
    def check(s: Column) -> Column:
        passed = F.exists("secrets", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        for pattern in allowed:
            passed = passed | s["value"].rlike(pattern)
        return F.when(passed, False).otherwise(peak_entropy(s["value"], c.alphabet, c.window) > c.max_bits)

    return check


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row per document: ``key`` and ``secrets``.

    ``secrets`` lists structs of ``start``, ``end`` (in characters, end exclusive),
    ``kind`` and ``value``, by start. Kinds are ``assign``, ``access`` and ``hex``,
    then those of ``classes``; a random-looking string is left out where it
    overlaps a known shape or an earlier class. A null text counts as empty.
    Other columns of ``docs`` are ignored; repeated rows are reported each.
    """
    df = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    df = _add_spans(df, "text", "assign", ASSIGNMENT)
    df = df.withColumn("assign_values", F.regexp_extract_all("text", F.lit(ASSIGNMENT), F.lit(2)))
    df = df.withColumn("assign", F.filter(
        "assign", lambda _, i: F.length(F.get(F.col("assign_values"), i)) >= MIN_ASSIGNED))
    df = _add_spans(df, "text", "access", ACCESS_KEY)
    df = _add_spans(df, "text", "hex", HEX_RUN)

    def labelled(spans: Column, order: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), s["value"].alias("value")))

    df = df.withColumn("secrets", F.concat(*[
        labelled(F.col(kind), i, kind) for i, kind in enumerate(("assign", "access", "hex"))]))
    for i, c in enumerate(classes):
        df = _add_spans(df, "text", "candidates", c.pattern)
        df = df.withColumn("random", F.filter("candidates", _suspect(c, allowed)))
        df = df.withColumn("secrets", F.concat("secrets", labelled(F.col("random"), 3 + i, c.kind)))
    ordered = F.transform(F.array_sort("secrets"), lambda s: s.dropFields("order"))
    return df.select(F.col("key").alias(key), ordered.alias("secrets"))


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts, span lists and a checksum of the known shapes, from the result of ``find_secrets``."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
