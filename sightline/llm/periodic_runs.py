"""Stretches of text in which the same words come round again and again.

A run is a stretch of words with a smallest period q (words q apart are equal)
that no neighbouring word extends, at least twice as long as its period. Menus,
loops of a generator and pasted lists show up as runs.

The words of many texts form one sequence, in which every text has symbols of its
own. The sequence is compressed in turns: blocks of one repeated symbol become one
symbol, then pairs of neighbours do, by a random division of the symbols into left
and right ones. Whether two neighbours are joined depends on these two alone, so
equal stretches are compressed alike except at their ends, and the levels of this
grammar tell how far two places agree in a few steps per level (``Grammar.agreement``).

A run of period p that is 2 p long covers two neighbouring points of the grid 0, p,
2 p..., which hold equal words. All periods' grids together have about n ln n points;
each pair of equal ones is extended both ways with the grammar, which gives the run exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in the shortest run.
LEAST_WORDS = 12
#: Words that are compressed together, unless a single text has more.
SEQUENCE_WORDS = 1 << 18

_SPREAD = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 63, 256, dtype=np.uint64) * 2 + 1


class Level:
    """The symbols of one level, and which of them each symbol of the next level stands for."""

    def __init__(self, symbols: np.ndarray, firsts: np.ndarray, blocks: bool) -> None:
        self.symbols, self.blocks = symbols, blocks
        self.firsts = np.append(firsts, len(symbols))
        begins = np.zeros(len(symbols), dtype=np.int64)
        begins[firsts[1:]] = 1
        self.parents = np.cumsum(begins)

    def near_child(self, parents: np.ndarray, step: int) -> np.ndarray:
        """The child of each parent that comes first when going by ``step``."""
        return self.firsts[parents] if step > 0 else self.firsts[parents + 1] - 1

    def left_over(self, x: np.ndarray, step: int) -> np.ndarray:
        """The symbols from ``x`` to the end of its parent when going by ``step``."""
        return self.firsts[self.parents[x] + 1] - x if step > 0 else x - self.firsts[self.parents[x]] + 1

    def skip(self, x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
        """How many equal symbols follow where ``x`` and ``y`` hold the same one, up to the end of a parent."""
        if self.blocks:
            return np.minimum(self.left_over(x, step), self.left_over(y, step))
        return np.ones(len(x), dtype=np.int64)


class Grammar:
    """A run-length grammar of a sequence of numbers from 0 up, whose first and last occur nowhere else."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels: list[Level] = []
        symbols = symbols.astype(np.int64)
        fresh = int(symbols.max()) + 1
        for turn in count():
            symbols, fresh = self._join_blocks(symbols, fresh)
            if np.bincount(symbols).max() == 1:
                break
            symbols, fresh = self._join_pairs(symbols, fresh, turn)
        self.top = symbols

    def _join_blocks(self, symbols: np.ndarray, fresh: int) -> tuple[np.ndarray, int]:
        firsts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        if len(firsts) == len(symbols):
            return symbols, fresh
        self.levels.append(Level(symbols, firsts, blocks=True))
        lengths = np.diff(self.levels[-1].firsts)
        joined = symbols[firsts]
        long = lengths > 1
        names, which = np.unique(joined[long] * (len(symbols) + 1) + lengths[long], return_inverse=True)
        joined[long] = fresh + which
        return joined, fresh + len(names)

    def _join_pairs(self, symbols: np.ndarray, fresh: int, turn: int) -> tuple[np.ndarray, int]:
        left = (symbols.astype(np.uint64) + np.uint64(turn)) * _SPREAD[turn % len(_SPREAD)] >> np.uint64(63) == 0
        pairs = np.flatnonzero(left[:-1] & ~left[1:])
        keep = np.ones(len(symbols), dtype=bool)
        keep[pairs + 1] = False
        self.levels.append(Level(symbols, np.flatnonzero(keep), blocks=False))
        names, which = np.unique(symbols[pairs] * fresh + symbols[pairs + 1], return_inverse=True)
        joined = symbols.copy()
        joined[pairs] = fresh + which
        return joined[keep], fresh + len(names)

    def agreement(self, x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
        """How many symbols from ``x`` on equal those from ``y`` on, going right (``step`` 1) or left (-1).

        ``x`` and ``y`` are arrays of places, different in each pair. Each pair climbs
        the levels while its symbols agree, and goes down again from where they differ.
        """
        begin, who, ended = x, np.arange(len(x)), []
        for level in self.levels:
            same = level.symbols[x] == level.symbols[y]
            ended.append((who[~same], x[~same], y[~same]))
            who, x, y = who[same], x[same], y[same]
            inside = ((level.near_child(level.parents[x], step) != x) | (level.near_child(level.parents[y], step) != y))
            far = np.where(inside, level.skip(x, y, step), 0) * step
            x, y = x + far, y + far
            differ = level.symbols[x] != level.symbols[y]
            ended.append((who[differ], x[differ], y[differ]))
            who, x, y = who[~differ], level.parents[x[~differ]], level.parents[y[~differ]]
        for i in range(len(self.levels) - 1, -1, -1):
            level = self.levels[i]
            x, y = level.near_child(x, step), level.near_child(y, step)
            far = np.where(level.symbols[x] == level.symbols[y], level.skip(x, y, step), 0) * step
            who, x, y = (np.concatenate(parts) for parts in zip((who, x + far, y + far), ended[2 * i], ended[2 * i + 1]))
        found = np.empty(len(begin), dtype=np.int64)
        found[who] = np.abs(x - begin[who])
        return found


def runs(symbols: np.ndarray, longest: int, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, stops and periods of all runs of at least ``least`` symbols, by start and period.

    ``symbols`` are as in :class:`Grammar`; no run is longer than ``longest``.
    """
    places, periods = [], []
    for period in range(1, longest // 2 + 1):
        # A run has this many symbols that equal the one a period later, at least.
        grid = max(period, least - period)
        equal = np.flatnonzero(symbols[:-period:grid] == symbols[period::grid])
        if len(equal):
            places.append(equal * grid)
            periods.append(np.full(len(equal), period))
    if not places:
        return (np.zeros(0, dtype=np.int64),) * 3
    grammar, x, period = Grammar(symbols), np.concatenate(places), np.concatenate(periods)
    after = grammar.agreement(x, x + period, 1)
    before = grammar.agreement(x - 1, x + period - 1, -1)
    enough = after + before >= np.maximum(period, least - period)
    starts, stops, period = (x - before)[enough], (x + period + after)[enough], period[enough]
    # A stretch is found once for each multiple of its period too, and from several grid points.
    order = np.lexsort((period, stops, starts))
    starts, stops, period = starts[order], stops[order], period[order]
    new = np.append(True, (starts[1:] != starts[:-1]) | (stops[1:] != stops[:-1]))[:len(starts)]
    starts, stops, period = starts[new], stops[new], period[new]
    order = np.lexsort((period, starts))
    return starts[order], stops[order], period[order]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _searched(keys: list, texts: list[list[bytes]], least: int) -> pa.RecordBatch:
    """The result rows of a few texts, given as lists of words."""
    number, symbols = count(1), [0]
    for text in texts:
        ids: dict[bytes, int] = defaultdict(number.__next__)
        symbols.extend(map(ids.__getitem__, text))
    symbols.append(next(number))
    sizes = np.array([len(t) for t in texts])
    bounds = np.append(0, np.cumsum(sizes)) + 1
    starts, stops, periods = runs(np.array(symbols), int(sizes.max(initial=0)), least)
    text = np.searchsorted(bounds, starts, side="right") - 1
    offsets = np.searchsorted(text, np.arange(len(texts) + 1))
    repeated = np.zeros(len(symbols) + 1, dtype=np.int64)
    np.add.at(repeated, starts + periods, 1)
    np.add.at(repeated, stops, -1)
    kept = np.cumsum(repeated) == 0
    collapsed = [b" ".join(t if a == b else [w for w, k in zip(t, kept[first:first + len(t)].tolist()) if k])
                 for t, first, a, b in zip(texts, bounds.tolist(), offsets.tolist(), offsets[1:].tolist())]
    values = [pa.array(v) for v in (starts - bounds[text], stops - starts, periods)]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, fields=list(_RUNS.value_type))),
         pa.array(collapsed, pa.binary()).cast(pa.string())],
        ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Find all runs of at least ``least`` words in each text, and take the repetitions out.

    Words are parted by space, tab, line feed, vertical tab, form feed or carriage
    return, and compared exactly. One row comes back for each row of ``docs``:

    * ``doc_id``: the row's ``key``, even if null or repeated
    * ``n_words``
    * ``runs``: each run's ``start`` (number of its first word, from 0), ``length``
      and smallest ``period`` in words, by start and period
    * ``collapsed``: the words joined by single spaces, each run cut to its first period

    A null or empty text has no words and no runs, and collapses to an empty one.
    Other columns of ``docs`` are not read. Rows are handled where they lie, whole texts at a time.
    """
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, waiting = [], [], 0
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(doc_id)
                texts.append((value.as_buffer() or pa.py_buffer(b"")).to_pybytes().split())
                waiting += len(texts[-1])
                if waiting >= SEQUENCE_WORDS:
                    yield _searched(keys, texts, least)
                    keys, texts, waiting = [], [], 0
            if keys:
                yield _searched(keys, texts, least)

    return docs.select(F.col(key).cast("long"), F.col(text).cast("binary")).mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digest(found: DataFrame) -> DataFrame:
    """For each row of :func:`periodic_runs`: the number of runs, the longest one, and checksums.

    Of equally long runs the first counts, then the one with the smallest period.
    ``exponent_milli`` tells how many thousandths of a period it lasts. Without
    runs, the longest one's columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
