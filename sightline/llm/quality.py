"""Quality rules for texts, and an isolation forest for what the rules' limits miss.

Each text gets a few statistics that filter rules use, such as its repeated words.
Two fixed limits reject plain failures. For the rest, an isolation forest looks at
how unusual the statistics are together: trees split good texts at random values of
random statistics, and where an unusual text lies no good one is left after few splits. How unusual a text
may be is set on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.shingles import EXACT_VALUES, Words, mixed, rolling, slices, words
from sightline.sources.storage import staged

#: Words in the windows that count as repeated when they occur again.
WINDOW_WORDS = 8
#: A word is recent if it occurred among so many words before.
RECENT_WORDS = 32
#: Texts with fewer words fail, as do those with more repeated words in a hundred.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
TREES = 200
#: Splits down to a tree's leaves.
TREE_DEPTH = 8

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_PLACES = np.random.Generator(np.random.PCG64(13)).integers(0, 1 << 63, WINDOW_WORDS, dtype=np.uint64) * 2 + 1
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_recent_words")


def _seen_before(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each hash the place of the equal one before it in the same text, or -1."""
    keys = mixed(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    before = np.full(len(keys), -1, dtype=np.int64)
    before[order[again + 1]] = order[again]
    return before


def _repeated_words(found: Words, text: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window that its text holds twice or more."""
    n = len(found.hashes) - WINDOW_WORDS + 1
    covered = np.zeros(len(found.hashes) + 1, dtype=np.int64)
    if n > 0:
        windows = np.zeros(n, dtype=np.uint64)
        for place in range(WINDOW_WORDS):
            windows += found.hashes[place:place + n] * _PLACES[place]
        whole = np.flatnonzero(text[:n] == text[WINDOW_WORDS - 1:])
        before = _seen_before(windows[whole], text[whole])
        again = np.flatnonzero(before >= 0)
        starts = whole[np.union1d(again, before[again])]
        covered[starts] += 1
        covered[starts + WINDOW_WORDS] -= 1
    return np.cumsum(covered)[:-1] > 0


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each line that holds a word, and whether an equal line comes before it in that text."""
    breaks = np.flatnonzero(data == 0x0A)
    starts, stops = np.append(offsets[:-1], breaks + 1), np.append(breaks, offsets[1:])
    starts, stops = np.sort(starts), np.sort(stops)
    inked = np.append(0, np.cumsum(~_SPACE[data]))
    filled = inked[stops] > inked[starts]
    starts, stops = starts[filled], stops[filled]
    text = np.searchsorted(offsets, starts, side="right") - 1
    return text, _seen_before(rolling(data, EXACT_VALUES)(starts, stops), text) >= 0


def statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The statistics named in ``_STATISTICS`` of the texts that lie in ``data`` at ``offsets``."""
    found = words(data, offsets, EXACT_VALUES)
    size = len(offsets) - 1
    text = np.repeat(np.arange(size), np.diff(found.bounds))
    before = _seen_before(found.hashes, text)
    recent = (before >= 0) & (np.arange(len(before)) - before <= RECENT_WORDS)
    line_text, again = _lines(data, offsets)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[offsets])

    return [np.diff(found.bounds), per_text(~_SPACE[data] & (data & 0xC0 != 0x80)), per_text(_SYMBOL[data]),
            np.bincount(line_text[again], minlength=size),
            np.bincount(text[_repeated_words(found, text)], minlength=size), np.bincount(text[recent], minlength=size)]


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count what quality rules look at in each whole text.

    One row for each row of ``docs``, with ``doc_id`` (its ``key``, even if null or
    repeated) and these counts, all 0 for a null or empty text:

    * ``n_words`` and ``word_chars``, the characters in words
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier one
    * ``n_repeat_words``: words in windows of eight words that the text holds twice or more
    * ``n_recent_words``: words that occurred among the 32 words before

    Words are parted by space, tab, line feed, vertical tab, form feed or carriage
    return. Words and lines are compared exactly. Other columns are not read.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *(pa.array(s, pa.int64()) for s in statistics(data, offsets))],
                    ["doc_id", *_STATISTICS])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        count, "doc_id long, " + ", ".join(f"{name} long" for name in _STATISTICS))


def fails_limits() -> Column:
    """Whether a text is too short or repeats too much, by its statistics."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def traits() -> list[Column]:
    """What the forest looks at: characters, symbols and recent words per word.

    These do not grow with a text. Repeated windows and lines have a fixed limit; below
    it they are rare but harmless, as with a licence line that comes twice.
    """
    return [F.coalesce(F.try_divide(F.col(part), F.col("n_words")), F.lit(0.0)).alias(part)
            for part in ("word_chars", "n_symbols", "n_recent_words")]


def _expected_depth(rows: float) -> float:
    """The mean number of random splits that find one of so many rows."""
    return 0.0 if rows < 2 else 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


@dataclass(frozen=True)
class IsolationForest:
    """Trees of random splits. Node i of a tree has the children 2 i + 1 and 2 i + 2.

    ``depths`` holds the path length of each leaf in the lowest row of nodes.
    """

    trait: np.ndarray
    value: np.ndarray
    depths: np.ndarray
    usual: float

    @classmethod
    def grow(cls, low: np.ndarray, high: np.ndarray, seed: int = 0) -> IsolationForest:
        """Draw the splits of ``TREES`` trees, which no rows are counted in yet.

        Splits divide the whole space from ``low`` to ``high``, not just the part where
        the rows lie, so that what lies apart from all of them is isolated at once.
        """
        random = np.random.default_rng(seed)
        inner = (1 << TREE_DEPTH) - 1
        trait = np.zeros((TREES, inner), dtype=np.int64)
        value = np.full((TREES, inner), np.inf)
        for tree in range(TREES):
            ends = {0: (low, high)}
            for node in range(inner):
                low_end, high_end = ends.pop(node)
                wide = np.flatnonzero(high_end > low_end)
                below, above = high_end, low_end
                if len(wide):
                    chosen = random.choice(wide)
                    split = high_end[chosen] - (high_end[chosen] - low_end[chosen]) * random.random()
                    trait[tree, node], value[tree, node] = chosen, split
                    at_chosen = np.arange(len(low)) == chosen
                    below, above = np.where(at_chosen, split, high_end), np.where(at_chosen, split, low_end)
                ends[2 * node + 1], ends[2 * node + 2] = (low_end, below), (above, high_end)
        return cls(trait, value, np.zeros((TREES, inner + 1)), 0.0)

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree the leaf that each row falls into."""
        each = np.arange(len(rows))
        for trait, value in zip(self.trait, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(TREE_DEPTH):
                node = 2 * node + 1 + (rows[each, trait[node]] >= value[node])
            yield node - len(value)

    def count(self, rows: np.ndarray) -> np.ndarray:
        """How many rows fall into each leaf of each tree. Counts of parts of a table add up."""
        return np.array([np.bincount(leaf, minlength=1 << TREE_DEPTH) for leaf in self.leaves(rows)])

    def fitted(self, counts: np.ndarray) -> IsolationForest:
        """The same trees with the path lengths that follow from the rows in each leaf.

        A path ends at the first node with fewer than two rows. A leaf with more
        counts as if random splits went on below it.
        """
        depths = TREE_DEPTH + np.vectorize(_expected_depth, otypes=[float])(counts)
        for depth in range(TREE_DEPTH - 1, -1, -1):
            width = 1 << TREE_DEPTH - depth
            alone = np.repeat(counts.reshape(len(counts), -1, width).sum(axis=2) < 2, width, axis=1)
            depths[alone] = depth
        return IsolationForest(self.trait, self.value, depths, _expected_depth(int(counts[0].sum())))

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """How unusual each row is, to five decimals: near 1 if few splits isolate it, about 0.5 if it takes as many as usual."""
        total = np.zeros(len(rows))
        for depths, leaf in zip(self.depths, self.leaves(rows)):
            total += depths[leaf]
        return np.round(2.0 ** (-total / len(self.trait) / max(self.usual, 1.0)), 5)

    @classmethod
    def fit(cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 0) -> IsolationForest:
        """A forest of all of ``rows``."""
        trees = cls.grow(low, high, seed)
        return trees.fitted(trees.count(rows))


@dataclass(frozen=True)
class QualityModel:
    """A forest, and the anomaly from which on a text is rejected. Without a forest all texts pass."""

    forest: IsolationForest | None
    limit: float


def best_limit(anomaly: np.ndarray, good: np.ndarray, rows: np.ndarray | int = 1) -> float:
    """The limit that mistakes the fewest labelled rows; of equally good ones the highest.

    Each place of the arrays stands for as many equal rows as ``rows`` says.
    """
    order = np.argsort(-anomaly, kind="stable")
    change = np.where(good, rows, -np.asarray(rows))[order]
    anomaly = anomaly[order]
    # Mistakes when the first n places are rejected, for n from 0 on.
    mistakes = np.append(0, np.cumsum(change))
    possible = np.append(True, np.append(anomaly[1:] < anomaly[:-1], True))[:len(mistakes)]
    n = int(np.argmin(np.where(possible, mistakes, np.abs(change).sum() + 1)))
    if n == 0:
        return np.inf
    return float(anomaly[n - 1] if n == len(anomaly) else (anomaly[n - 1] + anomaly[n]) / 2)


def _leaf_counts(rows: DataFrame, trees: IsolationForest) -> np.ndarray:
    """``trees.count`` of a whole table: each task counts its rows, and the counts are added up."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(trees.depths.size, dtype=np.int64)
        for batch in batches:
            total += trees.count(batch.to_numpy(dtype=float)).ravel()
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"leaf": filled, "n": total[filled]})

    found = rows.mapInPandas(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(trees.depths.size, dtype=np.int64)
    counts[found["leaf"]] = found["n"]
    return counts.reshape(trees.depths.shape)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model to all documents with a ``quality`` of 0 or 1 in ``labels``, matched by ``doc_id``.

    Labelled texts that fail the fixed limits are left out, as the forest never
    judges such texts. The trees count all good ones of the others, and the limit on the
    anomaly is set on all of them. Without a good one, the model lets all texts pass.
    Only the texts' statistics are joined and kept, and only counts reach the driver.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    labelled = text_statistics(docs).where(~fails_limits()).join(known, "doc_id").select("good", *traits())
    with staged(labelled, "labelled-statistics") as rows:
        names = rows.columns[1:]
        ends = rows.agg(F.count_if("good"), *[F.min(n) for n in names], *[F.max(n) for n in names]).first()
        if not ends[0]:
            return QualityModel(None, np.inf)
        trees = IsolationForest.grow(np.array(ends[1:1 + len(names)]), np.array(ends[1 + len(names):]))
        forest = trees.fitted(_leaf_counts(rows.where("good").select(*names), trees))
        # Anomalies have five decimals, so there are few different ones however many rows there are.
        found = rows.groupBy(_anomaly(forest, [F.col(n) for n in names]).alias("anomaly"), "good").count().toPandas()
    return QualityModel(forest, best_limit(found["anomaly"].to_numpy(), found["good"].to_numpy(dtype=bool), found["count"].to_numpy()))


def _anomaly(forest: IsolationForest | None, columns: list[Column]) -> Column:
    @F.pandas_udf("double")
    def anomaly(*columns: pd.Series) -> pd.Series:
        values = np.column_stack([c.to_numpy(dtype=float) for c in columns])
        return pd.Series(forest.anomaly(values) if forest else np.zeros(len(values)))

    return anomaly(*columns)


def judged(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add to :func:`text_statistics` whether a text fails the fixed limits, its anomaly, and whether to keep it.

    Adds ``base_failed``, ``anomaly`` (0 to 1) and ``kept``.
    """
    return (statistics.withColumn("base_failed", fails_limits()).withColumn("anomaly", _anomaly(model.forest, traits()))
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < model.limit)))
