"""Hard negatives: for an anchor and a row of its own label, the rows of other labels that are nearly as similar.

Similarity is the inner product of vectors whose components are scaled and rounded down, so scores are exact integers.
Rows are searched by the threshold algorithm.  A task holds a block of rows, with a list for each dimension that sorts
them by that component.  An anchor reads each list from the end that its sign there favours; rows met in any list are
scored at once.  What stands at the current depth of the lists bounds the score of all rows not met yet, so an anchor is
done with a block when that bound falls strictly below the last score that each of its windows still has room for.  What
a task has found in one block stops the search earlier in the next.

Anchors are searched in groups of bounded size, each of which is sent to all tasks; the table itself is never moved.
First each anchor finds its positives, the most similar rows of its own label.  Each of these opens a window of scores,
in which the anchor then finds its negatives.

Rows take no part if the key, the label or the vector is null, or a component is null or not finite.  Vectors of
different lengths are not compared.  Equal scores rank by the smaller key.  Rows that repeat a key are rows of their own,
but none is a positive of an anchor with the same key.  A component or score beyond the range of a long counts as its end.  Columns
other than the named ones are not read.  Without anchors, or in an empty table, there are no results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.session import new_folder, ship_package, spread, stage

#: Rows that a task sorts and searches together.
BLOCK_ROWS = 16_384

#: Anchors sent to all tasks at once, and components of their vectors, at most (about: anchors are dealt by hash).
GROUP_ANCHORS = 8_192
GROUP_COMPONENTS = 4_000_000

#: Anchors that read the lists together.
TEAM = 64

FURTHEST = 2**63 - 1
EXACT = 2.0**53


@dataclass
class Windows:
    """Ranges of scores from which anchors want the ``size`` best rows. ``anchor`` is the place of an anchor in its group.

    ``same`` tells whether the rows are to have the anchor's label or another one.
    """

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: int
    same: bool


@dataclass
class Anchors:
    keys: np.ndarray
    labels: np.ndarray
    vectors: list[np.ndarray]


def scores_of(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, exact: a column for each anchor."""
    largest = np.linalg.norm(rows, axis=1).max(initial=0) * np.linalg.norm(anchors, axis=1).max(initial=0)
    if largest < EXACT / 2:
        return (rows @ anchors.T).astype("i8")
    whole = [np.array([[int(x) for x in v] for v in m], object) for m in (rows, anchors)]
    return np.clip(whole[0] @ whole[1].T, -FURTHEST, FURTHEST).astype("i8")


class Search:
    """The best rows of each window among the blocks seen so far, as parallel arrays."""

    def __init__(self, anchors: Anchors, windows: Windows):
        self.anchors, self.windows = anchors, windows
        self.window, self.score, self.key = (np.zeros(0, "i8") for _ in range(3))
        #: A row needs this score to enter a window: the last one in it, or the window's lower end while there is room.
        self.needed = windows.low.copy()
        widths = np.array([len(v) for v in anchors.vectors], "i8")[windows.anchor]
        self.teams = []
        for width in np.unique(widths).tolist():
            members = np.flatnonzero(widths == width)
            own = np.unique(windows.anchor[members])
            for i in range(0, len(own), TEAM):
                team = own[i : i + TEAM]
                self.teams.append((width, team, members[np.isin(windows.anchor[members], team)]))

    def add(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search a block of rows, whose vectors have the same length."""
        lists = np.argsort(vectors, axis=0, kind="stable")
        ordered = np.take_along_axis(vectors, lists, 0)
        for width, own, windows in self.teams:
            if width == vectors.shape[1]:
                self._descend(keys, labels, vectors, lists, ordered, own, windows)

    def _descend(self, keys, labels, vectors, lists, ordered, own, windows) -> None:
        n = len(keys)
        given = np.stack([self.anchors.vectors[a] for a in own])
        met, depth, step = np.zeros(n, bool), 0, max(n // 128, 16)
        while len(windows) and depth < n:
            reach = min(depth + step, n)
            asking = np.unique(self.windows.anchor[windows])
            ask = given[np.searchsorted(own, asking)]
            fresh = np.zeros(n, bool)
            fresh[lists[n - reach : n - depth, (ask > 0).any(0)]] = True
            fresh[lists[depth:reach, (ask < 0).any(0)]] = True
            fresh = np.flatnonzero(fresh & ~met)
            for i in range(0, len(fresh), 4096):
                part = fresh[i : i + 4096]
                self._offer(scores_of(vectors[part], ask), keys[part], labels[part], asking, windows)
            met[fresh] = True
            if met.all():
                return
            # No row that is still unmet can score more than this. Very large numbers are rounded, hence the room.
            parts = np.where(ask > 0, ordered[n - reach], ordered[reach - 1]) * ask
            bound = parts.sum(1) + np.where(np.abs(parts).sum(1) < EXACT, 0, np.abs(parts).sum(1) * 1e-9)
            windows = windows[bound[np.searchsorted(asking, self.windows.anchor[windows])] >= self.needed[windows]]
            depth, step = reach, step * 2

    def _offer(self, scores, keys, labels, asking, windows) -> None:
        """Let the rows that were just scored enter the windows."""
        anchor = self.windows.anchor[windows]
        column = np.searchsorted(asking, anchor)
        fits = labels[:, None] == self.anchors.labels[asking]
        fits = fits & (keys[:, None] != self.anchors.keys[asking]) if self.windows.same else ~fits
        found = []
        for w, c in zip(windows, column, strict=True):
            own = scores[:, c]
            rows = np.flatnonzero(fits[:, c] & (own >= self.needed[w]) & (own <= self.windows.high[w]))
            if len(rows) > self.windows.size:
                least = np.partition(own[rows], -self.windows.size)[-self.windows.size]
                rows = rows[own[rows] >= least]
            if len(rows):
                found.append((np.full(len(rows), w), own[rows], keys[rows]))
        if found:
            self._keep(*(np.concatenate(c) for c in zip((self.window, self.score, self.key), *found, strict=True)))

    def _keep(self, window: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        order = np.lexsort((key, -score, window))
        window, score, key = window[order], score[order], key[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        kept = rank < self.windows.size
        self.window, self.score, self.key = window[kept], score[kept], key[kept]
        last = rank == self.windows.size - 1
        self.needed[window[last]] = score[last]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, labels and vectors of rows whose vectors have the same length, about ``BLOCK_ROWS`` at a time."""
    waiting: dict[int, list[tuple]] = {}
    for batch in batches:
        lengths = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
        for width in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == width))
            vectors = rows.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)
            parts = waiting.setdefault(int(width), [])
            parts.append((rows.column(0).to_numpy(), rows.column(1).to_numpy(), vectors))
            if sum(len(p[0]) for p in parts) >= BLOCK_ROWS:
                yield tuple(np.concatenate(c) for c in zip(*waiting.pop(int(width)), strict=True))
    for parts in waiting.values():
        yield tuple(np.concatenate(c) for c in zip(*parts, strict=True))


def _search(rows: DataFrame, anchors: Anchors, windows: Windows) -> DataFrame:
    """The best rows of each window: ``window``, ``rank``, ``key`` and ``score``."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors, windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*sent.value)
        for block in _blocks(batches):
            search.add(*block)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (search.window, search.key, search.score)], names=["window", "key", "score"])

    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "key"))
    return rows.mapInArrow(run, "window long, key long, score long").withColumn("rank", rank).where(F.col("rank") <= windows.size)


def scaled(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """Rows that take part, with whole-numbered components."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != float("inf")))
    present = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()
    return rows.where(present & usable).select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), whole.alias("vector"))


def mine(
    rows: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    lowest: int = 30,
    highest: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor``, an expression over the columns of ``rows``, holds.

    For each anchor and each of its first ``positives``, the first ``negatives`` rows of another label whose score is
    from ``lowest`` to ``highest`` percent of the positive's: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Keys and labels are whole numbers.
    """
    spark = rows.sparkSession
    ship_package(spark)
    asking = stage(scaled(rows.where(is_anchor), key, vector, label, scale), "anchors")
    count, width = asking.agg(F.count("*"), F.max(F.size("vector"))).first()
    groups = max(-(-count // GROUP_ANCHORS), -(-count * (width or 0) // GROUP_COMPONENTS), 1)
    table = scaled(spread(rows.select(key, vector, label), [key]), key, vector, label, scale)

    out = new_folder(spark, "hard-negatives")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(out)
    for group in range(groups):
        own = asking.where(F.pmod(F.xxhash64("key"), F.lit(groups)) == group).collect()  # about GROUP_ANCHORS
        if not own:
            continue
        anchors = Anchors(np.array([r["key"] for r in own]), np.array([r["label"] for r in own]), [np.array(r["vector"]) for r in own])
        everything = Windows(np.arange(len(own)), np.full(len(own), -FURTHEST), np.full(len(own), FURTHEST), positives, True)
        found = sorted(_search(table, anchors, everything).collect(), key=lambda r: (r["window"], r["rank"]))  # positives of each anchor
        # Ends are rounded inwards. Below zero the lower end would be the higher one, and no row fits.
        found = [(r["window"], r["key"], r["score"], -(-lowest * r["score"] // 100), highest * r["score"] // 100) for r in found]
        found = [f for f in found if f[3] <= f[4]]
        anchor, _, _, low, high = np.array(found, "i8").reshape(-1, 5).T
        opened = spark.createDataFrame(
            [(i, int(anchors.keys[a]), positive, score) for i, (a, positive, score, _, _) in enumerate(found)],
            "window long, anchor_id long, positive_id long, positive_score long",
        )
        mined = _search(table, anchors, Windows(anchor, low, high, negatives, False)).join(F.broadcast(opened), "window")
        mined.select("anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(out)
    return spark.read.parquet(out)
