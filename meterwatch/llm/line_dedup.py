"""Removal of lines that many documents share, kept up to date as documents come and go.

The state is an exact table of how many documents hold each line, and cuckoo filters, one for each
shard of line keys, that hold the keys of frequent lines. A cuckoo filter can forget a key, so
deleting documents undoes what adding them did. While lines are dropped only the filters are
looked at. The few other keys of the table that a filter reports by mistake are looked up
beforehand and sent along, so the outcome is exact.

A line's key is the line without the characters ``\\x20\\x09-\\x0D`` at its ends and with A-Z lower-cased,
as a 128-bit hash. Empty keys are never dropped. A null or empty text is one empty line. A document
counts once for each of its keys, and repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.session import ship_package, stage

#: Frequent keys in one shard when an index is first filled.
SHARD_KEYS = 50_000

#: Bytes of filters sent to the executors at once; with more, documents are gone through in several passes.
BLOCK_BYTES = 100_000_000

#: Moves of stored fingerprints before a table counts as full.
MOVES = 200


def key_of(line: bytes) -> bytes:
    """The 128-bit hash of a line's key; empty for an empty key."""
    key = line.strip(b" \t\n\x0b\x0c\r").lower()
    return xxhash.xxh3_128_digest(key) if key else b""


class CuckooFilter:
    """Tables of 32-bit fingerprints in buckets of four. A full filter gains a table of twice the size."""

    def __init__(self, stored: bytes = b""):
        self.tables: list[np.ndarray] = []
        while stored:
            size = 2 ** (10 + len(self.tables)) * 4
            self.tables.append(np.frombuffer(stored[: size * 4], "<u4").reshape(-1, 4).copy())
            stored = stored[size * 4 :]

    def stored(self) -> bytes:
        return b"".join(t.tobytes() for t in self.tables)

    @staticmethod
    def places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key; a bucket and the fingerprint give the other bucket."""
        prints = np.maximum(keys[:, 0] & 0xFFFFFFFF, 1)
        first = keys[:, 1] % buckets
        return prints, first, first ^ CuckooFilter.step(prints, buckets)

    @staticmethod
    def step(prints: np.ndarray, buckets: int) -> np.ndarray:
        return (prints * np.uint64(0x9E3779B1) >> np.uint64(16)) % np.uint64(buckets)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            prints, first, second = self.places(keys, len(table))
            found |= ((table[first] == prints[:, None]) | (table[second] == prints[:, None])).any(1)
        return found

    def insert(self, key: np.ndarray) -> None:
        if not any(self._put(table, key) for table in self.tables[-1:]):
            self.tables.append(np.zeros((2 ** (10 + len(self.tables)), 4), "<u4"))
            self._put(self.tables[-1], key)

    def _put(self, table: np.ndarray, key: np.ndarray) -> bool:
        prints, first, second = self.places(key[None], len(table))
        held, bucket, moved = prints[0], first[0], []
        for at in (first[0], second[0]):
            if (free := np.flatnonzero(table[at] == 0)).size:
                table[at, free[0]] = held
                return True
        for move in range(MOVES):
            slot = move % 4
            moved.append((bucket, slot, table[bucket, slot]))
            table[bucket, slot], held = held, np.uint64(table[bucket, slot])
            bucket ^= self.step(held, len(table))
            if (free := np.flatnonzero(table[bucket] == 0)).size:
                table[bucket, free[0]] = held
                return True
        for bucket, slot, before in reversed(moved):
            table[bucket, slot] = before
        return False

    def delete(self, key: np.ndarray) -> None:
        """Take out a key that was inserted.

        If several tables hold its fingerprint, one may stand for another key there, so all of them stay. The key is then
        still reported, as keys are that share a fingerprint with one of the filter.
        """
        holding = []
        for table in self.tables:
            prints, first, second = self.places(key[None], len(table))
            places = [(at, slot) for at in (first[0], second[0]) for slot in np.flatnonzero(table[at] == prints[0])]
            holding += [(table, places[0])] if places else []
        if len(holding) == 1:
            table, place = holding[0]
            table[place] = 0


def _numbers(keys: list[bytes]) -> np.ndarray:
    """Keys as rows of two numbers."""
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys[:, 0] >> np.uint64(32)) % np.uint64(shards)


@dataclass
class FrequentLines:
    """Filters of some shards, and the keys that they report by mistake."""

    filters: dict[int, bytes]
    shards: int
    mistaken: frozenset[bytes] = frozenset()

    def reported(self, keys: list[bytes]) -> np.ndarray:
        """Which keys are frequent lines of these shards; empty keys never are."""
        numbers = _numbers([k or bytes(16) for k in keys])
        shard, found = _shard(numbers, self.shards), np.zeros(len(keys), bool)
        for name, stored in self.filters.items():
            rows = np.flatnonzero(shard == name)
            if rows.size:
                found[rows] = CuckooFilter(stored).contains(numbers[rows])
        for row in np.flatnonzero(found).tolist():
            found[row] = bool(keys[row]) and keys[row] not in self.mistaken
        return found


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each batch that hold each key."""
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in batch.column(0):
            counts.update({key_of(line) for line in (text.as_py() or "").encode().split(b"\n")})
        counts.pop(b"", None)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["key", "n"])


class LineIndex:
    """How many documents hold each line, and filters of the lines that ``min_docs`` documents or more hold.

    ``counts`` has the columns ``key`` and ``n``, ``filters`` has ``shard`` and ``stored``. Both are Parquet
    tables in the session's shared folder; ``add`` and ``remove`` write new ones and leave the old as they are.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 10):
        ship_package(spark)
        self.min_docs, self.shards = min_docs, 0
        self.counts = spark.createDataFrame([], "key binary, n long")
        self.filters = spark.createDataFrame([], "shard long, stored binary")

    def add(self, docs: DataFrame, text: str = "text") -> LineIndex:
        return self._changed(docs, text, 1)

    def remove(self, docs: DataFrame, text: str = "text") -> LineIndex:
        """Take documents out again that were added before."""
        return self._changed(docs, text, -1)

    def _changed(self, docs: DataFrame, text: str, sign: int) -> LineIndex:
        spark, limit = docs.sparkSession, self.min_docs
        change = docs.select(F.col(text)).mapInArrow(_count_lines, "key binary, n long").select("key", F.lit(0).cast("long").alias("old"), (F.col("n") * sign).alias("n"))
        both = change if not self.shards else self.counts.select("key", F.col("n").alias("old"), "n").unionByName(change)
        counts = stage(both.groupBy("key").agg(F.sum("old").alias("old"), F.sum("n").alias("n")), "line-counts")
        crossed = counts.where((F.col("old") >= limit) != (F.col("n") >= limit)).select("key", (F.col("n") >= limit).alias("frequent"))

        new = LineIndex(spark, limit)
        shards = new.shards = self.shards or crossed.count() // SHARD_KEYS + 1
        new.counts = counts.where("n > 0").select("key", "n")

        def name_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(shard=_shard(_numbers(batch["key"].tolist()), shards).astype("i8"))

        def update(changes: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            found = CuckooFilter(old["stored"].iloc[0] if len(old) else b"")
            for key, frequent in zip(_numbers(changes["key"].tolist()), changes["frequent"], strict=True):
                (found.insert if frequent else found.delete)(key)
            return pd.DataFrame({"shard": [(changes if len(changes) else old)["shard"].iloc[0]], "stored": [found.stored()]})

        changes = crossed.mapInPandas(name_shards, "key binary, frequent boolean, shard long")
        new.filters = stage(changes.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(update, "shard long, stored binary"), "line-filters")
        return new

    def _blocks(self) -> Iterator[FrequentLines]:
        """The filters in blocks of a bounded size, with what each block reports by mistake."""
        filters, size = {}, 0
        for row in self.filters.toLocalIterator():
            filters[row["shard"]] = bytes(row["stored"])
            size += len(row["stored"])
            if size >= BLOCK_BYTES:
                yield self._checked(filters)
                filters, size = {}, 0
        yield self._checked(filters)

    def _checked(self, filters: dict[int, bytes]) -> FrequentLines:
        block = FrequentLines(filters, max(self.shards, 1))
        sent = self.counts.sparkSession.sparkContext.broadcast(block)

        def mistakes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(sent.value.reported(batch.column(0).to_pylist())))

        # About two in a thousand million keys share a fingerprint and a bucket with a frequent one.
        rare = self.counts.where(F.col("n") < self.min_docs).select("key").mapInArrow(mistakes, "key binary")
        block.mistaken = frozenset(bytes(r["key"]) for r in rare.toLocalIterator())
        return block

    def _apply(self, docs: DataFrame, text: str, schema, finish: Callable) -> DataFrame:
        """Mark the frequent lines of each text, block by block, then let ``finish`` make the result of a batch.

        All blocks but the last store the documents with the marks so far, so no task holds more than one block.
        """
        marks = "marks"
        while marks in docs.columns:
            marks += "_"
        spark, column, last = docs.sparkSession, docs.columns.index(text), None
        df = docs.withColumn(marks, F.lit(None).cast("binary"))

        def run(sent, final: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, 1000):
                    batch = whole.slice(start, 1000)
                    lines = [(t.as_py() or "").encode().split(b"\n") for t in batch.column(column)]
                    found = sent.value.reported([key_of(line) for own in lines for line in own])
                    ends = np.cumsum([len(own) for own in lines])[:-1]
                    dropped = [new | np.frombuffer(old.as_py() or bytes(len(new)), bool) for new, old in zip(np.split(found, ends), batch.column(batch.num_columns - 1), strict=True)]
                    if not final:
                        yield batch.set_column(batch.num_columns - 1, marks, pa.array([d.tobytes() for d in dropped], pa.binary()))
                        continue
                    kept = [b"\n".join(line for line, out in zip(own, gone, strict=True) if not out).decode() for own, gone in zip(lines, dropped, strict=True)]
                    yield finish(batch.select(range(batch.num_columns - 1)), pa.array(kept, pa.string()), dropped)

        for block in self._blocks():
            if last:
                df = stage(df.mapInArrow(last(False), df.schema), "line-marks")
            sent = spark.sparkContext.broadcast(block)
            last = lambda final, sent=sent: lambda batches: run(sent, final, batches)
        return df.mapInArrow(last(True), schema)

    def clean(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` without the frequent lines in their texts; every row and all other columns stay."""
        column = docs.columns.index(text)
        return self._apply(docs, text, docs.schema, lambda batch, kept, _: batch.set_column(column, batch.schema.field(column), kept))

    def report(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Per row: the key, ``n_lines``, ``n_dropped`` and the ``kept_text``."""

        def finish(batch: pa.RecordBatch, kept: pa.Array, dropped: list[np.ndarray]) -> pa.RecordBatch:
            counts = [pa.array([int(f(d)) for d in dropped], pa.int64()) for f in (len, np.sum)]
            return pa.RecordBatch.from_arrays([batch.column(0), *counts, kept], names=["key", "n_lines", "n_dropped", "kept_text"])

        kind = docs.schema[key].dataType.simpleString()
        rows = docs.select(F.col(key), F.col(text).alias("text of " + key))
        return self._apply(rows, "text of " + key, f"key {kind}, n_lines long, n_dropped long, kept_text string", finish).withColumnRenamed("key", key)
