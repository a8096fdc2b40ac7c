"""Near-duplicate documents by MinHash with tensored banding.

A document's set holds its distinct runs of five words. Documents are linked if the shared part of their sets
is at least 0.75 of the union, and linked documents form groups. Two small collections of keys are made
from each document's minhashes, and each table of the search uses one key of either: ``KEYS`` squared tables
from twice ``KEYS`` keys. Two documents at the limit of 0.75 meet in a table with a probability of 0.997, closer ones
almost surely (0.9999 from 0.85 on).

Equal sets are searched once. Documents that meet in a table are compared by their minhashes, and those
that might be linked form clusters, within which all full sets are compared. Both comparisons run on blocks of
a bounded size: a larger table entry or cluster is dealt out to one task for each pair of its blocks, so no
pair is left out, no pair becomes a row, and a task only returns which of its documents hang together.

Words are runs of characters other than ``\\x20\\x09-\\x0D``, with A-Z lower-cased. A text of fewer than five words, but
not none, has its whole sequence as one run. Without words the set is empty and linked with nothing. The key has to
be an integer column without repeats; rows with a null key are judged by their text and are in a group without number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.components import connected_components
from meterwatch.llm.url_filter import build_level
from meterwatch.session import ship_package, stage

WORDS = 5
SHARED, OF_ALL = 75, 100

#: Keys in each of the two collections, and minhashes in a key.
KEYS, HASHES = 8, 2

#: Of all minhashes, those that must be equal for two documents to be compared by their sets. A linked pair has fewer in about 1 of 30,000 cases.
ALIKE = 14

#: Documents that a task compares with as many others.
BLOCK = 400

#: Ids that a filter of texts is made for, at most.
FILTERED_IDS = 2_000_000

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**62, 2 * KEYS * HASHES).astype("u8") * 2 + 1
_OFFSETS = _random.integers(0, 2**62, 2 * KEYS * HASHES).astype("u8")
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Shingler:
    """Sets of word runs as sorted 64-bit hashes. Remembers the hashes of words."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, "u8")
        if len(self.known) > 300_000:
            self.known = {}
        for word in {*words}.difference(self.known):
            self.known[word] = xxhash.xxh64_intdigest(word)
        numbers = np.fromiter(map(self.known.__getitem__, words), "u8", len(words))
        size = min(WORDS, len(words))
        runs = np.full(len(words) - size + 1, size, "u8")
        for i in range(size):
            runs = (runs ^ (runs >> np.uint64(29))) * _MIX + numbers[i : len(words) - size + 1 + i]
        runs = (runs ^ (runs >> np.uint64(32))) * _MIX
        return np.unique(runs ^ (runs >> np.uint64(29)))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and minhashes of each text's set."""
    shingle = Shingler()
    for batch in batches:
        sizes, prints, hashes = [], [], []
        for text in batch.column(1):
            found = shingle(text.as_py())
            sizes.append(len(found))
            prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            least = (found * _FACTORS[:, None] + _OFFSETS[:, None]).min(1) >> np.uint64(32) if len(found) else np.zeros(0)
            hashes.append(least.astype("u4").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(hashes, pa.binary())], names=["id", "size", "print", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingle = Shingler()
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            found = [shingle(t.as_py()).tobytes() for t in part.column(3)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), part.column(2), pa.array(found, pa.binary())], names=["place", "members", "id", "data"])


def alike(one: list[bytes], other: list[bytes]) -> np.ndarray:
    """Which sketches have at least ALIKE equal minhashes, as a table of truth values."""
    left, right = (np.frombuffer(b"".join(x), "u4").reshape(len(x), -1) for x in (one, other))
    equal = np.zeros((len(one), len(other)), "i2")
    for column in range(left.shape[1]):
        equal += left[:, column, None] == right[None, :, column]
    return equal >= ALIKE


def linked(one: list[bytes], other: list[bytes]) -> np.ndarray:
    """Which sets share enough, as a table of truth values."""
    sets = [np.frombuffer(x, "u8") for x in (*one, *other)]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, name, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    number = common.cumsum() - 1
    owner, name = owner[common[name]], number[name[common[name]]]
    order = np.argsort(name, kind="stable")
    owner, name = owner[order], name[order]
    shared = np.zeros((len(one), len(other)), "f4")
    width = 4096
    for start in range(0, int(common.sum()), width):
        low, high = np.searchsorted(name, [start, start + width])
        held = np.zeros((len(sets), width), "f4")
        held[owner[low:high], name[low:high] - start] = 1
        shared += held[: len(one)] @ held[len(one) :].T
    union = sizes[: len(one), None] + sizes[None, len(one) :] - shared
    return OF_ALL * shared >= SHARED * union


def hang_together(one: np.ndarray, other: np.ndarray, related: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids that are connected with a smaller one, and the smallest one that each is connected with."""
    left, right = one.copy(), other.copy()
    while True:
        far = np.iinfo("i8").max
        new_left = np.minimum(left, np.where(related, right[None, :], far).min(1))
        new_right = np.minimum(right, np.where(related, new_left[:, None], far).min(0))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    ids, least = np.concatenate([one, other]), np.concatenate([left, right])
    return ids[least < ids], least[least < ids]


def compare(rows: DataFrame, related: Callable[[list[bytes], list[bytes]], np.ndarray]) -> DataFrame:
    """Edges ``a``, ``b`` that connect the related rows of each place.

    ``rows`` has the columns ``place``, ``members`` (rows of the place), ``id`` and ``data``. A place of more than
    BLOCK rows is cut into blocks, and each pair of blocks meets in a group of its own.
    """
    blocks = F.ceil(F.col("members") / BLOCK)
    own = F.pmod(F.xxhash64("id"), blocks)
    dealt = rows.select("place", "id", "data", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    dealt = dealt.select("place", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "data")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 3):
            own, ids, data = group.column(3).to_numpy(), group.column(4).to_numpy(), group.column(5).to_pylist()
            first = own == group.column(1)[0].as_py()
            second = first if group.column(1)[0] == group.column(2)[0] else ~first
            if len(ids) > 1 and second.any() and first.any():
                one, other = np.flatnonzero(first), np.flatnonzero(second)
                a, b = hang_together(ids[one], ids[other], related([data[i] for i in one], [data[i] for i in other]))
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    names = ["place", "low", "high"]
    return dealt.repartition(*names).sortWithinPartitions(*names).mapInArrow(run, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that are equal in the first columns; the rows come sorted by them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest else table
        if not table.num_rows:
            continue
        columns = [table.column(k).to_numpy() for k in range(keys)]
        starts = np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], 0)]))
        for start, stop in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            yield table.slice(start, stop - start)
        rest = table.slice(int(starts[-1]))
    if rest:
        yield rest


def _may_be_in(clusters: DataFrame) -> Column:
    """A filter that spares most texts without a cluster the way to the join. It only saves work, so it has a greatest size."""
    count = clusters.count()
    if not 0 < count <= FILTERED_IDS:
        return F.lit(True)
    return build_level(clusters.select(F.col("id").alias("key")), count, 0.02, 0).reports(F.col("id"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, ``n_shingles`` (size of the set) and ``component_id``, the smallest key of its group."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = stage(texts.mapInArrow(_sketches, "id long, size long, print binary, sketch binary"), "sketches")
    same = sketched.where("print is not null and id is not null").groupBy("print").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    distinct = stage(same, "distinct-sets")

    # The tables: each key of the one collection with each of the other.
    def keys(first: int):
        width = 4 * HASHES
        return F.array(*(F.xxhash64(F.lit(k), F.substring("sketch", 1 + width * k, width)) for k in range(first, first + KEYS)))

    entries = distinct.select("id", F.explode(keys(0)).alias("one"), keys(KEYS).alias("others"))
    entries = entries.select("id", "one", F.explode("others").alias("other")).select(F.xxhash64("one", "other").alias("place"), "id")
    shared = stage(entries.groupBy("place").agg(F.count("*").alias("members")).where("members > 1"), "shared-places")
    met = entries.join(shared, "place").join(distinct.select("id", F.col("sketch").alias("data")), "id")
    clusters = connected_components(compare(met.select("place", "members", "id", "data"), alike))

    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    clusters = stage(clusters.join(sizes, "component"), "clusters")
    members = clusters.join(texts.where(_may_be_in(clusters)), "id").select(F.col("component").alias("place"), "members", "id", "text")
    groups = connected_components(compare(members.mapInArrow(_sets, "place long, members long, id long, data binary"), linked))

    named = distinct.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    out = sketched.join(named, "print", "left").select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    return out
