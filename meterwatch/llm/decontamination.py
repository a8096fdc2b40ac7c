"""Benchmark decontamination with suffix arrays over the training text.

Each task turns its documents, a shard at a time, into one sequence of word numbers and sorts the
suffixes of that sequence. Every suffix of every benchmark item is then binary-searched in the
shard's suffix array, which gives its longest verbatim match and all places of it. Only suffixes
that begin a long enough run of benchmark words can match anything, so only those enter the array.

Words are runs of digits, letters a-z after lower-casing A-Z, and any character beyond ASCII. An
item matches where ``window`` consecutive words of it occur; an item with fewer words, but not none,
matches as a whole. A null text has no words. Benchmark rows without an id or without words are
left out, and repeated rows of an id count as one item each text of which can match. The benchmark is
searched in blocks of a bounded size, with one pass over the documents for each, so it may be larger than the
memory of a task or of the driver.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.session import ship_package, stage

#: Words of documents in one suffix array.
SHARD_WORDS = 2_000_000

#: Bytes of benchmark text searched at once.
BLOCK_BYTES = 16_000_000

_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


class BenchmarkSuffixes:
    """Benchmark items as word numbers, with the windows that must occur for an item to match.

    ``starts`` holds where each window begins in ``sequence``, ``lengths`` its words, ``longest``
    the words from there to the item's end, and ``owner`` the item's place in ``ids``.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        found = sorted({(str(i), *words) for i, text in items if i is not None and (words := words_of(text))})
        self.ids = sorted({i for i, *_ in found})
        place = {name: k for k, name in enumerate(self.ids)}
        sequence, starts, lengths, longest, owner = [], [], [], [], []
        for name, *words in found:
            base, size = len(sequence), min(window, len(words))
            sequence += [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            windows = len(words) - size + 1
            starts += range(base, base + windows)
            lengths += [size] * windows
            longest += range(len(words), size - 1, -1)
            owner += [place[name]] * windows
            sequence.append(0)
        self.sequence = np.array(sequence, "i8")
        self.starts, self.lengths, self.longest, self.owner = (np.array(x, "i8") for x in (starts, lengths, longest, owner))
        self.shortest = min(lengths, default=0)


def suffix_array(sequence: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the suffixes that begin there, compared over ``depth`` items at least."""
    rank, step = sequence, 1
    while step < depth:
        later = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), "i8")])[: len(rank)]
        names, rank = np.unique(rank * (later.max(initial=0) + 1) + later, return_inverse=True)
        step *= 2
        if len(names) == len(sequence):
            break
    return starts[np.argsort(rank[starts], kind="stable")]


def _bound(values: Callable[[np.ndarray], np.ndarray], low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in many ranges at once: the first place whose value isn't below (or, after, is above) the wanted one."""
    low, high = low.copy(), high.copy()
    while (live := np.flatnonzero(low < high)).size:
        middle = (low[live] + high[live]) // 2
        value = values(middle)
        right = value <= wanted[live] if after else value < wanted[live]
        low[live] = np.where(right, middle + 1, low[live])
        high[live] = np.where(right, high[live], middle)
    return low


def _word_at(sequence: np.ndarray, places: np.ndarray, at: np.ndarray) -> np.ndarray:
    return sequence[places[at]]


def search(test: BenchmarkSuffixes, sequence: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary-search every test suffix: the range of suffixes that share its window, and its longest match in words."""
    n = len(test.starts)
    low, high, matched = np.zeros(n, "i8"), np.full(n, len(suffixes)), np.zeros(n, "i8")
    first, last = np.zeros(n, "i8"), np.zeros(n, "i8")
    live, depth = np.arange(n), 0
    while live.size:
        wanted = test.sequence[test.starts[live] + depth]
        values = partial(_word_at, sequence, suffixes + depth)
        start = _bound(values, low[live], high[live], wanted, after=False)
        stop = _bound(values, start, high[live], wanted, after=True)
        low[live], high[live] = start, stop
        live, depth = live[start < stop], depth + 1
        matched[live] = depth
        whole = live[test.lengths[live] == depth]
        first[whole], last[whole] = low[whole], high[whole]
        live = live[test.longest[live] > depth]
    return first, last, matched


def locate(test: BenchmarkSuffixes, texts: list[list[bytes]], base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the test windows occur in one shard.

    ``base`` has each text's place when all are laid side by side with one gap after each. Returns, for
    every place, whether it lies inside a window, and a row for each document and item that match:
    document, item, words of the longest match, word at which that begins.
    """
    get = test.numbers.get
    sequence = np.fromiter(chain.from_iterable((*map(get, words, repeat(0)), 0) for words in texts), "i8", base[-1])
    nothing = np.zeros(base[-1], bool), np.zeros((0, 4), "i8")
    breaks = np.flatnonzero(sequence == 0)
    run = np.diff(breaks, prepend=-1) - 1  # known words before each break
    keep = run >= max(test.shortest, 1)
    if not keep.any() or not test.shortest:
        return nothing
    ends, sizes = breaks[keep], run[keep] + 1  # with the break itself, which ends the run in the array
    stops = sizes.cumsum()
    origin = np.arange(stops[-1]) + np.repeat(ends + 1 - stops, sizes)
    left = np.repeat(stops, sizes) - 1 - np.arange(stops[-1])
    known = sequence[origin]
    suffixes = suffix_array(known, np.flatnonzero(left >= test.shortest), int(test.longest.max()))
    first, last, matched = search(test, known, suffixes)
    hit = np.flatnonzero(last > first)
    if not hit.size:
        return nothing

    # Equal windows share their range: each is located once, and its documents are joined to its items.
    ranges, which = np.unique(np.stack([first[hit], last[hit], test.lengths[hit]], 1), axis=0, return_inverse=True)
    window, at = _spread(ranges[:, 0], ranges[:, 1] - ranges[:, 0])
    place = origin[suffixes[at]]
    edges = np.bincount(place, minlength=base[-1] + 1) - np.bincount(place + ranges[window, 2], minlength=base[-1] + 1)
    doc = np.searchsorted(base, place, "right") - 1
    seen, at = np.unique(doc * len(ranges) + window, return_index=True)
    doc, start, window = doc[at], (place - base[doc])[at], window[at]
    items = np.bincount(which, minlength=len(ranges))
    row, at = _spread((items.cumsum() - items)[window], items[window])
    suffix = hit[np.argsort(which, kind="stable")[at]]
    found = np.stack([doc[row], test.owner[suffix], -matched[suffix], start[row]], 1)
    found = found[np.lexsort(found.T[::-1])]
    found[:, 2] *= -1
    return edges[:-1].cumsum() > 0, found[np.unique(found[:, :2], axis=0, return_index=True)[1]]


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges given by start and length: the range of each member, and the member."""
    return np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) + np.repeat(starts - counts.cumsum() + counts, counts)


@lru_cache(maxsize=1)
def _suffixes(block: bytes, window: int) -> BenchmarkSuffixes:
    """The test suffixes of a block; a worker keeps those of one block at a time."""
    return BenchmarkSuffixes(pickle.loads(zlib.decompress(block)), window)


def match(blocks: list[bytes], window: int, texts: list[list[bytes]], marks: list[bytes | None] | None = None) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
    """Words, hit words and matching items of each text.

    ``marks`` has the hit words of each text so far, a byte for each word; those found here are added to it.
    """
    n_words = np.array([len(t) for t in texts], "i8")
    base = np.concatenate([[0], (n_words + 1).cumsum()])
    covered, matches = np.zeros(base[-1], bool), [[] for _ in texts]
    for block in blocks:
        test = _suffixes(block, window)
        inside, found = locate(test, texts, base)
        covered |= inside
        for doc, item, longest, start in found.tolist():
            matches[doc].append({"item_id": test.ids[item], "longest": longest, "start": start})
    if marks is not None:
        for i, old in enumerate(marks):
            own = covered[base[i] : base[i + 1]]
            own |= np.frombuffer(old or bytes(len(own)), bool)
            marks[i] = own.tobytes()
    total = np.concatenate([[0], covered.cumsum()])
    return n_words, total[base[1:]] - total[base[:-1]], matches


def _shards(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of a batch, cut between documents into pieces of about SHARD_WORDS words."""
    start, found, size = 0, [], 0
    for text in texts:
        found.append(words_of(text.as_py()))
        size += len(found[-1])
        if size >= SHARD_WORDS:
            yield start, found
            start, found, size = start + len(found), [], 0
    if found:
        yield start, found


def _blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[bytes]:
    """The benchmark in compressed blocks of about BLOCK_BYTES of text each, one at a time."""
    items = benchmark.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // BLOCK_BYTES) + 1
    parts = (items.where(F.pmod(F.xxhash64("key"), F.lit(n)) == b) for b in range(n))
    for part in parts:
        yield zlib.compress(pickle.dumps([(r["key"], r["text"]) for r in part.toLocalIterator()]), 1)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", window: int = 10
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a matching window) and ``matches``.

    ``matches`` lists the benchmark items that occur, by id as text, each with the words of its longest
    verbatim match and the word of the document where that begins. There is one row for each row of
    ``docs``, and no shuffle. All passes but the last store the documents with what they have found so far.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    items = "array<struct<item_id: string, longest: long, start: long>>"
    item = pa.struct([("item_id", pa.string()), ("longest", pa.int64()), ("start", pa.int64())])

    def run(sent, first: bool, final: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _shards(batch.column(1)):
                part = batch.slice(start, len(texts))
                marks = None if first and final else [None] * len(texts) if first else part.column(2).to_pylist()
                n_words, n_hit, matches = match(sent.value, window, texts, marks)
                if not first:
                    matches = [old + new for old, new in zip(part.column(3).to_pylist(), matches, strict=True)]
                found = [pa.array(n_words), pa.array(n_hit)] if final else [part.column(1), pa.array(marks, pa.binary())]
                names = ["key", "n_words", "n_hit", "matches"] if final else ["key", "text", "marks", "matches"]
                yield pa.RecordBatch.from_arrays([part.column(0), *found, pa.array(matches, pa.list_(item))], names=names)

    rows, sent, first = docs.select(F.col(key), F.col(text)), None, True
    for block in _blocks(benchmark, item_key, item_text):
        if sent:
            rows = stage(rows.mapInArrow(partial(run, sent, first, False), f"key {kind}, text string, marks binary, matches {items}"), "benchmark-marks")
            sent.destroy()
            first = False
        sent = docs.sparkSession.sparkContext.broadcast([block])
    return rows.mapInArrow(partial(run, sent, first, True), f"key {kind}, n_words long, n_hit long, matches {items}").withColumnRenamed("key", key)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", window: int = 10
) -> DataFrame:
    """The rows of ``docs``, all columns as they are, in which no benchmark window occurs."""
    ship_package(docs.sparkSession)
    column, schema, sent = docs.columns.index(text), docs.schema, None

    def run(sent, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _shards(batch.column(column)):
                clean = match(sent.value, window, texts)[1] == 0
                yield batch.slice(start, len(texts)).filter(pa.array(clean))

    for block in _blocks(benchmark, item_key, item_text):
        if sent:
            docs = stage(docs.mapInArrow(partial(run, sent), schema), "clean-so-far")
            sent.destroy()
        sent = docs.sparkSession.sparkContext.broadcast([block])
    return docs.mapInArrow(partial(run, sent), schema)
