"""Byte-level BPE encoding and decoding: propose tokens greedily, verify them, merge the rest.

A token sequence is the BPE encoding of a word exactly when every adjacent pair of its tokens is
the encoding of the pair's own bytes. So each distinct word is first cut by greedy longest match,
then all adjacent pairs of a batch are checked at once against a table of known pairs, and only the
words with an incompatible pair go through the merge rules.

Texts: null counts as empty and gives no tokens; special tokens of the vocabulary that occur in a
text become their own ids. Very long texts are cut at single spaces between words, where a new
token always starts, so the memory of a task doesn't follow the length of a text. Repeated rows give
repeated results, and columns besides the two named ones are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.session import ship_package

#: How the vocabulary's texts are split into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same for texts in Latin-1, with the classes written out: letters, numbers and white space.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_SPLIT = rf" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"

#: Code points of letters and numbers that the pattern engine knows from a later Unicode version than tokenizers do.
RECENT = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

#: Characters handled at once.
SLICE = 1_000_000

#: Words and pairs remembered by a worker before it starts afresh.
REMEMBERED = 700_000


def _byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others, in order, are the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class BytePairEncoder:
    """Encoder and decoder for the JSON description of a byte-level BPE tokenizer."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        byte_of = _byte_of_char()
        as_bytes = {t: bytes(byte_of[c] for c in t) for t in model["vocab"]}
        self.tokens = {i: as_bytes[t] for t, i in model["vocab"].items()}
        self.prefixes: dict[bytes, int] = {}
        for token in self.tokens.values():
            for end in range(1, len(token)):
                self.prefixes.setdefault(token[:end], -1)
        self.prefixes |= {token: i for i, token in self.tokens.items()}
        if any(self.prefixes.get(bytes([b]), -1) < 0 for b in range(256)):
            raise ValueError("the vocabulary lacks a token for some byte")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(model["vocab"][left], model["vocab"][right]): rank for rank, (left, right) in enumerate(merges)}
        self.merged = [model["vocab"][left + right] for left, right in merges]
        added = spec.get("added_tokens") or []
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in added}
        self.tokens |= {t["id"]: t["content"].encode() for t in added}
        self.at_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if added else None
        self.latin_words = re.compile(LATIN_SPLIT)
        recent = "".join("-".join(rf"\U{int(end, 16):08x}" for end in span.split("-")) for span in RECENT.split())
        known = {p: rf"[\p{{{p}}}--[{recent}]]" for p in "LN"}
        self.words = regex.compile(
            "(?V1)"
            + SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{known['L']}{known['N']}]").replace(r" ?\p{L}+", f" ?{known['L']}+").replace(r" ?\p{N}+", f" ?{known['N']}+")
        )
        self.between_words = regex.compile(r"(?<=\S) (?=\S)")
        self.size = max(self.tokens) + 1
        self.known: dict[str, bytes] = {}
        self.compatible: dict[int, bool] = {}

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match from the left."""
        found, start, n, get = [], 0, len(word), self.prefixes.get
        while start < n:
            stop = start + 1
            token = get(word[start:stop])
            while token is not None:
                if token >= 0:
                    best, end = token, stop
                if stop == n:
                    break
                stop += 1
                token = get(word[start:stop])
            found.append(best)
            start = end
        return found

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding: apply the merge of lowest rank, leftmost first, until none applies."""
        if len(word) > 200:
            return self.merge_long(word)
        never, rank = len(self.merged), self.rank.get
        ids = [self.prefixes[word[i : i + 1]] for i in range(len(word))]
        ranks = [rank(pair, never) for pair in pairwise(ids)]
        while ranks and (lowest := min(ranks)) < never:
            i = ranks.index(lowest)
            ids[i : i + 2] = [self.merged[lowest]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), never)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), never)
        return ids

    def merge_long(self, word: bytes) -> list[int]:
        """The same with a queue of merges, whose time doesn't grow with the square of the length."""
        ids = [self.prefixes[word[i : i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int, int]] = []

        def offer(left: int) -> None:
            right = after[left]
            if right < len(ids) and (rank := self.rank.get((ids[left], ids[right]))) is not None:
                heapq.heappush(queue, (rank, left, right))

        for i in range(len(ids) - 1):
            offer(i)
        while queue:
            rank, left, right = heapq.heappop(queue)
            if after[left] != right or self.rank.get((ids[left], ids[right])) != rank:
                continue  # one of the two has been merged since
            ids[left], ids[right], after[left] = self.merged[rank], -1, after[right]
            if after[left] < len(ids):
                before[after[left]] = left
            if before[left] >= 0:
                offer(before[left])
            offer(left)
        return [i for i in ids if i >= 0]

    def pair_holds(self, key: int) -> bool:
        """Whether two tokens, side by side, are the encoding of their joined bytes."""
        if (held := self.compatible.get(key)) is None:
            left, right = divmod(key, self.size)
            held = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self.compatible[key] = held
        return held

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that aren't known yet."""
        texts = list(words)
        raw = [w.encode() for w in texts]
        proposed = [self.propose(w) for w in raw]
        flat = np.fromiter(chain.from_iterable(proposed), np.int64)
        word = np.repeat(np.arange(len(texts)), [len(p) for p in proposed])
        inside = word[1:] == word[:-1]
        keys, place = np.unique((flat[:-1] * self.size + flat[1:])[inside], return_inverse=True)
        holds = np.fromiter(map(self.pair_holds, keys.tolist()), bool, len(keys))
        for i in np.unique(word[1:][inside][~holds[place]]).tolist():
            proposed[i] = self.merge(raw[i])
        self.known.update(zip(texts, (np.array(p, "<u4").tobytes() for p in proposed), strict=True))

    def slices(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > SLICE:
            cut = self.between_words.search(text, start + SLICE)
            if not cut:
                break
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:] if start else text

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text, each as four bytes, lowest first."""
        out, start = [], 0
        for special in self.at_special.finditer(text or "") if self.at_special else ():
            out += [self.encode_plain(text[start : special.start()]), self.special[special[0]]]
            start = special.end()
        return b"".join([*out, self.encode_plain((text or "")[start:])])

    def encode_plain(self, text: str) -> bytes:
        out = []
        for part in self.slices(text):
            words = (self.latin_words if _is_latin(part) else self.words).findall(part)
            if unknown := {*words}.difference(self.known):
                if len(self.known) > REMEMBERED:
                    self.known, self.compatible, unknown = {}, {}, {*words}
                self.learn(unknown)
            out.append(b"".join(map(self.known.__getitem__, words)))
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


_ENCODERS: dict[str, BytePairEncoder] = {}


def _encoder(description: str) -> BytePairEncoder:
    """One encoder for each worker process and vocabulary."""
    digest = hashlib.sha256(description.encode()).hexdigest()
    if digest not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[digest] = BytePairEncoder(description)
    return _ENCODERS[digest]


def _vocabulary(df: DataFrame, tokenizer: str):
    """The tokenizer file, sent to the executors once; its size doesn't depend on the data."""
    ship_package(df.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, ``n_tokens`` and ``token_ids``, under the tokenizer described by a file."""
    sent, kind = _vocabulary(docs, tokenizer), docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                packed = [encoder.encode(t.as_py()) for t in part.column(1)]
                counts = np.array([len(p) // 4 for p in packed], "i8")
                ids = pa.ListArray.from_arrays(np.concatenate([[0], counts.cumsum()]).astype("i4"), np.frombuffer(b"".join(packed), "<i4"))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), ids], names=["key", "n_tokens", "token_ids"])

    out = docs.select(F.col(key), F.col(text)).mapInArrow(run, f"key {kind}, n_tokens long, token_ids array<int>")
    return out.withColumnRenamed("key", key)


def decode(tokens: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """Per row: the key and the ``text`` of its token ids; null ids give an empty text."""
    sent, kind = _vocabulary(tokens, tokenizer), tokens.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        for batch in batches:
            texts = [encoder.decode(row.as_py() or ()) for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["key", "text"])

    return tokens.select(F.col(key), F.col(ids)).mapInArrow(run, f"key {kind}, text string").withColumnRenamed("key", key)


def round_trip(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text, decode its ids again and fingerprint both.

    Returns the key, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers) and
    ``decoded_sha256`` (of the decoded text in UTF-8). Two stores of one corpus can be compared by
    these columns without moving token ids or texts.
    """
    sent, kind = _vocabulary(docs, tokenizer), docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for value in batch.column(1):
                ids = encoder.encode(value.as_py())
                counts.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(np.frombuffer(ids, "<u4").tolist()).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                names=["key", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    out = docs.select(F.col(key), F.col(text)).mapInArrow(run, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("key", key)
