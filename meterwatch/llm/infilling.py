"""Fill-in-the-middle: some texts are cut into prefix, middle and suffix and put in another order, so that a model
learns to write what is missing between two pieces.

Cuts fall between units: a word with the white space before it, or white space at the end.  The units of a text stand
in an indexable skip list.  Its express lanes carry for each step how many units and how many code points it passes, so
that going down the lanes, and along each as far as the rank allows, reaches a cut and its place in the text without
visiting the units before it.

Where a text is cut, and whether at all, follows from a hash of the seed and the row's key, so a repeated run, or a task
that runs again, gives the same output.

Null texts are empty ones; empty texts, and those that contain one of the marks, stay ``plain``.  Texts are cut whole,
whatever their length: the lowest lane holds one number for each unit.  A null key is hashed as an empty one, and
repeated rows get the same cuts.  An empty table gives no rows.  Columns other than the named ones are neither read nor
returned, so their names cannot clash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.session import ship_package

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")

SPACE = "\x20\x09-\x0d"
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: Steps of a lane that one step of the lane above it spans.
SPAN = 16

class SkipList:
    """Units by rank. ``lanes`` lead from the express lane down to single units, as widths in units and in code points."""

    def __init__(self, lengths: list[int]):
        self.units = len(lengths)
        self.lanes = [([1] * len(lengths), lengths)]
        while len(self.lanes[0][0]) > SPAN:
            below = self.lanes[0]
            self.lanes.insert(0, tuple([sum(w[i : i + SPAN]) for i in range(0, len(w), SPAN)] for w in below))

    def place(self, rank: int) -> int:
        """Code points before the unit of this rank; the number of units stands for the end of the text."""
        step = passed = place = 0
        for units, points in self.lanes:
            step *= SPAN
            while step < len(units) and passed + units[step] <= rank:
                passed += units[step]
                place += points[step]
                step += 1
        return place


def infill(text: str, key: str, seed: int, rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, lengths of prefix and middle, and output of one text."""
    lengths = [*map(len, UNIT.findall(text))]
    digits = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, two, chance, order = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or chance % 100 >= rate or any(mark in text for mark in MARKS):
        return len(lengths), "plain", None, None, text
    units = SkipList(lengths)
    start, end = (units.place(rank) for rank in sorted((one % (units.units + 1), two % (units.units + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        return units.units, "spm", start, end - start, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return units.units, "psm", start, end - start, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def rearrange(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Per row: the key, its units ``n``, the ``form``, ``prefix_chars``, ``middle_chars`` and the ``output``.

    Of 100 texts about ``rate`` are cut, and of 100 cut ones about ``suffix_first`` have the suffix in front (``spm``)
    instead of the prefix (``psm``).
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    hashed = F.coalesce(F.col(key).cast("string"), F.lit("")).alias("hashed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}
        for batch in batches:
            found = [infill(t.as_py(), h.as_py(), seed, rate, suffix_first) for h, t in zip(batch.column(1), batch.column(2), strict=True)]
            made = [pa.array([f[i] for f in found], t) for i, t in enumerate(types.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["key", *types])

    given = docs.select(F.col(key).alias("key"), hashed, F.coalesce(text, F.lit("")).alias("text"))
    schema = f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return given.mapInArrow(run, schema).withColumnRenamed("key", key)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    before_middle, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    first = F.when(form == "psm", F.substring_index(before_middle, SUFFIX, 1)).otherwise(F.substring_index(before_middle, PREFIX, 1))
    first = F.substr(first, F.lit(len(PREFIX) + 1))
    last = F.when(form == "psm", F.substring_index(before_middle, SUFFIX, -1)).otherwise(F.substring_index(before_middle, PREFIX, -1))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, last)).otherwise(F.concat(last, middle, first))
