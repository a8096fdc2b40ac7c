"""Tables that a stream adds to, stored as *runs* of batches.

A table is a folder of runs.  Each batch adds one with its partial results, which can be merged with those of other runs.
Nothing is ever rewritten in place.  After every ``FANOUT`` runs one more is written that covers them, and again after every
``FANOUT`` of those, so that a row is copied a few times in its life and a reader merges few runs however many batches
there were.

A run counts once its write has succeeded.  A batch that is repeated after a stop finds its run there, or writes a new
one if the first attempt did not get that far.  Runs that a wider one covers are no longer read and may be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FANOUT = 8


def complete_runs(spark: SparkSession, root: str) -> dict[tuple[int, int], str]:
    """Folders of complete runs by their first and last batch."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{root}/runs")
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[tuple[int, int], str] = {}
    for entry in store.listStatus(folder) if store.exists(folder) else ():
        name = entry.getPath().getName()
        if store.exists(jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS")):
            first, last, _ = name.split("-")
            found[int(first), int(last)] = min(name, found.get((int(first), int(last)), name))
    return {batches: f"{root}/runs/{name}" for batches, name in found.items()}


def widest(runs: dict[tuple[int, int], str], first: int = 0, last: float = float("inf")) -> list[str]:
    """Runs that together hold the batches from ``first`` to ``last``, each batch once."""
    chosen, end = [], first - 1
    for a, b in sorted(runs, key=lambda r: (r[0], -r[1])):
        if a > end and b <= last:
            chosen.append(runs[a, b])
            end = b
    return chosen


def read_runs(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def add_run(rows: DataFrame, number: int, root: str, schema: str, merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Add the rows of a batch to the table and, where ``merge`` says how, merge the runs that are due."""
    spark = rows.sparkSession

    def write(rows: DataFrame, first: int) -> None:
        rows.write.parquet(f"{root}/runs/{first}-{number}-{uuid.uuid4().hex}")

    if (number, number) not in complete_runs(spark, root):
        write(rows, number)
    width = FANOUT
    while merge and (number + 1) % width == 0:
        first, runs = number + 1 - width, complete_runs(spark, root)
        if (first, number) not in runs:
            write(merge(read_runs(spark, widest(runs, first, number), schema)), first)
        width *= FANOUT
