"""Session helpers: where jobs may write scratch and output folders.

Jobs that need a folder of their own take it below the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage every executor can reach.
Only when the session names none (a local run or a test) is a fresh local folder chosen.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint directory of the session, setting a fresh local one only if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="meterwatch-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the session's shared root, for one run of a job."""
    return f"{checkpoint_root(spark)}/meterwatch/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise a small intermediate result reliably and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python on executors call this; the package is zipped into the session's
    shared root and added with ``addPyFile``, so executors need no installation.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = new_folder(spark, "package")
    local = folder.removeprefix("file:")
    if "://" in local:
        local = tempfile.mkdtemp(prefix="meterwatch-package-")
    os.makedirs(local, exist_ok=True)
    target = os.path.join(local, "meterwatch.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in base:
                continue
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("meterwatch", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def spread(df, by: list[str]):
    """Spread a table scan over the session's cores when it yields fewer partitions than that.

    A table stored as one large Parquet row group scans as a single task; spreading it once lets
    the typing and all later steps use every core.  Rows are placed by a hash of the ``by``
    columns (a row id), which needs no sort, gives the same placement when a task is retried and
    still lets later projections prune the other columns at the scan.  A scan with at least as
    many partitions as cores is returned unchanged, so on a cluster reading many files this adds
    no shuffle.  Call it on a scan: counting partitions of a plan that shuffles would run that
    shuffle.

    The optimizer would move later filters, and with them the typing of all cells, below the new
    partitioning into the few tasks of the scan.  It moves none past an observed metric.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        dealt = df.repartition(cores, F.xxhash64(*by))
        return dealt.observe(f"spread-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))
    return df


def stage(df, name: str):
    """Write an intermediate result as Parquet in a new folder of the shared root; read it back.

    Used where several passes read the same derived rows: they then scan compact typed columns
    instead of recomputing the rows from the raw text, and a lost executor re-reads the stored
    files rather than recomputing a long lineage.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
