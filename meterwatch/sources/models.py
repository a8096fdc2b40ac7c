"""Models as tables: the segment model and the per-cluster detectors under one folder.

A model folder holds ``scaler`` (one row), ``centroids`` (k rows), ``bands`` (the measures' usual ranges per
cluster), ``detectors`` (one row per trained cluster), ``trees`` (the node table, partitioned by cluster) and
``report``.  Loading requires the scaler and centroids; a folder without the other parts loads with none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterwatch import schemas

PARTS = {
    "scaler": schemas.SCALER,
    "centroids": schemas.CENTROIDS,
    "bands": schemas.CLUSTER_BANDS,
    "detectors": schemas.DETECTORS,
    "trees": schemas.TREES,
    "report": schemas.REPORT,
}


@dataclass
class Model:
    scaler: DataFrame
    centroids: DataFrame
    bands: DataFrame | None = None
    detectors: DataFrame | None = None
    trees: DataFrame | None = None
    report: DataFrame | None = None


def save_model(model: Model, root: str) -> str:
    """Write every present part of a model under ``root`` (a new folder); returns ``root``."""
    for name in PARTS:
        df = getattr(model, name)
        if df is None:
            continue
        writer = df.coalesce(1).write.mode("errorifexists")
        if name == "trees":
            writer = df.repartition("cluster").write.mode("errorifexists").partitionBy("cluster")
        writer.parquet(f"{root}/{name}")
    return root


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def load_model(spark: SparkSession, root: str) -> Model:
    """Read a model folder back; scaler and centroids must exist, detectors may be missing."""
    parts = {}
    for name, schema in PARTS.items():
        path = f"{root}/{name}"
        if _exists(spark, path):
            df = spark.read.schema(schema).parquet(path)
            parts[name] = df.select(*[f.name for f in schema.fields])
        elif name in ("scaler", "centroids"):
            raise FileNotFoundError(f"model part {name} missing under {root}")
        else:
            parts[name] = spark.createDataFrame([], schema)
    return Model(**parts)
