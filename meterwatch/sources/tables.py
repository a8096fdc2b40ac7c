"""Readers of the raw inputs, each with its declared schema (no inference at scale)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwatch import schemas
from meterwatch.session import spread


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_meter_readings(spark: SparkSession, path: str) -> DataFrame:
    """Landed sheet rows: one row per data row of a client's sheet, cells kept as text."""
    return spread(_read(spark, path, schemas.METER_READINGS), ["reading_id"])


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered XLSX workbooks as a binary-file listing (path, modified_at, size, content)."""
    return _read(spark, path, schemas.WORKBOOK_FILES)


def read_score_requests(spark: SparkSession, path: str) -> DataFrame:
    """Prediction requests with their JSON bodies."""
    return spread(_read(spark, path, schemas.SCORE_REQUESTS), ["request_id"])


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of a table's files: equal as long as the stored data are the same."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(where, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))
