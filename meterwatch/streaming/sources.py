"""File stream sources with declared schemas, for delivered meter rows and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterwatch import schemas


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving under ``path`` (optionally only names matching ``name_glob``)."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def meter_reading_stream(spark: SparkSession, path: str, name_glob: str | None = None, **kw) -> DataFrame:
    return file_stream(spark, path, schemas.METER_READINGS, name_glob, **kw)


def request_stream(spark: SparkSession, path: str, name_glob: str | None = None, **kw) -> DataFrame:
    return file_stream(spark, path, schemas.SCORE_REQUESTS, name_glob, **kw)


def stream_path(data_dir: str, table: str) -> str:
    """Path of a table for a stream, which reads all of it whether it is one file or a folder of files.

    A stream over a plain file path finds nothing; a name in braces is a pattern that only that name fits.
    """
    return f"{data_dir}/{{{table}.parquet}}"
