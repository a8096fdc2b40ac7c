"""Layer storage: partitioned Parquet sinks, dated scans, catalog tables and ad-hoc SQL.

Layers are Parquet folders partitioned by ``processing_date``.  A run overwrites only its own
date partition (dynamic partition overwrite), so rerunning a date replaces it and other dates
stay; append mode adds rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTITION = "processing_date"


def write_layer(df: DataFrame, path: str, mode: str = "overwrite", partition: str = PARTITION) -> None:
    """Write a layer partitioned by run date; ``overwrite`` replaces only the dates written."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported write mode {mode!r}")
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def read_layer(spark: SparkSession, path: str, partition: str = PARTITION) -> DataFrame:
    """All rows of a layer with the columns as written; the run date stays text."""
    found = spark.read.option("mergeSchema", "true").parquet(path)
    return found.withColumn(partition, F.col(partition).cast("string"))


def latest_partition(spark: SparkSession, path: str, partition: str = PARTITION) -> str | None:
    """The greatest run date under a layer folder, from the names of its folders alone."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [e.getPath().getName().partition("=") for e in entries]
    return max((date for name, _, date in names if name == partition and date != "__HIVE_DEFAULT_PARTITION__"), default=None)


def layer_scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date: str | None = None,
    partition: str = PARTITION,
) -> DataFrame:
    """Rows of one run date of a layer, with the declared schema.

    The filter on the partition column prunes the scan to that folder.  Without a date the
    latest present is read; a date with no partition gives no rows.
    """
    if date is None:
        date = latest_partition(spark, path, partition)
    reader = spark.read.schema(schema).option("basePath", path)
    df = reader.parquet(path)
    return df.where(F.col(partition) == F.lit(date)).select(*schema.names)


def _ddl(schema: StructType, partition: str) -> str:
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != partition]
    return ", ".join(cols)


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    database_location: str | None = None,
    partition: str = PARTITION,
    replace: bool = False,
) -> None:
    """Declare (or refresh) an external Parquet table partitioned by run date over a folder.

    A table of that name over another folder is an error. With ``replace`` it is declared anew, which leaves its files
    where they are; a table whose files Spark manages is never replaced.

    The schema is the one written, merged over every partition; columns added by later runs are
    added to the table, and a column whose type changed makes the schema merge fail.
    """
    merged = read_layer(spark, location, partition).schema
    loc = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    name = f"`{database}`.`{table}`"
    current = None
    if spark.catalog.tableExists(f"{database}.{table}"):
        info = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        where = [r.data_type for r in info if r.col_name == "Location"]
        if where and where[0].rstrip("/").endswith(location.rstrip("/").split(":")[-1]):
            current = spark.table(name).schema
        elif replace and any(r.col_name == "Type" and r.data_type == "EXTERNAL" for r in info):
            spark.sql(f"DROP TABLE {name}")
        else:
            raise ValueError(f"{name} is already a table over {where[0] if where else 'another place'}")
    if current is None:
        part_type = merged[partition].dataType.simpleString()
        spark.sql(
            f"CREATE TABLE {name} ({_ddl(merged, partition)}, `{partition}` {part_type}) "
            f"USING parquet PARTITIONED BY (`{partition}`) LOCATION '{location}'"
        )
    else:
        have = {f.name: f.dataType for f in current.fields}
        added = [f for f in merged.fields if f.name not in have]
        for f in merged.fields:
            if f.name in have and have[f.name] != f.dataType:
                raise TypeError(f"column {f.name} changed type: {have[f.name]} -> {f.dataType}")
        if added:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    spark.catalog.recoverPartitions(f"{database}.{table}")
    spark.catalog.refreshTable(f"{database}.{table}")


def partition_rows(spark: SparkSession, database: str, table: str, partition: str = PARTITION) -> DataFrame:
    """Rows per partition of a registered table."""
    return (
        spark.table(f"`{database}`.`{table}`")
        .groupBy(partition)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(database).alias("database"),
            F.lit(table).alias("table_name"),
            F.col(partition).alias("processing_date"),
            "rows",
        )
    )


def layer_sql(spark: SparkSession, sql: str, out_path: str | None = None) -> DataFrame:
    """Run ad-hoc SQL over registered layers; store the result as Parquet when a folder is given."""
    result = spark.sql(sql)
    if out_path is None:
        return result
    result.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
