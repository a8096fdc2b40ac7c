"""Labels for readings as they are delivered, by their client's volume band so far.

Stored bands are quantile sketches.  A sketch takes bounded space however many volumes it has seen, and sketches can be
merged, so a delivery is added without reading older ones again.  Up to about ``ACCURACY`` volumes the percentiles are exact;
beyond that their rank is off by less than a thousandth of the number of volumes.

A reading is compared with the volumes that its client had in strictly earlier deliveries, invalid rows included.  Readings
delivered at the same moment never affect each other, even if they come in several files.  So the stored sketches
keep the latest moment apart from the earlier ones.  A label never changes once it is written.

Deliveries have to arrive in the order of their times.  One that comes after a later one is compared only with volumes
that are known to be older, and may so have fewer earlier values than it could.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwatch.functions.parsing import is_present
from meterwatch.operators.bands import BAND, outside
from meterwatch.operators.cleaning import READING_COLUMNS, cast_measures, drop_incomplete, type_readings
from meterwatch.session import stage
from meterwatch.streaming.runs import add_run, complete_runs, read_runs, widest

#: Size parameter of the sketches. At 16,384 the expected error of a rank is about 0.0004 of the number of volumes.
ACCURACY = 16_384

SKETCHES = "client string, delivered_at timestamp_ntz, sketch binary"
LABELS = "reading_id bigint, client string, earlier_values bigint, p10 double, p90 double, anomaly_flag int"


def volume_sketches(raw: DataFrame) -> DataFrame:
    """One sketch for each client and moment of delivery."""
    volumes = cast_measures(raw.select("client", "delivered_at", "volume"), ["volume"]).where(is_present("volume"))
    return volumes.groupBy("client", "delivered_at").agg(F.kll_sketch_agg_double("volume", F.lit(ACCURACY)).alias("sketch"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """At most two sketches per client: of the latest moment of all, and of everything before it."""
    latest = sketches.agg(F.max("delivered_at")).first()[0]
    merged = sketches.groupBy("client", (F.col("delivered_at") == F.lit(latest)).alias("_latest"))
    return merged.agg(F.max("delivered_at").alias("delivered_at"), F.kll_merge_agg_double("sketch", F.lit(ACCURACY)).alias("sketch")).drop("_latest")


def bands_before(sketches: DataFrame) -> DataFrame:
    """For each client and moment: the number of strictly earlier volumes and their band."""
    moments = sketches.groupBy("client", "delivered_at").agg(F.kll_merge_agg_double("sketch", F.lit(ACCURACY)).alias("sketch"))
    earlier = Window.partitionBy("client").orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(Window.partitionBy("client").orderBy("delivered_at"))
    so_far = moments.select("client", "delivered_at", place.alias("_place"), F.kll_merge_agg_double("sketch", F.lit(ACCURACY)).over(earlier).alias("_so_far"))
    so_far = so_far.where("_place > 1")
    bounds = [F.kll_sketch_get_quantile_double("_so_far", F.lit(q)).alias(name) for name, q in BAND.items()]
    return so_far.select("client", "delivered_at", F.kll_sketch_get_n_double("_so_far").alias("earlier_values"), *bounds)


def label_batch(batch: DataFrame, number: int, root: str) -> None:
    """Label the valid readings of a batch, then add its volumes to the stored sketches."""
    spark = batch.sparkSession
    if (number, number) in complete_runs(spark, f"{root}/bands"):
        return
    arrived = stage(volume_sketches(batch), "volume-sketches")
    stored = read_runs(spark, widest(complete_runs(spark, f"{root}/bands"), 0, number - 1), SKETCHES)
    known = stored.join(arrived.select("client").distinct(), "client", "left_semi")
    readings = drop_incomplete(type_readings(batch), keep=[*READING_COLUMNS, "delivered_at"])
    # A client's rows of one moment are one sheet of a workbook, so no key of this join grows with the table.
    labelled = readings.join(bands_before(known.unionByName(arrived)), ["client", "delivered_at"], "left")
    earlier, flag = F.coalesce("earlier_values", F.lit(0).cast("bigint")), outside("volume", "p10", "p90").cast("int")
    add_run(labelled.select("reading_id", "client", earlier.alias("earlier_values"), *BAND, flag.alias("anomaly_flag")), number, f"{root}/labels", LABELS)
    add_run(merged_sketches(arrived), number, f"{root}/bands", SKETCHES, merged_sketches)


def label_on_arrival(arrivals: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Label delivered rows as they arrive; labels, sketches and the stream's progress are kept under ``root``."""
    writer = arrivals.writeStream.option("checkpointLocation", f"{root}/progress").foreachBatch(lambda batch, number: label_batch(batch, number, root))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def arrival_labels(spark: SparkSession, root: str) -> DataFrame:
    """All labels written so far."""
    return read_runs(spark, widest(complete_runs(spark, f"{root}/labels")), LABELS)
