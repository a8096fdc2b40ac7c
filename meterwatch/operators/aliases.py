"""Client names that differ only in case, white space or Unicode form."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.operators.cleaning import drop_incomplete, type_readings
from meterwatch.session import cut_lineage


def _plain_names(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for some in texts:
        yield some.map(lambda t: re.sub(r"\s+", " ", unicodedata.normalize("NFC", t).lower()).strip())


def client_aliases(raw: DataFrame) -> DataFrame:
    """Client texts that stand for the same name as a more frequent one, the ``main_client``.

    ``shared_times`` counts the times at which both have valid readings, a sign that they are the same meter.
    """
    plain = F.pandas_udf(_plain_names, "string")
    names = cut_lineage(raw.groupBy("client").agg(F.count(F.lit(1)).alias("readings")))  # one row per client
    names = names.withColumn("_name", plain("client"))
    ranked = Window.partitionBy("_name").orderBy(F.desc("readings"), "client")
    names = names.withColumn("main_client", F.first("client").over(ranked)).where("client != main_client")
    aliases = cut_lineage(names.select("client", "main_client", "readings"))

    asked = aliases.select("client").union(aliases.select("main_client")).distinct()
    times = drop_incomplete(type_readings(raw)).join(asked, "client", "left_semi").select("client", "ts").distinct()
    both = times.join(aliases, "client").join(times.select(F.col("client").alias("main_client"), "ts"), ["main_client", "ts"])
    shared = both.groupBy("client").agg(F.count(F.lit(1)).alias("shared_times"))
    return aliases.join(shared, "client", "left").fillna(0, ["shared_times"])
