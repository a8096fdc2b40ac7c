"""Prediction requests: body validation, routing to a detector and the response text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.parsing import DECIMAL_PATTERN
from meterwatch.operators.bands import ANOMALOUS, NORMAL

REQUEST_FIELDS = ("presion", "temperatura", "volumen")
FIELD_SCHEMA = ", ".join(f"{f}: string" for f in REQUEST_FIELDS)


def validate_requests(
    requests: DataFrame, body: str = "body", minimum: float | None = None
) -> DataFrame:
    """Parse the three measures of each JSON body, or set ``error`` for the request.

    A body is valid when it is a JSON object whose fields presion, temperatura and volumen
    (exact names) are each a JSON number or a string whose trimmed text is a decimal number.
    The parse reads every field as text first, so a quoted "1.5" is kept and '25,5' is refused.
    Extra fields are ignored.  With ``minimum`` (0 for the form), smaller values are errors.
    """
    # As the only element of an array, a body can hold nothing but one JSON value.
    parsed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), f"array<struct<{FIELD_SCHEMA}>>", {"allowSingleQuotes": "false"})
    df = requests.withColumn("_a", parsed).withColumn("_j", F.when(F.size("_a") == 1, F.get("_a", F.lit(0)))).drop("_a")
    values, problems = {}, []
    for f in REQUEST_FIELDS:
        raw = F.col("_j")[f]
        ok = raw.rlike(DECIMAL_PATTERN)
        values[f] = F.when(ok, raw.try_cast("double"))
        problems.append(F.when(~F.coalesce(ok, F.lit(False)), F.lit(f"{f}: missing or not a number")))
    df = df.withColumns({f"_{f}": v for f, v in values.items()})
    if minimum is not None:
        for f in REQUEST_FIELDS:
            problems.append(F.when(F.col(f"_{f}") < minimum, F.lit(f"{f}: below {minimum}")))
    error = F.when(
        F.col("_j").isNull() | F.col(body).isNull(), F.lit("body is not a JSON object")
    ).otherwise(F.concat_ws("; ", *problems))
    df = df.withColumn("error", F.when(error != "", error))
    ok = F.col("error").isNull()
    checked = F.struct(*[F.when(ok, F.col(f"_{f}")).alias(f) for f in REQUEST_FIELDS], "error")
    # The optimizer would move a later filter on these columns below the parse, with a copy of the parse for each use of a
    # field.  It moves none below the generator of the columns that the filter reads.
    return df.select(*requests.columns, F.inline_outer(F.array(checked)))


def route_to_detector(assigned: DataFrame, detectors: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Left-join each assigned request to its cluster's detector (at most k rows: broadcast).

    ``has_detector`` tells whether one exists; ``error`` is set exactly when none does.
    """
    det = detectors.select(F.col(cluster).alias("_dc")).distinct()
    joined = assigned.join(F.broadcast(det), F.col(cluster) == F.col("_dc"), "left")
    has = F.col("_dc").isNotNull()
    return joined.withColumn("has_detector", has).withColumn(
        "error",
        F.when(~has & F.col(cluster).isNotNull(), F.concat(F.lit("no detector for cluster "), F.col(cluster).cast("string"))),
    ).drop("_dc")


def format_response(cluster: str = "cluster", prediction: str = "prediction", error: str = "error"):
    """Response JSON: cluster and prediccion, or only erro when the request failed."""
    ok = F.to_json(F.struct(F.col(cluster).alias("cluster"), F.col(prediction).alias("prediccion")))
    return F.when(F.col(error).isNotNull(), F.to_json(F.struct(F.col(error).alias("erro")))).otherwise(ok)


def response_label(prediction: str = "prediction"):
    """A prediction as users read it; NULL without one."""
    p = F.col(prediction)
    return F.when(p == 1, ANOMALOUS).when(p == 0, NORMAL)
