"""Streaming prediction: requests scored as they arrive, with the model loaded once at start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterwatch.plans.scoring import LoadedModel, predict_requests


def stream_predictions(
    request_stream: DataFrame,
    model: LoadedModel,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    minimum: float | None = None,
) -> StreamingQuery:
    """Append predictions to a Parquet sink; the same scoring function as the batch path."""
    scored = predict_requests(request_stream, model, minimum)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)
