"""meterwatch: anomaly detection for gas-meter readings, written as Spark DataFrame operators.

The package turns delivered meter sheets into a cleaned and enriched *trusted* layer, segments
clients with k-means into a *refined* layer, trains one isolation forest per segment, and scores
prediction requests in batch or as a stream.  Every operator takes and returns DataFrames, so
Catalyst plans the whole chain; Python runs on executors only where the built-in expressions
cannot express the work (workbook decoding, tree growing and tree scoring), on Arrow batches.
"""

__version__ = "0.1.0"
