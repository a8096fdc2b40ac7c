"""Job entry points: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds the raw tables as Parquet: ``meter_readings``, ``workbook_files`` and
``score_requests``.  Jobs that write layers or models do so in a new folder below the session's
shared root (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch import schemas
from meterwatch.operators import aliases, bands, cleaning, consumption, drift, history, holidays, quarantine, reports, seasons, segments, smoothing
from meterwatch.operators.requests import validate_requests as _validate
from meterwatch.operators.scaling import apply_scaler_values, fit_scaler, scaler_arrays
from meterwatch.plans import backtest, comparison, refresh, trusted
from meterwatch.plans.refined import Z_PROFILE, build_refined as _build_refined, scaled_profiles, segment_model
from meterwatch.plans import scoring
from meterwatch.plans.scoring import LoadedModel, predict_requests, score_readings as _score_readings
from meterwatch.plans.training import train_detectors as _train
from meterwatch.plans.trusted import build_trusted as _build_trusted
from meterwatch.plans.trusted import enrich_readings, labelled_readings, run_date_or_today
from meterwatch.session import cut_lineage, new_folder
from meterwatch.sources import layers, workbooks
from meterwatch.sources.models import load_model, save_model
from meterwatch.sources.tables import read_meter_readings, read_score_requests, read_workbook_files, table_path, table_version
from meterwatch.streaming import arrivals, merging
from meterwatch.streaming import readings as stream_readings
from meterwatch.streaming.requests import stream_predictions
from meterwatch.streaming import smoothing as stream_smoothing
from meterwatch.streaming.sources import meter_reading_stream, request_stream, stream_path


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_meter_readings(spark, table_path(data_dir, "meter_readings"))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_readings(raw(spark, data_dir))


def _today() -> str:
    return run_date_or_today(None)


# Typing and cleaning -------------------------------------------------------------------------


def parse_timestamp(spark, data_dir):
    return cleaning.type_readings(raw(spark, data_dir)).select("reading_id", "ts")


def cast_measures(spark, data_dir):
    return cleaning.cast_measures(raw(spark, data_dir)).select("reading_id", *schemas.MEASURES)


def drop_incomplete(spark, data_dir):
    return valid(spark, data_dir)


def stage_counts(spark, data_dir):
    return cleaning.stage_counts(raw(spark, data_dir))


def repeated_readings(spark, data_dir):
    return cleaning.repeated_readings(raw(spark, data_dir))


def calendar_parts(spark, data_dir):
    return holidays.calendar_parts(valid(spark, data_dir)).select("reading_id", "month", "year", "day")


def distinct_years(spark, data_dir):
    return holidays.distinct_years(valid(spark, data_dir))


def holiday_calendar(spark, data_dir):
    return holidays.holiday_calendar(holidays.distinct_years(valid(spark, data_dir)))


def holiday_flag(spark, data_dir):
    return holidays.holiday_flag(valid(spark, data_dir)).select("reading_id", "is_holiday")


# Bands and smoothing ---------------------------------------------------------------------------


def client_bands(spark, data_dir):
    return bands.client_bands(raw(spark, data_dir))


def client_bands_approx(spark, data_dir):
    return bands.client_bands_approx(raw(spark, data_dir))


def band_label(spark, data_dir):
    labelled = labelled_readings(raw(spark, data_dir))
    return labelled.select("reading_id", "client", "volume", "p10", "p90", "anomaly_label", "anomaly_flag")


def flagged_readings_by_client(spark, data_dir):
    return reports.flagged_readings_by_client(labelled_readings(raw(spark, data_dir)))


def moving_average(spark, data_dir):
    return smoothing.moving_average_global(valid(spark, data_dir)).select("reading_id", "pressure_smooth")


def moving_average_by_client(spark, data_dir):
    out = smoothing.moving_average_by_client(valid(spark, data_dir))
    return out.select("reading_id", "client", "pressure_smooth")


def holiday_volume_ratio(spark, data_dir):
    return reports.holiday_volume_ratio(holidays.holiday_flag(valid(spark, data_dir)))


def anomaly_episodes(spark, data_dir):
    return history.anomaly_episodes(labelled_readings(raw(spark, data_dir)))


def client_gap_report(spark, data_dir):
    return history.client_gap_report(valid(spark, data_dir))


def late_readings(spark, data_dir):
    return history.late_readings(raw(spark, data_dir))


def seasonal_anomalies(spark, data_dir):
    return seasons.seasonal_anomalies(valid(spark, data_dir))


def level_shifts(spark, data_dir):
    return seasons.level_shifts(valid(spark, data_dir))


def monthly_consumption(spark, data_dir):
    typed = cleaning.type_readings(raw(spark, data_dir))
    return consumption.monthly_consumption(cleaning.drop_incomplete(typed, keep=[*cleaning.READING_COLUMNS, "delivered_at"]))


def rejected_readings(spark, data_dir, quarantine_path: str | None = None):
    """Readings without a valid version. All invalid rows are written to ``quarantine_path``, by default a new folder."""
    marked = quarantine.with_reasons(raw(spark, data_dir))
    marked.where("reasons != ''").write.mode("append").parquet(quarantine_path or new_folder(spark, "quarantine"))
    return quarantine.rejected_readings(marked)


def client_aliases(spark, data_dir):
    return aliases.client_aliases(raw(spark, data_dir))


# Profiles and segments -------------------------------------------------------------------------


def client_profiles(spark, data_dir):
    return segments.client_profiles(valid(spark, data_dir))


def standardize(spark, data_dir):
    profiles = cut_lineage(segments.client_profiles(valid(spark, data_dir)))  # read by the scaler and the result
    cols = segments.PROFILE_COLUMNS
    mean, scale = scaler_arrays(fit_scaler(profiles, cols).first(), cols)
    z = apply_scaler_values(profiles, cols, mean, scale, Z_PROFILE)
    fitted = {}
    for m, mu, s in zip(schemas.MEASURES, mean, scale):
        fitted[f"mean_{m}"] = F.lit(mu)
        fitted[f"scale_{m}"] = F.lit(s)
    return z.select("client", *Z_PROFILE, *[v.alias(k) for k, v in fitted.items()])


def fit_segments(spark, data_dir):
    """Segments of the clients; the model, scaler included, is stored beside them."""
    scaled, mean, scale = scaled_profiles(valid(spark, data_dir))
    fitted = segments.fit_segments(scaled, Z_PROFILE)
    root = save_model(segment_model(spark, mean, scale, segments.centers_of(fitted)), new_folder(spark, "segments"))
    fitted.write.parquet(f"{root}/segments")
    return spark.read.parquet(f"{root}/segments")


# Layers ---------------------------------------------------------------------------------------


def preview(spark, data_dir):
    return trusted.preview(raw(spark, data_dir))


def build_trusted(spark, data_dir, run_date: str | None = None, path: str | None = None):
    """The trusted layer of the run date, written to ``path``, by default a new folder."""
    out, _counts = _build_trusted(spark, raw(spark, data_dir), path or new_folder(spark, "trusted"), run_date or _today())
    return out


def build_trusted_from_workbooks(spark, data_dir, run_date: str | None = None):
    """The trusted job over decoded workbooks; rows are keyed by (path, client, sheet_row)."""
    date = run_date or _today()
    files = read_workbook_files(spark, table_path(data_dir, "workbook_files"))
    decoded = workbooks.workbook_scan(files).persist()
    value_rows = decoded.select("client", "volume")
    band = bands.BAND
    from meterwatch.operators.quantiles import exact_percentiles

    wb_bands = decoded.select("client").distinct().join(
        exact_percentiles(value_rows, ["client"], "volume", band), "client", "left"
    )
    good = decoded.where(cleaning.valid_condition(("client", "ts", *schemas.MEASURES)))
    cleaning.require_rows(good, "trusted layer")
    enriched = enrich_readings(good, wb_bands, date, ["ts", "client", "path", "sheet_row"])
    cols = ["path", "sheet_row", *[c for c in schemas.TRUSTED_COLUMNS if c != "reading_id"]]
    out_path = new_folder(spark, "trusted-workbooks")
    layers.write_layer(cleaning.lowercase_columns(enriched.select(*cols)), out_path)
    decoded.unpersist()
    return layers.read_layer(spark, out_path).where(F.col("processing_date") == date)


def workbook_scan(spark, data_dir):
    return workbooks.workbook_scan(read_workbook_files(spark, table_path(data_dir, "workbook_files")))


def union_tagged(spark, data_dir):
    files = read_workbook_files(spark, table_path(data_dir, "workbook_files"))
    typed = workbooks.type_decoded(workbooks.decode_workbooks(files))
    return workbooks.union_tagged(typed, {"Observacion": "observacion"})


def _layers(spark, data_dir, dates):
    """Write trusted and refined for each run date into new folders; returns their paths."""
    trusted_path, refined_path = new_folder(spark, "trusted"), new_folder(spark, "refined")
    r = raw(spark, data_dir)
    model_roots = []
    for d in dates:
        _build_trusted(spark, r, trusted_path, d)
        root = new_folder(spark, "segments")
        _build_refined(spark, trusted_path, refined_path, root, d)
        model_roots.append(root)
    return trusted_path, refined_path, model_roots


def build_refined(
    spark, data_dir, run_date: str | None = None, trusted_path: str | None = None, path: str | None = None, model_root: str | None = None
):
    """The refined layer of the run date, written to ``path``, with the segment model in ``model_root``.

    It is made from the stored trusted layer in ``trusted_path``; without one, that layer is built first. Folders that
    are not given are new ones.
    """
    date = run_date or _today()
    if trusted_path is None:
        trusted_path = new_folder(spark, "trusted")
        _build_trusted(spark, raw(spark, data_dir), trusted_path, date)
    out, _model, _assigned = _build_refined(
        spark, trusted_path, path or new_folder(spark, "refined"), model_root or new_folder(spark, "segments"), date
    )
    return out


def layer_scan(spark, data_dir):
    today = dt.date.fromisoformat(_today())
    d1, d2 = (today - dt.timedelta(days=1)).isoformat(), today.isoformat()
    path = new_folder(spark, "trusted")
    r = raw(spark, data_dir)
    _build_trusted(spark, r, path, d1)
    _build_trusted(spark, r, path, d2)
    out = layers.layer_scan(spark, path, schemas.TRUSTED)
    return out.select("reading_id", "client", "ts", *schemas.MEASURES, "anomaly_flag", "processing_date")


def register_layers(spark, data_dir, databases=("trusted", "refined"), run_date: str | None = None):
    """Layers of the run date and the day before it, as tables."""
    today = dt.date.fromisoformat(run_date_or_today(run_date))
    dates = [(today - dt.timedelta(days=1)).isoformat(), today.isoformat()]
    trusted_path, refined_path, _ = _layers(spark, data_dir, dates)
    catalog = new_folder(spark, "catalog")
    out = None
    for db, path in zip(databases, (trusted_path, refined_path)):
        layers.register_table(spark, db, "readings", path, f"{catalog}/{db}.db", replace=True)
        part = layers.partition_rows(spark, db, "readings")
        out = part if out is None else out.unionByName(part)
    return out


def layer_sql(spark, data_dir):
    """Register the layers, then store the monthly band-anomaly rate per client as a query result."""
    date = _today()
    register_layers(spark, data_dir, run_date=date)
    sql = (
        "SELECT t.client, t.year, t.month, count(*) AS readings, sum(t.anomaly_flag) AS anomalous, "
        "sum(r.proxy_flag) AS proxy_positives FROM trusted.readings t JOIN refined.readings r "
        "ON t.reading_id = r.reading_id AND t.processing_date = r.processing_date "
        f"WHERE t.processing_date = '{date}' GROUP BY t.client, t.year, t.month"
    )
    return layers.layer_sql(spark, sql, new_folder(spark, "sql-result"))


def anomaly_rate_by_month(spark, data_dir):
    return reports.anomaly_rate_by_month(build_trusted(spark, data_dir))


# Detectors and scoring -------------------------------------------------------------------------


@lru_cache(maxsize=8)
def _trained_cached(app_id: str, data_dir: str, run_date: str, version: tuple):
    spark = SparkSession.getActiveSession()
    trusted_path, refined_path, roots = _layers(spark, data_dir, [run_date])
    refined = layers.layer_scan(spark, refined_path, schemas.REFINED, run_date)
    segment = load_model(spark, roots[0])
    model_root = new_folder(spark, "model")
    report, model = _train(spark, refined, segment, model_root)
    return trusted_path, refined_path, model_root


def trained(spark, data_dir, run_date: str | None = None):
    """(trusted path, refined path, model root) of one full training run, once per session and state of the readings."""
    version = table_version(spark, table_path(data_dir, "meter_readings"))
    return _trained_cached(spark.sparkContext.applicationId, data_dir, run_date_or_today(run_date), version)


def train_detectors(spark, data_dir):
    _t, _r, model_root = trained(spark, data_dir)
    return load_model(spark, model_root).report


def refresh_all_layers(spark, data_dir, run_date: str | None = None, root: str | None = None):
    """Trusted, refined and detectors for one run date under ``root``, by default a new folder."""
    report, _model = refresh.refresh_layers(spark, raw(spark, data_dir), root or new_folder(spark, "layers"), run_date)
    return report


def backfill_layers(spark, data_dir, root: str | None = None, run_dates: list[str] | None = None):
    """The same for several past run dates, each from what had been delivered by then."""
    return refresh.backfill_layers(spark, raw(spark, data_dir), root or new_folder(spark, "layers"), run_dates)


def detector_backtest(spark, data_dir):
    return backtest.detector_backtest(valid(spark, data_dir))


def _two_dates(rows):
    """The last day of delivery and the same day one year earlier."""
    return refresh.yearly_dates(rows, 2)


def segment_stability(spark, data_dir):
    rows = raw(spark, data_dir)
    readings = cleaning.drop_incomplete(cleaning.type_readings(rows), keep=[*cleaning.READING_COLUMNS, "delivered_at"])
    return comparison.segment_stability(readings, *_two_dates(rows))


def detector_drift(spark, data_dir, root: str | None = None, run_dates: list[str] | None = None):
    """Drift over the runs of ``backfill_layers``, which this trains first."""
    root = root or new_folder(spark, "layers")
    return comparison.detector_drift(backfill_layers(spark, data_dir, root, run_dates), root)


def replay_requests(spark, data_dir, served: str | None = None, candidate: str | None = None):
    """Requests answered by two stored models, given by their folders.

    A folder that is not given stands for a model trained now: ``candidate`` from all deliveries, ``served`` from those
    up to one year earlier.
    """
    folders = [served, candidate]
    if None in folders:
        rows, root = raw(spark, data_dir), new_folder(spark, "layers")
        for i, date in enumerate(_two_dates(rows)):
            if folders[i] is None:
                _, model = refresh.refresh_layers(spark, refresh.delivered_by(rows, date), root, date)
                folders[i] = f"{root}/{model}"
    return comparison.replay_requests(_requests(spark, data_dir), *[load_model(spark, f) for f in folders])


def _requests(spark, data_dir):
    return read_score_requests(spark, table_path(data_dir, "score_requests"))


def validate_requests(spark, data_dir):
    out = _validate(_requests(spark, data_dir))
    return out.select("request_id", "presion", "temperatura", "volumen", "error")


def _model(spark, data_dir, model_root):
    """The model stored in ``model_root``, or one trained now if that is None."""
    return LoadedModel(load_model(spark, model_root or trained(spark, data_dir)[2]))


def predict_batch(spark, data_dir, model_root: str | None = None, path: str | None = None):
    """Answers to all requests by the model in ``model_root``, written to ``path``; by default a new model and folder."""
    model = _model(spark, data_dir, model_root)
    out = path or new_folder(spark, "predictions")
    predict_requests(_requests(spark, data_dir), model).write.parquet(out)
    return spark.read.parquet(out)


def prediction_rate_by_day(spark, data_dir):
    return reports.prediction_rate_by_day(predict_batch(spark, data_dir), _requests(spark, data_dir))


def request_drift(spark, data_dir):
    return drift.request_drift(_validate(_requests(spark, data_dir)), valid(spark, data_dir))


def score_readings(spark, data_dir):
    date = _today()
    _t, refined_path, model_root = trained(spark, data_dir, date)
    refined = layers.layer_scan(spark, refined_path, schemas.REFINED, date)
    return _score_readings(refined, LoadedModel(load_model(spark, model_root)))


def explain_anomalies(spark, data_dir):
    date = _today()
    _t, refined_path, model_root = trained(spark, data_dir, date)
    refined = layers.layer_scan(spark, refined_path, schemas.REFINED, date)
    return scoring.explain_anomalies(refined, LoadedModel(load_model(spark, model_root)))


def model_roundtrip(spark, data_dir):
    """Copy the trained model to a new root, load it back and score the requests with it."""
    _t, _r, model_root = trained(spark, data_dir)
    original = load_model(spark, model_root)
    copy_root = new_folder(spark, "model-copy")
    save_model(original, copy_root)
    reloaded = LoadedModel(load_model(spark, copy_root))
    return predict_requests(_requests(spark, data_dir), reloaded)


def predict_stream(spark, data_dir, model_root: str | None = None, root: str | None = None):
    """Answers under ``root`` after the requests that have arrived since the last call, by the model in ``model_root``."""
    model = _model(spark, data_dir, model_root)
    root = root or new_folder(spark, "prediction-stream")
    sink, ck = f"{root}/predictions", f"{root}/progress"
    q = stream_predictions(request_stream(spark, stream_path(data_dir, "score_requests")), model, sink, ck)
    q.awaitTermination()
    return spark.read.schema(
        "request_id bigint, cluster int, score double, prediction int, error string, response string"
    ).parquet(sink)


# Streams over meter rows -----------------------------------------------------------------------


def stream_clean_readings(spark, data_dir):
    sink, ck = new_folder(spark, "clean-stream"), new_folder(spark, "clean-stream-checkpoint")
    q = stream_readings.stream_clean_readings(meter_reading_stream(spark, stream_path(data_dir, "meter_readings")), sink, ck)
    q.awaitTermination()
    return spark.read.parquet(sink)


def stream_band_label(spark, data_dir):
    fixed = new_folder(spark, "bands")
    bands.client_bands(raw(spark, data_dir)).write.parquet(fixed)
    static = spark.read.parquet(fixed)
    sink, ck = new_folder(spark, "band-stream"), new_folder(spark, "band-stream-checkpoint")
    q = stream_readings.stream_band_label(
        meter_reading_stream(spark, stream_path(data_dir, "meter_readings")), static, sink, ck
    )
    q.awaitTermination()
    return spark.read.parquet(sink)


def merge_deliveries(spark, data_dir, root: str | None = None):
    """Current readings under ``root``, by default a new folder, after the files that have arrived since the last call."""
    root = root or new_folder(spark, "current-readings")
    merging.merge_deliveries(meter_reading_stream(spark, stream_path(data_dir, "meter_readings")), root).awaitTermination()
    return merging.current_readings(spark, root)


def label_on_arrival(spark, data_dir, root: str | None = None):
    """Labels under ``root``, by default a new folder, after the files that have arrived since the last call."""
    root = root or new_folder(spark, "arrival-labels")
    arrivals.label_on_arrival(meter_reading_stream(spark, stream_path(data_dir, "meter_readings")), root).awaitTermination()
    return arrivals.arrival_labels(spark, root)


def stream_moving_average(spark, data_dir, root: str | None = None, delay_days: int = 30):
    """Final averages under ``root``, by default a new folder, after the files that have arrived since the last call."""
    root = root or new_folder(spark, "smoothed-stream")
    rows = meter_reading_stream(spark, stream_path(data_dir, "meter_readings"))
    stream_smoothing.stream_moving_average(rows, root, delay_days).awaitTermination()
    return stream_smoothing.final_averages(spark, root)


def stream_stage_counts(spark, data_dir):
    sink, ck = new_folder(spark, "stage-count-stream"), new_folder(spark, "stage-count-stream-checkpoint")
    q = stream_readings.stream_stage_counts(meter_reading_stream(spark, stream_path(data_dir, "meter_readings")), sink, ck)
    q.awaitTermination()
    return stream_readings.current_stage_counts(spark, sink)
