"""Trusted to refined: client segments and the per-cluster proxy label.

Each client's profile (means of its valid readings) is z-scored with a scaler fitted over the
clients, k-means segments the profiles, each reading takes its client's cluster, and the proxy
label flags a reading when any measure lies strictly outside its cluster's p10-p90 band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterwatch import schemas
from meterwatch.operators.bands import cluster_bands, cluster_bands_exact, feature_band_flags, proxy_label
from meterwatch.operators.cleaning import cast_measures, drop_incomplete
from meterwatch.operators.scaling import apply_scaler_values, fit_scaler, scaler_arrays
from meterwatch.operators.segments import PROFILE_COLUMNS, centers_of, client_profiles, fit_segments, nearest_centroid
from meterwatch.operators.skew import join_clients
from meterwatch.schemas import MEASURES
from meterwatch.session import cut_lineage
from meterwatch.sources.layers import layer_scan, write_layer
from meterwatch.sources.models import Model

Z_PROFILE = ["z_pressure", "z_temperature", "z_volume"]


def scaled_profiles(valid: DataFrame) -> tuple[DataFrame, list[float], list[float]]:
    """Client profiles z-scored with a scaler fitted over clients (each client counts once)."""
    profiles = cut_lineage(client_profiles(valid))  # one row per client, read by every k-means step
    scaler = fit_scaler(profiles, PROFILE_COLUMNS).first()
    mean, scale = scaler_arrays(scaler, PROFILE_COLUMNS)
    return apply_scaler_values(profiles, PROFILE_COLUMNS, mean, scale, Z_PROFILE), mean, scale


def segment_model(spark: SparkSession, mean, scale, centers, bands: DataFrame | None = None) -> Model:
    scaler = spark.createDataFrame([(list(MEASURES), mean, scale)], schemas.SCALER)
    cents = spark.createDataFrame([(i, list(map(float, c))) for i, c in enumerate(centers)], schemas.CENTROIDS)
    return Model(scaler=scaler, centroids=cents, bands=bands)


def segment_clients(
    valid: DataFrame, k: int = 5, seed: int = 42, starts: int = 10, centers: list[list[float]] | None = None
) -> tuple[DataFrame, Model]:
    """The cluster of each client, and the segment model that gives it."""
    scaled, mean, scale = scaled_profiles(valid)
    if centers is None:
        centers = centers_of(fit_segments(scaled, Z_PROFILE, k=k, starts=starts, seed=seed))
    assignments = nearest_centroid(scaled, Z_PROFILE, centers, distance=None).select("client", "cluster")
    return assignments, segment_model(valid.sparkSession, mean, scale, centers)


def segmented_readings(valid: DataFrame, exact_bands: bool = False, observation: Observation | None = None, **kw) -> tuple[DataFrame, Model]:
    """Valid readings with their client's cluster and the proxy label, and the model, bands of the clusters included."""
    assignments, model = segment_clients(valid, **kw)
    rows = join_clients(valid, assignments)
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("assigned"))
    bands = cut_lineage(cluster_bands_exact(rows) if exact_bands else cluster_bands(rows))  # one row per cluster
    model.bands = bands.select(*[f.name for f in schemas.CLUSTER_BANDS.fields])
    return proxy_label(feature_band_flags(rows, bands)), model


def refined_rows(trusted: DataFrame, run_date: str, **kw) -> tuple[DataFrame, Model]:
    """Refined rows of trusted rows (lazy) and the segment model they were assigned with."""
    valid = drop_incomplete(cast_measures(trusted), required=MEASURES, keep=None)
    labelled, model = segmented_readings(valid, **kw)
    return labelled.withColumn("processing_date", F.lit(run_date)).select(*schemas.REFINED_COLUMNS), model


def build_refined(
    spark: SparkSession,
    trusted_path: str,
    out_path: str,
    model_root: str,
    run_date: str,
    mode: str = "overwrite",
    **kw,
) -> tuple[DataFrame, Model, int]:
    """Read the trusted partition of the run date, write refined and the segment model.

    Returns the refined rows as read back, the segment model and the rows given a cluster.
    """
    from meterwatch.sources.models import save_model

    trusted = layer_scan(spark, trusted_path, schemas.TRUSTED, run_date)
    obs = Observation("assigned")
    rows, model = refined_rows(trusted, run_date, observation=obs, **kw)
    write_layer(rows, out_path, mode)
    save_model(model, model_root)
    assigned = obs.get.get("assigned", 0)
    return layer_scan(spark, out_path, schemas.REFINED, run_date), model, assigned
