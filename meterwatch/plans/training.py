"""Refined to detectors: one isolation forest per eligible cluster, with an F1-optimal threshold.

All clusters train at once: a cluster is eligible with at least two rows, both label values and
a positive; its contamination is the clipped positive rate; a z-score scaler is fitted on its
rows; a forest of 100 trees grows on sampled rows; the score offset is the exact interpolated
contamination quantile of the cluster's raw scores; the threshold is the grid value maximizing
F1 of 'score < threshold' against the proxy label, lowest on ties.  Only model-sized tables
(rates, scalers, trees) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch import schemas
from meterwatch.operators.evaluation import best_threshold, contamination, label_stats, threshold_sweep, trainable_clusters
from meterwatch.operators.forest import MAX_SAMPLE, N_TREES, fit_forest, raw_score, sample_pool, score_forest, tree_members
from meterwatch.operators.quantiles import interpolated_quantile_by_group
from meterwatch.operators.scaling import apply_scaler_by_group, fit_scaler
from meterwatch.schemas import MEASURES
from meterwatch.sources.models import Model, save_model
from meterwatch.session import cut_lineage

Z = [f"z_{m}" for m in MEASURES]


def fit_detectors(
    refined: DataFrame,
    features: Sequence[str] = MEASURES,
    label: str = "proxy_flag",
    k: int = 5,
    seed: int = 42,
    key: Sequence[str] = ("client", "reading_id"),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(detectors, trees, scored rows) for the eligible clusters of refined rows.

    ``scored`` holds the cluster rows with ``score`` (raw score minus offset) and the label.
    """
    features = list(features)
    data = refined.select(*key, "cluster", *features, label)
    stats = label_stats(data, label=label)
    eligible = trainable_clusters(stats, k).where("eligible").select("cluster")
    rates = cut_lineage(contamination(stats.join(eligible, "cluster", "left_semi")))
    train = data.join(F.broadcast(rates.select("cluster")), "cluster", "left_semi")
    scalers = cut_lineage(fit_scaler(train, features, "cluster"))
    z = apply_scaler_by_group(train, scalers, features)
    z = z.withColumnsRenamed({f"z_{f}": f"_z{i}" for i, f in enumerate(features)})
    zcols = [f"_z{i}" for i in range(len(features))]
    pool = cut_lineage(sample_pool(z, list(key), seed=seed))  # at most 25,600 rows a cluster
    trees = cut_lineage(fit_forest(tree_members(pool, seed=seed), zcols, seed=seed))
    sizes = cut_lineage(pool.groupBy("cluster").agg(F.first("psi").alias("sample_size")))
    scored = score_forest(z.join(F.broadcast(sizes), "cluster"), trees, zcols)
    # Every row walks the forest once; the offset and the sweep read the kept scores.
    scores = scored.select(*key, "cluster", label, raw_score().alias("raw_score")).persist(StorageLevel.DISK_ONLY)
    offsets = interpolated_quantile_by_group(
        scores, ["cluster"], "raw_score", rates.select("cluster", "contamination"), "contamination"
    ).select("cluster", F.col("quantile").alias("score_offset"))
    offsets = cut_lineage(offsets)
    scored = scores.join(F.broadcast(offsets), "cluster").withColumn(
        "score", F.col("raw_score") - F.col("score_offset")
    )
    best = cut_lineage(best_threshold(threshold_sweep(scored, score="score", label=label)))
    scores.unpersist()
    mean = F.array(*[F.col(f"mean_{f}") for f in features])
    scale = F.array(*[F.col(f"scale_{f}") for f in features])
    detectors = (
        scalers.join(rates, "cluster")
        .join(sizes, "cluster")
        .join(offsets, "cluster")
        .join(best.select("cluster", "threshold", "precision", "recall", "f1"), "cluster")
        .select(
            F.col("cluster").cast("int").alias("cluster"),
            F.array(*[F.lit(f) for f in features]).alias("features"),
            mean.alias("mean"),
            scale.alias("scale"),
            F.col("sample_size").cast("int").alias("sample_size"),
            "contamination",
            "score_offset",
            "threshold",
            "precision",
            "recall",
            "f1",
        )
    )
    return cut_lineage(detectors), trees, scored


def train_detectors(
    spark: SparkSession,
    refined: DataFrame,
    segment: Model,
    model_root: str,
    **kw,
) -> tuple[DataFrame, Model]:
    """Train, then write a complete model (segment model, detectors, trees, report) to a new folder.

    Returns the report (one row per trained cluster, possibly none) and the stored model.
    """
    detectors, trees, _ = fit_detectors(refined, **kw)
    report = detectors.select(
        "cluster",
        "precision",
        "recall",
        "f1",
        "threshold",
        F.concat(F.lit("trees/cluster="), F.col("cluster").cast("string")).alias("location"),
    )
    model = Model(
        scaler=segment.scaler,
        centroids=segment.centroids,
        bands=segment.bands,
        detectors=detectors.select(*[f.name for f in schemas.DETECTORS.fields]),
        trees=trees,
        report=report,
    )
    save_model(model, model_root)
    from meterwatch.sources.models import load_model

    stored = load_model(spark, model_root)
    return stored.report, stored


__all__ = ["fit_detectors", "train_detectors", "MAX_SAMPLE", "N_TREES"]
