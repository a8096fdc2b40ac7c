"""From raw documents to tokens: drop poor texts, shared lines, near copies and benchmark passages, then encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``docs`` is what the stage before it kept, and
``data_dir`` holds the tables ``labels`` and ``benchmark``. All stages but the last return the columns of
``documents``. Texts that are null or empty go through every stage like others; the first one drops them
if the labels say that such texts are poor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.llm import bpe, decontamination, quality_model
from meterwatch.llm.line_dedup import LineIndex
from meterwatch.llm.near_dedup import near_duplicates
from meterwatch.llm.queries import fold, table, tokenizer_path
from meterwatch.session import stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model.train(docs, table(spark, data_dir, "labels"), fold(5) != 0)
    return docs.where(quality_model.score_of(F.col("text"), model) >= 0.3)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; ``n_chars`` follows the new text."""
    return LineIndex(spark, min_docs=10).add(docs).clean(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of several rows with the same id one stays in the running, whatever their texts. Rows without an id are told apart
    by their text: equal ones count as one document, which is kept unless it is a near copy of another one.
    """
    unnamed = F.xxhash64("text").bitwiseAND(2**62 - 1) + F.lit(2**62)  # above usual ids, so a copy with an id is preferred
    own = "own_id"
    while own in docs.columns:
        own += "_"
    rows = docs.withColumn(own, F.coalesce("doc_id", unnamed))
    repeated = stage(rows.groupBy(own).agg(F.count("*").alias("rows")).where("rows > 1").select(own), "repeated-ids")
    chosen = stage(rows.join(repeated, own, "left_semi").dropDuplicates([own]), "chosen-rows")
    rows = rows.join(repeated, own, "left_anti").unionByName(chosen)
    kept = near_duplicates(rows.select(own, "text"), own).where(F.col(own) == F.col("component_id")).select(own)
    return rows.join(kept, own, "left_semi").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no passage of the benchmark occurs."""
    return decontamination.remove_contaminated(docs, table(spark, data_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, ready for training: ``doc_id``, ``n_tokens`` and ``token_ids``."""
    return bpe.encode(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("bpe encoding", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read again by the next stage."""
    docs = table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
