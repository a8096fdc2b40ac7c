"""The operators of this subpackage, applied to the tables of a data folder.

Each function takes a session and a folder that holds Parquet tables (``documents``, ``benchmark``,
``labels``, ``pages``, ``embeddings``) and returns the full result over its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.llm import bpe, decontamination, hard_negatives, infilling, language_id
from meterwatch.llm import licences, quality_model, quality_rules, secret_scan, toxicity, url_filter
from meterwatch.llm.line_dedup import LineIndex
from meterwatch.llm.near_dedup import near_duplicates
from meterwatch.session import new_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with fingerprints of its token ids and of the text decoded from them."""
    return bpe.round_trip(table(spark, data_dir, "documents"), tokenizer_path())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie inside a passage of ten words or more of a benchmark item, and which items occur."""
    report = decontamination.contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("matches", lambda m: m["item_id"]))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("matches").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many of them ten documents or more share, and a fingerprint of the text without those."""
    docs = table(spark, data_dir, "documents")
    report = LineIndex(spark, min_docs=10).add(docs).report(docs)
    return report.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


#: Which pages to take, by host and beginning of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the longest rule that fits its URL."""
    return url_filter.judge(table(spark, data_dir, "pages"), URL_RULES)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, and the places of all of them."""
    docs = table(spark, data_dir, "documents")
    found = secret_scan.scan(docs, new_folder(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    kinds = F.transform("findings", lambda f: f["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document's words, symbols and lines, and whether they pass the quality thresholds."""
    judged = quality_rules.judge(table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good one, learned from the labelled documents outside fold 0 of 5."""
    docs, held_out = table(spark, data_dir, "documents"), fold(5) == 0
    model = quality_model.train(docs, table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.score_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents outside fold 1 of 3."""
    docs, held_out = table(spark, data_dir, "documents"), fold(3) == 1
    machine = toxicity.train(docs, table(spark, data_dir, "labels"), ~held_out)
    return toxicity.score(docs, machine).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest id, which is the one to keep."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document's notices name."""
    return licences.scan(table(spark, data_dir, "documents"))


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut and rearranged for fill-in-the-middle training, with fingerprints of the output and of the text restored from it."""
    made = infilling.rearrange(table(spark, data_dir, "documents"))
    restored = infilling.restored(F.col("output"), F.col("form"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh vector gets the next label, so that classes overlap."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.mine(rows, F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the documents outside fold 2 of 4."""
    docs, held_out = table(spark, data_dir, "documents"), fold(4) == 2
    found = language_id.identify(docs, language_id.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
