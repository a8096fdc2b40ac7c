"""Secret scanning with a ledger of what has been scanned.

Texts are addressed by the SHA-256 of their content, so a text that many documents or versions hold is
scanned once. The ledger is a Parquet folder with a row for each content and rule version that
has been scanned, with its findings. A scan reads only contents that the ledger lacks under the present
rules, adds them, and joins the findings back to every row that holds the content.

Matches of a rule are leftmost and don't overlap; matches whose value is too short are dropped after
that. Places count in characters (code points) from 0, with the end after the last one. A null text counts as
empty. Each row gives a row, in any number of copies.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: By kind: the pattern, the group that holds the value, and the least characters of the value.
RULES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}


#: Matches whose places are collected together. An array is copied for each element that it gains, so long ones would
#: take time with the square of their length.
TOGETHER = 128


def rule_version(rules: dict[str, tuple[str, int, int]]) -> str:
    return hashlib.sha256(repr(sorted(rules.items())).encode()).hexdigest()[:16]


def findings(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All places of a rule in a text. What lies between the matches gives their positions."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        found = F.array_append(seen["found"], F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, found).otherwise(seen["found"]).alias("found"))

    def add_all(seen: Column, some: Column) -> Column:
        added = F.aggregate(some, F.struct(seen["at"].alias("at"), none.alias("found")), add)
        return F.struct(added["at"].alias("at"), F.array_append(seen["found"], added["found"]).alias("found"))

    def places(matches: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(TOGETHER))
        nothing = F.expr("cast(array() as array<array<struct<start: int, end: int>>>)")
        groups = F.transform(starts, lambda i: F.slice(matches, i, TOGETHER))
        return F.flatten(F.aggregate(groups, F.struct(F.lit(0).alias("at"), nothing.alias("found")), add_all, lambda seen: seen["found"]))

    found = F.transform(F.array(parts), places)[0]  # so that the matches are found once, not for each group
    return F.when(text.rlike(pattern), F.transform(found, lambda f: F.struct(f["start"].alias("start"), F.lit([*RULES].index(kind) if kind in RULES else len(RULES)).alias("order"), F.lit(kind).alias("kind"), f["end"].alias("end")))).otherwise(
        F.expr("cast(array() as array<struct<start: int, order: int, kind: string, end: int>>)")
    )


def scan(docs: DataFrame, ledger: str, rules: dict[str, tuple[str, int, int]] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key and ``findings``, an array of (kind, start, end) by start and then by the order of the rules.

    ``ledger`` is a folder that this function creates or adds to.
    """
    spark, version = docs.sparkSession, rule_version(rules)
    content = F.coalesce(F.col(text), F.lit(""))
    blobs = docs.select(F.sha2(content, 256).alias("blob"), content.alias("content"))
    try:
        known = spark.read.parquet(ledger).where(F.col("rules") == version)
        blobs = blobs.join(known.select("blob"), "blob", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    places = F.array_sort(F.concat(*(findings(F.col("content"), kind, *rule) for kind, rule in rules.items())))
    scanned = blobs.dropDuplicates(["blob"]).select("blob", F.lit(version).alias("rules"), F.transform(places, lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end"))).alias("findings"))
    scanned.write.mode("append").parquet(ledger)

    # Contents without findings need no partner, so the join carries only the others.
    found = spark.read.parquet(ledger).where((F.col("rules") == version) & (F.size("findings") > 0)).dropDuplicates(["blob"]).select("blob", "findings")
    rows = docs.select(F.col(key), F.sha2(content, 256).alias("blob"))
    none = F.expr("cast(array() as array<struct<kind: string, start: int, end: int>>)")
    return rows.join(found, "blob", "left").select(key, F.coalesce("findings", none).alias("findings"))
