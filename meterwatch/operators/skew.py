"""Joins that spread the rows of one frequent key over many tasks.

A join on the key alone sends all rows of the largest client to one task.  Here each row also gets a
salt, hashed from its id so that a retried task gives it the same one, and the other side, which has
few rows per key, is repeated once per salt.  A table of clients that is small enough goes to every
task whole instead, and the rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.session import cut_lineage

SALTS = 32
#: Clients whose table is sent to every task, some tens of MB at most.
BROADCAST_CLIENTS = 300_000
ROW_ID = "reading_id"


def salt(df: DataFrame, otherwise: Sequence[str]) -> Column:
    """Salt of each row from its reading id, or from the columns ``otherwise`` where there is no id."""
    return F.pmod(F.xxhash64(*([ROW_ID] if ROW_ID in df.columns else otherwise)), F.lit(SALTS)).cast("int")


def join_salted(rows: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows that carry ``_salt`` to a table with few rows per key; the salt is dropped."""
    copies = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(copies, [*keys, "_salt"], how).drop("_salt")


def join_clients(rows: DataFrame, clients: DataFrame, key: str = "client", how: str = "inner") -> DataFrame:
    """Join rows to a table with one row per client, which is computed at once.

    Nothing is broadcast in a session that turns broadcast joins off with a negative ``spark.sql.autoBroadcastJoinThreshold``.
    """
    clients = cut_lineage(clients)
    allowed = not rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    if allowed and clients.count() <= BROADCAST_CLIENTS:
        return rows.join(F.broadcast(clients), key, how)
    return join_salted(rows.withColumn("_salt", salt(rows, rows.columns)), clients, [key], how)
