"""Audit-log reads: the latest load, greatest ids, load messages and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.columns import format_load_message


def latest_log_row(log: DataFrame) -> DataFrame:
    """The log rows whose id is the greatest: one row, none for an empty log."""
    top = log.agg(F.max("id").alias("id"))
    # A single-row aggregate: broadcasting it costs nothing and avoids shuffling the log.
    return log.join(F.broadcast(top), "id", "inner").select(*S.LOG_COLUMNS)


def last_load_report(log: DataFrame) -> DataFrame:
    latest = latest_log_row(log)
    return latest.select("recordcount", "affectedtable", "calledproc",
                         format_load_message("recordcount", "affectedtable", "calledproc").alias("message"))


def max_ids(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Exactly one row: greatest log id and greatest ledger id (NULL for an empty table)."""
    ids = (log.select(F.col("id").alias("log_id"), F.lit(None).cast("long").alias("ledger_id"))
           .unionByName(ledger.select(F.lit(None).cast("long").alias("log_id"), F.col("id").alias("ledger_id"))))
    return ids.agg(F.max("log_id").alias("log_max_id"), F.max("ledger_id").alias("ledger_max_id"))


def consistency(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Loads whose logged count differs from the ledger rows stamped with their load time."""
    stored = ledger.groupBy("load_dt").agg(F.count(F.lit(1)).alias("ledger_rows"))
    logged = log.groupBy("load_dt").agg(F.sum("recordcount").alias("logged_count"))
    both = stored.join(logged, "load_dt", "full_outer")
    rows = F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("long")
    return (both.select("load_dt", rows.alias("ledger_rows"), F.col("logged_count").cast("long"))
            .where(F.col("logged_count").isNull() | (F.col("logged_count") != F.col("ledger_rows"))))


def committed(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Ledger rows of loads that finished with a log row."""
    markers = log.select("load_dt").distinct()
    return ledger.join(markers, "load_dt", "left_semi").select(*S.LEDGER_COLUMNS)


def duplicate_keys(ledger: DataFrame) -> DataFrame:
    """Business keys stored more than once, with copies and the first and last id."""
    return (ledger.groupBy(*S.KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .where(F.col("copies") >= 2))


def keep_first_per_key(ledger: DataFrame) -> DataFrame:
    """The row with the smallest id of every key group.

    ``min`` of a struct led by ``id`` picks that row in one aggregate whose
    partial step runs before the shuffle, so a key stored a million times
    costs one row per map task.
    """
    others = [c for c in S.LEDGER_COLUMNS if c != "id"]
    best = ledger.groupBy(*S.KEY).agg(F.min(F.struct("id", *others)).alias("_row"))
    return best.select(*[F.col("_row." + c).alias(c) for c in S.LEDGER_COLUMNS])
