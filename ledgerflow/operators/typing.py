"""Typing landed text rows into the staged form, and the batch status.

A batch loads only when every one of its rows types. Rows are checked one by
one (a projection, no shuffle); the status per batch is a small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions import columns as C
from ledgerflow.functions import parsing as P

TYPED_COLUMNS = ["transactiondate", "narration", "debit", "credit", "balance", "sourcefile", "source"]


def with_row_checks(landed: DataFrame) -> DataFrame:
    """Landed rows plus ``date_ok``, ``amount_ok`` and ``row_ok`` flags."""
    amount_ok = None
    for c in S.AMOUNT_COLUMNS:
        ok = P.money_is_valid(F.col(c))
        amount_ok = ok if amount_ok is None else (amount_ok & ok)
    return (landed
            .withColumn("date_ok", P.date_is_valid(F.col("transactiondate")))
            .withColumn("amount_ok", amount_ok)
            .withColumn("row_ok", F.col("date_ok") & F.col("amount_ok")))


def typed_columns(prefix_cols: list[str] | None = None) -> list:
    """The staged projection of a landed row (bsb, account, cheque and type are dropped)."""
    prefix_cols = prefix_cols or []
    return [F.col(c) for c in prefix_cols] + [
        P.parse_date(F.col("transactiondate")).alias("transactiondate"),
        C.empty_to_null(F.col("narration")).alias("narration"),
        P.parse_money(C.empty_to_null(F.col("debit"))).alias("debit"),
        P.parse_money(C.empty_to_null(F.col("credit"))).alias("credit"),
        P.parse_money(C.empty_to_null(F.col("balance"))).alias("balance"),
        C.empty_to_null(F.col("sourcefile")).alias("sourcefile"),
        C.empty_to_null(F.col("source")).alias("source"),
    ]


def batch_status(landed: DataFrame) -> DataFrame:
    """One row per batch: ``landed_rows`` and ``loadable`` (every row types).

    A partial aggregate runs before the shuffle, so a batch holding most rows
    costs one row per map task on the wire.
    """
    checked = with_row_checks(landed.select("batch_id", "transactiondate", *S.AMOUNT_COLUMNS))
    day = F.coalesce(P.parse_date(F.col("transactiondate")), F.lit(S.SENTINEL_DATE))
    return (checked.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("landed_rows"),
                 F.min(F.col("row_ok").cast("int")).alias("_all_ok"),
                 F.min(day).alias("first_day"), F.max(day).alias("last_day"))
            .select("batch_id", "landed_rows", (F.col("_all_ok") == 1).alias("loadable"),
                    "first_day", "last_day"))


def typed_rows(landed: DataFrame, loadable_batches: DataFrame | None) -> DataFrame:
    """Typed rows of the batches in ``loadable_batches`` (all batches when None).

    ``loadable_batches`` is one row per batch; it is joined on ``batch_id`` and
    Spark broadcasts it when its measured size is small.
    """
    typed = landed.select(*typed_columns(["batch_id"]))
    if loadable_batches is None:
        return typed
    return typed.join(loadable_batches.select("batch_id"), "batch_id", "left_semi")


def normalize_rows(df: DataFrame) -> DataFrame:
    """Stored form of a row: narration upper-cased, signed-amount debits made positive."""
    return (df.withColumn("narration", C.normalize_narration(F.col("narration")))
              .withColumn("debit", C.flip_debit_sign(F.col("debit"), F.col("source"))))


def failing_rows(landed: DataFrame) -> DataFrame:
    """Landed rows that do not type, with reason 'date' or 'amount'."""
    return faulty_rows(landed).select("batch_id", "sourcefile", "narration", "transactiondate", "debit", "credit",
                                      "balance", "reason")


def faulty_rows(landed: DataFrame) -> DataFrame:
    """Whole landed rows that do not type, with their ``reason``."""
    reason = F.when(~F.col("date_ok"), F.lit("date")).otherwise(F.lit("amount"))
    return with_row_checks(landed).where(~F.col("row_ok")).select(*landed.columns, reason.alias("reason"))
