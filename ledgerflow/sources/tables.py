"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas as S


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_txns")


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_txns").select(*S.LEDGER_COLUMNS)


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_log").select(*S.LOG_COLUMNS)


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def statement_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statement_layouts")
