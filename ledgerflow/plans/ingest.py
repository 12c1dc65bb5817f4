"""Statement folders to masked, all-text landing rows.

One plan per run: routed files are parsed once; two-column records bind their
fields by header name, signed-amount records by position and are split by
sign in a single projection (no second scan); both stack by column name and
take the landing form: missing values as '', masked account, cut file name,
bank tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.columns import file_name_suffix, mask_account
from ledgerflow.functions.parsing import number_sign_test
from ledgerflow.sources import statements as ST


def parse_routed(routed: DataFrame, layouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(two-column records bound by header, signed-amount records bound by position)."""
    two = ST.bind_by_header(ST.read_records(routed.where(F.col("has_header"))))
    signed = ST.bind_by_position(ST.read_records(routed.where(~F.col("has_header"))),
                                 ST.layout_field_names(layouts))
    return two, signed


def split_signed(signed: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Signed amounts as credit (>= 0) or debit (< 0), text unchanged.

    Records without an amount are dropped. So are those whose amount is no plain number, unless
    ``keep_unreadable``: then its text is kept (a leading minus makes it a debit) for typing to refuse.
    """
    is_credit, is_debit = number_sign_test(F.col("amount"))
    if keep_unreadable:
        unreadable = is_credit.isNull() & (F.trim("amount") != "")
        minus = F.trim("amount").startswith("-")
        is_credit, is_debit = F.coalesce(is_credit, unreadable & ~minus), F.coalesce(is_debit, unreadable & minus)
    return (signed.where(is_credit | is_debit)
            .withColumn("credit", F.when(is_credit, F.col("amount")))
            .withColumn("debit", F.when(is_debit, F.col("amount")))
            .drop("amount"))


def stack(two: DataFrame, signed_split: DataFrame) -> DataFrame:
    """Both layouts stacked by column name; a column a layout lacks is NULL."""
    return two.unionByName(signed_split, allowMissingColumns=True)


def to_landing(stacked: DataFrame, carried: list[str]) -> DataFrame:
    """Landing form: missing as '', account masked, file name cut, bank tagged."""
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in S.STATEMENT_COLUMNS if c != "accountnumber"]
    return stacked.select(
        *carried,
        *text[:1], mask_account(F.col("accountnumber")).alias("accountnumber"), *text[1:],
        file_name_suffix(F.col("file_name")).alias("sourcefile"),
        F.coalesce(F.col("source"), F.lit("")).alias("source"))


def ingest_statements(routed: DataFrame, layouts: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Landing rows (``carried`` file columns, then the eleven landing columns) of routed files."""
    carried = carried if carried is not None else ["folder"]
    two, signed = parse_routed(routed, layouts)
    stacked = stack(two, split_signed(signed, keep_unreadable=True))
    return to_landing(stacked, carried).select(*carried, *S.RAW_COLUMNS)


def ingest_folders(spark, folders: list[str], layouts: DataFrame) -> DataFrame:
    """Landing rows of every statement file directly inside ``folders``, with a ``folder`` column."""
    files = ST.list_statement_files(spark, folders)
    return ingest_statements(ST.route_by_file_name(files, layouts), layouts)
