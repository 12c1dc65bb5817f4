"""Scalar rules applied to landing and ledger columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow import schemas as S


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c, tokens=S.MISSING_TOKENS) -> Column:
    """NULL for an empty field or a missing-value token, else the text unchanged."""
    c = _col(c)
    return F.when(c.isNull() | (c == "") | c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def empty_to_null(c) -> Column:
    """NULL for exactly '' (nothing is trimmed)."""
    return F.nullif(_col(c), F.lit(""))


def mask_account(c) -> Column:
    """Twelve asterisks and the last four characters; a missing account masks as ''."""
    c = F.coalesce(_col(c), F.lit(""))
    keep = F.when(F.char_length(c) <= S.MASK_KEEP, c).otherwise(
        F.substring(c, -S.MASK_KEEP, S.MASK_KEEP))
    return F.concat(F.lit(S.MASK_PREFIX), keep)


def mask_account_numbers(c) -> Column:
    """Text with every account number in it shown as ``mask_account`` shows one.

    An account number is a whole run of ten or more digits, single blanks or hyphens between them allowed. Possessive
    repetition keeps the match linear in the text's length.
    """
    digit, last = "[ -]?[0-9]", "[ -]?([0-9])" * S.MASK_KEEP
    number = f"[0-9](?:{digit}(?=(?:{digit}){{{S.MASK_KEEP}}})){{{S.ACCOUNT_DIGITS - S.MASK_KEEP - 1},}}+{last}"
    shown = "".join(f"${i + 1}" for i in range(S.MASK_KEEP))
    return F.regexp_replace(_col(c), number, S.MASK_PREFIX + shown)


def file_name_suffix(c, keep: int = S.SOURCEFILE_KEEP) -> Column:
    """The last ``keep`` characters of a file name, or all of it when shorter."""
    c = _col(c)
    return F.when(F.char_length(c) <= keep, c).otherwise(F.substring(c, -keep, keep))


def clean_column_name(c) -> Column:
    """Header name with every U+0020 space removed; other whitespace stays."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def normalize_narration(c) -> Column:
    """Narrations are stored upper-cased (full Unicode mapping)."""
    return F.upper(_col(c))


def is_fixed_upper(c) -> Column:
    """True when upper-casing leaves the text unchanged."""
    c = _col(c)
    return F.upper(c) == c


def flip_debit_sign(debit, source, signed_source: str = S.SIGNED_SOURCE) -> Column:
    """Negative debits of the signed-amount bank become positive; all else unchanged."""
    debit, source = _col(debit), _col(source)
    return F.when((debit < 0) & (source == F.lit(signed_source)), F.negative(debit)).otherwise(debit)


def coalesce_sentinels(prefix: str = "") -> list[Column]:
    """The five key columns with NULL replaced by the match stand-ins."""
    return [
        F.coalesce(F.col(prefix + "transactiondate"), F.lit(S.SENTINEL_DATE)).alias("transactiondate"),
        F.coalesce(F.col(prefix + "narration"), F.lit(S.SENTINEL_TEXT)).alias("narration"),
        F.coalesce(F.col(prefix + "debit"), F.lit(S.SENTINEL_AMOUNT).cast(S.MONEY)).alias("debit"),
        F.coalesce(F.col(prefix + "credit"), F.lit(S.SENTINEL_AMOUNT).cast(S.MONEY)).alias("credit"),
        F.coalesce(F.col(prefix + "balance"), F.lit(S.SENTINEL_AMOUNT).cast(S.MONEY)).alias("balance"),
    ]


def format_load_message(recordcount, affectedtable, calledproc) -> Column:
    """'<n> rows inserted into <table> by <procedure>'; NULL when any part is NULL."""
    return F.concat(
        _col(recordcount).cast("string"), F.lit(" rows inserted into "),
        _col(affectedtable), F.lit(" by "), _col(calledproc))


def cast_to_text(c, data_type: str) -> Column:
    """Render a typed value as landing text: ISO dates, plain two-decimal amounts."""
    c = _col(c)
    if data_type == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if data_type.startswith("decimal"):
        return c.cast("string")
    return c.cast("string")
