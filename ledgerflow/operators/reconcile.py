"""Matching batch rows against the stored ledger on the business key.

Against the ledger a missing key value equals its stand-in (2100-12-31, '' or
0), unlike the NULL-equals-NULL grouping inside a batch. Both sides carry the
key in stand-in form as plain columns, so every match is an ordinary equi-join
that Spark can hash-partition, broadcast or bloom-filter as sizes dictate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.columns import coalesce_sentinels

MATCH_KEY = ["_m_date", "_m_narr", "_m_debit", "_m_credit", "_m_balance"]


def with_match_key(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add the stand-in form of the key as ``_m_*`` columns."""
    sentinels = coalesce_sentinels(prefix)
    return df.select("*", *[c.alias(name) for c, name in zip(sentinels, MATCH_KEY)])


def ledger_match_keys(ledger: DataFrame) -> DataFrame:
    """The ledger's distinct stand-in keys (partially aggregated before the shuffle)."""
    return with_match_key(ledger.select(*S.KEY)).select(*MATCH_KEY).distinct()


def new_rows_anti_join(survivors: DataFrame, ledger: DataFrame) -> DataFrame:
    """Survivors whose stand-in key matches no ledger row.

    The ledger side is reduced to distinct keys first (combined map-side), so a
    key stored many times costs one row; the join then reuses that partitioning.
    """
    return (with_match_key(survivors)
            .join(ledger_match_keys(ledger), MATCH_KEY, "left_anti")
            .drop(*MATCH_KEY))


def reconcile_full_join(survivors: DataFrame, ledger: DataFrame) -> DataFrame:
    """Full outer pairing of survivors and ledger rows on the stand-in key.

    Built from an inner join and the unmatched rows of each side: Spark splits a key stored very often over
    several tasks there, which it cannot do in a full outer join.
    """
    left = with_match_key(survivors.select("batch_id", *S.KEY))
    right = with_match_key(ledger.select("id", *S.KEY)).select("id", *MATCH_KEY)
    pairs = left.join(right, MATCH_KEY).select("batch_id", *S.KEY, "id")
    new = left.join(right.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_anti").select("batch_id", *S.KEY)
    unmatched = right.join(left.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_anti").select("id")
    return pairs.unionByName(new, allowMissingColumns=True).unionByName(unmatched, allowMissingColumns=True)


def null_zero_collisions(survivors: DataFrame, ledger: DataFrame) -> DataFrame:
    """Survivors that match the ledger through stand-ins but equal no ledger row NULL-safely.

    Joined on the stand-in key, then tested for an exact NULL-safe match per
    survivor; the per-survivor test is an aggregate over its matches.
    """
    left = with_match_key(survivors.select("batch_id", *S.KEY))
    right = with_match_key(ledger.select(*[F.col(c).alias("_l_" + c) for c in S.KEY]), prefix="_l_")
    right = right.select(*MATCH_KEY, *["_l_" + c for c in S.KEY]).distinct()
    pairs = left.join(right, MATCH_KEY, "inner")
    exact = None
    for c in S.KEY:
        e = F.col(c).eqNullSafe(F.col("_l_" + c))
        exact = e if exact is None else exact & e
    per_row = (pairs.groupBy("batch_id", *S.KEY)
               .agg(F.max(exact.cast("int")).alias("_exact")))
    return per_row.where(F.col("_exact") == 0).select("batch_id", *S.KEY)


def cross_source_duplicates(typed: DataFrame, survivors: DataFrame) -> DataFrame:
    """Key groups of a batch that hold rows of both banks, with the surviving row's bank."""
    groups = (typed.groupBy("batch_id", *S.KEY)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.max((F.col("source") == S.TWO_COLUMN_SOURCE).cast("int")).alias("_two"),
                   F.max((F.col("source") == S.SIGNED_SOURCE).cast("int")).alias("_signed"))
              .where((F.col("_two") == 1) & (F.col("_signed") == 1)))
    keep = survivors.select("batch_id", *S.KEY, F.col("source").alias("survivor_source"))
    # Key columns may be NULL, so the pairing with survivors is NULL-safe.
    cond = [groups["batch_id"] == keep["batch_id"]] + [groups[c].eqNullSafe(keep[c]) for c in S.KEY]
    return (groups.join(keep, cond, "inner")
            .select(groups["batch_id"], *[groups[c] for c in S.KEY], groups["rows"].cast("long"),
                    keep["survivor_source"]))
