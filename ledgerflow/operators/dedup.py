"""Duplicate ranking within a batch and the survivor of each business key.

Within a batch, rows that agree on the business key (NULL equal to NULL) are
one transaction. The copy kept is the one from the greatest file name, a NULL
file name first, then the smallest source. The survivor filter uses
``row_number() == 1``, which Spark plans with a partial per-group limit before
the shuffle, so a key repeated millions of times ships one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas as S


def preference_order() -> list:
    """Order in which copies of one key are preferred."""
    return [F.col("sourcefile").desc_nulls_first(), F.col("source").asc_nulls_first()]


def rank_window(group_cols=("batch_id",)) -> Window:
    return Window.partitionBy(*group_cols, *S.KEY).orderBy(*preference_order())


# Copies of one row are numbered in chunks of this size, so no array grows with a group.
EXPAND_CHUNK = 1 << 20


def rank_duplicates(typed: DataFrame, group_cols=("batch_id",), chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Every typed row numbered 1..n within its key group, the preferred copy first.

    Exact repeats are first collapsed with a count (a partial aggregate before
    the shuffle), so the window sorts one row per distinct (key, file, source);
    each collapsed row is then expanded back into its numbered copies. Rows
    with more copies than ``chunk`` expand chunk by chunk, and their chunks are
    spread over tasks first, so a hot row does not number itself in one task.
    """
    cols = [*group_cols, *S.KEY, "sourcefile", "source"]
    collapsed = typed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    w = rank_window(group_cols)
    offsets = collapsed.withColumn(
        "_before", F.coalesce(F.sum("_copies").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    def numbered(df, lo, hi):
        return (df.withColumn("_n", F.explode(F.sequence(lo, hi)))
                .select(*cols, (F.col("_before") + F.col("_n")).cast("int").alias("filerank")))

    small = numbered(offsets.where(F.col("_copies") <= chunk), F.lit(1).cast("long"), F.col("_copies"))
    chunks = (offsets.where(F.col("_copies") > chunk)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.floor((F.col("_copies") - 1) / chunk).cast("long"))))
              .repartition(*cols, "_chunk"))
    big = numbered(chunks, F.col("_chunk") * chunk + 1, F.least((F.col("_chunk") + 1) * chunk, F.col("_copies")))
    return small.unionByName(big)


def dedup_transactions(typed: DataFrame, group_cols=("batch_id",)) -> DataFrame:
    """One row per batch and key: the preferred copy's key, sourcefile and source."""
    cols = [*group_cols, *S.KEY, "sourcefile", "source"]
    ranked = typed.select(*cols).withColumn("_rank", F.row_number().over(rank_window(group_cols)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def update_from_join(staged: DataFrame, ranks: DataFrame, id_col: str = "stg_id",
                     value_col: str = "filerank") -> DataFrame:
    """Set ``value_col`` on staged rows from ``ranks`` matched through ``id_col``.

    Unmatched staged rows keep their current value (NULL if unset).
    """
    new = ranks.select(F.col(id_col), F.col(value_col).alias("_new"))
    joined = staged.join(new, id_col, "left")
    current = F.col(value_col) if value_col in staged.columns else F.lit(None).cast("int")
    return joined.withColumn(value_col, F.coalesce(F.col("_new"), current)).drop("_new")


def delete_where(df: DataFrame, condition) -> DataFrame:
    """Rows for which ``condition`` is not true; a NULL condition keeps the row, like SQL DELETE."""
    return df.where(~F.coalesce(condition, F.lit(False)))
