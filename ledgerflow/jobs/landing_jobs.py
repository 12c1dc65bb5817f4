"""Jobs over the landed batches: typing, validation, de-duplication and matching.

All of them read ``landed_txns`` (and the starting ``ledger_txns`` where they
match), one pass each, with the shuffle keyed by batch and business key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions import columns as C
from ledgerflow.functions import parsing as P
from ledgerflow.jobs.sql_parts import (SURVIVORS_CTE, TYPED_CTE, date_sql, money_ok_sql, money_sql,
                                       sentinel_match, upper_sql)
from ledgerflow.operators import dedup, reconcile, typing
from ledgerflow.operators.ids import assign_sequence
from ledgerflow.operators.sizing import materialize_small, maybe_broadcast
from ledgerflow.session import checkpoint_dir, work_path
from ledgerflow.sources import tables
from ledgerflow.sources.store import LedgerStore


def _loadable(landed: DataFrame) -> DataFrame:
    status, rows = materialize_small(typing.batch_status(landed))
    return maybe_broadcast(status.where("loadable").select("batch_id"), rows)


def typed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = tables.landed(spark, tables_dir)
    return typing.typed_rows(landed, _loadable(landed))


def survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_transactions(typed_batches(spark, tables_dir))


# -- validate_raw_batches ----------------------------------------------------
VALIDATE_RAW_BATCHES_SQL = f"""
SELECT batch_id, sourcefile, narration, transactiondate, debit, credit, balance,
       CASE WHEN ({date_sql('transactiondate')}) IS NULL THEN 'date' ELSE 'amount' END AS reason
FROM landed_txns
WHERE ({date_sql('transactiondate')}) IS NULL
   OR NOT ({money_ok_sql('debit')} AND {money_ok_sql('credit')} AND {money_ok_sql('balance')})
"""


def reject_faulty_batches(store: LedgerStore) -> DataFrame:
    """Landed rows that do not type, with the reason. Their batches are marked as rejected, so no load takes them."""
    faulty = typing.failing_rows(store.landing()).checkpoint(eager=True)
    store.reject(faulty.select("batch_id").distinct().coalesce(1))  # one row a faulty batch
    return faulty


def validate_raw_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that would make their batch's load fail, with the reason."""
    checkpoint_dir(spark)
    return reject_faulty_batches(LedgerStore(spark, work_path(spark, "validated"), external_landing=tables.landed(spark, tables_dir)))


# -- typed_projection --------------------------------------------------------
TYPED_PROJECTION_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed"


def typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows of batches that type, in the staged form (date, cents, NULLs)."""
    return typed_batches(spark, tables_dir)


# -- empty_to_null -----------------------------------------------------------
EMPTY_TO_NULL_SQL = """
SELECT batch_id, NULLIF(narration, '') AS narration, NULLIF(debit, '') AS debit, NULLIF(credit, '') AS credit,
       NULLIF(balance, '') AS balance, NULLIF(sourcefile, '') AS sourcefile, NULLIF(source, '') AS source
FROM landed_txns
"""


def empty_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty landed text as NULL in the columns the typed stage reads."""
    cols = ["narration", "debit", "credit", "balance", "sourcefile", "source"]
    return tables.landed(spark, tables_dir).select("batch_id", *[C.empty_to_null(c).alias(c) for c in cols])


# -- parse_date --------------------------------------------------------------
PARSE_DATE_SQL = f"""
SELECT text, {date_sql('text')} AS value, ({date_sql('text')}) IS NOT NULL AS valid
FROM (SELECT DISTINCT transactiondate AS text FROM landed_txns)
"""


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed date text, its date and whether it is valid."""
    texts = tables.landed(spark, tables_dir).select(F.col("transactiondate").alias("text")).distinct()
    return texts.select("text", P.parse_date("text").alias("value"), P.date_is_valid("text").alias("valid"))


# -- parse_money -------------------------------------------------------------
PARSE_MONEY_SQL = f"""
SELECT text, {money_sql('text')} AS value, {money_ok_sql('text')} AS valid
FROM (SELECT debit AS text FROM landed_txns UNION SELECT credit FROM landed_txns
      UNION SELECT balance FROM landed_txns)
"""


def parse_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed amount text, its cents value and whether it is valid."""
    landed = tables.landed(spark, tables_dir)
    texts = landed.select(F.explode(F.array("debit", "credit", "balance")).alias("text")).distinct()
    return texts.select("text", P.parse_money("text").alias("value"), P.money_is_valid("text").alias("valid"))


# -- upper_narration ---------------------------------------------------------
UPPER_NARRATION_SQL = f"""
SELECT narration, {upper_sql('narration')} AS upper FROM (SELECT DISTINCT narration FROM landed_txns)
"""


def upper_narration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed narration and its stored upper-case form."""
    texts = tables.landed(spark, tables_dir).select("narration").distinct()
    return texts.select("narration", C.normalize_narration("narration").alias("upper"))


# -- flip_debit_sign ---------------------------------------------------------
FLIP_DEBIT_SIGN_SQL = f"""
WITH {TYPED_CTE}
SELECT source, debit, CASE WHEN debit < 0 AND source = 'CBA' THEN -debit ELSE debit END AS flipped
FROM (SELECT DISTINCT source, debit FROM typed WHERE debit IS NOT NULL)
"""


def flip_debit_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (source, debit) of typed rows and its stored debit."""
    pairs = typed_batches(spark, tables_dir).where(F.col("debit").isNotNull()).select("source", "debit").distinct()
    return pairs.select("source", "debit", C.flip_debit_sign("debit", "source").alias("flipped"))


# -- rank_duplicates ---------------------------------------------------------
RANK_DUPLICATES_SQL = f"""
WITH {TYPED_CTE}
SELECT batch_id, transactiondate, narration, debit, credit, balance, sourcefile, source,
       CAST(row_number() OVER (PARTITION BY batch_id, transactiondate, narration, debit, credit, balance
                               ORDER BY sourcefile DESC NULLS FIRST, source ASC NULLS FIRST) AS INTEGER) AS filerank
FROM typed
"""


def rank_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed row numbered within its batch and key, the preferred copy first."""
    return dedup.rank_duplicates(typed_batches(spark, tables_dir))


# -- update_from_join / delete_where -----------------------------------------
def _staged_with_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = typed_batches(spark, tables_dir).withColumn("stg_id", F.monotonically_increasing_id())
    staged = typed.withColumn("filerank", F.lit(None).cast("int")).checkpoint(eager=True)
    order = ["batch_id", *S.KEY, *dedup.preference_order(), "stg_id"]
    seq = assign_sequence(staged.select("stg_id", "batch_id", *S.KEY, "sourcefile", "source"), order, 0, "_seq")
    first = seq.groupBy("batch_id", *S.KEY).agg(F.min("_seq").alias("_first"))
    cond = [seq["batch_id"] == first["batch_id"]] + [seq[c].eqNullSafe(first[c]) for c in S.KEY]
    ranks = seq.join(first, cond).select(seq["stg_id"], (seq["_seq"] - first["_first"] + 1).cast("int")
                                         .alias("filerank"))
    return dedup.update_from_join(staged, ranks, "stg_id", "filerank")


STAGED_COLUMNS = ["batch_id", *S.KEY, "sourcefile", "source", "filerank"]


def update_from_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows given ids, with each row's duplicate rank written back through its id."""
    return _staged_with_ranks(spark, tables_dir).select(*STAGED_COLUMNS)


DELETE_WHERE_SQL = f"""
WITH {TYPED_CTE}
SELECT batch_id, transactiondate, narration, debit, credit, balance, sourcefile, source,
       CAST(row_number() OVER (PARTITION BY batch_id, transactiondate, narration, debit, credit, balance
                               ORDER BY sourcefile DESC NULLS FIRST, source ASC NULLS FIRST) AS INTEGER) AS filerank
FROM typed
QUALIFY filerank = 1
"""


def delete_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows without those ranked above one (a NULL rank is kept)."""
    staged = _staged_with_ranks(spark, tables_dir)
    return dedup.delete_where(staged, F.col("filerank") > 1).select(*STAGED_COLUMNS)


# -- dedup_transactions ------------------------------------------------------
DEDUP_TRANSACTIONS_SQL = f"WITH {SURVIVORS_CTE} SELECT * FROM survivors"


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per batch and business key, the copy from the greatest file name."""
    return survivors(spark, tables_dir)


# -- cross_source_duplicates -------------------------------------------------
CROSS_SOURCE_DUPLICATES_SQL = f"""
WITH {SURVIVORS_CTE},
groups AS (
  SELECT batch_id, transactiondate, narration, debit, credit, balance, count(*) AS rows
  FROM typed GROUP BY ALL
  HAVING bool_or(source = 'BankWest') AND bool_or(source = 'CBA'))
SELECT g.batch_id, g.transactiondate, g.narration, g.debit, g.credit, g.balance, g.rows,
       s.source AS survivor_source
FROM groups g JOIN survivors s
  ON g.batch_id = s.batch_id AND g.transactiondate IS NOT DISTINCT FROM s.transactiondate
 AND g.narration IS NOT DISTINCT FROM s.narration AND g.debit IS NOT DISTINCT FROM s.debit
 AND g.credit IS NOT DISTINCT FROM s.credit AND g.balance IS NOT DISTINCT FROM s.balance
"""


def cross_source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key groups of a batch holding rows of both banks, which the dedup collapses into one."""
    typed = typed_batches(spark, tables_dir)
    return reconcile.cross_source_duplicates(typed, dedup.dedup_transactions(typed))


# -- new_rows_anti_join ------------------------------------------------------
NEW_ROWS_ANTI_JOIN_SQL = f"""
WITH {SURVIVORS_CTE}
SELECT s.* FROM survivors s
WHERE NOT EXISTS (SELECT 1 FROM ledger_txns l WHERE {sentinel_match('s', 'l')})
"""


def new_rows_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivors of each batch, compared alone with the ledger, that the ledger does not hold."""
    return reconcile.new_rows_anti_join(survivors(spark, tables_dir), tables.ledger(spark, tables_dir))


# -- count_new_rows ----------------------------------------------------------
COUNT_NEW_ROWS_SQL = f"""
WITH {SURVIVORS_CTE},
new_rows AS (SELECT s.* FROM survivors s
             WHERE NOT EXISTS (SELECT 1 FROM ledger_txns l WHERE {sentinel_match('s', 'l')}))
SELECT o.batch_id, count(n.batch_id) AS new_rows
FROM ok_batches o LEFT JOIN new_rows n ON n.batch_id = o.batch_id
GROUP BY o.batch_id
"""


def count_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch that types: how many of its survivors are new to the ledger (0 included)."""
    landed = tables.landed(spark, tables_dir)
    loadable = _loadable(landed)
    new = reconcile.new_rows_anti_join(dedup.dedup_transactions(typing.typed_rows(landed, loadable)),
                                       tables.ledger(spark, tables_dir))
    counts = new.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_rows"))
    return (loadable.join(counts, "batch_id", "left")
            .select("batch_id", F.coalesce(F.col("new_rows"), F.lit(0)).cast("long").alias("new_rows")))


# -- stamp_load_time ---------------------------------------------------------
DEFAULT_LOAD_TIME = "2027-01-01 00:00:00"

STAMP_LOAD_TIME_SQL = f"""
WITH {SURVIVORS_CTE}
SELECT s.*, TIMESTAMP '{DEFAULT_LOAD_TIME}' AS load_dt FROM survivors s
WHERE NOT EXISTS (SELECT 1 FROM ledger_txns l WHERE {sentinel_match('s', 'l')})
"""


def stamp_load_time(spark: SparkSession, tables_dir: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """New rows stamped with one load time, the value their log row also carries."""
    new = new_rows_anti_join(spark, tables_dir)
    return new.withColumn("load_dt", F.lit(load_time).cast("timestamp_ntz"))


# -- assign_ids --------------------------------------------------------------
def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rows with ids above every ledger id, rising batch after batch."""
    ledger = tables.ledger(spark, tables_dir)
    start = ledger.agg(F.max("id")).collect()[0][0] or 0
    new = reconcile.new_rows_anti_join(survivors(spark, tables_dir), ledger)
    with_ids = assign_sequence(new, ["batch_id", *S.KEY, "sourcefile", "source"], start, "id")
    return with_ids.select("id", "batch_id", *S.KEY, "sourcefile", "source")


# -- reconcile_full_join -----------------------------------------------------
RECONCILE_FULL_JOIN_SQL = f"""
WITH {SURVIVORS_CTE}
SELECT s.batch_id, s.transactiondate, s.narration, s.debit, s.credit, s.balance, l.id
FROM survivors s FULL OUTER JOIN ledger_txns l ON {sentinel_match('s', 'l')}
"""


def reconcile_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivors paired with ledger rows on the stand-in key, unmatched rows of both sides kept."""
    return reconcile.reconcile_full_join(survivors(spark, tables_dir), tables.ledger(spark, tables_dir))


# -- null_zero_collisions ----------------------------------------------------
NULL_ZERO_COLLISIONS_SQL = f"""
WITH {SURVIVORS_CTE}
SELECT s.batch_id, s.transactiondate, s.narration, s.debit, s.credit, s.balance FROM survivors s
WHERE EXISTS (SELECT 1 FROM ledger_txns l WHERE {sentinel_match('s', 'l')})
  AND NOT EXISTS (SELECT 1 FROM ledger_txns l
                  WHERE s.transactiondate IS NOT DISTINCT FROM l.transactiondate
                    AND s.narration IS NOT DISTINCT FROM l.narration
                    AND s.debit IS NOT DISTINCT FROM l.debit
                    AND s.credit IS NOT DISTINCT FROM l.credit
                    AND s.balance IS NOT DISTINCT FROM l.balance)
"""


def null_zero_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivors the ledger match treats as stored only because NULL compares as a stand-in."""
    return reconcile.null_zero_collisions(survivors(spark, tables_dir), tables.ledger(spark, tables_dir))


# -- unmasked_account_audit --------------------------------------------------
MASKED_ACCOUNT_PATTERN = r"^\*{12}[^*]{0,4}\z"

UNMASKED_ACCOUNT_AUDIT_SQL = """
SELECT batch_id, sourcefile, accountnumber FROM landed_txns
WHERE NOT regexp_full_match(accountnumber, '\\*{12}[^*]{0,4}')
"""


def unmasked_account_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose account number is not twelve '*' and at most four other characters."""
    landed = tables.landed(spark, tables_dir)
    ok = F.coalesce(F.col("accountnumber").rlike(MASKED_ACCOUNT_PATTERN), F.lit(False))
    return landed.where(~ok).select("batch_id", "sourcefile", "accountnumber")


# -- approx_distinct_keys_per_batch ------------------------------------------
def approx_distinct_keys_per_batch(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct key texts of each batch (relative error ~``rsd``)."""
    landed = tables.landed(spark, tables_dir)
    key = F.struct(*[F.col(c) for c in S.KEY])
    return (landed.groupBy("batch_id")
            .agg(F.approx_count_distinct(key, rsd).cast("double").alias("estimated_keys")))


# -- batch_overlap_report ----------------------------------------------------
BATCH_OVERLAP_REPORT_SQL = f"""
WITH {SURVIVORS_CTE},
keyed AS (
  SELECT batch_id, COALESCE(transactiondate, DATE '2100-12-31') AS d, COALESCE(narration, '') AS n,
         COALESCE(debit, 0) AS db, COALESCE(credit, 0) AS cr, COALESCE(balance, 0) AS bl
  FROM survivors),
firsts AS (SELECT d, n, db, cr, bl, min(batch_id) AS first_batch FROM keyed GROUP BY ALL),
stored AS (SELECT DISTINCT COALESCE(transactiondate, DATE '2100-12-31') AS d, COALESCE(narration, '') AS n,
                  COALESCE(debit, 0) AS db, COALESCE(credit, 0) AS cr, COALESCE(balance, 0) AS bl
           FROM ledger_txns)
SELECT k.batch_id, count(*) AS distinct_rows,
       count(*) FILTER (WHERE f.first_batch < k.batch_id) AS seen_in_earlier_batches,
       count(*) FILTER (WHERE s.d IS NOT NULL) AS held_by_ledger
FROM keyed k
JOIN firsts f USING (d, n, db, cr, bl)
LEFT JOIN stored s USING (d, n, db, cr, bl)
GROUP BY k.batch_id
"""


def batch_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loadable batch: its distinct rows, how many an earlier batch also holds, how many the ledger holds.

    Keys are compared in stand-in form, as the ledger match compares them. The
    first batch of each key is an aggregate (combined map-side); the ledger's
    keys are made distinct before the join.
    """
    keyed = reconcile.with_match_key(survivors(spark, tables_dir))
    firsts = keyed.groupBy(*reconcile.MATCH_KEY).agg(F.min("batch_id").alias("_first"))
    stored = reconcile.ledger_match_keys(tables.ledger(spark, tables_dir)).withColumn("_held", F.lit(1))
    joined = keyed.join(firsts, reconcile.MATCH_KEY).join(stored, reconcile.MATCH_KEY, "left")
    return (joined.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("distinct_rows"),
                 F.sum((F.col("_first") < F.col("batch_id")).cast("long")).alias("seen_in_earlier_batches"),
                 F.count("_held").alias("held_by_ledger")))
