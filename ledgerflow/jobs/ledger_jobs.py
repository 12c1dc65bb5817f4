"""Jobs over the stored ledger and its audit log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions import columns as C
from ledgerflow.operators import audit
from ledgerflow.session import work_path
from ledgerflow.sources import tables
from ledgerflow.sources.store import LedgerStore

LEDGER_SELECT = "id, transactiondate, narration, debit, credit, balance, load_dt, sourcefile, source"

# -- file_name_suffix --------------------------------------------------------
FILE_NAME_SUFFIX_SQL = """
SELECT file_id, CASE WHEN length(file_name) <= 26 THEN file_name ELSE right(file_name, 26) END AS sourcefile
FROM export_files
"""


def file_name_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file's name cut to the last 26 characters, as the lineage column stores it."""
    files = tables.export_files(spark, tables_dir)
    return files.select("file_id", C.file_name_suffix("file_name").alias("sourcefile"))


# -- cast_to_text ------------------------------------------------------------
CAST_TO_TEXT_SQL = """
SELECT CAST(id AS VARCHAR) AS id, strftime(transactiondate, '%Y-%m-%d') AS transactiondate, narration,
       CAST(debit AS VARCHAR) AS debit, CAST(credit AS VARCHAR) AS credit, CAST(balance AS VARCHAR) AS balance,
       sourcefile, source
FROM ledger_txns
"""


def cast_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger values rendered as landing text."""
    led = tables.ledger(spark, tables_dir)
    return led.select(C.cast_to_text("id", "bigint").alias("id"),
                      C.cast_to_text("transactiondate", "date").alias("transactiondate"),
                      "narration",
                      *[C.cast_to_text(c, "decimal").alias(c) for c in S.AMOUNT_COLUMNS],
                      "sourcefile", "source")


# -- coalesce_sentinels ------------------------------------------------------
COALESCE_SENTINELS_SQL = """
SELECT id, COALESCE(transactiondate, DATE '2100-12-31') AS transactiondate, COALESCE(narration, '') AS narration,
       COALESCE(debit, 0) AS debit, COALESCE(credit, 0) AS credit, COALESCE(balance, 0) AS balance
FROM ledger_txns
"""


def coalesce_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger keys in match form: NULL replaced by 2100-12-31, '' or 0."""
    return tables.ledger(spark, tables_dir).select("id", *C.coalesce_sentinels())


# -- format_load_message / last_load_report / latest_log_join / query_to_dataframe
FORMAT_LOAD_MESSAGE_SQL = """
SELECT id, load_dt, CAST(recordcount AS VARCHAR) || ' rows inserted into ' || affectedtable || ' by ' || calledproc
       AS message
FROM load_log
"""


def format_load_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every audit row as the sentence the loader prints."""
    log = tables.load_log(spark, tables_dir)
    return log.select("id", "load_dt",
                      C.format_load_message("recordcount", "affectedtable", "calledproc").alias("message"))


LATEST_LOG_JOIN_SQL = """
SELECT * FROM load_log ORDER BY id DESC LIMIT 1
"""


def latest_log_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit row of the most recent load (none for an empty log)."""
    return audit.latest_log_row(tables.load_log(spark, tables_dir))


LAST_LOAD_REPORT_SQL = """
SELECT recordcount, affectedtable, calledproc,
       CAST(recordcount AS VARCHAR) || ' rows inserted into ' || affectedtable || ' by ' || calledproc AS message
FROM load_log WHERE id = (SELECT max(id) FROM load_log)
"""


def last_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent load as a one-line sentence."""
    return audit.last_load_report(tables.load_log(spark, tables_dir))


QUERY_TO_DATAFRAME_SQL = """
SELECT recordcount, affectedtable AS "AffectedTable", calledproc
FROM load_log WHERE id = (SELECT max(id) FROM load_log)
"""

LATEST_LOAD_QUERY = "SELECT recordcount, affectedtable, calledproc FROM {log} ORDER BY id DESC LIMIT 1"


def run_query(spark: SparkSession, query: str, column_names: list[str]) -> DataFrame:
    """Run a SQL query and name its result columns by position."""
    return spark.sql(query).toDF(*column_names)


def query_to_dataframe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest load's count, table and procedure, via SQL, labelled by position."""
    view = f"load_log_{uuid.uuid4().hex[:8]}"
    tables.load_log(spark, tables_dir).createOrReplaceTempView(view)
    return run_query(spark, LATEST_LOAD_QUERY.format(log=view), ["recordcount", "AffectedTable", "calledproc"])


# -- max_id ------------------------------------------------------------------
MAX_ID_SQL = """
SELECT (SELECT max(id) FROM load_log) AS log_max_id, (SELECT max(id) FROM ledger_txns) AS ledger_max_id
"""


def max_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest audit-log id and greatest ledger id, in one row."""
    return audit.max_ids(tables.load_log(spark, tables_dir), tables.ledger(spark, tables_dir))


# -- select_columns / limit_rows / read_back_ledger --------------------------
SELECT_COLUMNS_SQL = "SELECT id, transactiondate, narration, debit, credit, balance, load_dt, sourcefile FROM ledger_txns"


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger projected to the columns a read-back shows."""
    return tables.ledger(spark, tables_dir).select(*[c for c in S.LEDGER_COLUMNS if c != "source"])


LIMIT_ROWS_SQL = f"SELECT {LEDGER_SELECT} FROM ledger_txns ORDER BY id LIMIT 1000"


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` ledger rows with the smallest ids (a top-k, planned as take-ordered)."""
    return tables.ledger(spark, tables_dir).orderBy("id").limit(n)


def read_back_ledger(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Up to ``n`` ledger rows with the ledger's real columns, for inspection."""
    return tables.ledger(spark, tables_dir).limit(n)


# -- committed_ledger / ledger_consistency_check -----------------------------
COMMITTED_LEDGER_SQL = f"""
SELECT {LEDGER_SELECT} FROM ledger_txns l WHERE l.load_dt IN (SELECT load_dt FROM load_log)
"""


def committed_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of loads that finished with a log row."""
    return audit.committed(tables.ledger(spark, tables_dir), tables.load_log(spark, tables_dir))


LEDGER_CONSISTENCY_CHECK_SQL = """
WITH s AS (SELECT load_dt, count(*) AS ledger_rows FROM ledger_txns GROUP BY load_dt),
     g AS (SELECT load_dt, sum(recordcount) AS logged_count FROM load_log GROUP BY load_dt)
SELECT COALESCE(s.load_dt, g.load_dt) AS load_dt, COALESCE(s.ledger_rows, 0) AS ledger_rows,
       CAST(g.logged_count AS BIGINT) AS logged_count
FROM s FULL OUTER JOIN g ON s.load_dt = g.load_dt
WHERE g.logged_count IS NULL OR g.logged_count <> COALESCE(s.ledger_rows, 0)
"""


def ledger_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load times whose logged count differs from the ledger rows stamped with them."""
    return audit.consistency(tables.ledger(spark, tables_dir), tables.load_log(spark, tables_dir))


# -- ledger_duplicate_keys / repair_ledger_duplicates ------------------------
LEDGER_DUPLICATE_KEYS_SQL = """
SELECT transactiondate, narration, debit, credit, balance, count(*) AS copies, min(id) AS first_id,
       max(id) AS last_id
FROM ledger_txns GROUP BY transactiondate, narration, debit, credit, balance HAVING count(*) >= 2
"""


def ledger_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys stored more than once in the ledger."""
    return audit.duplicate_keys(tables.ledger(spark, tables_dir))


REPAIR_LEDGER_DUPLICATES_SQL = f"""
SELECT {LEDGER_SELECT} FROM ledger_txns
WHERE id IN (SELECT min(id) FROM ledger_txns GROUP BY transactiondate, narration, debit, credit, balance)
"""


def repair_ledger(store: LedgerStore) -> DataFrame:
    """Put the first-stored row of every key in the place of the store's ledger, as one change; returns the ledger."""
    store.replace_ledger(audit.keep_first_per_key(store.ledger()))
    return store.ledger()


def repair_ledger_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger rewritten with the first-stored row of every business key."""
    return repair_ledger(LedgerStore(spark, work_path(spark, "repaired-ledger"), tables.ledger(spark, tables_dir)))


# -- narration_text_model ----------------------------------------------------
def narration_text_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category for every ledger row, learnt from the narrations that users labelled.

    Labels whose ledger id is a multiple of five are held out; the share of them that is met is printed.
    """
    from ledgerflow.operators import text_model

    ledger = tables.ledger(spark, tables_dir)
    labels = tables.read_table(spark, tables_dir, "narration_labels").select(F.col("ledger_id").alias("id"), "category")
    held_out = F.col("id") % 5 == 0
    given = text_model.categorize(ledger, labels.where(~held_out)).checkpoint(eager=True)
    met = text_model.share_met(given, ledger.where("narration is not null").select("id").join(labels.where(held_out), "id"))
    print(f"held-out labels met: {met:.1%}")
    return given


# -- ledger_monthly_totals ---------------------------------------------------
LEDGER_MONTHLY_TOTALS_SQL = """
SELECT CAST(date_trunc('month', transactiondate) AS DATE) AS month, source, count(*) AS rows,
       CAST(COALESCE(sum(debit), 0) AS DECIMAL(29,2)) AS total_debit,
       CAST(COALESCE(sum(credit), 0) AS DECIMAL(29,2)) AS total_credit
FROM ledger_txns GROUP BY ALL
"""


def ledger_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month and bank: ledger rows, money out and money in, as stored."""
    led = tables.ledger(spark, tables_dir)
    return (led.groupBy(F.trunc("transactiondate", "month").alias("month"), "source")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("debit"), F.lit(0)).cast("decimal(29,2)").alias("total_debit"),
                 F.coalesce(F.sum("credit"), F.lit(0)).cast("decimal(29,2)").alias("total_credit")))


# -- anonymised_ledger -------------------------------------------------------
def anonymised_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the ledger to share, with the account numbers in narrations masked; the ledger itself keeps them.

    Loads match new rows on narrations, so masking the stored ledger would make them insert what it already holds.
    """
    shared = work_path(spark, "anonymised-ledger")
    ledger = tables.ledger(spark, tables_dir)
    ledger.withColumn("narration", C.mask_account_numbers("narration")).write.parquet(shared)
    return spark.read.schema(S.LEDGER_SCHEMA).parquet(shared)
