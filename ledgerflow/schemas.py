"""Table schemas, the business key and the constants of the load rules."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Columns of the all-text landing table, in table order.
RAW_COLUMNS = [
    "bsbnumber", "accountnumber", "transactiondate", "narration", "cheque",
    "debit", "credit", "balance", "transactiontype", "sourcefile", "source",
]
# Statement fields (everything but the two lineage tags).
STATEMENT_COLUMNS = RAW_COLUMNS[:9]
AMOUNT_COLUMNS = ["debit", "credit", "balance"]

# The business key: two rows are the same transaction when these agree.
KEY = ["transactiondate", "narration", "debit", "credit", "balance"]

MONEY = T.DecimalType(19, 2)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

# Landing rows of an intake run, with the folder each came from.
INTAKE_SCHEMA = T.StructType([T.StructField("folder", T.StringType())] + RAW_SCHEMA.fields)

# The landing table holds several batches awaiting promotion, told apart by ``batch_id``.
LANDING_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])

STAGED_SCHEMA = T.StructType([
    T.StructField("stg_id", T.LongType(), False),
    T.StructField("transactiondate", T.DateType()),
    T.StructField("narration", T.StringType()),
    T.StructField("debit", MONEY),
    T.StructField("credit", MONEY),
    T.StructField("balance", MONEY),
    T.StructField("sourcefile", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("filerank", T.IntegerType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("transactiondate", T.DateType()),
    T.StructField("narration", T.StringType()),
    T.StructField("debit", MONEY),
    T.StructField("credit", MONEY),
    T.StructField("balance", MONEY),
    T.StructField("load_dt", T.TimestampNTZType()),
    T.StructField("sourcefile", T.StringType()),
    T.StructField("source", T.StringType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("calledproc", T.StringType()),
    T.StructField("affectedtable", T.StringType()),
    T.StructField("recordcount", T.LongType()),
    T.StructField("load_dt", T.TimestampNTZType()),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# Labels every audit row carries: the load procedure and the table it fills.
CALLED_PROC = "etl.RawToStd"
AFFECTED_TABLE = "etl.std_txns"

# Stand-ins that make missing key values comparable when matching the ledger.
SENTINEL_DATE = _dt.date(2100, 12, 31)
SENTINEL_TEXT = ""
SENTINEL_AMOUNT = 0

# Bank names of the two statement layouts; debits of the signed-amount bank are
# stored with their sign flipped.
TWO_COLUMN_SOURCE = "BankWest"
SIGNED_SOURCE = "CBA"
SOURCES = [TWO_COLUMN_SOURCE, SIGNED_SOURCE]

# Text a statement export uses for a missing value.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>"]

# Masking keeps this many trailing characters behind twelve asterisks.
MASK_PREFIX = "*" * 12
MASK_KEEP = 4
# Shorter runs of digits in a narration are not taken for account numbers.
ACCOUNT_DIGITS = 10
# The landing lineage column keeps the last characters of the file name.
SOURCEFILE_KEEP = 26
