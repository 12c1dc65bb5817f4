"""The set-based load against a batch-by-batch model, and the load's laws."""

import datetime as dt

import duckdb
import model
import pytest
from pyspark.sql import functions as F
from ledgerflow.sources import tables


def _model_inputs(tables_dir):
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM '{tables_dir}/landed_txns.parquet'")
    landed = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    ledger = con.sql(f"SELECT transactiondate, narration, debit, credit, balance, sourcefile, source "
                     f"FROM '{tables_dir}/ledger_txns.parquet'").fetchall()
    return landed, [tuple(r) for r in ledger]


def test_upper_casing_twice_changes_nothing(spark):
    texts = ["".join(map(chr, range(lo, lo + 0x800))) for lo in range(0, 0x110000, 0x800) if lo != 0xD800]  # all but surrogates
    once = spark.createDataFrame([(t,) for t in texts], "t string").select(F.upper("t").alias("t"))
    assert once.where(F.upper("t") != F.col("t")).isEmpty()


def test_assign_ids_rise_with_batches(spark, odd):
    from ledgerflow.jobs import landing_jobs as LJ

    rows = LJ.assign_ids(spark, odd)
    base_max = tables.ledger(spark, odd).agg(F.max("id")).collect()[0][0]
    assert rows.select("id").distinct().count() == rows.count() == LJ.new_rows_anti_join(spark, odd).count()
    spans = rows.groupBy("batch_id").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("batch_id").collect()
    assert spans[0].lo > base_max
    assert all(a.hi < b.lo for a, b in zip(spans, spans[1:]))
