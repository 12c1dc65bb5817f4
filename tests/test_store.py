"""The store changes its tables in one step: a stop shows the old table or the new one, and later writers are not lost."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.jobs import ledger_jobs
from ledgerflow.session import work_path
from ledgerflow.sources import tables
from ledgerflow.sources.record import Conflict, Record
from ledgerflow.sources.store import MONTH, LedgerStore


def _landed(spark, batch, *narrations, day="05/01/2024"):
    """Made-up landing rows."""
    row = {c: "" for c in S.RAW_COLUMNS} | {"transactiondate": day, "credit": "1.00", "source": "CBA"}
    return spark.createDataFrame([(*[(row | {"narration": n})[c] for c in S.RAW_COLUMNS], batch) for n in narrations], S.LANDING_SCHEMA)


def _names(df):
    return sorted(r.narration for r in df.select("narration").collect())


def test_writers_at_the_same_time(spark):
    folder = work_path(spark, "record")
    one, two = Record(spark, folder), Record(spark, folder)
    one.publish({"a": ["x"]})
    two.publish({"a": ["y"]})  # worked out before the other change, and applied after it
    assert one.folders() == two.folders() == Record(spark, folder).folders() == {"a": ["x", "y"]}
    one.publish({"a": ["xy"]}, removed={"a": ["x", "y"]})
    with pytest.raises(Conflict):
        two.publish({"a": ["z"]}, removed={"a": ["x"]})
    with pytest.raises(Conflict):
        two.publish({"b": ["z"]}, based_on={"a": ["x", "y"]})
    assert Record(spark, folder).folders() == {"a": ["xy"]}


def test_a_table_is_replaced_whole_or_not_at_all(spark):
    root = work_path(spark, "replaced")
    rows = _landed(spark, 1, "OLD").drop("batch_id").withColumn("folder", F.lit("run_1"))
    LedgerStore(spark, root).replace("intake", rows)
    store = LedgerStore(spark, root)  # as a later process
    store.write("intake", rows.withColumn("narration", F.lit("HALF")))  # stops before its change
    assert _names(LedgerStore(spark, root).table("intake")) == ["OLD"]
    store.replace("intake", rows.withColumn("narration", F.lit("NEW")))
    assert _names(LedgerStore(spark, root).table("intake")) == ["NEW"]
    with pytest.raises(ValueError):
        store.bulk_append(rows.withColumn("unknown", F.lit(1)), "intake")
    assert _names(LedgerStore(spark, root).table("intake")) == ["NEW"]


def test_repair_takes_the_place_of_the_ledger(spark, odd):
    ledger = tables.ledger(spark, odd)
    store = LedgerStore(spark, work_path(spark, "repaired"), ledger)
    repaired = ledger_jobs.repair_ledger(store).count()
    again = LedgerStore(spark, store.root, ledger)
    assert again.ledger().count() == repaired == ledger.select(*S.KEY).distinct().count() < ledger.count()
    assert ledger_jobs.repair_ledger(again).count() == repaired


def _by_file(store):
    rows = store.ledger_files().select("id", F.date_format("transactiondate", "yyyy-MM").alias("month"), "data_file").collect()
    months = {}
    for r in rows:
        months.setdefault(r.data_file, set()).add(r.month)
    return sorted(r.id for r in rows), months


def test_large_months_take_several_files(spark):
    store = LedgerStore(spark, work_path(spark, "large"))
    rows = spark.range(20_000).select("id", F.lit(dt.date(2024, 1, 1)).alias("transactiondate"), F.sha2(F.col("id").cast("string"), 256).alias("narration"),
                                      *(F.lit(None).cast(f.dataType).alias(f.name) for f in S.LEDGER_SCHEMA if f.name not in ("id", "transactiondate", "narration")))
    store.record.publish({"ledger": store.write_by_month(rows.withColumn(MONTH, F.col("transactiondate")).repartition(30), [MONTH])})
    store.compact(file_bytes=400_000)
    ids, files = _by_file(store)
    assert ids == list(range(20_000)) and 2 <= len(files) <= 8
