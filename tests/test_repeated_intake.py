"""Running an intake again: new runs load, failed ones change nothing, a stop loses and doubles nothing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.parsing import money_is_valid, number_sign_test, parse_date
from ledgerflow.session import work_path
from ledgerflow.sources import statements, tables
from ledgerflow.sources.store import LedgerStore
from ledgerflow.streaming.load import announce_batches, start_ledger_stream


@pytest.fixture(scope="module")
def layouts(spark, sf0001):
    return tables.statement_layouts(spark, sf0001)


def _folder(name, text):
    folder = os.path.join(tempfile.mkdtemp(prefix="ledgerflow-intake-"), name)
    os.makedirs(folder)
    with open(os.path.join(folder, "CSVData.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_a_very_long_narration_is_read(spark, layouts):
    folder = _folder("run_1", f'05/01/2024,"-1.00","{"x" * 200_000}","2.00"\n')
    routed = statements.route_by_file_name(statements.list_statement_files(spark, [folder]), layouts)
    assert statements.bind_by_position(statements.read_records(routed)).select(F.length("narration")).first()[0] == 200_000


def _landed(spark, batch, narration):
    row = {c: "" for c in S.RAW_COLUMNS} | {"transactiondate": "05/01/2024", "narration": narration, "credit": "1.00", "source": "CBA"}
    return spark.createDataFrame([(*[row[c] for c in S.RAW_COLUMNS], batch)], S.LANDING_SCHEMA)


def test_two_streams_into_one_ledger_both_load(spark):
    store = LedgerStore(spark, work_path(spark, "streams"))
    for batch in (1, 2):
        landing = work_path(spark, "stream-landing")
        notices = work_path(spark, "stream-notices")
        rows = _landed(spark, batch, f"ROW {batch}")
        rows.write.parquet(landing)
        announce_batches(rows, notices)
        start_ledger_stream(spark, landing, notices, store, work_path(spark, "stream-checkpoint")).awaitTermination()
    assert store.ledger().count() == 2


def test_stream_loads_a_batch_once_and_whole(spark):
    """The stream runs while half of batch 2 has landed, and batch 2 is announced twice."""
    store = LedgerStore(spark, work_path(spark, "whole-batches"))
    landing, notices, checkpoint = (work_path(spark, name) for name in ("landing", "notices", "checkpoint"))
    inserted = []
    for rows, announced in ((_landed(spark, 1, "ONE"), [1]), (_landed(spark, 2, "LEFT"), []), (_landed(spark, 2, "RIGHT"), [2]),
                            (_landed(spark, 3, "THREE"), [2, 3])):
        rows.write.mode("append").parquet(landing)
        announce_batches(spark.createDataFrame([(b,) for b in announced], "batch_id bigint"), notices)
        start_ledger_stream(spark, landing, notices, store, checkpoint).awaitTermination()
        inserted.append({r.batch_id: r.inserted for r in store.loads().collect()})
    assert inserted == [{1: 1}, {1: 1}, {1: 1, 2: 2}, {1: 1, 2: 2, 3: 1}]
    assert store.log().count() == 3


def test_line_breaks_and_sign_boundary(spark):
    row = spark.createDataFrame([("12.50\n", "01/02/2024\n")], "m string, d string")
    assert row.select(money_is_valid("m"), parse_date("d")).first() == (False, None)
    signs = spark.createDataFrame([("-0.004",), ("-0.00",), ("0",)], "a string").select(*number_sign_test("a"))
    assert [tuple(r) for r in signs.collect()] == [(False, True), (True, False), (True, False)]
