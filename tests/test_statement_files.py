"""Statement folders end to end: read, land, load three times in both modes.

Every file here is invented for the test (made-up accounts and amounts).
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from ledgerflow import schemas as S
from ledgerflow.plans import ingest as IN
from ledgerflow.session import work_path
from ledgerflow.sources import statements as ST
from ledgerflow.sources.store import LedgerStore

HEADER = "BSB Number,Account Number,Transaction Date,Narration,Cheque,Debit,Credit,Balance,Transaction Type"
GOLDEN = {
    "Transactions_000011112222_5229_statement_2024_01.csv": "\n".join([
        HEADER,
        "000-000,0000 1111 2222 5229,02/01/2024,SALARY,,,1000.00,1000.00,DEP",
        '000-000,0000 1111 2222 5229,13/01/2024,"Cafe ""Blue"", Main St",,4.50,,995.50,WDL',
        "000-000,0000 1111 2222 5229,20/01/2024,REVERSAL,,-2.00,,997.50,WDL",
        "000-000,0000 1111 2222 5229,31/01/2024,BUS FARE,,3.00,,,WDL",
        "000-000,0000 1111 2222 5229,31/01/2024,BUS FARE,,3.00,,,WDL",
    ]) + "\n",
    "Transactions_000011112222_5229_statement_2024_02.csv": "\n".join([
        HEADER,
        "000-000,0000 1111 2222 5229,31/01/2024,BUS FARE,,3.0,,,WDL",
        "000-000,0000 1111 2222 5229,1/2/2024,,,1.005,,990.49,FEE",
    ]) + "\n",
    "CSVData_2024_01.csv": "\n".join([
        '05/01/2024,"-25.00","GROCER","+475.00"',
        '06/01/2024,"+50.00","REFUND","+525.00"',
        '07/01/2024,"0.00","RATE NOTICE",""',
        '07/01/2024,"0.00","RATE NOTICE","0.00"',
        '08/01/2024,"","PENDING","+525.00"',
    ]) + "\n",
}

EXPECTED_FIRST_LOAD = [
    (dt.date(2024, 1, 2), "SALARY", None, "1000.00", "1000.00", "5229_statement_2024_01.csv", "BankWest"),
    (dt.date(2024, 1, 5), "GROCER", "25.00", None, "475.00", "CSVData_2024_01.csv", "CBA"),
    (dt.date(2024, 1, 6), "REFUND", None, "50.00", "525.00", "CSVData_2024_01.csv", "CBA"),
    (dt.date(2024, 1, 7), "RATE NOTICE", None, "0.00", None, "CSVData_2024_01.csv", "CBA"),
    (dt.date(2024, 1, 7), "RATE NOTICE", None, "0.00", "0.00", "CSVData_2024_01.csv", "CBA"),
    (dt.date(2024, 1, 13), 'CAFE "BLUE", MAIN ST', "4.50", None, "995.50", "5229_statement_2024_01.csv", "BankWest"),
    (dt.date(2024, 1, 20), "REVERSAL", "-2.00", None, "997.50", "5229_statement_2024_01.csv", "BankWest"),
    (dt.date(2024, 1, 31), "BUS FARE", "3.00", None, None, "5229_statement_2024_02.csv", "BankWest"),
    (dt.date(2024, 2, 1), None, "1.01", None, "990.49", "5229_statement_2024_02.csv", "BankWest"),
]


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


@pytest.fixture(scope="module")
def layouts(spark):
    schema = ("layout_id bigint, source string, name_token string, has_header boolean, "
              "column_names array<string>, amount_mode string, date_formats array<string>")
    return spark.createDataFrame([
        (1, "BankWest", "5229", True, HEADER.split(","), "split", ["d/M/yyyy"]),
        (2, "CBA", None, False, ["Transaction Date", "Amount", "Narration", "Balance"], "signed", ["d/M/yyyy"]),
    ], schema)


@pytest.fixture(scope="module")
def golden_folder():
    folder = os.path.join(tempfile.mkdtemp(prefix="ledgerflow-golden-"), "run_1")
    _write(folder, GOLDEN)
    _write(folder, {"notes.txt": "not a statement\n"})
    _write(os.path.join(folder, "sub"), {"x.csv": "01/01/2024,\"1.00\",\"IGNORED\",\"1.00\"\n"})
    return folder


def _money(v):
    return None if v is None else Decimal(v)


def test_ingest_gives_eleven_masked_rows(spark, layouts, golden_folder):
    rows = IN.ingest_folders(spark, [golden_folder], layouts).collect()
    assert len(rows) == 11
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, set()).add(r.accountnumber)
    assert by_source == {"BankWest": {"************5229"}, "CBA": {"************"}}
    assert {r.sourcefile for r in rows} == {"5229_statement_2024_01.csv", "5229_statement_2024_02.csv",
                                            "CSVData_2024_01.csv"}
    assert not any(r.narration == "PENDING" for r in rows)
    cafe = [r for r in rows if r.narration.startswith("Cafe")]
    assert cafe[0].narration == 'Cafe "Blue", Main St'
    grocer = [r for r in rows if r.narration == "GROCER"][0]
    assert (grocer.debit, grocer.credit) == ("-25.00", "")
    assert all(set(r.asDict()) == set(["folder", *S.RAW_COLUMNS]) for r in rows)


def test_hidden_and_odd_names(spark, layouts):
    folder = os.path.join(tempfile.mkdtemp(prefix="ledgerflow-names-"), "run_2")
    _write(folder, {
        "_CSVData (1).csv": '05/01/2024,"-1.00","N/A","2.00"\n',
        ".hidden.csv": '05/01/2024,"-1.00","X","2.00"\n',
        "UPPER.CSV": '05/01/2024,"-1.00","X","2.00"\n',
        "a+b 5229.csv": "﻿Transaction Date,Narration,Debit,Credit,Balance ,BSB Number,Account Number,Cheque,"
                        "Transaction Type\n02/01/2024,PAY,,5.00,7.00,111-222,12,,DEP\n\n\n",
    })
    files = ST.list_statement_files(spark, [folder])
    assert sorted(r.file_name for r in files.collect()) == ["_CSVData (1).csv", "a+b 5229.csv"]
    rows = {r.source: r for r in IN.ingest_folders(spark, [folder], layouts).collect()}
    assert rows["CBA"].narration == "" and rows["CBA"].sourcefile == "_CSVData (1).csv"
    two = rows["BankWest"]
    assert (two.transactiondate, two.narration, two.credit, two.balance, two.bsbnumber) == (
        "02/01/2024", "PAY", "5.00", "7.00", "111-222")
    assert two.accountnumber == "************12"


def test_folders_are_listed_by_tasks(spark, tmp_path, monkeypatch):
    for run in range(30):
        (tmp_path / f"run_{run}" / "archive.csv").mkdir(parents=True)
        (tmp_path / f"run_{run}" / "_a b.csv").write_text("x" * run)
    monkeypatch.setattr(ST.fs, "list_dir", None)  # one call a folder, one after the other
    folders = [f"{tmp_path}/run_{run}" for run in range(30)]
    found = {r.folder: r for r in ST.list_statement_files(spark, [*folders, f"{tmp_path}/missing/"]).collect()}
    assert sorted(found) == sorted(folders)
    for run, folder in enumerate(folders):
        file = tmp_path / f"run_{run}" / "_a b.csv"
        assert found[folder][1:] == ("_a b.csv", f"file:{file}", run, file.stat().st_mtime_ns // 1_000_000)


def test_create_tables_registers_empty_tables(spark):
    store = LedgerStore(spark, work_path(spark, "created"))
    made = store.create_tables(prefix="ledgerflow_test_")
    assert set(made) == {"raw_txns", "stg_txns", "ledger", "log"}
    for name in made:
        assert spark.table(f"ledgerflow_test_{name}").count() == 0
    assert spark.table("ledgerflow_test_ledger").columns == S.LEDGER_COLUMNS
    with pytest.raises(ValueError):
        LedgerStore(spark, store.root).create_tables()
    assert store.ledger().count() == 0 and store.log().count() == 0
