"""Account numbers inside narrations are masked, all other text stays (the numbers are made up for the test)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.functions.columns import mask_account_numbers
from ledgerflow.jobs.ledger_jobs import anonymised_ledger
from ledgerflow.sources.tables import ledger


def masked(text):
    if text is None:
        return None

    def show(run):
        digits = re.sub("[ -]", "", run[0])
        return "*" * 12 + digits[-4:] if len(digits) >= 10 else run[0]
    return re.sub("[0-9]+(?:[ -][0-9]+)*", show, text)


def outcomes(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    once = rows.withColumn("once", mask_account_numbers("t"))
    return [(r.once, r.twice) for r in once.withColumn("twice", mask_account_numbers("once")).orderBy("i").collect()]


def test_examples(spark):
    texts = ["TRANSFER TO 1234 5678 9012 3456 RENT", "REF 123456789", "1234567890", "12-34-56-78-9 0", "1234567890  1234567890",
             "12345 -67890", None, "", "1" * 50_000, "7 " * 50_000]
    assert outcomes(spark, texts) == [(masked(t), masked(t)) for t in texts]
    assert outcomes(spark, texts)[0][0] == "TRANSFER TO ************3456 RENT"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text("0123456789 -A", max_size=60), min_size=50, max_size=100))
def test_any_text(spark, texts):
    assert outcomes(spark, texts) == [(masked(t), masked(t)) for t in texts]


def test_ledger_copy(spark, odd):
    want = {tuple(r[:2]) + (masked(r.narration),) + tuple(r[3:]) for r in ledger(spark, odd).collect()}
    assert {tuple(r) for r in anonymised_ledger(spark, odd).collect()} == want
