"""The narration model learns where narrations carry signal and is no worse than the prior where they don't."""

import random

from pyspark.sql import functions as F

from ledgerflow.operators import text_model
from ledgerflow.sources import tables


def test_learns_direction_from_made_up_narrations(spark):
    # Made-up narrations: salaries and refunds are credits, purchases and fees are debits.
    rng = random.Random(3)
    words_in = ["SALARY", "REFUND", "INTEREST PAID", "DEPOSIT"]
    words_out = ["EFTPOS PURCHASE", "ATM WITHDRAWAL", "ACCOUNT FEE", "CARD PURCHASE"]
    rows = []
    for i in range(1, 3001):
        credit = rng.random() < 0.4
        text = f"{rng.choice(words_in if credit else words_out)} {rng.randint(1000, 9999)}"
        rows.append((i, text, None if credit else 10.0, 10.0 if credit else None))
    ledger = spark.createDataFrame(rows, "id long, narration string, debit double, credit double")
    scored = text_model.train_and_score(ledger)
    assert scored.count() == 3000
    assert text_model.accuracy(scored) > 0.95


def test_not_worse_than_prior_on_tables(spark, sf001):
    scored = text_model.train_and_score(tables.ledger(spark, sf001))
    test = scored.where(F.col("split") == "test")
    prior = test.agg(F.avg("label")).collect()[0][0]
    assert text_model.accuracy(scored) >= max(prior, 1 - prior) - 0.03


def test_categories_follow_labels(spark):
    # Made-up narrations: the shop decides the category.
    shops = {"GROCER": "food", "CINEMA": "fun", "RAIL": "travel"}
    rows = [(i, None if i % 50 == 0 else f"{'Card' if i % 2 else 'CARD'} {list(shops)[i % 3]}") for i in range(600)]
    ledger = spark.createDataFrame(rows, "id long, narration string")
    labels = spark.createDataFrame([(i, shops[list(shops)[i % 3]]) for i in range(0, 600, 2)], "id long, category string")
    given = text_model.categorize(ledger, labels)
    assert given.count() == 600 and given.where("category is null").count() == 0
    assert text_model.share_met(given, labels.join(ledger.where("narration is not null").select("id"), "id")) == 1.0
    assert {r.category for r in text_model.categorize(ledger, labels.limit(0)).collect()} == {None}
