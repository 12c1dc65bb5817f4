"""Learning from narrations: which way money moves and what it was for, predicted from the narration text.

A Spark ML pipeline (tokens, hashed term frequencies, IDF weights, logistic
regression) learns from ledger rows whose direction is known: a credit is
money in, a debit money out. Training and scoring are distributed; the
feature space is a fixed-size hash, so the model does not grow with the
vocabulary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16


def direction_examples(ledger: DataFrame) -> DataFrame:
    """Rows with a narration and exactly one of debit and credit; label 1.0 for a credit."""
    known = ledger.where(F.col("narration").isNotNull()
                         & (F.col("debit").isNull() != F.col("credit").isNull()))
    return known.select("id", "narration", F.col("credit").isNotNull().cast("double").alias("label"))


def direction_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="narration", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.1),
    ])


def train_and_score(ledger: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Fit on a random split and score every example: id, narration, split, label, prediction, p_credit."""
    examples = direction_examples(ledger).checkpoint(eager=True)
    train, test = examples.randomSplit([1 - test_fraction, test_fraction], seed)
    model = direction_pipeline().fit(train)
    scored = (model.transform(train.withColumn("split", F.lit("train")))
              .unionByName(model.transform(test.withColumn("split", F.lit("test")))))
    return scored.select("id", "narration", "split", "label", "prediction",
                         vector_to_array("probability")[1].alias("p_credit"))


def accuracy(scored: DataFrame, split: str = "test") -> float:
    row = scored.where(F.col("split") == split).agg(F.avg((F.col("label") == F.col("prediction")).cast("double")))
    return float(row.collect()[0][0] or 0.0)


def categorize(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """``id`` and ``category`` of every ledger row, learnt from ``labels`` (id, category).

    Only the upper-cased narration counts; a missing one is read as empty text. Labels of rows without a
    narration are ignored. With one category known all rows get it, with none they get NULL.
    """
    rows = ledger.select("id", F.upper(F.coalesce("narration", F.lit(""))).alias("narration"), F.col("narration").isNotNull().alias("told"))
    known = rows.where("told").join(labels.where("category is not null"), "id").select("narration", "category").checkpoint(eager=True)
    names = [r.category for r in known.select("category").distinct().orderBy("category").limit(2).collect()]
    if len(names) < 2:
        return rows.select("id", F.lit(names[0] if names else None).cast("string").alias("category"))
    index = StringIndexer(inputCol="category", outputCol="label").fit(known)
    model = direction_pipeline().fit(index.transform(known))
    # each different narration is scored once
    scored = IndexToString(inputCol="prediction", outputCol="category", labels=index.labels).transform(model.transform(rows.select("narration").distinct()))
    return rows.join(scored.select("narration", "category"), "narration").select("id", "category")


def share_met(given: DataFrame, labels: DataFrame) -> float:
    """The share of ``labels`` (id, category) that ``given`` agrees with."""
    both = given.join(labels.withColumnRenamed("category", "label"), "id")
    return float(both.agg(F.avg((F.col("category") == F.col("label")).cast("double"))).first()[0] or 0.0)
