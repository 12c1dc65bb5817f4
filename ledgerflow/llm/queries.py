"""Ready-made corpus jobs of (spark, tables_dir) over the named Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, centroids, embeddings, mixing, ngram_join, packing, pii, quality, repeats, secret_scan, tokens
from ledgerflow.llm.common import read_table, texts


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, whether the fixed rules fail it, and whether it is kept."""
    judged = quality.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("row.doc_id", "facts.n_words", "facts.word_chars", "facts.n_symbols", "facts.n_dup_lines",
                         "facts.n_repeat_words", "base_failed", "kept")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it has more than 512 tokens."""
    return tokens.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 512)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", F.col("offset"))


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = secret_scan.scan(read_table(spark, tables_dir, "documents"))
    fixed = F.filter("spans", lambda x: x["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select("row.doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secret_scan.listed(fixed), 256).alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans"))


MIXTURE = {"clean": 1.0, "toxic": 0.0, "junk": 0.0}  # a share above zero would multiply unwanted documents where they are rarer


def domains(labels: DataFrame) -> DataFrame:
    """The domain that each labelled document belongs to."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk")
                         .when(F.col("quality") == 1, "clean").alias("domain"))


def mixture_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, chance of each domain, and the rate at which the target mixture takes it."""
    mix = mixing.mix(read_table(spark, tables_dir, "documents"), domains(read_table(spark, tables_dir, "labels")), MIXTURE,
                     columns=["doc_id", "source"])
    chances = [F.col("posteriors")[k].alias(f"p_{d}") for k, d in enumerate(MIXTURE)]
    return mix.select("row.doc_id", "row.source", "n_tokens", *chances, "rate", "copies")


def found_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = pii.find(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_email"), count(1).alias("n_ip"), count(2).alias("n_card"), count(3).alias("n_phone"),
                        F.sha2(pii.listed(F.col("base")), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates and how many documents it is linked with directly."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"), threshold=0.8, words=5)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links of cosine 0.95 and more, and the component they form."""
    return embeddings.near_duplicates(read_table(spark, tables_dir, "embeddings"), cosine=0.95)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once all 100-byte strings that start earlier in the corpus are removed."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), size=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text that they decode to."""
    ids = bpe.encode(texts(read_table(spark, tables_dir, "documents")), tokenizer_file("byte_bpe_50k.json"))
    sized = ids.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode(sized, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster and squared distance to its centroid, with the clusters' inertia and centroids' digests."""
    found = centroids.cluster(read_table(spark, tables_dir, "embeddings"), k=8, rounds=10, seed=3)
    inertia = found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = spark.createDataFrame([(k, ",".join(map(str, c))) for k, c in enumerate(found.centroids)], "cluster int, components string")
    total = found.members.agg(F.coalesce(F.sum("distance"), F.lit(0)).alias("inertia"))
    by_cluster = inertia.join(digests, "cluster").crossJoin(total).withColumn("centroid_sha256", F.sha2("components", 256))
    return found.members.join(F.broadcast(by_cluster), "cluster").select(  # one row a cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
