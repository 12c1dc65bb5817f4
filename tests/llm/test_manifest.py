"""The hash tree of a dataset, and exact clustering and encoding, against plain versions."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, centroids, merkle

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_tree(digests):
    """(root, for every leaf what lies left and right of its node on each level)."""
    paths, at, nodes = [[] for _ in digests], list(range(len(digests))), list(digests)
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = k - k % 3
            paths[i].append(("".join(nodes[run:k]), "".join(nodes[k + 1: run + 3])))
            at[i] = k // 3
        nodes = [H(*nodes[k: k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(3)
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "é": 10, "z": 28, "hot": 200}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(7, "hot"), (7, "hot")]  # repeated rows
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, s, None if i % 5 == 0 else f"t{i}\n" * (i % 3), 1, "x") for i, s in rows], "doc_id long, source string, text string, lo int, `tree of` string")
    got = merkle.manifest(docs.withColumn("leaf", merkle.leaf(F.col("doc_id"), F.col("text"))), "source", "doc_id")
    assert got.columns == [*docs.columns, "leaf", "subroot", "root", "path"]
    got = got.withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).withColumn("proof", merkle.proof(F.col("path"))).collect()
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    by = {}
    for r in docs.collect():
        by.setdefault(r.source, []).append((r.doc_id, H(field(r.doc_id), field(r.text))))
    order = sorted(by, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _plain_tree([h for _, h in sorted(by[s])]) for s in order}
    root, above = _plain_tree([trees[s][0] for s in order])
    want = []
    for k, s in enumerate(order):
        for (i, own), path in zip(sorted(by[s]), trees[s][1]):
            want.append((i, own, trees[s][0], root, H(*(x for side in path + above[k] for x in side)), root))
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.folded) for r in got) == sorted(want)


def test_manifest_of_few_rows(spark):
    rows = spark.createDataFrame([(1, "a", "one")], "doc_id long, source string, leaf string")
    only = merkle.manifest(rows, "source", "doc_id").first()
    assert (only.subroot, only.root, only.path) == ("one", "one", [])
    assert merkle.manifest(rows.limit(0), "source", "doc_id").count() == 0


def _plain_clusters(vectors, k, rounds, seed):
    """Assignment of every vector to every centroid, each round anew."""
    ids = sorted(vectors)
    data = np.array([vectors[i] for i in ids], np.int64)
    own = np.array([vectors[i] for i in sorted(ids, key=lambda i: H(f"{seed}:{i}"))[:k]], np.int64)
    nearest = lambda: ((data[:, None] - own[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        best = nearest().argmin(axis=1)
        own = np.array([[sum(map(int, c)) // len(c) for c in data[best == j].T] if (best == j).any() else own[j] for j in range(len(own))])
    d = nearest()
    return {i: (int(b), int(x[b])) for i, b, x in zip(ids, d.argmin(axis=1), d)}, own.tolist()


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 64))
    rows = {i: (centres[i % 12] + rng.standard_normal(64) * 0.4).astype(np.float32) for i in range(900)}
    rows |= {i: rows[3] for i in range(900, 930)} | {i: np.float32(rows[5] * 0) for i in range(930, 933)}  # ties
    odd = [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [None] + [1.0] * 63), (2004, [float("nan")] * 64), (2005, [float("inf")] * 64)]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows.items()] + odd, "vec_id long, embedding array<float>").repartition(3)
    got = centroids.cluster(table)
    want, own = _plain_clusters({i: np.floor(v.astype(float) * 1024).astype(np.int64) for i, v in rows.items()}, 8, 10, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.members.collect()} == want
    assert got.centroids == own
    assert centroids.cluster(table.where("vec_id >= 2000")).members.count() == 0
    assert {r.distance for r in centroids.cluster(table.where("vec_id < 5")).members.collect()} == {0}


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(6)
    vectors = (np.repeat(rng.standard_normal((8, 16)) * 9000, 500, axis=0) + rng.standard_normal((4000, 16)) * 900).astype(np.int64)
    history = np.repeat(vectors[250::500][None], 6, axis=0) + np.arange(6)[:, None, None] * 7
    own, near, seen = np.zeros(4000, np.int32), np.zeros((4000, 8)), np.zeros((4000, 8), np.int32)
    taken = [centroids.assign(vectors, own, near, seen, history[: n + 1]) for n in range(6)]
    assert taken[0] == 8 * 4000 and sum(taken[1:]) < 4000
    assert (own == ((vectors[:, None] - history[-1][None]) ** 2).sum(axis=2).argmin(axis=1)).all()


@pytest.fixture(scope="module")
def byte_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_tokenizers_own(documents, byte_bpe):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    odd = list("ab cA's  \n\t\r\x0b\x1c\x85\xa0 　́ëΣσ1 23!?.'-=") + ["<|endoftext|>", " <|endoftext|> ", "'ll", "日本", "the", "ation", "----", "aaaa"]
    texts = [None, "", "x" * 3000, "-" * 700, "ab" * 999] + ["".join(rng.choice(odd) for _ in range(rng.randrange(0, 40))) for _ in range(3000)]
    own = Tokenizer.from_file(byte_bpe)
    want = [own.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoded = bpe.encode(documents(texts), byte_bpe)
    assert encoded.columns == [c for c in documents([]).columns if c != "text"] + ["ids"]
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.select("doc_id", "ids").collect()} == dict(enumerate(want))
    decoded = {r.doc_id: r.text for r in bpe.decode(encoded, byte_bpe).select("doc_id", "text").collect()}
    assert decoded == {i: own.decode(ids, skip_special_tokens=False) for i, ids in enumerate(want)}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}


def test_decoding_of_odd_ids(spark, byte_bpe):
    ids = [np.array(x, "<u4").tobytes() for x in ([163], [99_999_999, 50256], [])]  # half a character, an unknown id and a special one
    rows = spark.createDataFrame([(i, bytearray(x)) for i, x in enumerate(ids)] + [(3, None)], "doc_id long, ids binary")
    assert [r.text for r in bpe.decode(rows, byte_bpe).orderBy("doc_id").collect()] == ["�", "<|endoftext|>", "", ""]
