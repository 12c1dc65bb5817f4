"""Near duplicates and repeated passages against brute force over made-up texts."""

import hashlib
import random
from itertools import combinations

import numpy as np

from ledgerflow.llm import embeddings, links, ngram_join, repeats


def _components(ids, pairs):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_near_duplicate_documents_match_brute_force(spark, documents):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    base = [[word() for _ in range(120)] for _ in range(6)]
    texts = [None, "", " \n", "one two", "one two", "one two three four five"]
    for words in base:
        for _ in range(12):
            own = list(words)
            for _ in range(rng.randrange(0, 5)):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
        texts.append(" ".join(words))
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    pairs = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    groups = _components(range(len(texts)), pairs)
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(documents(texts)).collect()}
    assert got == {i: (groups[i], sum(i in p for p in pairs)) for i in range(len(texts))}
    kept = ngram_join.keep_first(documents(texts))
    assert {r.doc_id for r in kept.collect()} == set(groups.values())
    assert kept.columns == documents(texts).columns
    assert ngram_join.near_duplicates(documents(texts).limit(0)).count() == 0


def test_near_duplicate_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(0, None), (1, []), (2, [0.0] * 16), (3, [float("nan")] + [1.0] * 15), (4, [None] + [1.0] * 15), (5, [1.0, 2.0])]
    for c in range(20):
        centre = rng.standard_normal(16)
        rows += [(len(rows) + k, [float(x) for x in centre * (k + 1) + rng.standard_normal(16) * 0.12 * (k + 1)]) for k in range(5)]
    rows += [(len(rows) + k, rows[10][1]) for k in range(30)]
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows if i > 5}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    pairs = [(a, b) for a, b in combinations(good, 2) if unit[a] @ unit[b] >= 0.95]
    groups = _components([i for i, _ in rows], pairs)
    got = {r.vec_id: tuple(r)[1:] for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), recall=0.999).collect()}
    assert len(pairs) > 500
    assert got == {i: (sum(i in p for p in pairs), groups[i], groups[i] == i) for i, _ in rows}


def test_large_groups_are_compared_in_blocks(spark):
    rows = spark.createDataFrame([(i, 1, 1) for i in range(50)] + [(90, 2, 1)], "id long, g int, copies long")
    all_linked = lambda cell: np.ones((cell.num_rows, cell.num_rows), bool)
    dealt = links.cells(rows, "g", block=8)
    assert dealt.groupBy("cell").count().agg({"count": "max"}).first()[0] < 50
    assert {r.n_links for r in links.degrees(dealt, all_linked).collect()} == {49}
    found = links.components(links.edges(dealt, all_linked))
    assert {(r.id, r.component) for r in found.collect()} == {(i, 0) for i in range(1, 50)}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101)], "a long, b long")
    assert {tuple(r) for r in links.components(chain).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_repeated_passages_match_brute_force(documents):
    rng = random.Random(3)
    base = ["".join(rng.choice("ab ") for _ in range(400)) for _ in range(3)] + ["ab" * 300, "a" * 500, "abc" * 40, "é" * 90]
    texts = [None, "", "short"]
    for _ in range(150):
        cuts = [(rng.choice(base), rng.randrange(0, 200), rng.randrange(1, 300)) for _ in range(rng.randrange(0, 5))]
        texts.append("".join(t[a: a + n] for t, a, n in cuts))
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            own = data[k: k + 100]
            if own in seen:
                gone[k: k + 100] = b"\1" * 100
            seen.add(own)
        want[i] = (len(data), sum(gone), hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    got = {r.doc_id: (r.n_bytes, sum(x.end - x.start for x in r.removed), hashlib.sha256(r.kept).hexdigest())
           for r in repeats.remove_repeats(documents(texts)).collect()}
    assert got == want
