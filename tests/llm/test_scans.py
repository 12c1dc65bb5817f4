"""Quality rules, secrets and personal data. All texts, credentials and addresses are made up for the tests."""

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import pii, quality, secret_scan


def test_cutoffs_keep_their_guarantee():
    rng = np.random.default_rng(1)
    good, junk = np.bincount(rng.binomial(200, 0.1, 5000), minlength=201), np.bincount(rng.binomial(200, 0.6, 800), minlength=201)
    cutoff = quality.certified_cutoff(good, junk, 0.01, 0.01)
    assert good[cutoff:].sum() <= 50 and junk[cutoff:].sum() >= 790
    assert quality.certified_cutoff(good // 200, junk, 0.01, 0.01) == quality.STEPS + 1  # too few labels
    assert abs(quality.tail(2, 10, 0.3) - 0.3827827864) < 1e-9


def test_quality_rules(spark, documents):
    prose = lambda k: " ".join(f"word{(7 * i + k) % 997}" for i in range(60))
    texts = [prose(k) for k in range(400)] + [f"$$ {prose(k).replace(' ', '$$ ')}" for k in range(200)] + [None, "", "a b", "x y z w v " * 9, "same line here\n" * 4]
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(0, 600, 1)] + [(5, 1), (10_000, 0)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in quality.judge(documents(texts), labels, risk=0.2).select("row.doc_id", "facts.*", "base_failed", "kept").collect()}
    assert len(judged) == len(texts)
    assert all(judged[i].kept for i in range(400)) and not any(judged[i].kept for i in range(400, 600))
    assert [judged[i].base_failed for i in range(600, 605)] == [True] * 5
    assert judged[604].n_dup_lines == 3 and judged[603].n_repeat_words == 45 and judged[600].n_words == 0
    kept = quality.keep_good(documents(texts), labels.limit(0))
    assert kept.count() == 600 and kept.columns == documents(texts).columns


def test_junk_is_caught_in_every_language_with_few_labels(spark, documents):
    prose = lambda k: " ".join(f"word{(7 * i + k) % 997}" for i in range(40))
    texts = [prose(k).replace(" ", "$$ ") if k % 10 == 0 else prose(k) for k in range(1600)]  # made-up junk: signs behind each word
    docs = documents(texts).withColumn("lang", F.element_at(F.array(*map(F.lit, ("de", "en", "es", "fr"))), (F.floor(F.col("doc_id") / 10) % 4 + 1).cast("int")))
    labels = spark.createDataFrame([(k, int(k % 10 > 0)) for k in range(1600)], "doc_id long, quality int")
    assert {r.doc_id for r in quality.keep_good(docs, labels).collect()} == {k for k in range(1600) if k % 10}


def test_ordinary_strings_with_digits_are_no_secrets(documents):
    rng = random.Random(7)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    n = lambda k: "".join(rng.choices("0123456789", k=k))
    ordinary = lambda: [f"20{n(2)}-0{n(1)}-1{n(1)}T1{n(1)}-{n(2)}-{n(2)}Z", f"part-{n(4)}-{n(6)}-{n(4)}", f"customer_record_{n(8)}"]
    texts = [f"seen {' and '.join(ordinary())} there" for _ in range(200)]
    texts += [f"api_key: {''.join(rng.choices(signs, k=24))}" for _ in range(80)]  # made-up credentials
    model = secret_scan.train(secret_scan.samples(documents(texts), secret_scan._with_spans(documents(texts))))
    odd = ["".join(rng.choices(signs, k=30)) for _ in range(40)]
    held_out = [f"seen {x} there" for _ in range(40) for x in ordinary()] + [f"seen {x} there" for x in odd]
    found = {r.doc_id: len(r.spans) for r in secret_scan.scan(documents(held_out), model).select("row.doc_id", "spans").collect()}
    assert not any(found[i] for i in range(120))
    assert sum(found[i] for i in range(120, 160)) >= 36


def test_secrets_match_the_patterns_and_models_add_more(documents):
    key = "AKIA" + "Z9" * 8
    odd = "q7Zp2Lk9vX4bN8mT1wR6yD3s"  # not caught by any pattern
    texts = [None, "", f"é password = 'hunter22' and {key}", "token=ab secret:token:abcdefgh " + "0a" * 12, f"see {odd} there", "some_ordinary_identifier_name_1", "x" * 5000]
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts += [f"api_key: {''.join(random.Random(i).choices(signs, k=24))}" for i in range(80)] + ["ordinary words and identifiers follow everywhere"] * 20
    found = {r.doc_id: [(secret_scan.KINDS[s.kind], s.value) for s in r.spans] for r in secret_scan.scan(documents(texts)).select("row.doc_id", "spans").collect()}
    assert found[0] == found[1] == found[5] == found[6] == []
    assert found[2] == [("assign", "hunter22"), ("access", key)]
    assert found[3] == [("hex", "0a" * 12)]
    assert found[4] == [("random", odd)]
    clean = secret_scan.redact(documents(texts))
    assert clean.columns == documents(texts).columns
    rows = {r.doc_id: r for r in clean.collect()}
    assert rows[2].text == "é [secret]' and [secret]" and rows[2].n_chars == len(rows[2].text)
    assert rows[0].text is None and rows[5].text == texts[5]


def test_long_encoded_strings_take_time_in_proportion(documents):
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    image = "".join(random.Random(3).choices(signs, k=1_000_000))  # made up, like an image written into a page
    samples = documents([]).sparkSession.createDataFrame([(image[:5000], True, 1), ("ordinary_name_of_a_thing", False, 9)], "value string, is_secret boolean, n long")
    began = time.time()
    assert [len(r.spans) for r in secret_scan.scan(documents([f"see {image} there"]), secret_scan.train(samples)).collect()] == [1]
    assert time.time() - began < 60


def _plain(text):
    """The fixed patterns, applied as they read."""
    digits = lambda m: re.sub(r"\D", "", m[0])
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
    return sorted(out + [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15])


def test_fixed_personal_data_on_random_texts():
    rng = random.Random(1)
    parts = ["a", "b_", "@", ".", "-", "1", "22", "333", "4111111111111111", " ", "+1", "(", "x.y", "@a.b", "+"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        assert pii.fixed_spans(text) == _plain(text)
    zeros = "0" * 5000
    assert pii.fixed_spans(f"{zeros}.1.1.1") == [(0, 1, 5006)] and pii.fixed_spans(f"{zeros}256.1.1.1") == []


def test_labelers_agree_on_further_spans(documents):
    texts = [None, "", "mail me at jo.doe@example.com"] + [f"my ssn {200 + i}-{10 + i % 80}-{4000 + i}, call" for i in range(60)] + [f"order total page 000-00-{i % 10}000x" for i in range(60)]
    found = {r.doc_id: r for r in pii.find(documents(texts)).withColumn("listed", pii.listed(F.col("spans"))).collect()}
    assert found[0].listed == found[1].listed == ""
    assert found[2].listed == "email:11:29"
    assert sum("national_id" in found[i].listed for i in range(3, 63)) >= 55
    assert not any(found[i].spans for i in range(63, 123))
