"""Tokens, packing, mixing and chat transcripts. Chats are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import chat, mixing, packing, tokens
from ledgerflow.llm.queries import MIXTURE

ODD = list("ab cA's  \n\t\r\x0b\x1c\x1d\x85\xa0 　́ëΣσ1 23!?.'") + ["<|endoftext|>", " <|endoftext|> ", "é", "  ", "'ll", "日本"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_tokens_equal_the_tokenizers_own(documents, folder):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = [None, "", "x" * 3000] + ["".join(rng.choice(ODD) for _ in range(rng.randrange(0, 30))) for _ in range(3000)]
    byte, word = (os.path.join(folder, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    own = Tokenizer.from_file(byte)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(documents(texts), byte).collect()}
    assert got == {i: (len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    own = Tokenizer.from_file(word)
    cut = {r.doc_id: r for r in packing.pieces(documents(texts), word, size=4096).collect()}
    ids = lambda t: np.array([*own.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
    assert all(cut[i].ids_crc32 == zlib.crc32(ids(t)) for i, t in enumerate(texts))


def test_words_that_come_again_outlast_those_met_once():
    asked = []
    encoder = tokens.Encoder(lambda new: asked.extend(new) or map(len, new), tokens.WORDS, most=6)
    for text in ("the a1", "the b2 b3", "c4 c5 c6 c7", "the d8"):
        assert encoder.lists([text]) == [[len(word) for word in text.split()]]
        assert len(encoder.known) <= 6
    assert asked.count("the") == 1
    many = "e1 e2 e3 e4 e5 e6 e7 e8"  # more than it keeps
    assert encoder.lists([many]) == encoder.lists([many]) == [[2] * 8]


def test_stops_are_split_off_words_only_where_the_tokenizer_does_so(folder):
    from tokenizers import Tokenizer

    path, rng = os.path.join(folder, "word_bpe_49k.json"), random.Random(8)
    own = Tokenizer.from_file(path)
    words = ["Ab", "it's", "x1", "7", "éΣ", "日本", "a.b", "d", "e\n"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", ".", ","]) for _ in range(20)) for _ in range(500)]
    odd = ["a.. b", "(a). b", "a_. b", "a\u0301. b", "a . , b", ". a", "a., b", "\u00bd. b", "a.\u00a0b"]
    encoder = tokens.encoder("ids", tokens.read_model(path), tokens.WORDS, np.ndarray.tolist)
    for some in (texts, odd):
        assert [sum(parts, []) for parts in encoder.lists(some)] == [own.encode(t, add_special_tokens=False).ids for t in some]
    assert "Ab" in encoder.known and encoder.cut("Ab. Ab, Ab") == ["Ab", ".", "Ab", ",", "Ab"]


def test_words_are_encoded_in_lines_as_if_each_stood_alone(folder):
    from tokenizers import Tokenizer

    own, given = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json")), []

    class Counting:
        encode = own.encode

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return own.encode_batch_fast(texts, **options)

    rng = random.Random(9)
    odd = [x for x in ODD + ["\0", "<", "|>"] if not tokens.WITH_SPACE.match(x) or tokens.WORDS.fullmatch(x)]
    words = ["".join(rng.choice(odd) for _ in range(rng.randrange(1, 8))) for _ in range(3000)]
    assert tokens.joined(Counting(), np.ndarray.tolist, words) == [own.encode(w, add_special_tokens=False).ids for w in words]
    assert len(given) <= sum("\0" in w for w in words) + 3000 // tokens.TOGETHER + 1


def test_words_of_letters_are_cut_where_a_token_closes_them(folder):
    from tokenizers import Tokenizer

    own, given = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json")), []

    class Noting:
        encode = own.encode

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return own.encode_batch_fast(texts, **options)

    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéßΣQXyz日") for _ in range(rng.randrange(1, 12))) for _ in range(1200)]
    ids = lambda some: [own.encode(w, add_special_tokens=False).ids for w in some]
    closing = tokens.closing_ids(own)
    assert tokens.joined(Noting(), np.ndarray.tolist, words, closing) == ids(words)
    assert given and not any("\0" in line for line in given)
    odd = [*words, "İx", "it's", "a.b", "x1"]  # the first becomes two pieces in lower case
    assert tokens.joined(own, np.ndarray.tolist, odd, closing) == ids(odd)


def test_packing_places_every_piece_once(documents, folder):
    rng = random.Random(2)
    texts = [None, ""] + [" ".join(["word"] * int(rng.paretovariate(0.9) * 3)) for _ in range(500)]
    rows = packing.pack_documents(documents(texts), os.path.join(folder, "word_bpe_49k.json"), size=64).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    by = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == by.cumsum() - rows["length"]).all() and by.sum().max() <= 64
    assert by.ngroups <= np.ceil(rows["length"].sum() / 64) + 1
    assert sorted(rows.groupby("doc_id")["length"].sum()) == sorted(len((t or "").split()) + 1 for t in texts)
    assert packing.pack_documents(documents(texts).limit(0), os.path.join(folder, "word_bpe_49k.json")).count() == 0


def test_mixture_meets_its_targets(spark, documents):
    rng = random.Random(6)
    plain = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    texts = [" ".join(plain(50) + ["awful"] * (i % 4 == 0)) for i in range(1200)] + [None, ""]
    labels = spark.createDataFrame([(i, "rude" if i % 4 == 0 else "kind") for i in range(600)], "doc_id long, domain string")
    mix = mixing.mix(documents(texts), labels, {"kind": 0.9, "rude": 0.1}).cache()
    total, rude = mix.agg(F.sum(F.expr("n_tokens * rate")), F.sum(F.expr("n_tokens * rate * posteriors[1]"))).first()
    assert abs(rude / total - 0.1) < 0.01
    right = mix.where("row.doc_id >= 600 and n_tokens > 0").agg(F.avg(((F.col("posteriors")[1] > 0.5) == (F.col("row.doc_id") % 4 == 0)).cast("int"))).first()[0]
    assert right > 0.98  # held out
    assert mix.where("row.doc_id % 4 > 0 and copies = 0 and n_tokens > 0").count() <= 10
    assert [r.rate for r in mix.where("n_tokens = 0").collect()] == [1.0, 1.0]
    assert mixing.mixed(documents(texts), labels.limit(0), {"kind": 0.9, "rude": 0.1}).columns == documents(texts).columns


def test_rare_unwanted_documents_are_not_multiplied(spark, documents):
    rng = random.Random(8)
    mark = {0: ["awful"], 1: ["buynow"]}  # made-up signs of a toxic and of a junk document
    texts = [" ".join([f"w{rng.randrange(400)}" for _ in range(50)] + mark.get(i % 250, [])) for i in range(3000)]
    labels = spark.createDataFrame([(i, {0: "toxic", 1: "junk"}.get(i % 250, "clean")) for i in range(3000)], "doc_id long, domain string")
    copies = {r.doc_id: r.copies for r in mixing.mix(documents(texts), labels, MIXTURE).select("row.doc_id", "copies").collect()}
    assert max(copies.values()) == 1
    assert sum(copies[i] for i in copies if i % 250 < 2) <= 4  # of 24
    assert sum(copies[i] for i in copies if i % 250 > 1) >= 2950


def test_mixture_tells_junk_by_its_marks_and_keeps_short_texts(spark, documents):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))  # hardly any word comes twice
    size = lambda i: 4 if i % 5 == 1 else 60
    texts = [" ".join(word() + "$$$" * (i % 10 == 0) for _ in range(size(i))) for i in range(2000)]  # made-up junk: marks behind each word
    labels = spark.createDataFrame([(i, "junk" if i % 10 == 0 else "clean") for i in range(1000)], "doc_id long, domain string")
    mix = mixing.mix(documents(texts), labels, {"clean": 1.0, "junk": 0.0}).where("row.doc_id >= 1000").cache()  # held out
    assert mix.where("row.doc_id % 10 = 0").agg(F.max("rate")).first()[0] < 0.05
    assert mix.where("row.doc_id % 10 > 0").agg(F.min("rate")).first()[0] > 0.9
    left, total = mix.agg(F.sum(F.expr("n_tokens * rate * posteriors[1]")), F.sum(F.expr("n_tokens * rate"))).first()
    assert left / total < 2e-3


def test_roles_are_recovered(spark):
    turns = [("system", "Be brief."), ("user", "What is the capital of France?"), ("assistant", "Paris is the capital.\nIt lies on the Seine.")]
    rows = []
    for i in range(60):
        names = (("System: ", "User: ", "Assistant: "), ("Context: ", "Q: ", "A: "), ("", "", ""))[i % 3]
        rows.append((i, [(r, m + t + ("" if m else "\n")) for m, (r, t) in zip(names, turns)]))
    made = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>").withColumn("transcript", F.array_join("turns.text", "\n"))
    model = chat.train(made.where("conv_id < 30"))
    odd = spark.createDataFrame([(100, None), (101, ""), (102, "\n \n")], "conv_id long, transcript string")
    out = {r.conv_id: r for r in chat.format_transcripts(made.where("conv_id >= 30").select("conv_id", "transcript").unionByName(odd), model).collect()}
    assert all([tuple(t) for t in out[i].turns] == turns for i in range(30, 60))
    assert out[30].formatted.startswith("<|system|>\nBe brief.\n<|user|>\n")
    assert all(out[i].turns == [] and out[i].formatted == "" for i in (100, 101, 102))


def test_paragraphs_of_a_turn_stay_apart(spark):
    code = "Use this:\n\n    def f():\n        a = 1\n\n\n        return a\n\nIt returns one."
    turns = [("user", "I have a list.\n\nHow do I sort it?"), ("assistant", code), ("user", "Thanks.")]  # made up
    text = "\n\n".join(f"{r.title()}: {t}" for r, t in turns)
    made = spark.createDataFrame([(i, [(r, f"{r.title()}: {t}\n") for r, t in turns]) for i in range(20)], "conv_id long, turns array<struct<role:string,text:string>>")
    model = chat.train(made)
    assert chat.parse(text, model) == turns


def test_named_speakers_keep_their_turns(spark):
    rows = [(i, [("user", "User: How are you?"), ("assistant", "Assistant: Fine.\nIt is warm here."), ("user", "User: Good.\nSee you."), ("assistant", "Assistant: Bye.")]) for i in range(20)]
    model = chat.train(spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>"))
    said = [("Alice", "Are you there?"), ("Bob", "Yes.\nNote: not for long."), ("Alice", "A question, then."), ("Bob", "Go on.")]  # made up
    role = {"Alice": "user", "Bob": "assistant"}
    for order in (said, [*said, said[3], said[0]]):
        assert chat.parse("\n".join(f"{name}: {text}" for name, text in order), model) == [(role[name], text) for name, text in order]
    marked = [("user", "Show two."), ("assistant", "Example: one\nExample: two")]
    assert chat.parse("\n".join(f"{r.title()}: {t}" for r, t in marked), model) == marked


def test_plans_spell_out_the_steps_to_the_rates_once(spark):
    steps = mixing.Steps([(0.5 + i / 1024, 0.25) for i in range(60)], [0.125] * 60, 1.0)
    rates = spark.createDataFrame([([0.5, 0.5],)], "chances array<double>").select(steps.rates(F.col("chances"))["now"].alias("rate"))
    assert rates._jdf.queryExecution().executedPlan().toString().count("0.5009765625") == 1
