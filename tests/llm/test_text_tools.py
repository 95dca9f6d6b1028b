"""Tokenising, leaks, classifiers, language model, sharding and the pipeline."""

import os
import random
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from clickrank.llm import byte_bpe, decontamination, language_id, language_model, quality, queries, sharding, toxicity
from clickrank.llm.corpus import fold, read_table


@pytest.fixture(scope="module")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def encoder():
    return queries.multilingual_encoder()


def test_encoding_equals_tiktoken(encoder):
    peer = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "é", "日本", "12", "'s", "!!", "\t", "\x1c", " ", "ab" * 400, "👍", "½"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(800)] + ["", "z" * 5000]
    encoded = encoder.encode(texts)
    assert [x.tolist() for x in encoded] == [peer.encode_ordinary(t) for t in texts]
    assert [encoder.decode(x.tolist()).decode() for x in encoded] == texts


def test_encoding_odd_documents(encoder, odd_docs, no_docs):
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(odd_docs, encoder), encoder).collect()
    assert len(found) == odd_docs.count()
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in found)
    assert byte_bpe.encode_documents(no_docs, encoder).count() == 0


def test_leaks_with_a_few_edits(spark, odd_docs, no_docs):
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))
    item, other = words(45), words(45)
    edited = item[:60] + "#" + item[61:130] + item[131:]
    rewritten = "".join("#" if k % 9 == 0 else c for k, c in enumerate(item))
    texts = [words(80), f"{words(30)} {item.upper()} {words(9)}", f"{words(30)}\n{edited} {words(30)}", rewritten, item[:70]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(7, item), (8, other), (9, "short"), (10, None)], "item_id bigint, text string")
    found = {r.doc_id: {x.item_id for x in r.leaks} for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {0: set(), 1: {7}, 2: {7}, 3: set(), 4: set()}
    assert all(not r.leaks for r in decontamination.find_leaks(odd_docs, items).collect())
    assert all(not r.leaks for r in decontamination.find_leaks(docs, items.limit(0)).collect())
    assert decontamination.find_leaks(no_docs, items).count() == 0


def test_languages_of_held_out_documents(spark, corpus_dir, odd_docs, no_docs):
    docs = read_table(spark, corpus_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = language_id.train(docs.where(~held_out), each=100)
    found = language_id.identify(docs.where(held_out & docs.lang.isNotNull()), model)
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    odd = {r.doc_id: r for r in language_id.identify(odd_docs, model).collect()}
    assert [odd[k].lang_pred for k in range(4)] == ["und"] * 4 and 0 <= odd[6].score <= 1
    assert language_id.identify(no_docs, language_id.train(no_docs)).count() == 0


def test_toxic_terms_survive_disguise(odd_docs, no_docs):
    rng = random.Random(1)
    words = lambda: [rng.choice(["river", "stone", "cloud", "green", "table"]) for _ in range(30)]
    # Made-up insults stand for real ones.
    texts = [" ".join(words() + (["you", rng.choice(["blorgo", "snivvit"])] if k % 3 == 0 else ["fine"])) + f" {k}" for k in range(300)]
    lexicon = toxicity.fit(texts, [int(k % 3 == 0) for k in range(300)])
    for text in ("what a BLORGOS", "such bl0rg0 talk", "a snіvvit, really"):  # a Cyrillic letter in the last one
        assert lexicon.score(text)[0] > 0.5
    assert lexicon.score("a green river")[0] < 0.5 and lexicon.score(None)[0] < 0.5
    assert len(toxicity.score_toxicity(odd_docs, lexicon).collect()) == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, toxicity.fit([], [])).count() == 0


def test_exception_phrases_do_not_count():
    lexicon = toxicity.ToxicityLexicon({"trash": 5.0}, frozenset({"trash bin"}))
    assert lexicon.matches(toxicity.folded_words("Trash! The trash bin is full")) == ["trash"]


def test_language_model_probabilities(spark, corpus_dir, odd_docs, no_docs):
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    model, counts = language_model.train(docs.where(~held_out))
    classes = np.array([3, 80, 5])
    each = [np.exp(model.log_probabilities([np.array([3, 80, k])])[0][-1]) for k in range(len(model.output))]
    assert sum(each) == pytest.approx(1, abs=1e-4) and len(classes) == 3
    total = language_model.score_texts(docs.where(held_out), model, counts).selectExpr("sum(score)", "sum(base_score)").first()
    assert total[1] < total[0] < 0
    odd = {r.doc_id: r for r in language_model.score_texts(odd_docs, model, counts).collect()}
    assert odd[0].n_tokens == 1 and odd[0].score == odd[1].score and odd[6].n_tokens == 3001
    assert language_model.score_texts(no_docs, *language_model.train(no_docs)).count() == 0


def test_language_model_learns_from_every_text(spark):
    """What most texts say counts, though the texts with the lowest key hashes say otherwise."""
    low = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 400_000
    docs = spark.range(4000).withColumnRenamed("id", "doc_id").select(
        "doc_id", F.when(low, "one two one two one two").otherwise("one three one three one three").alias("text"))
    model, _ = language_model.train(docs)
    after_one = lambda word: model.log_probabilities([model.units([b"one", word])])[0][1]
    assert after_one(b"three") > after_one(b"two")


def test_language_model_tells_many_words_apart(spark):
    """Each of 150 words is followed by one of 150 others, all with the same ending."""
    pairs = [(f"a{k}-end".encode(), f"b{k}-end".encode()) for k in range(150)]
    rows = [(k, b" ".join(pairs[k % 150]).decode()) for k in range(15_000)]
    model, _ = language_model.train(spark.createDataFrame(rows, "doc_id bigint, text string"))
    after = lambda word, following: model.log_probabilities([model.units([word, following])])[0][1]
    better = [after(a, b) > after(a, pairs[k - 1][1]) + 0.5 for k, (a, b) in enumerate(pairs)]
    assert sum(better) > 140


def test_equal_texts_score_alike_among_any_others():
    random = np.random.RandomState(0)
    count = language_model.SHARED_UNITS + 40
    model = language_model.LogBilinearModel.untrained(
        {}, np.array([-1]), np.zeros(1), count, count, np.zeros(language_model.SHARED_UNITS), np.arange(count + 1), np.ones(count))
    text = random.randint(0, count, 30)
    alone = model.log_probabilities([text])[0]
    for others in range(1, 40):
        among = model.log_probabilities([random.randint(0, count, others), text])[1]
        assert among.tolist() == alone.tolist()


def test_quality_of_held_out_documents(spark, corpus_dir):
    found = queries.document_quality(spark, corpus_dir).join(read_table(spark, corpus_dir, "labels"), "doc_id").where("held_out")
    assert found.where("predicted = quality").count() > 0.9 * found.where("quality is not null").count()


def test_quality_without_labels():
    views = [np.random.RandomState(0).rand(20, 3), np.random.RandomState(1).rand(20, 2)]
    assert quality.cotrain(views, np.full(20, -1)).score(views).tolist() == [0.5] * 20


def test_shards_are_even_and_stable(spark, odd_docs, no_docs):
    names = [f"s{k}" for k in range(10)]
    table, smaller = sharding.fill_table(names), sharding.fill_table(names[:-1])
    assert np.ptp(np.bincount(table)) <= 1
    assert (table != smaller)[table < 9].mean() < 0.1
    placed = sharding.place(odd_docs, names)
    assert placed.count() == odd_docs.count() and placed.where("shard is null").count() == 0
    assert sharding.place(no_docs, names).count() == 0
    with pytest.raises(ValueError):
        sharding.fill_table(names, slots=100)


def test_shards_written_hold_every_row(spark, odd_docs, tmp_path):
    sharding.write_shards(odd_docs, str(tmp_path / "shards"), ["a", "b", "c"])
    assert spark.read.parquet(str(tmp_path / "shards")).count() == odd_docs.count()


def test_exception_phrases_cost_time_in_proportion():
    """A text of nothing but excepted terms, among them overlapping phrases; the words are made up."""
    lexicon = toxicity.ToxicityLexicon({"bad": 1.0}, frozenset({"not bad", "bad not", "too bad"}))
    assert lexicon.matches("so bad not bad too bad".split()) == []
    assert lexicon.matches("so bad it was not badly bad".split()) == ["bad", "bad", "bad"]
    start = time.process_time()
    assert lexicon.matches(["not", "bad"] * 200_000) == []
    assert time.process_time() - start < 20
