import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.llm import quality
from rillet.llm.corpus import fold, hash_sample, table
from rillet.llm.language import learn_languages, predict_language
from rillet.llm.language_model import document_scores, learn, normalised, read_vocabulary, score_texts, train, word_counts
from rillet.llm.quality import document_quality, fit, learn_quality, positive_share, quality_score
from tests.llm.rows import ODD, documents, prose


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_quality_of_held_out_documents(spark, tables):
    found = document_quality(spark, tables).where("held_out").join(table(spark, tables, "labels"), "doc_id").toPandas()
    assert (found.predicted == found.quality).mean() > 0.97
    good, bad = found.score[found.quality == 1].to_numpy(), found.score[found.quality == 0].to_numpy()
    assert (good[:, None] > bad[None, :]).mean() > 0.99


def test_the_share_of_positives_is_estimated_from_the_mixture():
    random_ = np.random.default_rng(1)
    good, bad = (lambda n: random_.normal(1, 1, n)), (lambda n: random_.normal(-3, 1, n))
    for share in (0.3, 0.7, 0.95):
        mixture = np.concatenate([good(int(20_000 * share)), bad(int(20_000 * (1 - share)))])
        assert abs(positive_share(good(10_000), mixture) - share) < 0.05
    nothing = fit(np.zeros((0, 8)), np.zeros((0, 8)))
    assert nothing.score(np.zeros((2, 8))).tolist() == [0.5, 0.5]


def test_odd_documents_have_a_quality(spark):
    docs = documents(spark, [*enumerate(prose(i, 60) for i in range(40)), *ODD])
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit("x").alias("text"))
    model = learn_quality(docs, labels)
    scores = [r.score for r in docs.select(quality_score(model, "text").alias("score")).collect()]
    assert len(scores) == 50 and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(quality_score(learn_quality(docs.limit(0), labels), "text")).collect() == []


def test_languages_of_held_out_documents(spark, tables):
    docs = table(spark, tables, "documents")
    held_out = fold("doc_id", 5) == 0
    model = learn_languages(docs.where(~held_out))
    assert (model.weights == 0).mean() > 0.3
    found = docs.where(held_out).select("lang", predict_language(model, "text").alias("found")).toPandas()
    assert (found.lang == [f["lang"] for f in found.found]).mean() > 0.97


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, [*enumerate(prose(i, 30) for i in range(9)), *ODD])
    found = {r.doc_id: r.of for r in
             docs.select("doc_id", predict_language(learn_languages(docs), "text").alias("of")).collect()}
    assert {i for i, of in found.items() if of.lang == "und"} == {100, 101, 102, 107}
    assert all(0 <= of.score <= 1 for of in found.values())
    assert learn_languages(docs.limit(0)) is None
    assert docs.select(predict_language(None, "text").alias("of")).first().of.lang == "und"


def test_probabilities_of_all_next_symbols_sum_to_one():
    random_ = np.random.default_rng(0)
    one, two = random_.integers(0, 20, (2, 4_000))
    model = train(one, two, (one + 1) % 20, 20, epochs=5)
    every = model.log_probability(one[:50, None], two[:50, None], np.arange(20)[None, :])
    assert np.allclose(np.exp(every).sum(1), 1, atol=1e-4)
    assert np.exp(model.log_probability(one, two, (one + 1) % 20)).mean() > 0.5
    assert normalised(np.full((2, 2), 500.0), np.zeros((2, 2))).log_probability(0, 0, 0) == pytest.approx(-np.log(2))


def test_unigram_scores_equal_plain_counting(spark):
    random_ = random.Random(0)
    rows = [*((i, " ".join(random_.choices(["The", "the", "É", "b.", *(f"w{k}" for k in range(999))], k=i * 5)))
              for i in range(60)), *ODD]
    training = {i: t for i, t in rows if i is not None and i % 3}
    counts = {}

    def tokens(text):
        return ["".join(c.lower() if c.isascii() else c for c in w)
                for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["\n"]

    for i, text in rows:
        if i in training:
            for token in tokens(text):
                counts[token] = counts.get(token, 0) + 1
    n, v = sum(counts.values()), len(counts)
    docs = documents(spark, rows)
    found = score_texts(docs, docs.where(F.col("doc_id").isin(list(training)))).collect()
    assert len(found) == len(rows)
    expected = {i: (len(tokens(t)), sum(w in counts for w in tokens(t)), n,
                    sum(np.log10((counts.get(w, 0) + 1) / (n + v + 1)) for w in tokens(t))) for i, t in rows}
    for r in found:
        assert (r.n_tokens, r.n_known, r.train_tokens) == expected[r.doc_id][:3]
        assert r.base_score == pytest.approx(expected[r.doc_id][3])
        assert r.score < 0
    alone = score_texts(docs, docs.limit(0)).collect()
    assert len(alone) == len(rows) and all(r.n_known == 0 and np.isfinite(r.score) for r in alone)


def test_the_model_learns_from_every_text(spark):
    ids = spark.range(6_000).withColumnRenamed("id", "doc_id")
    some = {r.doc_id for r in hash_sample(ids, "doc_id", 3_000, 6_000).collect()}
    # Made-up texts; only those outside a sample of 3,000 say what follows "tick".
    docs = documents(spark, [(i, "tick tack " * 10 if i not in some else prose(i, 20, 5)) for i in range(6_000)])
    vocabulary = read_vocabulary(word_counts(docs))
    tick, tack = (np.array([vocabulary.symbols[vocabulary.words[w]]]) for w in (b"tick", b"tack"))
    assert np.exp(learn(docs, vocabulary).log_probability(tick, tack, tack))[0] > 0.8


def test_the_model_beats_the_unigram_baseline_on_held_out_documents(spark, tables):
    found = document_scores(spark, tables).where("held_out").agg(F.sum("score"), F.sum("base_score"),
                                                                 F.sum("n_tokens")).first()
    assert (found[0] - found[1]) / found[2] > 0.1


def test_features_of_many_texts_take_little_memory():
    column = pa.array([prose(i, 2_000) for i in range(10)] * 100)
    tracemalloc.start()
    found = quality.features(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 1_000 and peak < 5 * column.nbytes
