"""Language models: exact normalisation, and accuracy on labelled and held-out documents."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import katz


def test_katz_distributions_sum_to_one(spark):
    texts = ["a b a b c", "a b a d", "a b", None, "", "c c c c c c c c"]
    model, _ = katz.train(spark.createDataFrame([(t,) for t in texts], "text string"), order=3)
    index = model.levels[0]
    words = index.keys[:index.n]
    words = words[words != katz._START]
    for context in ([katz._START], [katz._START, words[0]], [words[1], words[0]], [words[2], words[2]]):
        likely = [10 ** model.log10(model.positions(np.array([*context, w], np.uint64)))[-1] for w in [*words, np.uint64(99)]]
        assert abs(sum(likely) - 1) < 1e-9


def test_katz_beats_single_words_on_held_out_documents(spark, sf001):
    rows = katz.document_scores(spark, sf001).where("held_out").agg(F.sum("score").alias("katz"), F.sum("base_score").alias("base")).first()
    assert rows.katz > rows.base


def test_katz_scores_do_not_depend_on_where_words_are_looked_up(spark):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(["a b c a", "b b new", None, ""])], "doc_id long, text string")
    scores = [{r.doc_id: (r.n_known, round(r.base_score, 9), round(r.score, 9)) for r in katz.score(
        texts, *katz.train(texts.where("doc_id = 0"), order=1, least_share=share)).collect()} for share in (1e-6, 0.5)]
    assert scores[0] == scores[1]
    empty = texts.limit(0)
    assert katz.score(texts, *katz.train(empty)).count() == 4


def test_katz_counts_every_pair_of_words(spark):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(
        ["a b c a b d", "a b c e", "e e f a c", "b c a a", "g h i j", None, "a new h i"])], "doc_id long, text string")
    scores = [{r.doc_id: (r.n_known, round(r.base_score, 9), round(r.score, 9)) for r in katz.score(
        texts, *katz.train(texts.where("doc_id < 6"), order=3, least_share=share)).collect()} for share in (1e-6, 0.1)]
    assert scores[0] == scores[1]
