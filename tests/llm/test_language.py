"""Language identification: forward-backward against brute force, code-switched text, held-out accuracy."""

from __future__ import annotations

import numpy as np

from laborlens.llm import language
from laborlens.llm.tables import pick, read_table


def test_forward_backward_equals_plain_recursion():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(57, 3)), rng.normal(size=(3, 3))
    starts = np.isin(np.arange(57), [0, 1, 20, 56])
    chance, _, _ = language.forward_backward(scores, moves, starts)
    for first, last in ((0, 1), (1, 20), (20, 56), (56, 57)):
        ahead, behind = [np.exp(scores[first])], [np.ones(3)]
        for i in range(first + 1, last):
            ahead.append(ahead[-1] @ np.exp(moves) * np.exp(scores[i]))
        for i in range(last - 1, first, -1):
            behind.insert(0, np.exp(moves) @ (np.exp(scores[i]) * behind[0]))
        joint = np.array(ahead) * np.array(behind)
        np.testing.assert_allclose(chance[first:last], joint / joint.sum(1, keepdims=True), rtol=1e-8)


def test_held_out_accuracy_and_odd_rows(spark, medium_dir):
    docs = pick(read_table(spark, medium_dir, "documents"), "doc_id", "text", "lang")
    rows = {r.doc_id: r for r in language.document_languages(spark, medium_dir).collect()}
    truth = {r.doc_id: r.lang for r in docs.where("lang is not null").select("doc_id", "lang").collect()}
    tested = [i for i in truth if rows[i].held_out and rows[i].lang_pred != language.UNKNOWN]
    assert len(tested) > 100
    assert np.mean([rows[i].lang_pred == truth[i] for i in tested]) > 0.95

    model = language.learn_languages(docs)
    english, german = (docs.where(f"lang = '{name}' and length(text) > 2000").first().text[:1500] for name in ("en", "de"))
    odd = [(1, None), (2, ""), (3, "123 !?"), (4, "×÷ 5"), (5, english + " " + german), (6, english * 200), (6, german)]
    found = [(r.doc_id, r.lang_pred, r.score) for r in language.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()]
    assert [name for _, name, _ in sorted(found)] == ["und"] * 4 + [sorted(found)[4][1], "de", "en"]
    mixed = next(score for i, _, score in found if i == 5)
    assert 0.4 < mixed < 0.7


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.identify_languages(docs, language.learn_languages(docs)).collect() == []
    assert language.keep_known_languages(docs).columns == docs.columns


def test_a_language_found_only_in_long_documents_is_learned(spark):
    # Made-up words for two languages.
    docs = [(i, "mala kato beru " * 30, "short") for i in range(30)] + [(100 + i, "xyrq wzzt qvvk " * 3000, "long") for i in range(5)]
    model = language.learn_languages(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    assert model.languages == ["long", "short"]
    found = language.identify_languages(spark.createDataFrame([(1, "wzzt qvvk xyrq wzzt")], "doc_id long, text string"), model)
    assert found.first().lang_pred == "long"
