"""Tests for the label model against known accuracies and the quality scorer against held-out labels."""

from random import Random

import numpy as np
import pytest

from linepulse.llm.corpus import read_table
from linepulse.llm.quality import fit_label_model, train_quality_model, with_quality
from tests.llm.support import collect_ordered, make_text_df, prose
from tests.support import explain_plan, collect_rows


@pytest.fixture(scope="module")
def model(documents):
    return train_quality_model(documents, max_rows=700)


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(8)
    prose_accuracy = [0.95, 0.7, 0.85, 0.5]
    junk_accuracy = [0.6, 0.9, 0.85, 0.5]
    is_prose = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 4)) < np.where(
        is_prose, prose_accuracy, junk_accuracy
    )
    votes = np.where(is_correct == is_prose, 1, -1) * (rng.random((200_000, 4)) < 0.8)
    fitted = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    actual = [fitted.prose_share, *fitted.right_on_prose, *fitted.right_on_junk]
    assert actual == pytest.approx([0.7, *prose_accuracy, *junk_accuracy], abs=0.02)


def test_scorer_matches_manual_labels_without_python_udf_or_shuffle(
    spark, typical, documents, model
):
    scored_df = with_quality(documents, model)
    outcomes = collect_rows(
        scored_df.join(read_table(spark, typical, "labels"), "doc_id").select(
            "quality", "keep"
        )
    )
    assert outcomes.count((1, False)) < 0.02 * outcomes.count((1, True))
    assert outcomes.count((0, True)) < 0.1 * outcomes.count((0, False))
    assert "Python" not in explain_plan(scored_df) and "Exchange" not in explain_plan(
        scored_df
    )


def test_long_text_is_scored_without_truncation(spark, model, long_text):
    texts = [long_text, f"{prose(Random(9), 2000)} {long_text.replace(' ', '### ')}"]
    assert collect_ordered(with_quality(make_text_df(spark, texts), model), "keep") == [
        True,
        False,
    ]


def test_scores_all_edge_case_rows_and_rejects_blank_texts(odd_docs):
    scored_df = with_quality(odd_docs, train_quality_model(odd_docs, buckets=64))
    assert scored_df.columns == odd_docs.columns
    assert collect_rows(scored_df.filter("NOT keep"), "doc_id", "quality_score") == [
        (1, 0.0),
        (2, 0.0),
        (3, 0.0),
    ]
    assert collect_rows(scored_df.filter("keep"), "doc_id", "features") == [
        (doc_id, "mine") for doc_id in (None, 4, 4, 5, 5)
    ]


def test_model_trained_on_empty_corpus_returns_neutral_scores(odd_docs):
    model = train_quality_model(odd_docs.limit(0), buckets=64)
    assert with_quality(odd_docs.limit(0), model).isEmpty()
    assert collect_rows(
        with_quality(odd_docs.filter("doc_id = 4"), model), "quality_score"
    ) == [0.5, 0.5]
