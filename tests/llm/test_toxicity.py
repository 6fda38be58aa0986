"""Tests for the ordinal regression toxicity model on held-out texts. The insults are invented words."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from linepulse.llm.corpus import ESCALATION_THRESHOLDS, read_table
from linepulse.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_cumulative_link,
    train_severity_model,
    with_toxicity,
)
from tests.llm.support import (
    collect_ordered,
    make_text_df,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows

INSULTS_BY_GRADE = ["", "gruff", "snarg", "xyxth"]


@pytest.fixture(scope="module")
def graded(spark):
    rng = Random(6)
    grades = rng.choices(range(4), weights=[7, 1, 1, 1], k=800)
    texts = [
        f"{prose(rng, 20)} {INSULTS_BY_GRADE[grade]} {prose(rng, 20)}"
        for grade in grades
    ]
    return table(spark, doc_id=range(800), text=texts, grade=grades)


@pytest.fixture(scope="module")
def model(graded):
    return train_severity_model(graded, graded.filter("doc_id < 600"), max_rows=500)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(7)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-0.5, 1.0, 2.5]
    features = rng.normal(size=(6000, 3)) * (rng.random((6000, 3)) < 0.5)
    ranks = np.digitize(features @ weights + rng.logistic(size=6000), thresholds)
    fitted = fit_cumulative_link(
        *features.nonzero(), features[features != 0], ranks, sparsity=0.3
    )
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.12)


def test_predicts_grade_and_approximate_severity_for_held_out_texts(graded, model):
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    held_out_df = with_toxicity(
        graded.filter("doc_id >= 600").withColumn("actual", col("grade")), model
    )
    for true_grade, grade, severity, toxic in collect_rows(
        held_out_df, "actual", "grade", "severity", "toxic"
    ):
        assert (grade, toxic) == (
            true_grade,
            true_grade > 0,
        ) and severity == pytest.approx(true_grade, abs=0.3)


def test_detects_insult_at_end_of_long_text_and_in_unseen_inflection(
    spark, model, long_text
):
    texts = [long_text, f"{long_text} XYXTH!", "Such xyxthing."]
    assert collect_ordered(
        with_toxicity(make_text_df(spark, texts), model), "toxic"
    ) == [False, True, True]


def test_long_stem_distinguishes_unseen_insult_from_benign_words_with_same_prefix(
    spark,
):
    rng = Random(8)
    grades = [i % 2 for i in range(120)]
    texts = [
        f"{prose(rng, 20)} Grün{'zack' if grade else 'land'}{i}"
        for i, grade in enumerate(grades)
    ]
    docs_df = table(spark, doc_id=range(120), text=texts, grade=grades)
    model = train_severity_model(docs_df, docs_df.filter("doc_id < 100"))
    assert {"grünz*", "grünzac*"} <= set(model.terms) and "grü*" not in model.terms
    assert (
        collect_ordered(with_toxicity(docs_df.filter("doc_id >= 100"), model), "grade")
        == grades[100:]
    )


def test_score_is_weighted_sum_of_word_and_stem_log_counts(spark):
    terms = np.array(["éa*", "éab", "éab*", "éabcd*"], object)
    model = SeverityModel(
        terms, np.array([9.0, 1.0, 0.5, -0.25]), np.int32([0, 1]), np.array([1.0])
    )
    scores = np.log1p([[0, 2, 3, 1], [0, 0, 0, 0], [0, 0, 1, 0]]) @ model.weights
    scored_df = with_toxicity(
        make_text_df(spark, ["Éab éab éabcde éa", None, "éabc"]), model
    )
    assert collect_ordered(scored_df, "toxic_probability") == pytest.approx(
        1 / (1 + np.exp(1 - scores))
    )


def test_binary_labels_yield_four_grade_model_that_generalises_to_held_out_docs(
    spark, data_root
):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_severity_model(
        docs_df,
        labels_df.filter("doc_id % 4 > 0"),
        grade="toxic",
        escalate_at=ESCALATION_THRESHOLDS,
    )
    held_out_df = docs_df.join(
        labels_df.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS actual"),
        "doc_id",
    )
    outcomes = collect_rows(with_toxicity(held_out_df, model).select("actual", "toxic"))
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in [(True, True), (True, False), (False, True)]
    )
    assert model.grades.tolist() == [0, 1, 2, 3]
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.93
    )


def test_edge_case_rows_are_non_toxic_and_pass_through_unchanged(odd_docs, model):
    assert (
        collect_rows(with_toxicity(odd_docs, model), "toxic", "grade")
        == [(False, 0)] * 8
    )
    assert drop_toxic(odd_docs, model).collect() == odd_docs.collect()
    assert with_toxicity(odd_docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("kept", "grade"), [("true", 0), ("level = 2", 2), ("false", 0)]
)
def test_training_handles_dirty_single_class_or_missing_labels(
    spark, odd_docs, kept, grade
):
    labels_df = table(
        spark, doc_id=[1, 2, 3, 4, 4, 5, None, 99], level=[0, 0, None, 0, 2, 0, 2, 2]
    )
    model = train_severity_model(
        odd_docs, with_conflicting_columns(labels_df).filter(kept), grade="level"
    )
    assert (
        collect_rows(with_toxicity(odd_docs, model), "grade", "toxic")
        == [(grade, grade > 0)] * 8
    )
