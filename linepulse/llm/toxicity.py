"""Toxicity scoring with cumulative-link ordinal regression.

The feature terms are words and their prefix stems, such as `idi*`, which generalise to unseen word forms.
Stems of several lengths are used because the first few letters of a compound word are often non-toxic.

Each text's score is the weighted sum of its log term counts, and the probability that its grade exceeds
the k-th grade is sigmoid(score - threshold k). All grades share the weights; only the ordered thresholds
differ (McCullagh, "Regression models for ordinal data", 1980).

Spark draws a bounded sample of the labelled documents, counts their terms and selects those associated
with toxicity. The model is fitted on those counts only. Scoring reads each text in full and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    flatten,
    lit,
    log,
    transform,
    when,
    xxhash64,
)

from linepulse.llm.batches import list_lengths, split_by_cost
from linepulse.llm.columns import with_struct_fields, words
from linepulse.operators.joins import lookup_join
from linepulse.session import materialize

MAX_TRAINING_ROWS = 20_000

_STEM_LETTERS, _STEM_MARK = (3, 5, 7), "*"
# Feature selection thresholds: toxic to non-toxic document frequency ratio, and G-test critical value (p = 0.001).
_TIMES_AS_OFTEN, _SIGNIFICANT = 2, 10.83
# A word is abusive if at least this fraction of its documents are toxic, smoothed with one extra non-toxic document.
_ABUSIVE_SHARE = 0.85
_MAX_ITERATIONS = 600
_WORDS_PER_BATCH = 500_000


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model holding the selected `terms`, their `weights` and the `thresholds` between adjacent `grades`."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def assess(self, text: Column | str, cutoff: float) -> Column:
        @arrow_udf(
            "severity double, grade int, toxic_probability double, toxic boolean"
        )
        def predict_severity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for docs in split_by_cost(batch, list_lengths(batch), _WORDS_PER_BATCH):
                    p_above = _sigmoid(self._scores(docs)[:, None] - self.thresholds)
                    p_grade = -np.diff(p_above, prepend=1, append=0)
                    p_toxic = p_grade @ (self.grades > 0)
                    fields = [
                        p_grade @ self.grades,
                        self.grades[(p_above > 0.5).sum(axis=1)],
                        p_toxic,
                        p_toxic > cutoff,
                    ]
                    yield pa.StructArray.from_arrays(
                        fields, ["severity", "grade", "toxic_probability", "toxic"]
                    )

        return predict_severity(words(text))

    def _scores(self, docs: pa.ListArray) -> np.ndarray:
        encoded = docs.flatten().dictionary_encode()
        rows = np.repeat(np.arange(len(docs)), list_lengths(docs))
        model_terms = pa.array(self.terms, pa.string())
        occurrences = []
        for terms in _extract_terms_arrow(encoded.dictionary.cast(pa.string())):
            features = (
                pc.index_in(terms, model_terms)
                .fill_null(-1)
                .take(encoded.indices)
                .to_numpy()
            )
            in_model = features >= 0
            occurrences.append(
                features[in_model].astype(np.int64) * len(docs) + rows[in_model]
            )
        flat_indices, counts = np.unique(
            np.concatenate(occurrences), return_counts=True
        )
        features, rows = np.divmod(flat_indices, len(docs))
        return np.bincount(rows, self.weights[features] * np.log1p(counts), len(docs))


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    max_rows: int = MAX_TRAINING_ROWS,
    sparsity: float = 0.3,
    escalate_at: Sequence[int] = (),
) -> SeverityModel:
    """Fit the model on at most `max_rows` labelled documents, sampled by a hash of `doc_id`.

    Labels with a null id or grade are skipped. Ids are deduplicated by taking the maximum grade and maximum
    text. With only one distinct grade, the model always predicts it; with no labels, it predicts grade 0.

    Args:
        grade: name of the integer column in `labels`, where 0 is non-toxic and higher is more severe.
        sparsity: the L1 penalty, which drives most term weights to zero.
        escalate_at: abusive word count thresholds for deriving grades from binary labels. A toxic text goes
            up one grade per threshold reached. Abusive words are those that rarely occur in non-toxic texts.
    """
    doc_grades = (
        labels.dropna(subset=["doc_id", grade])
        .groupBy("doc_id")
        .agg(F.max(grade).cast("int").alias("grade"))
    )
    sampled_labels = broadcast(doc_grades.orderBy(xxhash64("doc_id")).limit(max_rows))
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "grade")
    )
    sample = materialize(texts.agg(words(F.max("text")).alias("words")))
    examples = sample.select("doc_id", "grade").toArrow().sort_by("doc_id")
    grades = examples["grade"].to_numpy()
    if len(set(grades)) < 2:
        return SeverityModel(
            np.empty(0, object),
            np.empty(0),
            np.int32([max(grades, default=0)]),
            np.empty(0),
        )

    doc_terms = (
        _significant_term_counts(sample, grades)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("term", "ascending")])
    )
    rows = np.searchsorted(
        examples["doc_id"].to_numpy(), doc_terms["doc_id"].to_numpy()
    )
    counts = doc_terms["count"].to_numpy()
    terms, features = np.unique(doc_terms["term"].to_numpy(), return_inverse=True)
    if escalate_at:
        is_abusive = np.bincount(features, grades[rows] > 0) >= _ABUSIVE_SHARE * (
            np.bincount(features) + 1
        )
        is_word = np.array([not term.endswith(_STEM_MARK) for term in terms], bool)
        abusive_word_counts = np.bincount(
            rows, counts * (is_abusive & is_word)[features], len(grades)
        )
        grades = grades + (grades > 0) * np.digitize(abusive_word_counts, escalate_at)
    levels, ranks = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_cumulative_link(
        rows, features, np.log1p(counts), ranks, sparsity
    )
    return SeverityModel(
        terms[weights != 0], weights[weights != 0], levels.astype(np.int32), thresholds
    )


def with_toxicity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add the expected `severity`, median `grade`, `toxic_probability` and `toxic` (probability above `cutoff`).

    Any grade above 0 is toxic. Null or empty text is scored as if it had no weighted terms.
    All rows are kept, including duplicates, and existing columns with these four names are replaced.
    """
    return with_struct_fields(docs, model.assess("text", cutoff))


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Filter out the rows that `with_toxicity` would flag as toxic, leaving the rest unchanged."""
    return docs.filter(~model.assess("text", cutoff)["toxic"])


def fit_cumulative_link(
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    ranks: np.ndarray,
    sparsity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood on a sparse matrix in coordinate (COO) format.

    `ranks` is the zero-based dense rank of each row's grade. The optimiser is proximal AdaGrad. Thresholds
    are parameterised as the first threshold and the logs of the gaps, which keeps them ordered.
    """
    weights = np.zeros(features.max(initial=-1) + 1)
    grade_cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    thresholds = np.log(grade_cdf / (1 - grade_cdf))
    threshold_params = np.concatenate([thresholds[:1], np.log(np.diff(thresholds))])
    weight_scale = np.full_like(weights, 1.0)
    param_scale = np.full_like(threshold_params, 1.0)
    for _ in range(_MAX_ITERATIONS):
        scores = np.bincount(rows, weights[features] * values, len(ranks))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_below = _sigmoid(bounds[ranks] - scores)
        p_above = _sigmoid(scores - bounds[ranks + 1])
        gap_term = (1 / np.expm1(np.diff(bounds)))[ranks]
        threshold_grad = (
            np.bincount(ranks, p_below + gap_term)[1:]
            - np.bincount(ranks, p_above + gap_term)[:-1]
        )
        param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        weight_grad = np.bincount(
            features, (p_above - p_below)[rows] * values, len(weights)
        )

        weight_scale = np.hypot(weight_scale, weight_grad)
        param_scale = np.hypot(param_scale, param_grad)
        weights = weights - weight_grad / weight_scale
        threshold_params = threshold_params - param_grad / param_scale
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - sparsity / weight_scale, 0
        )
        thresholds = np.cumsum(
            np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
        )
    return weights, thresholds


def _extract_terms(word: Column) -> Column:
    """Return an array of the word and its stem of each length, with null where the word is too short."""
    length, marker = F.length(word), lit(_STEM_MARK)
    return array(
        word,
        *(
            when(length >= size, concat(word.substr(1, size), marker))
            for size in _STEM_LETTERS
        ),
    )


def _extract_terms_arrow(vocabulary: pa.StringArray) -> Iterator[pa.StringArray]:
    """Yield the words, then one array per stem length. Vectorised Arrow equivalent of `_extract_terms`."""
    yield vocabulary
    for size in _STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, size), _STEM_MARK, ""
        )
        yield pc.if_else(
            pc.greater_equal(pc.utf8_length(vocabulary), size), stems, None
        )


def _significant_term_counts(sample: DataFrame, grades: np.ndarray) -> DataFrame:
    """Return the per-document `count` of each `term` significantly more common above the lowest grade (G-test)."""
    min_grade, n_docs = int(grades.min()), len(grades)
    n_positive = int((grades > min_grade).sum())
    terms = array_distinct(flatten(transform(array_distinct("words"), _extract_terms)))
    doc_frequencies = (
        sample.select("grade", explode(terms).alias("term"))
        .dropna()
        .groupBy("term")
        .agg(
            F.count("*").alias("docs"),
            count_if(col("grade") > min_grade).alias("worse"),
        )
    )
    ll_present = _log_likelihood(col("worse"), col("docs"))
    ll_absent = _log_likelihood(n_positive - col("worse"), n_docs - col("docs"))
    is_significant = (
        2 * (ll_present + ll_absent - _log_likelihood(lit(n_positive), lit(n_docs)))
        >= _SIGNIFICANT
    )
    is_overrepresented = col("worse") / n_positive > _TIMES_AS_OFTEN * (
        col("docs") - col("worse")
    ) / (n_docs - n_positive)
    selected_terms = materialize(
        doc_frequencies.filter(is_significant & is_overrepresented)
    )
    doc_words = sample.select("doc_id", explode("words").alias("word"))
    occurrences = doc_words.select(
        "doc_id", explode(_extract_terms(col("word"))).alias("term")
    )
    return (
        lookup_join(occurrences, selected_terms, ["term"], "doc_id")
        .dropna()
        .groupBy("doc_id", "term")
        .count()
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of `successes` in `trials` at the maximum-likelihood rate."""
    ll_success, ll_failure = (
        when(count > 0, count * log(count / trials)).otherwise(0)
        for count in (successes, trials - successes)
    )
    return ll_success + ll_failure


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
