"""Weakly supervised text quality classifier that needs no manual labels.

Each heuristic labelling function votes on whether a text is prose, or abstains. Expectation-maximisation
estimates each function's accuracy from their agreement (Dawid and Skene, "Maximum likelihood
estimation of observer error-rates using the EM algorithm", 1979). The posterior labels then train a
linear classifier over hashed tokens, which also scores texts on which the heuristics abstain.

Votes are aggregated over the whole corpus, and only the count per vote pattern is collected to the driver.
Everything else runs in the JVM.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_repeat,
    coalesce,
    col,
    concat,
    exp,
    get,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    size,
    struct,
    when,
    xxhash64,
)

from linepulse.llm.columns import WORD_PATTERN, find_all, let, null_to_empty
from linepulse.session import materialize

MAX_TRAINING_ROWS = 10_000
NUM_HASH_BUCKETS = 2**16

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for with as on was be by this are "
    "der die und das den von zu mit ist nicht ein eine sich auf für "
    "de la le et les des en un une du est que qui dans pour "
    "el y los las del se por con una para es no"
).split()

_JUNK, _SILENT, _PROSE = -1, 0, 1
_SHORT_TEXT_WORDS = 20
_EM_ITERATIONS = 200
_ROWS_PER_TRAINING_TASK = 2_500

# Maps a text and its whitespace-delimited chunks to a vote: true for prose, false for junk, null to abstain.
type Labeller = Callable[[Column, Column], Column]


def _has_few_symbols(text: Column, chunks: Column) -> Column:
    return regexp_count(text, lit(r"[|#$%&*~^<>{}\\]|[!?]{2}")) < 0.15 * size(chunks)


def _has_plain_words(text: Column, chunks: Column) -> Column:
    """Check that most chunks end in a non-uppercase letter, optionally followed by one punctuation mark."""
    irregular_endings = regexp_count(
        text, lit(r"\s(?<![\s\p{Ll}\p{Lo}\p{M}]\s)(?<![\p{Ll}\p{Lo}\p{M}]\p{P}\s)")
    )
    return when(size(chunks) >= 4, irregular_endings < 0.3 * size(chunks))


def _has_function_words(text: Column, chunks: Column) -> Column:
    """Check for enough distinct function words, requiring more in longer texts."""
    match_count = size(array_intersect(chunks, lit(FUNCTION_WORDS)))
    return when(
        size(chunks) >= _SHORT_TEXT_WORDS,
        match_count >= least(log2(size(chunks)) - 2, lit(6)),
    )


def _has_low_repetition(text: Column, chunks: Column) -> Column:
    return when(size(chunks) >= 4, _repeats(chunks, apart=1) < 0.25 * size(chunks))


def _has_varied_vocabulary(text: Column, chunks: Column) -> Column:
    """Check vocabulary size against a minimum that grows as a power of text length (Heaps' law)."""
    return when(
        size(chunks) >= 4, size(array_distinct(chunks)) >= F.pow(size(chunks), 0.7)
    )


def _has_sentence_endings(text: Column, chunks: Column) -> Column:
    """Check for at least one sentence ending per 100 words."""
    ending_count = regexp_count(text, lit(r"""[.?!](?<![?!]{2})["')]?(?!\S)"""))
    return when(size(chunks) >= _SHORT_TEXT_WORDS, ending_count >= 0.01 * size(chunks))


LABELLERS: Mapping[str, Labeller] = {
    "few_symbols": _has_few_symbols,
    "plain_words": _has_plain_words,
    "has_function_words": _has_function_words,
    "does_not_stutter": _has_low_repetition,
    "varied_vocabulary": _has_varied_vocabulary,
    "finished_sentences": _has_sentence_endings,
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior for prose, and each labeller's accuracy on prose and on junk."""

    prose_share: float
    right_on_prose: np.ndarray
    right_on_junk: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of prose and each labeller's log-likelihood ratios for prose and junk votes."""
        return (
            float(np.log(self.prose_share / (1 - self.prose_share))),
            np.log(self.right_on_prose / (1 - self.right_on_junk)),
            np.log((1 - self.right_on_prose) / self.right_on_junk),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability of prose, given an array of votes."""
        log_odds, prose_weights, junk_weights = self.evidence()
        for i, (prose_weight, junk_weight) in enumerate(
            zip(prose_weights.tolist(), junk_weights.tolist())
        ):
            log_odds += (
                when(votes[i] == _PROSE, prose_weight)
                .when(votes[i] == _JUNK, junk_weight)
                .otherwise(0)
            )
        return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    scorer: PipelineModel


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by EM on patterns of `votes` (1 prose, -1 junk, 0 abstain) and their `counts`.

    Initialisation treats any pattern with a junk vote as junk. Each labeller is smoothed with pseudocounts of
    two correct votes and one incorrect vote, so its prior accuracy is better than chance.
    """
    prose_votes = votes == _PROSE
    junk_votes = votes == _JUNK
    has_vote = votes != _SILENT
    posterior = np.where(junk_votes.any(axis=1), 0.0, 1.0)
    for _ in range(_EM_ITERATIONS):
        prose_counts = counts * posterior
        junk_counts = counts * (1 - posterior)
        model = LabelModel(
            prose_share=(prose_counts.sum() + 1) / (counts.sum() + 2),
            right_on_prose=(prose_counts @ prose_votes + 2)
            / (prose_counts @ has_vote + 3),
            right_on_junk=(junk_counts @ junk_votes + 2) / (junk_counts @ has_vote + 3),
        )
        prior, prose_weights, junk_weights = model.evidence()
        posterior = 1 / (
            1
            + np.exp(-(prior + prose_votes @ prose_weights + junk_votes @ junk_weights))
        )
    return model


def train_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    max_rows: int = MAX_TRAINING_ROWS,
    buckets: int = NUM_HASH_BUCKETS,
) -> QualityModel:
    """Fit the label model on all of `docs`, then train the scorer on at most `max_rows` distinct texts.

    Sampling is by text hash. Null and blank texts are excluded; if no texts remain, the scorer
    predicts 0.5 for every text. At most 3 ** len(labellers) rows are collected to the driver.
    """
    texts = docs.select("text").filter(col("text").rlike(r"\S"))
    patterns = sorted(
        texts.select(_apply_labellers(labellers)).groupBy("votes").count().collect()
    )
    counts = np.array([pattern["count"] for pattern in patterns], np.int64)
    label_model = fit_label_model(
        np.reshape([pattern.votes for pattern in patterns], (-1, len(labellers))),
        counts,
    )

    sample_key = pmod(xxhash64("text"), lit(max(int(counts.sum()), 1)))
    sample = (
        texts.filter(sample_key < max_rows)
        .distinct()
        .orderBy(sample_key, "text")
        .limit(max_rows)
    )
    sample_votes = sample.repartition(ceil(max_rows / _ROWS_PER_TRAINING_TASK)).select(
        _feature_tokens(), _apply_labellers(labellers)
    )
    labelled = materialize(
        sample_votes.select(
            "tokens", label_model.posterior(col("votes")).alias("prose")
        )
    )
    # Emit each text once per class, weighted by its posterior. A blank 50/50 row keeps the fit well defined.
    placeholder = docs.sparkSession.sql("SELECT array()::array<string>, 0.5D")
    examples = labelled.union(placeholder).selectExpr(
        "tokens", "stack(2, 1D, prose, 0D, 1 - prose) AS (label, weight)"
    )
    stages = [
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=buckets),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(
            weightCol="weight", regParam=0.005, elasticNetParam=1.0, maxIter=30
        ),
    ]
    return QualityModel(label_model, Pipeline(stages=stages).fit(examples))


def with_quality(
    docs: DataFrame, model: QualityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add `quality_score` (the probability that `text` is prose) and `keep` (whether it is at least `cutoff`).

    Null or blank text scores 0. All rows are scored, including duplicates, and existing output columns are replaced.
    """
    scored = model.scorer.transform(
        docs.select(struct("*").alias("doc"), _feature_tokens())
    )
    score = when(size("tokens") > 0, vector_to_array(col("probability"))[1]).otherwise(
        0.0
    )
    scored_doc = (
        col("doc")
        .withField("quality_score", col("score"))
        .withField("keep", col("score") >= cutoff)
    )
    return (
        scored.select("doc", score.alias("score"))
        .select(scored_doc.alias("doc"))
        .select("doc.*")
    )


def _apply_labellers(labellers: Mapping[str, Labeller]) -> Column:
    def build_vote_array(chunks: Column) -> Column:
        votes = (labeller(col("text"), chunks) for labeller in labellers.values())
        return array(
            *(coalesce(2 * vote.cast("int") - 1, lit(_SILENT)) for vote in votes)
        )

    return let(find_all("text", r"\S+"), build_vote_array).alias("votes")


def _feature_tokens() -> Column:
    """Tokenise into case-preserved words and symbols, adding a marker per repeat since a bag of words loses order."""

    def append_repeat_markers(tokens: Column) -> Column:
        return concat(
            tokens, array_repeat(lit("said again"), _repeats(tokens, apart=2))
        )

    return let(
        find_all(null_to_empty("text"), rf"{WORD_PATTERN}|\S"), append_repeat_markers
    ).alias("tokens")


def _repeats(items: Column, apart: int) -> Column:
    return size(F.filter(items, lambda item, i: item == get(items, i - apart)))
