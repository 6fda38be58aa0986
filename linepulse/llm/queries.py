"""Queries that apply each corpus operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from linepulse.llm.corpus import (
    read_table,
    fit_corpus_severity_model,
    load_default_vocabulary,
)
from linepulse.llm.decontamination import with_benchmark_matches
from linepulse.llm.licenses import find_licenses
from linepulse.llm.neighbours import build_index, calibrate, nearest_neighbours
from linepulse.llm.pieces import with_token_ids
from linepulse.llm.pii import pseudonymise
from linepulse.llm.quality import train_quality_model, with_quality
from linepulse.llm.secret_scan import PATTERN_BASED_KINDS, with_secrets
from linepulse.llm.simhash import duplicate_groups
from linepulse.llm.toxicity import with_toxicity

PSEUDONYM_KEY_SETTING = "spark.linepulse.pseudonym.secret"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being prose, using a model trained on the unlabelled corpus."""
    docs = read_table(spark, data_dir, "documents")
    return with_quality(docs, train_quality_model(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest other vectors for each vector whose id is divisible by 50, with measured recall."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.filter("vec_id % 50 = 0")
    calibration = calibrate(index, queries, k=5)
    neighbours = nearest_neighbours(index, queries, k=5, visits=calibration.visits)
    return neighbours.withColumns(
        {
            "leaf_visits": lit(calibration.visits),
            "calibrated_recall": lit(calibration.recall),
        }
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    encoded = with_token_ids(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with their positions."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, with the matched items and their positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    annotated = with_benchmark_matches(docs, benchmark)
    return annotated.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "matches",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms.

    The key is read from the session config `spark.linepulse.pseudonym.secret`. If unset, it defaults
    to a public key that is only suitable for trial runs.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, "public trial key")
    pseudonymised = pseudonymise(read_table(spark, data_dir, "documents"), key)
    return pseudonymised.selectExpr("doc_id", "text", "size(pii) AS n_replaced", "pii")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and toxicity flag."""
    scored = with_toxicity(
        read_table(spark, data_dir, "documents"),
        fit_corpus_severity_model(spark, data_dir),
    )
    return scored.select("doc_id", "toxic", "toxic_probability", "severity", "grade")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-based secret spans, plus the spans of all secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_BASED_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_BASED_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
