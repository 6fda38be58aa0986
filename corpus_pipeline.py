"""Preprocessing pipeline that cleans raw documents and tokenizes them for training.

Each stage takes a Spark session, the previous stage's output, and the corpus directory containing the
labels and benchmark tables. All stages except the last preserve the input columns. See the operators in
`linepulse.llm` for how null, empty and duplicate rows are handled; empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linepulse.llm.corpus import (
    read_table,
    fit_corpus_severity_model,
    load_default_vocabulary,
)
from linepulse.llm.decontamination import drop_contaminated
from linepulse.llm.pieces import with_token_ids
from linepulse.llm.secret_scan import redact_secrets
from linepulse.llm.simhash import drop_near_duplicates
from linepulse.llm.toxicity import drop_toxic
from linepulse.session import build_session, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model fitted on the corpus labels."""
    return drop_toxic(docs, fit_corpus_severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 3 and keep the lowest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing up to 20% of its words to differ."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` if present. No documents are dropped."""
    masked = redact_secrets(docs)
    return (
        masked.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece token ids, token count, and a flag for lossless round-trip decoding."""
    return with_token_ids(docs, load_default_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Take a corpus from raw documents to token ids."
    )
    parser.add_argument(
        "corpus", help="folder that holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result as Parquet")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
