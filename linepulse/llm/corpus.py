"""Corpus table access and models shared by corpus jobs. Each table is stored as `<name>.parquet` in the corpus folder.

* documents: doc_id, text, lang, source, n_chars
* labels: doc_id and toxic (0 or 1), for some documents
* benchmark: item_id, text
* embeddings: vec_id, embedding
* conversations: conv_id, turn, role, text
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from linepulse.llm.toxicity import SeverityModel, train_severity_model
from linepulse.llm.transducer import Vocabulary, load_vocabulary

MODEL_FILE = "piece_bpe_32k.model"
# Toxicity labels are binary, so toxic text is escalated to grade 2 at three abusive words and grade 3 at eight.
ESCALATION_THRESHOLDS = (3, 8)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_corpus_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a severity model (grades 0 to 3) on the labelled documents in `data_dir`."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_severity_model(
        docs, labels, grade="toxic", escalate_at=ESCALATION_THRESHOLDS
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece model from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    if not (model_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {MODEL_FILE}")
    return load_vocabulary(Path(model_dir, MODEL_FILE))
