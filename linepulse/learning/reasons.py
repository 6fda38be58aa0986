"""Classify free-text disruption reasons by cause, using bag-of-words logistic regression."""

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, lit, lower, when

from linepulse.functions.text import words
from linepulse.models.staging import NO_CATEGORY
from linepulse.operators.frames import create_literal_df
from linepulse.session import checkpoint
from linepulse.sources.warehouse import Warehouse

MODEL_NAME = "reason_category"

# Feature hashing bounds the model size without dropping any words from the vocabulary.
NUM_FEATURES = 2**15


def labelled_reasons(raw_status: DataFrame) -> DataFrame:
    """Return status rows that have a reason, with a lowercase `actual_category` (null if unlabelled)."""
    category = lower("disruption_category")
    label = when(~category.isin("", NO_CATEGORY.lower()), category)
    return raw_status.filter("reason <> ''").select(
        "id", "reason", "ingested_at", label.alias("actual_category")
    )


def train(warehouse: Warehouse, reasons: DataFrame) -> None:
    """Train on the labelled `reasons` and save the model.

    Rows are deduplicated by text and label. Otherwise a long disruption, repeated in every poll,
    would make the model overfit to the station name instead of learning the cause.
    """
    deduped_df = (
        reasons.filter("actual_category IS NOT NULL")
        .select("reason", "actual_category")
        .distinct()
    )
    train_df = checkpoint(
        _with_features(deduped_df).select("actual_category", "features")
    )
    metadata = {"classifier": "", "labels": [""]}
    if not train_df.isEmpty():
        indexer = StringIndexer(
            inputCol="actual_category", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(train_df)
        metadata = {"classifier": uuid.uuid4().hex, "labels": indexer.labels}
        # Disable standardisation so that rare words are regularised more strongly than common ones.
        estimator = LogisticRegression(
            family="multinomial", regParam=0.01, standardization=False, tol=1e-4
        )
        estimator.fit(indexer.transform(train_df)).save(
            _classifier_path(warehouse, metadata["classifier"])
        )
    warehouse.model(MODEL_NAME).overwrite(
        create_literal_df(warehouse.spark, [metadata])
    )


def score(warehouse: Warehouse, reasons: DataFrame) -> DataFrame:
    """Add the saved model's `predicted_category` and `confidence`. Both are null if it had no training data."""
    metadata = warehouse.model(MODEL_NAME).read().first()
    if not metadata.classifier:
        return reasons.selectExpr(
            "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
        )
    classifier = LogisticRegressionModel.load(
        _classifier_path(warehouse, metadata.classifier)
    )
    return classifier.transform(_with_features(reasons)).select(
        *reasons.columns,
        lit(metadata.labels)[col("prediction").cast("int")].alias("predicted_category"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def _with_features(reasons: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES
    )
    return hashing_tf.transform(reasons.withColumn("words", words("reason")))


def _classifier_path(warehouse: Warehouse, classifier_id: str) -> str:
    return warehouse.path("models", MODEL_NAME, "classifiers", classifier_id)
