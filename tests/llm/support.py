"""Helpers for building small test corpora. All text in these tests is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "doc row_key fate group fingerprint component_id matches secrets pii toxic severity grade tokens votes features "
    "counts label weight probability prediction score keep quality_score token_ids n_tokens terms words position "
    "shingle stride window band license text_hash parts segment turns vector leaf shard rank _salt count"
).split()

_SYLLABLES = "ba ke li mo nu ra se ti vo du pa zi".split()
_FUNCTION_WORDS = "the of and to a in is that it for with as".split()


def generate_words(rng: Random, count):
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(rng: Random, count=120):
    """Generate sentences that mix synthetic words with real function words."""
    words = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else word
        for word in generate_words(rng, count)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def make_text_df(spark, texts, key="doc_id"):
    return table(
        spark,
        **{key: pa.array(range(len(texts)), pa.int64())},
        text=pa.array(texts, pa.string())
    )


def with_conflicting_columns(df):
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")) | {
        "with.dot": create_map(lit(1), lit(2))
    }
    return df.withColumns(extra_columns)


def collect_ordered(df, column, key="doc_id"):
    """Collect the values of `column`, sorted by `key`."""
    return df.select(key, column).toArrow().sort_by(key)[column].to_pylist()
