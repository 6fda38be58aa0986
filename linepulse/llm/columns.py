"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

# Kana and ideographs are written without spaces, so each character counts as a word.
_CJK_RANGES = r"\x{3040}-\x{30ff}\x{3400}-\x{9fff}"
# The leading a-z in the character class is only a fast path for the most common characters.
WORD_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]]+|[{_CJK_RANGES}]"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often `func` references it.

    Spark would otherwise inline the expression and, inside a lambda, re-evaluate it for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def find_all(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase alphanumeric words. Null text returns an empty array."""
    return find_all(lower(null_to_empty(text)), WORD_PATTERN)


def word_hashes(text: Column | str) -> Column:
    return transform(words(text), lambda word: xxhash64(word))


def make_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column, replacing any existing column with the same name."""
    tmp_col = f"fields_{uuid.uuid4().hex}"
    tmp_df = df.withColumn(tmp_col, struct_col)
    return tmp_df.withColumns(
        {name: col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)
