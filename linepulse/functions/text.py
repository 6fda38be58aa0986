"""Normalisation of ids and names. The `_sql` variants are for use in view definitions."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, expr, lit, lower, regexp_extract_all

_SEPARATOR = r"[^\\p{L}\\p{N} ]"
_WORD_BOUNDARY_MARKER = r"\u0000 "


def clean_id_sql(column: str) -> str:
    return f"lower(trim({column}))"


def title_case_sql(column: str) -> str:
    # `initcap` only treats spaces as word boundaries, so temporarily insert a marked space after other separators.
    marked_sql = (
        f"regexp_replace({column}, '{_SEPARATOR}', '$0{_WORD_BOUNDARY_MARKER}')"
    )
    return f"replace(initcap({marked_sql}), '{_WORD_BOUNDARY_MARKER}', '')"


def clean_id(column: str) -> Column:
    """Lowercase an id and trim surrounding spaces. Tabs are preserved."""
    return expr(clean_id_sql(column))


def title_case(column: str) -> Column:
    """Capitalise every run of letters and digits: "o'wen-quay 2ND" gives "O'Wen-Quay 2nd"."""
    return expr(title_case_sql(column))


def words(text: Column | str) -> Column:
    """Tokenise text into distinct lowercase words. Digits and punctuation are treated as delimiters."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}+"), 0))
