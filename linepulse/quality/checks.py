"""Declarative data quality checks. Each check queries for violations and passes if there are none.

All row-level checks on a model share one scan, with the filter pushed down to Parquet.
Only uniqueness checks shuffle more than the violating rows, and then only the checked column. A staging
model listed in `staged_from` also shares the scans of its raw model.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, shiftright, when

from linepulse.models.staging import StagingModel
from linepulse.operators.frames import create_literal_df, union_all
from linepulse.session import map_concurrently

CHECK_KEY = ("model", "check_name", "column_name")


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column.

    `offends` is a SQL predicate that matches violating rows, or None for a uniqueness check. With
    `by_value`, failures are counted per distinct violating value instead of per row.
    """

    name: str
    column: str
    offends: str | None
    by_value: bool = False


Checks = Mapping[str, Sequence[Check]]
# Maps a staging model name to its raw model name and staging transformation.
StagedFrom = Mapping[str, tuple[str, StagingModel]]


class ChecksFailed(Exception):
    """Raised when at least one declared check fails."""


def not_null(*columns: str) -> list[Check]:
    return [Check("not_null", column, f"{column} IS NULL") for column in columns]


def unique(column: str) -> Check:
    return Check("unique", column, None, by_value=True)


def accepted_values(column: str, values: Iterable[int | str]) -> Check:
    return Check(
        "accepted_values",
        column,
        f"{column} NOT IN ({', '.join(map(repr, values))})",
        by_value=True,
    )


def any_violation_sql(checks: Iterable[Check]) -> str:
    """Build a SQL predicate that matches rows violating at least one of `checks`."""
    return " OR ".join(f"({check.offends})" for check in checks)


def failing_rows(
    models: Mapping[str, DataFrame], checks: Checks, *extra_columns: str
) -> DataFrame:
    """Return one row per row-level check violation, with `extra_columns` and the `bad_value` as a string."""
    row_checks = {
        model: [check for check in checks[model] if not check.by_value]
        for model in models
    }
    return union_all(
        find_violations(model, models[model], model_checks, *extra_columns)
        for model, model_checks in row_checks.items()
        if model_checks
    )


def failing_values(
    models: Mapping[str, DataFrame],
    checks: Checks,
    staged_from: StagedFrom | None = None,
) -> DataFrame:
    """Return one row per value-level check and violating value, with that value's row count."""
    value_checks = {
        model: [check for check in checks[model] if check.by_value] for model in models
    }
    violations = union_all(_offences(models, value_checks, staged_from or {}))
    return violations.groupBy(*CHECK_KEY, "bad_value").agg(
        F.sum("n_records").alias("n_records")
    )


def check_report(
    models: Mapping[str, DataFrame],
    checks: Checks,
    staged_from: StagedFrom | None = None,
) -> DataFrame:
    """Run every check declared for `models` and return one row per check, with `failures` and `passed`."""
    violations = union_all(_offences(models, checks, staged_from or {}))
    return summarise_violations(violations, {model: checks[model] for model in models})


def summarise_violations(violations: DataFrame, checks: Checks) -> DataFrame:
    """Aggregate `violations` into one row per check. Each input row represents `n_records` source rows."""
    check_keys = [
        dict(zip(CHECK_KEY, (model, check.name, check.column)))
        for model in checks
        for check in checks[model]
    ]
    all_checks = create_literal_df(violations.sparkSession, check_keys)
    failures = (
        violations.groupBy(
            *CHECK_KEY, when(col("by_value"), col("bad_value")).alias("value")
        )
        .agg(F.sum("n_records").alias("rows"))
        .select(
            *CHECK_KEY,
            when(isnull("value"), col("rows")).otherwise(1).alias("failures"),
        )
    )
    return (
        union_all([all_checks.withColumn("failures", lit(0)), failures])
        .groupBy(*CHECK_KEY)
        .agg(
            F.sum("failures").alias("failures"),
            (F.sum("failures") == 0).alias("passed"),
        )
    )


def failed_checks(report: DataFrame) -> list[str]:
    """Return one message per failed check. The collect is bounded by the number of declared checks."""
    failed = report.filter(~col("passed")).collect()
    return sorted(
        f"{row.check_name}({row.model}.{row.column_name}): {row.failures} failures"
        for row in failed
    )


def require_passing(report: DataFrame) -> None:
    """Raise `ChecksFailed`, listing every failed check, unless all passed."""
    if failed := failed_checks(report):
        raise ChecksFailed("; ".join(failed))


def find_violations(
    model: str, df: DataFrame, checks: Sequence[Check], *extra_columns: str
) -> DataFrame:
    """Return one row for each combination of an input row and a check that it violates."""
    return _explode_violations(
        df.filter(any_violation_sql(checks)),
        _check_results_sql(model, checks),
        *extra_columns,
    )


def find_duplicate_values(model: str, df: DataFrame, check: Check) -> DataFrame:
    """Return each value that violates a uniqueness check, with its row count in `n_records`."""
    return _repeats(
        model, df.limit(0) if _is_unique_by_bitmap(df, check.column) else df, check
    )


def _offences(
    models: Mapping[str, DataFrame], checks: Checks, staged_from: StagedFrom
) -> Iterator[DataFrame]:
    predicate_checks = {
        model: model_checks
        for model in models
        if (model_checks := [check for check in checks[model] if check.offends])
    }
    for staged_model, (raw_model, staging) in staged_from.items():
        if {raw_model, staged_model} <= predicate_checks.keys():
            paired_checks = {
                model: predicate_checks.pop(model)
                for model in (raw_model, staged_model)
            }
            yield _find_raw_and_staged_violations(
                models[raw_model], staging, paired_checks
            ).withColumn("n_records", lit(1))
    for model, model_checks in predicate_checks.items():
        yield find_violations(model, models[model], model_checks).withColumn(
            "n_records", lit(1)
        )

    def resolve_source(model: str, column: str) -> tuple[str, str]:
        """Resolve a pass-through staging column to its raw model, where uniqueness implies uniqueness in staging."""
        raw_model, staging = staged_from.get(model, (None, None))
        return (
            raw_model
            if raw_model in models and staging.columns[column] == column
            else model
        ), column

    unique_checks = [
        (model, check)
        for model in models
        for check in checks[model]
        if not check.offends
    ]
    sources = list(
        {resolve_source(model, check.column) for model, check in unique_checks}
    )
    unique_flags = map_concurrently(
        _get_session(models),
        lambda source: _is_unique_by_bitmap(models[source[0]], source[1]),
        sources,
    )
    for model, check in unique_checks:
        is_known_unique = unique_flags[
            sources.index(resolve_source(model, check.column))
        ]
        yield _repeats(
            model, models[model].limit(0) if is_known_unique else models[model], check
        )


def _find_raw_and_staged_violations(
    raw_df: DataFrame, staging: StagingModel, checks: Checks
) -> DataFrame:
    (raw_model, raw_checks), (staged_model, staged_checks) = checks.items()
    combined = raw_df.selectExpr(
        *(f"{expression} AS {name}" for name, expression in staging.columns.items()),
        f"{staging.keep} AS is_staged",
        f"{any_violation_sql(raw_checks)} AS raw_offends",
        f"{_check_results_sql(raw_model, raw_checks)} AS raw_verdicts",
    )
    invalid_rows = combined.filter(
        f"raw_offends OR is_staged AND ({any_violation_sql(staged_checks)})"
    )
    return _explode_violations(
        invalid_rows,
        f"raw_verdicts || if(is_staged, {_check_results_sql(staged_model, staged_checks)}, array())",
    )


def _check_results_sql(model: str, checks: Sequence[Check]) -> str:
    structs = [
        f"struct({', '.join(_check_metadata_exprs(model, check))}, {check.offends} AS offends)"
        for check in checks
    ]
    return f"array({', '.join(structs)})"


def _explode_violations(
    df: DataFrame, results_sql: str, *extra_columns: str
) -> DataFrame:
    return (
        df.selectExpr(f"inline({results_sql})", *extra_columns)
        .filter("offends")
        .drop("offends")
    )


def _repeats(model: str, df: DataFrame, check: Check) -> DataFrame:
    counts = (
        df.select(check.column)
        .dropna()
        .groupBy(check.column)
        .agg(count("*").alias("n_records"))
    )
    return counts.filter("n_records > 1").selectExpr(
        *_check_metadata_exprs(model, check), "n_records"
    )


def _is_unique_by_bitmap(df: DataFrame, column: str) -> bool:
    """Return True for a unique bigint column. Ids are mostly consecutive, so 64-bit bitmaps reduce the shuffle."""
    ids = df.select(column).dropna()
    if ids.dtypes[0][1] != "bigint":
        return False
    bit_count_sql = f"bit_count(bit_or(shiftleft(1L, int({column} & 63))))"
    blocks = ids.groupBy(shiftright(column, 6)).agg(
        expr(f"count(*) > {bit_count_sql} AS has_repeats")
    )
    return blocks.filter("has_repeats").count() == 0


def _get_session(models: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(models.values())).sparkSession


def _check_metadata_exprs(model: str, check: Check) -> list[str]:
    return [
        f"{model!r} AS model",
        f"{check.name!r} AS check_name",
        f"{check.column!r} AS column_name",
        f"{check.by_value} AS by_value",
        f"string({check.column}) AS bad_value",
    ]
