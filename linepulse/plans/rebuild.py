"""Full model rebuilds from raw history, which is never modified."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from linepulse.feeds.registry import CORE_FEEDS
from linepulse.models.layers import (
    LAYER_BY_MODEL,
    LAYERS,
    STAGING_SOURCES,
    define_views,
    resolve_build_order,
)
from linepulse.models.marts import LINE_PERFORMANCE, MARTS
from linepulse.operators.frames import union_all, union_with_label, with_matching_row
from linepulse.plans.history import open_history
from linepulse.plans.incremental import rebuild_mart
from linepulse.plans.policy import update_policy
from linepulse.quality.checks import check_report
from linepulse.quality.declared import DECLARED_CHECKS
from linepulse.session import map_concurrently
from linepulse.sources.warehouse import Warehouse

CHECKS_REPORT = "declared_checks"
SELECTIONS = (*LAYERS, *LAYER_BY_MODEL)


def select_models(selection: str | None) -> list[str]:
    """Resolve `selection` to all models, one layer's models, or one model preceded by its upstream dependencies."""
    if selection is None:
        return list(LAYER_BY_MODEL)
    if selection in LAYERS:
        return list(LAYERS[selection])
    if selection in LAYER_BY_MODEL:
        return resolve_build_order(selection)
    raise ValueError(
        f"{selection!r} is neither a layer nor a model; choose from {SELECTIONS}"
    )


def read_stored_histories(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {feed.name: open_history(warehouse, feed).read() for feed in CORE_FEEDS}


def rebuild(
    warehouse: Warehouse,
    histories: Mapping[str, DataFrame] | None = None,
    selection: str | None = None,
) -> DataFrame:
    """Build the selected models, write the report of their declared checks, and return a summary per model.

    `histories` defaults to the warehouse's raw histories. Each mart is fully overwritten under its stored
    policy, and only after its build succeeds. Every built model is registered as a temporary view with the
    same name; raw and staging models exist only as views.
    """
    views = define_views(histories or read_stored_histories(warehouse))
    provided_histories = histories or {}

    def build_model(model: str) -> DataFrame:
        model_df = (
            rebuild_mart(
                warehouse, MARTS[model], provided_histories.get(MARTS[model].feed)
            )
            if model in MARTS
            else views[model]
        )
        model_df.createOrReplaceTempView(model)
        return model_df

    selected_models = select_models(selection)
    models = dict(
        zip(
            selected_models,
            map_concurrently(warehouse.spark, build_model, selected_models),
        )
    )
    report = warehouse.report(CHECKS_REPORT)
    report.overwrite(check_report(models, DECLARED_CHECKS, STAGING_SOURCES))

    row_markers_df = union_with_label(
        {model: df.select(lit(True).alias("is_row")) for model, df in models.items()},
        "model",
    )
    layer_expr = coalesce(
        *(when(col("model").isin(*names), layer) for layer, names in LAYERS.items())
    )
    return (
        union_all([row_markers_df, report.read()])
        .groupBy("model")
        .agg(
            layer_expr.alias("layer"),
            count("is_row").alias("row_count"),
            count("passed").alias("checks_run"),
            count_if(~col("passed")).alias("checks_failed"),
        )
    )


def reprocess_line_performance(
    warehouse: Warehouse,
    raw_status_df: DataFrame | None = None,
    correction: str = "without_faulty_readings",
) -> DataFrame:
    """Rebuild the mart from corrected rows, and return the line-hours whose reading count changed.

    `raw_status_df` must be the full history and defaults to the warehouse's. The correction persists for all later jobs.
    """
    before_df = warehouse.mart(LINE_PERFORMANCE.name).read()
    update_policy(warehouse, LINE_PERFORMANCE, correction=correction)
    after_df = rebuild_mart(warehouse, LINE_PERFORMANCE, raw_status_df)
    comparison_df = with_matching_row(
        before_df, after_df, LINE_PERFORMANCE.key, "new"
    ).selectExpr(
        *LINE_PERFORMANCE.key,
        "status_readings AS old_readings",
        "coalesce(new.status_readings, 0) AS new_readings",
        "health_score AS old_health_score",
        "new.health_score AS new_health_score",
        "service_status AS old_service_status",
        "new.service_status AS new_service_status",
    )
    return comparison_df.filter("old_readings <> new_readings")
