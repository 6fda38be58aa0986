"""The line status feed: one document per line, containing all of its active statuses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    exists,
    map_contains_key,
    struct,
    transform,
    when,
    zip_with,
)

from linepulse import schemas
from linepulse.feeds.feed import Feed, explode_entries
from linepulse.functions.payload import (
    parse_documents,
    variant_to_integer,
    variant_to_string,
)
from linepulse.functions.scores import out_of_range_sql
from linepulse.models import marts, staging
from linepulse.quality.declared import DECLARED_CHECKS

_DOCUMENT_SCHEMA = """struct<
    id: variant,
    name: variant,
    lineStatuses: array<struct<
        statusSeverity: variant,
        statusSeverityDescription: string,
        reason: string,
        disruption: struct<category: string, description: string>
    >>
>"""


def flatten(responses: DataFrame) -> DataFrame:
    """Flatten responses to one entry per line and status. `lineStatuses` may be missing, but not explicitly null."""

    def extract_statuses(line: Column) -> Column:
        statuses = coalesce(line.lineStatuses, array())
        return transform(
            statuses,
            lambda status: struct(line["id"], line["name"], status.alias("status")),
        )

    validated = responses.withColumn(
        "fault", coalesce("fault", when(_has_null_list(), "null_status_list"))
    )
    status = col("entry.status")
    return explode_entries(
        validated, F.flatten(transform("documents", extract_statuses))
    ).withColumns(
        {
            "line_id": variant_to_string(col("entry.id"), ""),
            "line_name": variant_to_string(col("entry.name"), ""),
            "status_severity": when(
                status.isNotNull(), variant_to_integer(status.statusSeverity, 0)
            ).try_cast("int"),
            "status_severity_description": status.statusSeverityDescription,
            "reason": status.reason,
            "disruption_category": status.disruption.category,
            "disruption_description": status.disruption.description,
        }
    )


def _has_null_list() -> Column:
    """Check whether any document has an explicitly null `lineStatuses`.

    Struct parsing cannot distinguish a missing key from a null value, so the few bodies with either
    are reparsed as maps to inspect their keys.
    """
    has_missing_or_null = exists("documents", lambda line: line.lineStatuses.isNull())
    explicit_null_flags = zip_with(
        "documents",
        parse_documents(col("body"), "map<string, string>"),
        lambda line, raw_fields: line.lineStatuses.isNull()
        & map_contains_key(raw_fields, "lineStatuses"),
    )
    return when(has_missing_or_null, array_contains(explicit_null_flags, True))


LINE_STATUS = Feed(
    name="line_status",
    every_minutes=15,
    document_type=_DOCUMENT_SCHEMA,
    flatten=flatten,
    schema=schemas.LINE_STATUS,
    required=("line_id", "line_name", "status_severity"),
    poll_measures={
        "out_of_range_rows": f"count_if({out_of_range_sql('row.status_severity')})"
    },
    poll_checks={
        "recent_rows_exist": "rows_inserted > 0",
        "severity_in_range": "out_of_range_rows = 0",
    },
    staging=staging.line_status,
    staging_checks=DECLARED_CHECKS["stg_line_status"],
    marts=(marts.LINE_PERFORMANCE, marts.DISRUPTION_TRENDS),
)
