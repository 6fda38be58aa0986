"""The station disruptions feed: one document per advisory. A poll spans several requests and is often empty."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    size,
    struct,
    transform,
    upper,
    when,
)

from linepulse import schemas
from linepulse.feeds.feed import Feed, explode_entries
from linepulse.functions.payload import variant_to_string
from linepulse.models import marts, staging
from linepulse.operators.joins import lookup_join
from linepulse.quality.declared import DECLARED_CHECKS

_DOCUMENT_SCHEMA = """struct<
    type: string,
    category: string,
    description: string,
    additionalInfo: string,
    stationAtcoCode: variant,
    affectedStops: array<struct<atcoCode: variant, commonName: variant>>
>"""


def flatten(responses: DataFrame, station_names: DataFrame) -> DataFrame:
    """Flatten responses to one entry per affected stop, falling back to the advisory's station if none are listed.

    Names from the `station_names` lookup table take precedence, because the source sometimes sends the
    advisory text in place of a name.
    """

    def extract_stops(advisory: Column) -> Column:
        fallback_stop = struct(
            advisory.stationAtcoCode.alias("atcoCode"),
            lit(None).cast("variant").alias("commonName"),
        )
        stops = when(
            size(advisory.affectedStops) > 0, advisory.affectedStops
        ).otherwise(array(fallback_stop))
        advisory_fields = [
            advisory[key]
            for key in ("type", "category", "description", "additionalInfo")
        ]
        return transform(
            stops, lambda stop: struct(stop.atcoCode, stop.commonName, *advisory_fields)
        )

    entry = col("entry")
    notices = (
        explode_entries(responses, F.flatten(transform("documents", extract_stops)))
        .withColumns(
            {
                "station_id": variant_to_string(entry.atcoCode, ""),
                "sent_name": variant_to_string(
                    entry.commonName, staging.UNKNOWN_STATION
                ),
                "disruption_type": entry.type,
                "category": entry.category,
                "description": entry.description,
                "additional_info": entry.additionalInfo,
            }
        )
        .withColumn("code", upper("station_id"))
    )
    name_lookup = station_names.select(
        col("station_id").alias("code"), col("station_name").alias("listed_name")
    )
    enriched = lookup_join(notices, name_lookup, ["code"], spread_by="response_id")
    return enriched.withColumn("station_name", coalesce("listed_name", "sent_name"))


STATION_DISRUPTIONS = Feed(
    name="station_disruptions",
    every_minutes=30,
    document_type=_DOCUMENT_SCHEMA,
    not_found_is_empty=True,
    lists=("station_names",),
    flatten=flatten,
    schema=schemas.STATION_DISRUPTIONS,
    required=("station_id", "station_name"),
    poll_checks={"ever_loaded": "history_start <= polled_at"},
    history_checks={"no_null_station_ids": "station_id IS NOT NULL"},
    staging=staging.station_disruptions,
    staging_checks=DECLARED_CHECKS["stg_station_disruptions"],
    marts=(marts.STATION_RELIABILITY,),
)
