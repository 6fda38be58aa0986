"""Registry of all nine models across the raw, staging and mart layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from linepulse.models import staging
from linepulse.models.marts import MARTS

LAYERS = {
    "raw": tuple(f"raw_{feed}" for feed in staging.MODELS),
    "staging": tuple(f"stg_{feed}" for feed in staging.MODELS),
    "marts": tuple(MARTS),
}
LAYER_BY_MODEL = {model: layer for layer, models in LAYERS.items() for model in models}

# The direct upstream dependency of each model.
UPSTREAM_BY_MODEL = {
    **{f"stg_{feed}": f"raw_{feed}" for feed in staging.MODELS},
    **{mart.name: f"stg_{mart.feed}" for mart in MARTS.values()},
}
STAGING_SOURCES = {
    f"stg_{feed}": (f"raw_{feed}", model) for feed, model in staging.MODELS.items()
}


def resolve_build_order(model: str) -> list[str]:
    """Return the model's upstream dependencies in build order, followed by the model itself."""
    return (
        [*resolve_build_order(UPSTREAM_BY_MODEL[model]), model]
        if model in UPSTREAM_BY_MODEL
        else [model]
    )


def define_views(raw_by_feed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the raw and staging models for the given feeds, keyed by model name."""
    raw_views = {f"raw_{feed}": df for feed, df in raw_by_feed.items()}
    return raw_views | {
        f"stg_{feed}": staging.MODELS[feed](df) for feed, df in raw_by_feed.items()
    }


def define_models(raw_by_feed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return all nine models as lazy DataFrames, keyed by model name."""
    return define_views(raw_by_feed) | {
        mart.name: mart.build(raw_by_feed[mart.feed]) for mart in MARTS.values()
    }
