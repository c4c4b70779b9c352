"""Label definitions and the model search job for weather data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.functions.numbers import parse_number
from rillcast.modeling.selection import Selection, select_model
from rillcast.sources.files import (
    SOURCE_FILE,
    WEATHER_MEASURES,
    WEATHER_SCHEMA,
    read_csv,
)

SNOWFALL = "snow_in"
SNOW_DAY = "snow_day"
DAY_KIND = "day_kind"

# Default time budget for a model search.
SEARCH_SECONDS = 5


def features_for(label: str) -> tuple[str, ...]:
    """Return all weather measures except ``label``, for use as features."""
    return tuple(name for name in WEATHER_MEASURES if name != label)


SNOW_FEATURES = features_for(SNOWFALL)
# day_kind is derived from precipitation, so exclude that column to avoid target leakage.
DAY_KIND_FEATURES = tuple(name for name in SNOW_FEATURES if name != "prcp_in")


def with_day_kinds(weather_df: DataFrame) -> DataFrame:
    """Add two categorical labels: ``snow_day`` (boolean) and ``day_kind`` (snow, rain or dry)."""
    has_snow = parse_number(SNOWFALL) > 0
    has_precip = parse_number("prcp_in") > 0
    day_kind = (
        F.when(has_snow, "snow")
        .when(~has_snow & has_precip, "rain")
        .when(~has_snow & ~has_precip, "dry")
    )
    return weather_df.withColumns({SNOW_DAY: has_snow, DAY_KIND: day_kind})


def search_weather_files(
    spark: SparkSession,
    folder: str,
    models: str,
    label: str = SNOWFALL,
    max_runtime_secs: float = SEARCH_SECONDS,
    predictions: str | None = None,
    origin: Column | None = None,
    **options,
) -> Selection:
    """Select and save a model for ``label`` from the weather CSV files in ``folder``; see :func:`select_model`.

    If ``predictions`` is set, the scored holdout rows are written to a new Parquet table at that path. ``origin`` is
    an optional aliased column, derived from ``source_file``, that records each row's provenance.
    """
    df = (
        read_csv(spark, folder, WEATHER_SCHEMA)
        .select("*", *([] if origin is None else [origin]))
        .drop(SOURCE_FILE)
    )
    features = features_for(label)
    passthrough = [name for name in df.columns if name not in WEATHER_MEASURES]
    selection = select_model(
        df,
        label,
        features,
        models,
        numbers=features,
        keep=passthrough,
        max_runtime_secs=max_runtime_secs,
        **options,
    )
    if predictions:
        selection.holdout_predictions().write.parquet(predictions)
    return selection
