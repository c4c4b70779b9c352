"""Type casting and validation of daily weather observations, for batch or streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillcast.functions.numbers import parse_numbers
from rillcast.functions.times import parse_date
from rillcast.sources.files import WEATHER_COLUMNS, WEATHER_MEASURES

# Published values are rounded, so they may be off by one. The epsilon allows for floating-point error.
_TOLERANCE = 1 + 1e-9

# Failure condition for each rule. Cooling and heating degree days use base 65 F, growing degree days base 50 F.
VALIDATION_RULES = {
    "bad_date": "obs_day IS NULL",
    "min_above_max": "tmin_f > tmax_f",
    "mean_mismatch": f"abs(tmean_f - (tmax_f + tmin_f) / 2) > {_TOLERANCE}",
    "negative_amount": "prcp_in < 0 OR snow_in < 0",
    "degree_day_mismatch": f"""tmean_f IS NOT NULL AND greatest(
        abs(cdd - greatest(tmean_f - 65, 0)),
        abs(hdd - greatest(65 - tmean_f, 0)),
        abs(gdd - greatest(tmean_f - 50, 0))) > {_TOLERANCE}""",
}


def cast_weather_columns(df: DataFrame) -> DataFrame:
    """Parse the string columns into ``obs_day`` and numeric measures, preserving the original row in ``raw``."""
    passthrough_columns = [name for name in df.columns if name not in WEATHER_COLUMNS]
    obs_day = parse_date("obs_date").alias("obs_day")
    return df.select(
        *passthrough_columns,
        obs_day,
        *parse_numbers(WEATHER_MEASURES),
        F.expr("struct(*) AS raw"),
    )


def validate_weather(df: DataFrame) -> DataFrame:
    """Cast the columns and list each row's failed validation rules in ``rules``; ``raw`` is null for valid rows.

    A comparison with a null value does not count as a failure.
    """
    failed_rules_sql = ", ".join(
        f"if({condition}, '{name}', '')" for name, condition in VALIDATION_RULES.items()
    )
    # Unlike array_compact, array_remove supports codegen.
    validated_df = cast_weather_columns(df).withColumn(
        "rules", F.expr(f"array_remove(array({failed_rules_sql}), '')")
    )
    return validated_df.withColumn("raw", F.expr("if(size(rules) > 0, raw, NULL)"))
