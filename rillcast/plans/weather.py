"""Ingestion, validation, profiling and train/holdout splitting of daily weather observations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.modeling.frame import prepare_training_frame
from rillcast.modeling.weather import SNOW_FEATURES, SNOWFALL
from rillcast.operators import profiling
from rillcast.operators.splitting import HOLDOUT, TRAIN, split_train_holdout
from rillcast.plans import sql
from rillcast.session import create_report_df, new_workspace_path
from rillcast.sources.captures import load_table, stream_table
from rillcast.sources.files import (
    WEATHER_COLUMNS,
    WEATHER_MEASURES,
    WEATHER_SCHEMA,
    read_csv_stream,
)
from rillcast.storage.tables import Table
from rillcast.streaming.ingest import ingest_weather, quarantine_weather, split_stream
from rillcast.streaming.live.latest import StationDays
from rillcast.streaming.replay import (
    FileReplay,
    assign_arrivals_by_equal_intervals,
    replay_in_order,
)
from rillcast.streaming.sinks import materialize_stream


def _csv_rows_sql(skipped_lines: int) -> str:
    field_exprs = (
        f"""nullif(trim(fields[{n}], '"'), '') AS {name}"""
        for n, name in enumerate(WEATHER_COLUMNS, 1)
    )
    return f"""
        SELECT file_id, {", ".join(field_exprs)}
        FROM (
            SELECT file_id, regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1) AS fields
            FROM weather_files WHERE trim(line_text, ' ') != ''
            QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) > {skipped_lines}
        )
    """


def _unpivot_sql(table: str, columns: tuple[str, ...]) -> str:
    selects = (
        f"SELECT '{name}' AS name, {sql.number(name)} AS value FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def weather_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest weather files from a landing directory as string columns, restarting the stream midway."""
    workspace = new_workspace_path(spark, "weather-ingest")
    table = Table(spark, f"{workspace}/table")
    lines = load_table(spark, data_dir, "weather_files")
    with FileReplay(
        lines, assign_arrivals_by_equal_intervals(lines, "landed_at", 2), header=True
    ) as replay:
        for arrival in (0, 1):
            replay.deliver(arrival)
            ingest_weather(spark, replay.path, table, f"{workspace}/checkpoint").wait()
    return table.read().select(FileReplay.file_id(), *WEATHER_COLUMNS)


WEATHER_CSV_INGEST_SQL = _csv_rows_sql(skipped_lines=1)


def weather_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather files without skipping a header, so headerless files keep their first row."""
    with FileReplay(load_table(spark, data_dir, "weather_files")) as replay:
        replay.deliver(0)
        stream_df = read_csv_stream(spark, replay.path, WEATHER_SCHEMA, header=False)
        return materialize_stream(
            stream_df.select(FileReplay.file_id(), *WEATHER_COLUMNS)
        )


WEATHER_CSV_LINES_SQL = _csv_rows_sql(skipped_lines=0)


def weather_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather rows into training and holdout tables, and return each row's split assignment."""
    workspace = new_workspace_path(spark, "split")
    split_stream(
        stream_table(spark, data_dir, "weather_days"),
        workspace,
        f"{workspace}/checkpoint",
    ).wait()
    reader = spark.read.schema("row_id bigint, split string")
    return reader.parquet(f"{workspace}/{TRAIN}").unionByName(
        reader.parquet(f"{workspace}/{HOLDOUT}")
    )


WEATHER_SPLIT_SQL = f"SELECT row_id, {sql.side('row_id')} AS split FROM weather_days"


def weather_station_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the weather rows by station, so models are evaluated on unseen stations."""
    weather_df = load_table(spark, data_dir, "weather_days")
    return split_train_holdout(weather_df, key="station_id").select(
        "row_id", "station_id", "split"
    )


WEATHER_STATION_SPLIT_SQL = (
    f"SELECT row_id, station_id, {sql.side('station_id')} AS split FROM weather_days"
)


def weather_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build numeric features from the labelled weather rows, imputing missing values with training-set means."""
    frame = prepare_training_frame(
        load_table(spark, data_dir, "weather_days"), SNOWFALL, SNOW_FEATURES
    )
    frame.preparation.save(
        spark, f"{new_workspace_path(spark, 'training-frame')}/means.json"
    )
    return frame.rows.select(
        "row_id", "split", F.col("label").alias(SNOWFALL), *SNOW_FEATURES
    )


_LABELLED_SQL = f"(SELECT *, {sql.side('row_id')} AS split FROM {sql.WEATHER} WHERE snow_in IS NOT NULL)"
_FILLED_SQL = "coalesce({0}, avg({0}) FILTER (split = 'train') OVER (), 0) AS {0}"

WEATHER_TRAINING_FRAME_SQL = f"""
    SELECT row_id, split, snow_in, {", ".join(map(_FILLED_SQL.format, SNOW_FEATURES))} FROM {_LABELLED_SQL}
"""


def weather_training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's imputation mean (used in training and scoring) and count of imputed training rows."""
    frame = prepare_training_frame(
        load_table(spark, data_dir, "weather_days"), SNOWFALL, SNOW_FEATURES
    )
    rows = [
        (name, mean, frame.n_imputed[name])
        for name, mean in frame.preparation.means.items()
    ]
    return create_report_df(
        spark, rows, "feature string, mean_value double, n_imputed bigint"
    )


WEATHER_TRAINING_MEANS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, coalesce(avg({name}), 0) AS mean_value, count(*) - count({name}) AS n_imputed
        FROM {_LABELLED_SQL} WHERE split = 'train'"""
    for name in SNOW_FEATURES
)


def weather_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid weather rows to a typed table, quarantine invalid rows, and return their rule violations."""
    workspace = new_workspace_path(spark, "weather-checks")
    quarantine = Table(spark, f"{workspace}/quarantine")
    quarantine_weather(
        load_table(spark, data_dir, "weather_days"),
        Table(spark, f"{workspace}/passed"),
        quarantine,
    )
    return quarantine.read().selectExpr(
        "row_id", "explode(rules) AS rule", "station_id"
    )


WEATHER_ROW_VALIDATION_SQL = f"""
    SELECT row_id, rule, station_id
    FROM (
        SELECT row_id, station_id, unnest([
            if(obs_day IS NULL, 'bad_date', NULL),
            if(tmin_f > tmax_f, 'min_above_max', NULL),
            if(round(abs(tmean_f - (tmax_f + tmin_f) / 2), 9) > 1, 'mean_mismatch', NULL),
            if(prcp_in < 0 OR snow_in < 0, 'negative_amount', NULL),
            if(round(abs(cdd - if(tmean_f < 65, 0, tmean_f - 65)), 9) > 1
               OR round(abs(hdd - if(tmean_f > 65, 0, 65 - tmean_f)), 9) > 1
               OR round(abs(gdd - if(tmean_f < 50, 0, tmean_f - 50)), 9) > 1, 'degree_day_mismatch', NULL)
        ]) AS rule
        FROM {sql.WEATHER}
    )
    WHERE rule IS NOT NULL
"""


def weather_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late, duplicate and corrected observations into one typed row per station and day."""
    workspace = new_workspace_path(spark, "station-days")
    station_days = StationDays(
        spark, f"{workspace}/table", undated=Table(spark, f"{workspace}/undated")
    )
    replay_in_order(
        load_table(spark, data_dir, "weather_days"),
        station_days.follow,
        time="loaded_at",
    )
    return station_days.read()


WEATHER_CORRECTIONS_UPSERT_SQL = f"""
    SELECT station_id, obs_day, row_id, count(*) OVER (PARTITION BY station_id, obs_day) AS versions,
           {", ".join(WEATHER_MEASURES)}
    FROM {sql.WEATHER} WHERE obs_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_day ORDER BY loaded_at DESC, row_id DESC) = 1
"""


def weather_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, unparseable and numeric values of each weather measure, and compute summary statistics."""
    return profiling.profile_columns(
        load_table(spark, data_dir, "weather_days"), WEATHER_MEASURES
    )


WEATHER_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count(text) AS nulls, count(text) - count(value) AS unreadable,
               count(value) AS numbers, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
               stddev_samp(value) AS stddev_value
        FROM (SELECT {name} AS text, {sql.number(name)} AS value FROM weather_days)"""
    for name in WEATHER_MEASURES
)


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of each weather measure."""
    return profiling.estimate_column_quantiles(
        load_table(spark, data_dir, "weather_days"), WEATHER_MEASURES
    )


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the weather measures."""
    return profiling.compute_pairwise_correlations(
        load_table(spark, data_dir, "weather_days"), WEATHER_MEASURES
    )


WEATHER_CORRELATIONS_SQL = f"WITH numbers AS MATERIALIZED {sql.WEATHER} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
               if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM numbers WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(sorted(WEATHER_MEASURES), 2)
)


def weather_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from historical to incoming data using the population stability index (PSI)."""
    incoming_df = (
        load_table(spark, data_dir, "weather_incoming")
        .select("row_id", *SNOW_FEATURES)
        .distinct()
    )
    return profiling.compute_feature_drift(
        load_table(spark, data_dir, "weather_days"), incoming_df, SNOW_FEATURES
    )


WEATHER_FEATURE_DRIFT_SQL = f"""
    WITH cells AS (
        SELECT name, value, true AS old FROM {_unpivot_sql("weather_days", SNOW_FEATURES)}
        UNION ALL
        SELECT name, value, false FROM {_unpivot_sql("(SELECT DISTINCT * FROM weather_incoming)", SNOW_FEATURES)}
    ), edges AS (
        SELECT name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (
            SELECT name, list(value ORDER BY value) FILTER (old AND value IS NOT NULL) AS sorted
            FROM (SELECT unnest({list(SNOW_FEATURES)}) AS name) LEFT JOIN cells USING (name) GROUP BY name
        )
    ), binned AS (
        SELECT name, old, if(value IS NULL, 10, len([edge FOR edge IN edges IF edge < value])) AS bin
        FROM cells JOIN edges USING (name)
    ), shares AS (
        SELECT name, bin, count(*) FILTER (old) AS history, count(*) FILTER (NOT old) AS incoming,
               (history + 1) / sum(history + 1) OVER (PARTITION BY name) AS history_share,
               (incoming + 1) / sum(incoming + 1) OVER (PARTITION BY name) AS incoming_share
        FROM (SELECT name, unnest(range(11)) AS bin FROM edges) LEFT JOIN binned USING (name, bin)
        GROUP BY name, bin
    )
    SELECT name AS feature,
           if(sum(history) FILTER (bin < 10) > 0,
              sum((incoming_share - history_share) * ln(incoming_share / history_share)), NULL) AS psi,
           max(history) FILTER (bin = 10) AS history_missing, max(incoming) FILTER (bin = 10) AS incoming_missing
    FROM shares GROUP BY name
"""
