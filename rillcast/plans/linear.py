"""Reproducible linear models of snowfall."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.functions.numbers import parse_numbers
from rillcast.functions.times import parse_date, to_utc_date
from rillcast.modeling import linear
from rillcast.modeling.frame import cached_training_frame
from rillcast.modeling.logistic import fit_logistic
from rillcast.modeling.online import StreamingRidge
from rillcast.modeling.weather import SNOW_DAY, SNOW_FEATURES, SNOWFALL, with_day_kinds
from rillcast.operators.planning import evaluate_once
from rillcast.plans import sql
from rillcast.session import new_workspace_path
from rillcast.sources.captures import load_table
from rillcast.streaming.replay import TableReplay

RIDGE_PENALTIES = (0.001, 0.01, 0.1, 1, 10)
ELASTIC_NET_PENALTIES = (0.3, 0.1, 0.03, 0.01)
FREEZING_F = 32


def snow_ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ridge models of snowfall by five-fold cross-validation."""
    weather_df = load_table(spark, data_dir, "weather_days")
    return linear.ridge_cross_validation(
        weather_df, SNOWFALL, SNOW_FEATURES, RIDGE_PENALTIES
    )


def snow_elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit elastic net models of snowfall along a regularization path for feature selection."""
    weather_df = load_table(spark, data_dir, "weather_days")
    return linear.elastic_net_path(
        weather_df, SNOWFALL, SNOW_FEATURES, ELASTIC_NET_PENALTIES
    )


def snow_yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a snowfall model on each year, training on the preceding three years."""
    weather_df = load_table(spark, data_dir, "weather_days")
    return linear.yearly_backtest(
        weather_df, SNOWFALL, SNOW_FEATURES, parse_date("obs_date")
    )


def snow_day_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized logistic regression that predicts whether a day has snow."""
    weather_df = with_day_kinds(load_table(spark, data_dir, "weather_days"))
    with cached_training_frame(weather_df, SNOW_DAY, SNOW_FEATURES) as training_frame:
        return fit_logistic(training_frame).withColumnRenamed("n_positive", "n_snow")


def snow_stream_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and refit a streaming snowfall model on each load year, restarting the job halfway."""
    workspace = new_workspace_path(spark, "stream-refit")
    load_year = F.year(to_utc_date("loaded_at"))
    model = StreamingRidge(
        spark, f"{workspace}/model", SNOWFALL, SNOW_FEATURES, load_year
    )
    with TableReplay(
        load_table(spark, data_dir, "weather_days"), load_year, bytes_per_task=None
    ) as replay:
        midpoint = len(replay.arrivals) // 2
        for years in filter(
            None, (replay.arrivals[:midpoint], replay.arrivals[midpoint:])
        ):
            replay.run(
                lambda trigger: model.follow(
                    replay.stream(), f"{workspace}/checkpoint", trigger
                ),
                years,
            )
    return model.history().withColumnRenamed("period", "load_year")


def snow_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-station linear regression of snowfall on precipitation, both in inches, for freezing days."""
    weather_df = load_table(spark, data_dir, "weather_days")
    numeric_df = weather_df.select(
        "station_id", evaluate_once(*parse_numbers(["tmean_f", "prcp_in", SNOWFALL]))
    )
    points_df = numeric_df.selectExpr(
        "station_id",
        f"if(tmean_f <= {FREEZING_F}, prcp_in, NULL) AS x",
        f"{SNOWFALL} AS y",
    )
    return linear.fit_line_per_group(points_df, "station_id").withColumnRenamed(
        "n_points", "n_days"
    )


SNOW_STATION_MODELS_SQL = f"""
    SELECT station_id, n_days, if(abs(slope) <= 1e-9, 0, slope) AS slope,
           if(abs(intercept) <= 1e-9, 0, intercept) AS intercept, if(abs(r2) <= 1e-9, 0, r2) AS r2
    FROM (
        SELECT station_id, count(prcp_in) AS n_days,
               if(count(DISTINCT prcp_in) > 1, regr_slope(snow_in, prcp_in), NULL) AS slope,
               if(count(DISTINCT prcp_in) > 1, regr_intercept(snow_in, prcp_in), NULL) AS intercept,
               if(count(DISTINCT prcp_in) > 1 AND count(DISTINCT snow_in) > 1, regr_r2(snow_in, prcp_in), NULL) AS r2
        FROM (SELECT DISTINCT station_id FROM weather_days)
        LEFT JOIN (FROM {sql.WEATHER} WHERE tmean_f <= {FREEZING_F} AND prcp_in + snow_in IS NOT NULL)
        USING (station_id)
        GROUP BY station_id
    )
"""
