"""Approximate aggregates and samples of the sensor stream, computed with bounded state."""

from pyspark.sql import DataFrame, SparkSession

from rillcast.operators.parsing import parse_timestamped_events
from rillcast.operators.timelines import estimate_delay_quantiles
from rillcast.plans.live import stream_capture_to_live_table
from rillcast.sources.captures import load_table
from rillcast.streaming.live.sketches import (
    ActiveSensors,
    DailySensors,
    HeavySensors,
    TypeSamples,
)


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sensor count per type."""
    return stream_capture_to_live_table(
        spark, data_dir, "sensor_topic", ActiveSensors
    ).read()


def approx_rolling_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and all-time active sensor counts from one stored sketch per day."""
    return stream_capture_to_live_table(
        spark, data_dir, "sensor_topic", DailySensors
    ).read()


def approx_heavy_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sensors that account for more than 1 in 500 records."""
    return stream_capture_to_live_table(
        spark, data_dir, "sensor_topic", HeavySensors
    ).read()


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from event time to arrival time per type."""
    return estimate_delay_quantiles(
        parse_timestamped_events(
            load_table(spark, data_dir, "sensor_topic"), "type", "msg_time"
        )
    )


def event_sample_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a uniform sample of 100 raw messages per type."""
    return stream_capture_to_live_table(
        spark, data_dir, "sensor_topic", TypeSamples
    ).read()
