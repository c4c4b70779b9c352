"""Approximate aggregates and samples whose state stays bounded regardless of sensor cardinality."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillcast.functions.text import decode_utf8
from rillcast.functions.times import to_utc_date
from rillcast.operators.parsing import (
    RECORD_ID_COLUMNS,
    parse_events,
    extract_sensor_id,
)
from rillcast.streaming.live.base import AggregateTable, MergedTable

# Distinct-count sketches keep 2 ** 14 entries, for a standard error of 0.8%.
_SKETCH_LG_K = 14


def _hash_id() -> Column:
    """Hash non-null ``id`` values, because sketches would otherwise ignore empty strings."""
    return F.expr("if(id IS NULL, NULL, xxhash64(id))")


class ActiveSensors(AggregateTable):
    """Exact count of ``events`` and approximate distinct count of ``sensors`` per type."""

    keys = ("type",)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        approx_sensor_count = F.theta_sketch_estimate(
            F.theta_sketch_agg(_hash_id(), _SKETCH_LG_K)
        )
        return (
            parse_events(stream_df)
            .groupBy("type")
            .agg(F.expr("count(*) AS events"), approx_sensor_count.alias("sensors"))
        )


class DailySensors(MergedTable):
    """One HyperLogLog sketch of sensor IDs per UTC arrival date, mergeable over any date range."""

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        grouped_by_day = batch_df.withColumn("id", extract_sensor_id()).groupBy(
            to_utc_date("msg_time").alias("day")
        )
        return grouped_by_day.agg(
            F.expr("count(*) AS events"),
            F.hll_sketch_agg(_hash_id(), _SKETCH_LG_K).alias("sketch"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("day").agg(
            F.expr("sum(events) AS events"), F.expr("hll_union_agg(sketch) AS sketch")
        )

    def read(self) -> DataFrame:
        """Estimate the daily, rolling 7-day and cumulative distinct sensor counts."""
        date_window = Window.orderBy(F.unix_date("day"))

        def estimate_distinct_since(day_offset: int) -> Column:
            return F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(date_window.rangeBetween(day_offset, 0))
            )

        return self.table.read().select(
            "day",
            "events",
            F.hll_sketch_estimate("sketch").alias("sensors_day"),
            estimate_distinct_since(-6).alias("sensors_7_days"),
            estimate_distinct_since(Window.unboundedPreceding).alias("sensors_to_date"),
        )


class HeavySensors(AggregateTable):
    """Sensors that send more than ``share`` of all records. Sensors below half that share are never reported.

    IDs are hashed into shards, each with its own frequent-items sketch, so no single task merges all sketches.
    """

    keys = ("shard",)

    def __init__(
        self, spark: SparkSession, path: str, share: float = 0.002, shards: int = 16
    ):
        super().__init__(spark, path)
        self.share = share
        self.shards = shards

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        # With n counters, a sketch's error is under 3.5 / n of its record count: less than a quarter of the share.
        top_k = math.ceil(2 / self.share)
        max_items_tracked = math.ceil(16 / self.share)
        ids_df = stream_df.filter("msg_value IS NOT NULL").select(
            extract_sensor_id().alias("id")
        )
        return ids_df.groupBy(F.pmod(F.xxhash64("id"), self.shards).alias("shard")).agg(
            F.expr("count(*) AS records"),
            F.expr(f"approx_top_k(id, {top_k}, {max_items_tracked}) AS frequent"),
        )

    def read(self) -> DataFrame:
        shards_df = self.table.read()
        return (
            shards_df.selectExpr("inline(frequent) AS (id, estimate)")
            .withColumn("records", shards_df.agg(F.sum("records")).scalar())
            .filter(F.col("estimate") >= F.col("records") * (0.75 * self.share))
        )


class TypeSamples(MergedTable):
    """A uniform bottom-k sample of ``size`` records per type, ranked by hashing the record ID with ``seed``.

    Each type also stores one row with a null ``draw`` that holds its total record count.
    """

    def __init__(self, spark: SparkSession, path: str, size: int = 100, seed: int = 1):
        super().__init__(spark, path)
        self.size = size
        self.seed = seed

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        events_df = parse_events(batch_df, keep=[*RECORD_ID_COLUMNS, "msg_value"])
        sample_hash = F.xxhash64(F.lit(self.seed), *RECORD_ID_COLUMNS)
        return self.combine(
            events_df.withColumns({"draw": sample_hash, "type_total": F.lit(1)})
        )

    def combine(self, df: DataFrame) -> DataFrame:
        candidates_df = df.filter("draw IS NOT NULL").select(
            "type", "draw", *RECORD_ID_COLUMNS, "msg_value"
        )
        sample_df = (
            candidates_df.withColumn("slot", self._slot())
            .filter(F.col("slot") <= self.size)
            .drop("slot")
        )
        totals_df = df.groupBy("type").agg(F.expr("sum(type_total) AS type_total"))
        return sample_df.unionByName(totals_df, allowMissingColumns=True)

    def read(self) -> DataFrame:
        type_total = F.max("type_total").over(Window.partitionBy("type"))
        return (
            self.table.read()
            .withColumns({"slot": self._slot(), "type_total": type_total})
            .filter("draw IS NOT NULL")
            .select(
                "type",
                "slot",
                "type_total",
                *RECORD_ID_COLUMNS,
                decode_utf8("msg_value").alias("value"),
            )
        )

    @staticmethod
    def _slot() -> Column:
        return F.row_number().over(
            Window.partitionBy("type").orderBy(
                F.asc_nulls_last("draw"), *RECORD_ID_COLUMNS
            )
        )
