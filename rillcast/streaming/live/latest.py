"""Tables with one current row per key, which late or duplicate input cannot roll back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.operators.parsing import (
    ARRIVAL_ORDER,
    EVENT_FIELDS,
    RECORD_ID_COLUMNS,
    decode_key_value,
    parse_timestamped_events,
)
from rillcast.operators.totals import parse_totals
from rillcast.operators.weather import cast_weather_columns
from rillcast.sources.files import WEATHER_MEASURES
from rillcast.storage.commits import Delivery
from rillcast.storage.tables import Table
from rillcast.streaming.live.base import MergedTable, newest


class LatestValues(MergedTable):
    """Each key's value at its highest offset, per topic and partition. A null value deletes the key.

    Deletes are stored as tombstones, so that an older record arriving out of order does not restore the key.
    """

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return self.combine(
            decode_key_value(
                batch_df.filter("msg_key IS NOT NULL"), ["topic", *RECORD_ID_COLUMNS]
            )
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return newest(df, ["topic", "partition_id", "key"], ["msg_offset"], ["value"])

    def read(self) -> DataFrame:
        active_df = self.table.read().filter("value IS NOT NULL")
        return active_df.select("topic", "partition_id", "key", "value", "msg_offset")


class SensorStates(MergedTable):
    """The event count and latest message per sensor and type, by event time with arrival order as the tiebreaker."""

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        events = parse_timestamped_events(
            batch_df, "id", "type", "message", *ARRIVAL_ORDER
        ).filter("type IS NOT NULL")
        return self.combine(events.withColumn("events", F.lit(1)))

    def combine(self, df: DataFrame) -> DataFrame:
        return newest(
            df,
            ["id", "type"],
            ["date_time", *ARRIVAL_ORDER],
            ["message"],
            F.expr("sum(events) AS events"),
        )

    def read(self) -> DataFrame:
        return self.table.read().select("id", "type", "date_time", "message", "events")


class SiteTotals(MergedTable):
    """The latest total per type published to each site's topic."""

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return self.combine(parse_totals(batch_df))

    def combine(self, df: DataFrame) -> DataFrame:
        return newest(df, ["topic", "type"], ARRIVAL_ORDER, ["total"])

    def across_sites(self) -> DataFrame:
        """Sum the current totals per type across sites. The sum is null if it overflows 64 bits."""
        agg_exprs = [
            "count(*) AS sites",
            "try_sum(total) AS total",
            "max(msg_time) AS updated_at",
        ]
        return self.read().groupBy("type").agg(*map(F.expr, agg_exprs))


class DistinctEvents(MergedTable):
    """Deduplicated timestamped events, with their first-seen time and occurrence count per source (topic or file)."""

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return self._count(batch_df, from_topic=True)

    def merge_lines(self, lines: DataFrame, delivery: Delivery | None = None) -> bool:
        """Merge a batch of file lines with ``line_text`` and ``landed_at`` columns into the table."""
        records = lines.selectExpr("line_text AS msg_value", "landed_at AS msg_time")
        return self.table.merge(self._count(records, from_topic=False), delivery)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*EVENT_FIELDS).agg(
            F.expr("sum(topic_copies) AS topic_copies"),
            F.expr("sum(file_copies) AS file_copies"),
            F.expr("min(first_seen) AS first_seen"),
        )

    def _count(self, records: DataFrame, from_topic: bool) -> DataFrame:
        count_exprs = [
            f"int({from_topic}) AS topic_copies",
            f"int(NOT {from_topic}) AS file_copies",
        ]
        events = parse_timestamped_events(records, "id", "type", "message", "msg_time")
        return self.combine(
            events.selectExpr(*EVENT_FIELDS, *count_exprs, "msg_time AS first_seen")
        )


class StationDays(MergedTable):
    """The last loaded observation per station and day, with typed columns. Rows with no valid date are quarantined."""

    def __init__(self, spark: SparkSession, path: str, undated: Table):
        super().__init__(spark, path)
        self.undated = undated

    def merge(self, batch_df: DataFrame, delivery: Delivery | None = None) -> bool:
        self.undated.merge(
            cast_weather_columns(batch_df).filter("obs_day IS NULL").select("raw.*"),
            delivery,
        )
        return super().merge(batch_df, delivery)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return self.combine(
            cast_weather_columns(batch_df)
            .filter("obs_day IS NOT NULL")
            .withColumn("versions", F.lit(1))
        )

    def combine(self, df: DataFrame) -> DataFrame:
        version_count = F.expr("sum(versions) AS versions")
        return newest(
            df,
            ["station_id", "obs_day"],
            ["loaded_at", "row_id"],
            WEATHER_MEASURES,
            version_count,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "station_id", "obs_day", "row_id", "versions", *WEATHER_MEASURES
        )
