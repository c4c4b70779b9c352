"""Event-time pattern detection that stays correct when events arrive weeks late.

A late event can merge two sessions or split an alarm episode, so results are never final. These tables store
only the minimal state needed to detect each pattern and compute the result at read time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.functions.times import DAY, MINUTE
from rillcast.operators import timelines
from rillcast.operators.parsing import parse_timestamped_events
from rillcast.streaming.live.base import MergedTable

RAISED = "Raised"
CLEARED = "Cleared"


def _prefilter_by_keywords(
    records_df: DataFrame, first_keyword: str, second_keyword: str
) -> DataFrame:
    """Keep records whose raw payload contains either keyword, to avoid parsing the rest."""
    payload = F.col("msg_value").cast("string")
    return records_df.filter(
        payload.contains(first_keyword) | payload.contains(second_keyword)
    )


class Sessions(MergedTable):
    """Activity sessions per sensor. A session ends after inactivity longer than ``gap``."""

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = 10 * MINUTE):
        super().__init__(spark, path)
        self.gap = gap

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return timelines.aggregate_activity_buckets(
            parse_timestamped_events(batch_df, "id", "type"), self.gap, "id", "type"
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return timelines.merge_activity_buckets(df, "id", "type")

    def read(self) -> DataFrame:
        return timelines.sessions(self.table.read(), self.gap)


class Silences(MergedTable):
    """Inactivity gaps per sensor that exceed the ``longer_than`` threshold."""

    def __init__(self, spark: SparkSession, path: str, longer_than: timedelta = DAY):
        super().__init__(spark, path)
        self.longer_than = longer_than

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return timelines.aggregate_activity_buckets(
            parse_timestamped_events(batch_df, "id"), self.longer_than, "id"
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return timelines.merge_activity_buckets(df, "id")

    def read(self) -> DataFrame:
        return timelines.silences(self.table.read(), self.longer_than)


class Alarms(MergedTable):
    """Alarm episodes per sensor and type, from the message that raises an alarm to the one that clears it."""

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        events_df = parse_timestamped_events(
            _prefilter_by_keywords(batch_df, RAISED, CLEARED), "id", "type", "message"
        )
        alarm_events_df = events_df.filter(F.col("message").isin(RAISED, CLEARED))
        return self.combine(
            alarm_events_df.withColumn("raised", F.col("message") == RAISED)
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.select("id", "type", "date_time", "raised").distinct()

    def read(self) -> DataFrame:
        return timelines.build_alarm_episodes(self.table.read())


class Confirmations(MergedTable):
    """For each ``leader`` event, the count of the same sensor's ``follower`` events up to ``within`` later."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        leader: str,
        follower: str,
        within: timedelta = 10 * MINUTE,
    ):
        if leader == follower:
            raise ValueError("an event type cannot confirm itself")
        super().__init__(spark, path)
        self.leader = leader
        self.follower = follower
        self.within = within

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        events_df = parse_timestamped_events(
            _prefilter_by_keywords(batch_df, self.leader, self.follower), "id", "type"
        )
        filtered_df = events_df.filter(F.col("type").isin(self.leader, self.follower))
        return self.combine(
            filtered_df.withColumn("leads", F.col("type") == self.leader)
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.select("id", "date_time", "leads").distinct()

    def read(self) -> DataFrame:
        return timelines.count_following_events(self.table.read(), self.within)
