"""Sessionization, inactivity gaps, alarm episodes and event correlation for the sensor stream."""

from pyspark.sql import DataFrame, SparkSession

from rillcast.plans import sql
from rillcast.plans.live import stream_capture_to_live_table
from rillcast.streaming.live.timelines import Alarms, Confirmations, Sessions, Silences


def sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's events, ending a session after more than ten minutes of inactivity."""
    return stream_capture_to_live_table(
        spark, data_dir, "sensor_topic", Sessions
    ).read()


SENSOR_SESSIONS_SQL = f"""
    SELECT id, min(date_time) AS session_start, max(date_time) AS session_end, count(*) AS events,
           count(DISTINCT type) AS types
    FROM (
        SELECT *, count(*) FILTER (pause > 600e6) OVER (PARTITION BY id ORDER BY date_time) AS session
        FROM (
            SELECT *, epoch_us(date_time) - lag(epoch_us(date_time)) OVER (PARTITION BY id ORDER BY date_time) AS pause
            FROM {sql.TIMED_EVENTS}
        )
    )
    GROUP BY id, session
"""


def sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's inactivity gaps longer than a day, including gaps that are still open."""
    return stream_capture_to_live_table(
        spark, data_dir, "sensor_topic", Silences
    ).read()


SENSOR_SILENCES_SQL = f"""
    SELECT id, last_heard, heard_again, pause // 1000000 AS silent_seconds
    FROM (
        SELECT id, date_time AS last_heard, lead(date_time) OVER (PARTITION BY id ORDER BY date_time) AS heard_again,
               epoch_us(coalesce(heard_again, max(date_time) OVER ())) - epoch_us(date_time) AS pause
        FROM (SELECT DISTINCT id, date_time FROM {sql.TIMED_EVENTS})
    )
    WHERE pause > 86400e6
"""


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every raised alarm with the message that clears it."""
    return stream_capture_to_live_table(spark, data_dir, "sensor_topic", Alarms).read()


ALARM_EPISODES_SQL = f"""
    SELECT id, type, min(date_time) AS raised_at, max(date_time) FILTER (message = 'Cleared') AS cleared_at,
           count(*) FILTER (message = 'Raised') AS raises
    FROM (
        SELECT *, count(*) FILTER (message = 'Cleared') OVER (
            PARTITION BY id, type ORDER BY date_time, message DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS clearings
        FROM (SELECT DISTINCT id, type, date_time, message FROM {sql.TIMED_EVENTS})
        WHERE message IN ('Raised', 'Cleared')
    )
    GROUP BY id, type, clearings HAVING raises > 0
"""


def fume_heat_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fume event to heat events from the same sensor within the next ten minutes."""
    matches = stream_capture_to_live_table(
        spark, data_dir, "sensor_topic", Confirmations, leader="Fume", follower="Heat"
    )
    return matches.read().toDF("id", "fume_time", "heat_events", "first_heat")


FUME_HEAT_MATCHES_SQL = f"""
    WITH once AS (SELECT DISTINCT id, type, date_time FROM {sql.TIMED_EVENTS})
    SELECT fume.id, fume.date_time AS fume_time, count(heat.id) AS heat_events, min(heat.date_time) AS first_heat
    FROM (FROM once WHERE type = 'Fume') fume LEFT JOIN (FROM once WHERE type = 'Heat') heat
      ON heat.id = fume.id AND heat.date_time BETWEEN fume.date_time AND fume.date_time + INTERVAL 10 MINUTE
    GROUP BY fume.id, fume.date_time
"""
