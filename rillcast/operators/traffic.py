"""Topic traffic reports: partition load and reconciliation against source files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillcast.functions.text import decode_utf8
from rillcast.functions.times import to_utc_date


def profile_partitions(records_df: DataFrame) -> DataFrame:
    """Compute each partition's load and most frequent key per UTC day, breaking ties by the smallest key."""
    key_stats_df = (
        records_df.withColumn(
            "bytes", F.expr("coalesce(bigint(octet_length(msg_value)), 0)")
        )
        .groupBy("partition_id", to_utc_date("msg_time").alias("day"), "msg_key")
        .agg(
            *map(
                F.expr,
                ["count(*) AS size", "sum(bytes) AS bytes", "max(bytes) AS largest"],
            )
        )
    )
    daily_stats_df = key_stats_df.groupBy("partition_id", "day").agg(
        F.expr("sum(size) AS records"),
        F.expr("sum(if(msg_key IS NULL, size, 0)) AS keyless"),
        F.expr("sum(bytes) AS value_bytes"),
        F.expr("max(largest) AS max_value_bytes"),
        F.expr("min(if(msg_key IS NULL, NULL, struct(-size AS rank, msg_key))) AS top"),
    )
    top_key_columns = {
        "top_key": decode_utf8("top.msg_key"),
        "top_key_records": F.expr("coalesce(-top.rank, 0)"),
    }
    return daily_stats_df.withColumns(top_key_columns).drop("top")


def reconcile_lines(lines_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Find each ``line_text`` whose count in the files differs from its count in a topic's null-key messages."""
    file_lines_df = lines_df.selectExpr("line_text", "true AS from_file")
    topic_lines_df = records_df.filter(
        "msg_key IS NULL AND msg_value IS NOT NULL"
    ).select(
        decode_utf8("msg_value").alias("line_text"), F.lit(False).alias("from_file")
    )
    return (
        file_lines_df.unionByName(topic_lines_df)
        .groupBy("line_text")
        .agg(
            F.expr("count_if(from_file) AS in_files"),
            F.expr("count_if(NOT from_file) AS in_topic"),
        )
        .filter("in_files != in_topic")
        .withColumn("status", F.expr("if(in_files > in_topic, 'missing', 'extra')"))
    )
