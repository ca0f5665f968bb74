"""Reports on topic contents, ingestion lag and late data."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    count,
    count_if,
    isnull,
    lit,
    unix_micros,
    when,
)

from axlewatch.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    event_time,
    period_start,
)
from axlewatch.operators.codec import decode, filter_valid_event_time
from axlewatch.operators.quantiles import nearest_rank, rank_values, value_at_rank
from axlewatch.operators.relational import make_struct, summary_rows
from axlewatch.operators.running import with_running_aggregates
from axlewatch.operators.windows import LATENESS_SECONDS, SLIDE_SECONDS, WINDOW_SECONDS
from axlewatch.runtime import materialize
from axlewatch.schemas import READING

CANDIDATE_DELAYS = (0, 5, 10, 30, 60, 300)


def audit_partitions(messages: DataFrame, field: str = "vehicle_id") -> DataFrame:
    """Report message counts, how many payloads contain `field` and the first payload per partition.

    Including payloads in the aggregation would sort them all. Instead, the first payloads are
    fetched in a second scan that filters on their offsets.
    """
    payload = col("payload")
    partitions = materialize(partition_counts(messages, field))
    offsets = [row.first_offset for row in partitions.collect()]
    first_messages = messages.where(col("msg_offset").isin(offsets)).select(
        "partition_no", col("msg_offset").alias("first_offset"), payload
    )
    return partitions.join(
        first_messages, ["partition_no", "first_offset"], "left"
    ).select(*partitions.columns, F.hex(payload).alias("first_payload_hex"))


def partition_counts(messages: DataFrame, field: str) -> DataFrame:
    return messages.groupBy("partition_no").agg(
        count("*").alias("messages"),
        count_if(isnull("payload")).alias("null_payloads"),
        count_if(contains("payload", lit(field.encode()))).alias(f"with_{field}"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def ingest_lag(messages: DataFrame) -> DataFrame:
    """Compute throughput and exact producer-to-broker lag percentiles per partition and minute."""
    keys = ["partition_no", "minute_start"]
    lags = decode(messages, READING, ["timestamp"]).select(
        "partition_no",
        period_start("broker_time", MINUTE).alias("minute_start"),
        (unix_micros("broker_time") - unix_micros(event_time())).alias("lag"),
    )
    lag_counts = lags.groupBy(*keys, "lag").agg(
        count("*").alias("messages"), count("lag").alias("copies")
    )
    is_late = col("lag") > LATENESS_SECONDS * MICROS_PER_SECOND
    return (
        rank_values(lag_counts, keys, "lag")
        .groupBy(*keys)
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("copies").alias("timed"),
            value_at_rank("lag", nearest_rank(Fraction(50, 100))).alias("p50_lag_us"),
            value_at_rank("lag", nearest_rank(Fraction(95, 100))).alias("p95_lag_us"),
            F.max("lag").alias("max_lag_us"),
            F.sum(when(is_late, col("copies")).otherwise(0)).alias("over_10s"),
        )
    )


def clock_offsets(messages: DataFrame) -> DataFrame:
    """Summarize the lag between event time and broker time per vehicle to detect clock skew.

    Network latency only increases lag, so a negative `min_lag_us` means a clock runs `ahead`. Such
    a clock advances the global watermark and makes other vehicles' readings late.
    """
    lag = unix_micros("broker_time") - unix_micros("event_time")
    readings = filter_valid_event_time(
        decode(messages, READING, ["vehicle_id", "timestamp"])
    )
    return readings.groupBy("vehicle_id").agg(
        count("*").alias("timed"),
        count_if(lag < 0).alias("ahead"),
        count_if(lag > LATENESS_SECONDS * MICROS_PER_SECOND).alias("over_10s"),
        F.min(lag).alias("min_lag_us"),
        F.max(lag).alias("max_lag_us"),
    )


def watermark_losses(
    messages: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the readings each watermark delay would drop from none, one or both of their windows.

    Delays are in seconds. Assumes the worst case: the watermark advances after every message.
    """
    arrivals = (
        filter_valid_event_time(decode(messages, READING, ["timestamp"]))
        .groupBy("broker_time", period_start("event_time", SLIDE_SECONDS).alias("slot"))
        .agg(count("*").alias("readings"), F.max("event_time").alias("newest"))
    )
    # Order messages with the same broker time oldest first, so they cannot make each other late.
    running_max = with_running_aggregates(
        arrivals, [], ["broker_time", "slot"], maxima=["newest"]
    )
    lateness = unix_micros("newest_before") - unix_micros("slot")

    def count_readings_if(condition):
        return coalesce(F.sum(when(condition, col("readings"))), lit(0))

    def summarize_losses(delay: int):
        lost_any = count_readings_if(
            lateness >= (delay + SLIDE_SECONDS) * MICROS_PER_SECOND
        )
        lost_both = count_readings_if(
            lateness >= (delay + WINDOW_SECONDS) * MICROS_PER_SECOND
        )
        return make_struct(
            delay_seconds=delay,
            kept_both=count_readings_if(lit(True)) - lost_any,
            lost_one=lost_any - lost_both,
            lost_both=lost_both,
        )

    return summary_rows(running_max, [summarize_losses(delay) for delay in delays])
