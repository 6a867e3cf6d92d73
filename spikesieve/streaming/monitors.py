"""Streaming monitors for each channel: signal quality, test sessions and escalations."""

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    try_divide,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from spikesieve.functions.columns import holds
from spikesieve.functions.flags import above_limit, is_suspect
from spikesieve.functions.times import MICROSECOND, elapsed, time_bucket
from spikesieve.operators.cleaning import clean_logs
from spikesieve.operators.facts import with_window_timestamp
from spikesieve.operators.sessions import assign_session_numbers
from spikesieve.rules import DEFAULT_RULES, FlagRules
from spikesieve.schemas import (
    READING_KEYS,
    SERIES_KEYS,
    SERIES_MINUTE_KEYS,
    extend_schema,
    build_schema,
)
from spikesieve.sources.batch_log import BATCH_ID, BatchLog
from spikesieve.sources.versions import (
    SLICE_DURATION,
    DataSet,
    LoadTransaction,
    collect_time_slices,
)
from spikesieve.streaming.job import StatefulStreamJob

_SERIES_SCHEMA = build_schema(machine_id=StringType(), channel_id=StringType())
_MINUTE_SCHEMA = extend_schema(
    _SERIES_SCHEMA,
    window_timestamp=TimestampNTZType(),
    readings=LongType(),
    no_voltage=LongType(),
    above_limit=LongType(),
    suspects=LongType(),
    voltage_sum=DoubleType(),
    peak_voltage=DoubleType(),
)
_SESSION_SCHEMA = extend_schema(
    _SERIES_SCHEMA,
    started_at=TimestampNTZType(),
    ended_at=TimestampNTZType(),
    readings=LongType(),
    no_voltage=LongType(),
    peak_voltage=DoubleType(),
)
_WARNING_EVENT_SCHEMA = extend_schema(
    _SERIES_SCHEMA,
    log_id=LongType(),
    measured_at=TimestampNTZType(),
    is_breach=BooleanType(),
)
_PAIR_SCHEMA = build_schema(
    suspect_log_id=LongType(),
    breach_log_id=LongType(),
    machine_id=StringType(),
    channel_id=StringType(),
    lead_us=LongType(),
)


def _merge_minute_aggregates(parts: DataFrame) -> DataFrame:
    sum_cols = ("readings", "no_voltage", "above_limit", "suspects", "voltage_sum")
    return parts.groupBy(*SERIES_MINUTE_KEYS).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        F.max("peak_voltage").alias("peak_voltage"),
    )


_MINUTE_AGGREGATES = DataSet(
    "minutes", _MINUTE_SCHEMA, "window_timestamp", merge=_merge_minute_aggregates
)
_WARNING_EVENTS = DataSet(
    "signs",
    extend_schema(_WARNING_EVENT_SCHEMA, **{BATCH_ID: LongType()}),
    "measured_at",
)


class MinuteSignals(StatefulStreamJob):
    """Counts readings and warning events per channel and minute, no matter how late they arrive.

    Each batch appends partial aggregates without reading existing state. The partial aggregates
    for a minute are merged during compaction or on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: FlagRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder)
        self._rules = rules

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_window_timestamp(clean_logs(stream_df)).select(
            *SERIES_MINUTE_KEYS,
            lit(1).alias("readings"),
            isnull("voltage").cast("int").alias("no_voltage"),
            holds(above_limit(self._rules)).cast("int").alias("above_limit"),
            holds(is_suspect(self._rules)).cast("int").alias("suspects"),
            col("voltage").alias("voltage_sum"),
            col("voltage").alias("peak_voltage"),
        )

    def take_in(self, batch_df: DataFrame, batch_id: int, txn: LoadTransaction) -> None:
        txn.append(_MINUTE_AGGREGATES, _merge_minute_aggregates(batch_df))

    def result(self) -> DataFrame:
        mean_voltage = try_divide("voltage_sum", col("readings") - col("no_voltage"))
        minutes_df = _merge_minute_aggregates(
            self.memory.current().read(_MINUTE_AGGREGATES)
        )
        base_cols = minutes_df.drop("voltage_sum", "peak_voltage").columns
        return minutes_df.select(
            *base_cols, mean_voltage.alias("mean_voltage"), "peak_voltage"
        )


class ChannelSessions(StatefulStreamJob):
    """Sessionizes each channel's readings into test runs, split on gaps longer than ``max_gap``.

    Each batch appends partial sessions without reading existing state. They are merged during
    compaction or on read. Spark's session windows would require a watermark and therefore drop
    late readings; here a late reading can merge two sessions of any age.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = timedelta(seconds=30),
    ) -> None:
        super().__init__(spark, folder)
        self._pause = max_gap
        self._fragments = DataSet(
            "sessions", _SESSION_SCHEMA, "started_at", merge=self._by_day
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_logs(stream_df).select(*SERIES_KEYS, "measured_at", "voltage")

    def take_in(self, batch_df: DataFrame, batch_id: int, txn: LoadTransaction) -> None:
        event_time = col("measured_at")
        buckets_df = batch_df.groupBy(
            *SERIES_KEYS, time_bucket(event_time, self._pause).alias("cell")
        ).agg(
            F.min(event_time).alias("started_at"),
            F.max(event_time).alias("ended_at"),
            count("*").alias("readings"),
            count_if(isnull("voltage")).alias("no_voltage"),
            F.max("voltage").alias("peak_voltage"),
        )
        txn.append(self._fragments, self._by_day(buckets_df))

    def result(self) -> DataFrame:
        return self._joined(self.memory.current().read(self._fragments), *SERIES_KEYS)

    def _by_day(self, intervals_df: DataFrame) -> DataFrame:
        with_day_df = intervals_df.withColumn("day", col("started_at").cast("date"))
        return self._joined(with_day_df, *SERIES_KEYS, "day")

    def _joined(self, intervals_df: DataFrame, *keys: str) -> DataFrame:
        return (
            assign_session_numbers(intervals_df, keys, self._pause)
            .groupBy(*keys, "session_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("readings").alias("readings"),
                F.sum("no_voltage").alias("no_voltage"),
                F.max("peak_voltage").alias("peak_voltage"),
            )
            .select(*_SESSION_SCHEMA.names)
        )


class SuspectEscalation(StatefulStreamJob):
    """Pairs each suspect reading with the voltage limit breaches that occur up to ``within`` later.

    Either event can arrive first and arbitrarily late, so both are stored in the date-partitioned
    ``signs`` table rather than in stream-stream join state. Each pair is written to ``pairs`` by
    the batch that completes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: FlagRules = DEFAULT_RULES,
        within: timedelta = timedelta(seconds=60),
    ) -> None:
        if not timedelta(0) < within <= timedelta(days=1):
            raise ValueError("within must be positive and at most a day")
        super().__init__(spark, folder)
        self._rules = rules
        self._within = within
        self.pairs = BatchLog(spark, f"{folder}/pairs", _PAIR_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_breach = above_limit(self._rules)
        events_df = clean_logs(stream_df).filter(is_breach | is_suspect(self._rules))
        return events_df.select(*READING_KEYS, is_breach.alias("is_breach"))

    def take_in(self, batch_df: DataFrame, batch_id: int, txn: LoadTransaction) -> None:
        new_events_df = txn.append(
            _WARNING_EVENTS, batch_df.withColumn(BATCH_ID, lit(batch_id))
        )
        event_time = col("measured_at")
        steps = ceil(self._within / SLICE_DURATION)
        lookup_times = (
            event_time + self._within * step / steps
            for step in range(-steps, steps + 1)
        )
        events_df = txn.read_slices(
            _WARNING_EVENTS, collect_time_slices(new_events_df, *lookup_times)
        )
        suspects_df, breaches_df = (
            events_df.filter(col("is_breach") == (event_type == "breach")).select(
                *SERIES_KEYS,
                struct(event_time, BATCH_ID).alias(event_type),
                col("log_id").alias(f"{event_type}_log_id"),
            )
            for event_type in ("suspect", "breach")
        )
        pairs_df = (
            self._new_moment_pairs(suspects_df, breaches_df, batch_id)
            .join(suspects_df, [*SERIES_KEYS, "suspect"])
            .join(breaches_df, [*SERIES_KEYS, "breach"])
        )
        self.pairs.write(pairs_df, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read().drop(BATCH_ID)

    def _new_moment_pairs(
        self, suspects_df: DataFrame, breaches_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the pairs of suspect and breach timestamps completed by this batch.

        Joins distinct timestamps rather than readings, so a stuck clock costs only one comparison.
        """

        def bucket_timestamps(
            df: DataFrame, event_type: str, *bucket_offsets: int
        ) -> DataFrame:
            bucket = time_bucket(col(event_type)["measured_at"], self._within)
            buckets = explode(array(*(bucket + offset for offset in bucket_offsets)))
            return (
                df.select(*SERIES_KEYS, event_type)
                .distinct()
                .withColumn("cell", buckets)
            )

        def is_new(event_type: str) -> Column:
            return col(event_type)[BATCH_ID] == batch_id

        # A matching breach falls in the same time bucket as the suspect reading or in the next one.
        left_df = bucket_timestamps(suspects_df, "suspect", 0, 1)
        right_df = bucket_timestamps(breaches_df, "breach", 0)
        join_keys = [*SERIES_KEYS, "cell"]
        new_suspect_pairs_df = left_df.filter(is_new("suspect")).join(
            right_df, join_keys
        )
        new_breach_pairs_df = left_df.filter(~is_new("suspect")).join(
            right_df.filter(is_new("breach")), join_keys
        )
        lead_us = elapsed(col("suspect.measured_at"), col("breach.measured_at"))
        return (
            new_suspect_pairs_df.union(new_breach_pairs_df)
            .withColumn("lead_us", lead_us)
            .filter(col("lead_us").between(1, self._within // MICROSECOND))
        )
