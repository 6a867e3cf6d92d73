"""Queries that replay stored tables through the streaming jobs and return their output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spikesieve.operators.cleaning import clean_logs
from spikesieve.operators.facts import select_valid_facts, build_minute_groups
from spikesieve.queries.inputs import (
    copy_fact_table,
    prepare_delivery,
    enlarged_logs_of,
    get_stored_facts,
    logs_of,
    get_dashboard_views,
)
from spikesieve.scratch import materialize, create_scratch_folder
from spikesieve.sources.csv_files import stream_lines
from spikesieve.sources.files import Location
from spikesieve.sources.tables import BATCH_BYTES, LATE_LOGS, read_table
from spikesieve.streaming.facts import (
    AlertOutbox,
    FactChangeConsumer,
    FactUpdater,
    KpiUpdater,
)
from spikesieve.streaming.flags import ReadingFlagger
from spikesieve.streaming.landing import CsvLandingJob, ResendFilter
from spikesieve.streaming.monitors import (
    ChannelSessions,
    MinuteSignals,
    SuspectEscalation,
)
from spikesieve.streaming.replay import (
    FACT_ARRIVAL_ORDER,
    LOG_ARRIVAL_ORDER,
    MIN_BATCHES,
    replay,
)


def stream_csv_landing(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Ingest the delivered CSV files in multiple micro-batches of at most ``batch_bytes``."""
    source = prepare_delivery(spark, data_dir)
    batch_bytes = min(batch_bytes, Location(spark, source).size() // MIN_BATCHES + 1)
    job = CsvLandingJob(spark, create_scratch_folder(spark, "csv-landing"))
    job.start(stream_lines(spark, source, batch_bytes)).awaitTermination()
    return job.result()


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retries and re-sent rows in the stream of landed and late logs."""
    job = ResendFilter(spark, create_scratch_folder(spark, "resend-filter"))
    logs = logs_of(spark, data_dir).unionByName(read_table(spark, data_dir, LATE_LOGS))
    return replay(job, logs, *LOG_ARRIVAL_ORDER)


def stream_reading_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag streaming readings, allowing ten minutes for late data."""
    job = ReadingFlagger(spark, create_scratch_folder(spark, "flagger"))
    return replay(job, logs_of(spark, data_dir), *LOG_ARRIVAL_ORDER)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the minute fact table from the log stream, including late rows."""
    job = FactUpdater(spark, create_scratch_folder(spark, "fact-updater"))
    return replay(job, logs_of(spark, data_dir), *LOG_ARRIVAL_ORDER).drop("updated_at")


def stream_minute_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming signal quality metrics per channel and minute."""
    job = MinuteSignals(spark, create_scratch_folder(spark, "minute-signals"))
    return replay(job, logs_of(spark, data_dir), *LOG_ARRIVAL_ORDER)


def stream_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each channel's stream into test runs, splitting on gaps over 30 seconds."""
    job = ChannelSessions(spark, create_scratch_folder(spark, "sessions"))
    return replay(job, logs_of(spark, data_dir), *LOG_ARRIVAL_ORDER)


def stream_suspect_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalate streaming suspect readings whose channel exceeds the limit within a minute."""
    job = SuspectEscalation(spark, create_scratch_folder(spark, "escalation"))
    return replay(job, logs_of(spark, data_dir), *LOG_ARRIVAL_ORDER)


def stream_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each flagged fact once to the alert outbox and once to the review queue."""
    job = AlertOutbox(spark, create_scratch_folder(spark, "outbox"))
    return replay(job, get_stored_facts(spark, data_dir), *FACT_ARRIVAL_ORDER)


def stream_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the KPIs of each saved dashboard view as facts arrive."""
    job = KpiUpdater(
        spark,
        create_scratch_folder(spark, "key-figures"),
        get_dashboard_views(spark, data_dir),
    )
    return replay(job, get_stored_facts(spark, data_dir), *FACT_ARRIVAL_ORDER)


def stream_upsert_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the fact table's change feed and return a KPI snapshot after each load.

    Loads: 0 is the stored table, 1 the landed logs, 2 the landed and late logs, and 3 a rerun of 2.
    """
    table = copy_fact_table(spark, data_dir)
    consumer = FactChangeConsumer(
        table,
        create_scratch_folder(spark, "follower"),
        get_dashboard_views(spark, data_dir),
    )
    landed_facts, combined_facts = (
        materialize(
            select_valid_facts(
                build_minute_groups(clean_logs(read_logs(spark, data_dir)))
            ),
            "load",
        )
        for read_logs in (logs_of, enlarged_logs_of)
    )
    kpi_snapshots = []
    for load_no, facts in enumerate(
        [None, landed_facts, combined_facts, combined_facts]
    ):
        if facts is not None:
            table.upsert(facts)
        consumer.catch_up()
        kpi_snapshots.append(
            consumer.result().select(lit(load_no).alias("load_no"), "*")
        )
    return reduce(DataFrame.union, kpi_snapshots)
