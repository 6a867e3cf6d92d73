"""Command-line interface with one subcommand per job. Function parameters become CLI options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, is_dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spikesieve.analysis import line_stops
from spikesieve.analysis.load_checks import FACTS_NAME, LANDING_NAME
from spikesieve.learning import early_warning, labelling, operating_modes
from spikesieve.operators.cleaning import clean_logs
from spikesieve.operators.scoring import flag_readings
from spikesieve.plans import backfill as late_batches
from spikesieve.plans import end_to_end, exports, fact_load
from spikesieve.plans import refresh as dashboard
from spikesieve.plans.archive import read_logs_with_context
from spikesieve.plans.landing import load_landing
from spikesieve.queries.catalogue import get_all_queries
from spikesieve.rules import CostModel, FlagRules
from spikesieve.schemas import FACT_SCHEMA, LOG_SCHEMA
from spikesieve.session import create_local_session
from spikesieve.sources.claims import ConcurrentLoadError
from spikesieve.sources.csv_files import stream_lines
from spikesieve.sources.fact_table import FactTable, read_facts
from spikesieve.sources.files import (
    MissingSourceError,
    require_disjoint_paths,
    require_source,
)
from spikesieve.sources.landing_table import LandingTable, read_landing
from spikesieve.sources.tables import BATCH_BYTES, replace_table, stream_table
from spikesieve.sources.versions import VersionedFolder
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
from spikesieve.streaming.replay import LOG_ARRIVAL_ORDER, replay

logger = logging.getLogger(__name__)

_LOG_STREAMS = {
    "resends": lambda spark, folder, _: ResendFilter(spark, folder),
    "flags": ReadingFlagger,
    "facts": FactUpdater,
    "signals": MinuteSignals,
    "sessions": lambda spark, folder, _: ChannelSessions(spark, folder),
    "escalations": SuspectEscalation,
}
_MODELS = {
    "labels": labelling.label_latest_readings,
    "warnings": early_warning.warn_of_failures,
    "modes": operating_modes.cluster_facts,
}
_MAX_DISPLAY_ROWS = 50
_USER_ERRORS = (
    ConcurrentLoadError,
    MissingSourceError,
    dashboard.UnreadableFactsError,
    ValueError,
)


def land(spark: SparkSession, source: str, landing: str, quarantine: str) -> None:
    """Load CSV files into a landing table, overwriting its contents."""
    load_landing(spark, source, landing, quarantine)


def load_facts(
    spark: SparkSession, landing: str, facts: str, quarantine: str, rules: FlagRules
) -> None:
    """Compute minute facts from a landing table and upsert them into the fact table."""
    require_disjoint_paths(spark, landing, facts, quarantine)
    require_source(spark, landing)
    landing_table = LandingTable(spark, landing)
    fact_table = FactTable(spark, facts)
    fact_load.load_facts(
        read_logs_with_context(landing_table),
        fact_table,
        quarantine,
        rules,
        landing_table.cutoff(),
    )


def run(
    spark: SparkSession,
    source: str,
    landing: str,
    facts: str,
    quarantine: str,
    rules: FlagRules,
    costs: CostModel,
) -> DataFrame:
    """Ingest CSV files, upsert their facts and show the KPIs per machine."""
    fact_table = FactTable(spark, facts)
    return end_to_end.process_delivery(
        spark, source, landing, fact_table, quarantine, rules, costs
    )


def backfill(
    spark: SparkSession,
    batch: str,
    landing: str,
    facts: str,
    quarantine: str,
    rules: FlagRules,
) -> None:
    """Add a Parquet batch of logs with IDs to a landing table and update the affected facts."""
    require_disjoint_paths(spark, batch, landing, facts, quarantine)
    landing_table = LandingTable(spark, landing)
    fact_table = FactTable(spark, facts)
    late_batches.backfill(
        read_landing(spark, batch), landing_table, fact_table, quarantine, rules
    )


def archive(
    spark: SparkSession, landing: str, cutoff: datetime, rules: FlagRules
) -> None:
    """Archive logs older than a cutoff without changing the flags of the remaining logs."""
    require_source(spark, landing)
    LandingTable(spark, landing).archive(cutoff, rules.preceding_rows)


def unused(spark: SparkSession, table: str) -> None:
    """Print the folders of a table that are no longer referenced by its latest load."""
    require_source(spark, table)
    for folder in VersionedFolder(spark, table).unused_folders():
        print(folder)


def recompute(
    spark: SparkSession, landing: str, target: str, quarantine: str, rules: FlagRules
) -> None:
    """Recompute facts with revised rules into a separate table, alongside the baseline counts."""
    require_disjoint_paths(spark, landing, target, quarantine)
    fact_load.recompute_facts(read_landing(spark, landing), target, quarantine, rules)


def adopt(spark: SparkSession, source: str, facts: str) -> None:
    """Create a fact table from an external Parquet export."""
    FactTable(spark, facts).adopt(read_facts(spark, source))


def refresh(
    spark: SparkSession, facts: str, views: str, target: str, costs: CostModel
) -> DataFrame:
    """Write the dashboard datasets for all saved views and show their KPIs."""
    require_disjoint_paths(spark, facts, views, target)
    saved_views = spark.read.parquet(views)
    return dashboard.refresh_dashboard(spark, facts, saved_views, target, costs)[
        "key_figures"
    ]


def figures(
    spark: SparkSession,
    facts: str,
    costs: CostModel,
    machine: str | None = None,
    lot: str | None = None,
) -> DataFrame:
    """Show the KPIs of the fact table, optionally filtered by machine, lot or both."""
    stored_facts = dashboard.open_facts(spark, facts)
    return dashboard.build_dashboard_page(stored_facts, machine, lot, costs)[
        "key_figures"
    ]


def page(
    spark: SparkSession,
    facts: str,
    target: str,
    costs: CostModel,
    machine: str | None = None,
    lot: str | None = None,
) -> DataFrame:
    """Write a dashboard page (KPIs, trend and lists) for any machine and lot, and show its KPIs."""
    require_disjoint_paths(spark, facts, target)
    datasets = dashboard.build_dashboard_page(
        dashboard.open_facts(spark, facts), machine, lot, costs
    )
    return dashboard.write_datasets(spark, datasets, target)["key_figures"]


def sql(
    spark: SparkSession, text: str, facts: str | None = None, landing: str | None = None
) -> DataFrame:
    """Run SQL against the latest completed loads, registered as views "facts" and "landing"."""
    if facts is not None:
        read_facts(spark, facts).createOrReplaceTempView(FACTS_NAME)
    if landing is not None:
        read_landing(spark, landing).createOrReplaceTempView(LANDING_NAME)
    return spark.sql(text)


def stops(
    spark: SparkSession,
    landing: str,
    target: str,
    rules: FlagRules,
    costs: CostModel,
    stop_seconds: int = int(line_stops.STOP_LENGTH.total_seconds()),
) -> DataFrame:
    """Write the simulated stops for the static limit and the flag rules, and show their cost."""
    require_disjoint_paths(spark, landing, target)
    flagged = flag_readings(clean_logs(read_landing(spark, landing)), rules)
    flagged_with_ids = flagged.withColumnRenamed("line_id", "log_id")
    simulated_stops = line_stops.replay_stops(
        flagged_with_ids, timedelta(seconds=stop_seconds), rules
    )
    return line_stops.compute_stop_costs(replace_table(simulated_stops, target), costs)


def train(spark: SparkSession, model: str, source: str, target: str) -> DataFrame:
    """Fit a model on logs with IDs (facts for "modes"), save it with its report, and apply it."""
    require_disjoint_paths(spark, source, target)
    if model == "modes":
        return _MODELS[model](read_facts(spark, source), target)
    return _MODELS[model](clean_logs(read_landing(spark, source)), target)


def lookup(
    spark: SparkSession, facts: str, machine: str, start: datetime, end: datetime
) -> DataFrame:
    """Show one machine's facts from start (inclusive) to end (exclusive)."""
    return FactTable(spark, facts).lookup(machine, start, end)


def export_logs(spark: SparkSession, landing: str, target: str) -> None:
    """Export a landing table as CSV files in the loader's input format."""
    require_disjoint_paths(spark, landing, target)
    exports.export_logs(read_landing(spark, landing), target)


def snapshot(spark: SparkSession, facts: str, target: str) -> DataFrame:
    """Export the fact table as verified CSV files and show the control totals."""
    require_disjoint_paths(spark, facts, target)
    return exports.export_snapshot(read_facts(spark, facts), target)


def stream_csv(
    spark: SparkSession,
    source: str,
    target: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Ingest CSV files as they arrive in a folder."""
    require_disjoint_paths(spark, source, target)
    lines = stream_lines(spark, source, batch_bytes)
    CsvLandingJob(spark, target).start(lines, every).awaitTermination()


def stream_logs(
    spark: SparkSession,
    job: str,
    source: str,
    target: str,
    rules: FlagRules,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Run a streaming job on Parquet files of logs with IDs as they arrive in a folder."""
    require_disjoint_paths(spark, source, target)
    logs = stream_table(spark, source, LOG_SCHEMA, batch_bytes)
    _LOG_STREAMS[job](spark, target, rules).start(logs, every).awaitTermination()


def replay_logs(
    spark: SparkSession,
    job: str,
    landing: str,
    target: str,
    rules: FlagRules,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay a stored table of logs with IDs through a streaming job in arrival order."""
    require_disjoint_paths(spark, landing, target)
    logs = read_landing(spark, landing)
    streaming_job = _LOG_STREAMS[job](spark, target, rules)
    return replay(streaming_job, logs, *LOG_ARRIVAL_ORDER, batch_bytes=batch_bytes)


def stream_result(
    spark: SparkSession, job: str, target: str, rules: FlagRules
) -> DataFrame:
    """Show the current output of a log streaming job."""
    require_source(spark, target)
    return _LOG_STREAMS[job](spark, target, rules).result()


def stream_facts(
    spark: SparkSession,
    source: str,
    views: str,
    target: str,
    costs: CostModel,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Update the alert outbox and KPIs from a fact table or from incoming fact files."""
    require_disjoint_paths(spark, source, views, target)
    fact_table = FactTable(spark, source)
    if fact_table.exists():
        FactChangeConsumer(
            fact_table, target, spark.read.parquet(views), costs
        ).catch_up(every)
        return
    require_source(spark, f"{source}/[^_.]*")
    facts = stream_table(spark, source, FACT_SCHEMA, batch_bytes)
    jobs = [
        AlertOutbox(spark, f"{target}/outbox"),
        KpiUpdater(spark, f"{target}/dashboard", spark.read.parquet(views), costs),
    ]
    streams = [job.start(facts, every) for job in jobs]
    while any(stream.isActive for stream in streams):
        for stream in streams:
            stream.awaitTermination(1)
    for stream in streams:
        stream.awaitTermination()


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a predefined query on a data folder."""
    return get_all_queries()[name](spark, data)


_COMMANDS = (
    land,
    load_facts,
    run,
    backfill,
    archive,
    unused,
    recompute,
    adopt,
    refresh,
    figures,
    page,
    sql,
    stops,
    train,
    lookup,
    export_logs,
    snapshot,
    stream_csv,
    stream_logs,
    replay_logs,
    stream_result,
    stream_facts,
    query,
)


def _get_command_options(command) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spikesieve")
    parser.add_argument(
        "--local", metavar="CORES", help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    choices = {
        "job": list(_LOG_STREAMS),
        "model": list(_MODELS),
        "name": sorted(get_all_queries()),
    }
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        if inspect.signature(command).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write all rows to a new Parquet folder"
            )
        for option in _get_command_options(command):
            if is_dataclass(option.annotation):
                for field in fields(option.annotation):
                    subparser.add_argument(
                        _to_cli_flag(field.name),
                        type=field.type,
                        default=field.default,
                        help="default: %(default)s",
                    )
            else:
                subparser.add_argument(
                    _to_cli_flag(option.name),
                    type={int: int, datetime: datetime.fromisoformat}.get(
                        option.annotation, str
                    ),
                    choices=choices.get(option.name),
                    metavar=option.name.upper(),
                    help="one of: %(choices)s" if option.name in choices else None,
                    required=option.default is option.empty,
                    default=option.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    def resolve_option(option: inspect.Parameter):
        option_type = option.annotation
        if is_dataclass(option_type):
            return option_type(
                **{field.name: args[field.name] for field in fields(option_type)}
            )
        return args[option.name]

    try:
        option_values = [
            resolve_option(option) for option in _get_command_options(args["command"])
        ]
        cores = args["local"]
        spark = (
            create_local_session(cores) if cores else SparkSession.builder.getOrCreate()
        )
        result = args["command"](spark, *option_values)
    except _USER_ERRORS as error:
        logger.error("%s", error)
        return 1
    if args.get("output"):
        result.write.parquet(args["output"])
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
