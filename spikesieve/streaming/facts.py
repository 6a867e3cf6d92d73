"""Streaming jobs that update the fact table and propagate new facts downstream."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    struct,
    to_json,
)
from pyspark.sql.types import LongType, StringType, StructType

from spikesieve.operators.dashboard import (
    FILTERS,
    aggregate_view_kpis,
    explode_by_view,
    aggregate_metric_deltas,
    aggregate_metrics,
    compute_view_kpis,
)
from spikesieve.operators.facts import select_valid_facts, select_rejected_groups
from spikesieve.plans.backfill import rebuilt_groups
from spikesieve.plans.fact_load import screened
from spikesieve.rules import DEFAULT_COSTS, DEFAULT_RULES, CostModel, FlagRules
from spikesieve.schemas import (
    FACT_GRAIN,
    FACT_MEASURES,
    FACT_SCHEMA,
    SERIES_KEYS,
    extend_schema,
)
from spikesieve.session import run_concurrently
from spikesieve.sources.batch_log import BATCH_ID, BatchLog
from spikesieve.sources.fact_table import FactTable
from spikesieve.sources.landing_table import LandingTable
from spikesieve.sources.tables import read_folders
from spikesieve.sources.versions import (
    DataSet,
    LoadTransaction,
    VersionedFolder,
    collect_time_slices,
)
from spikesieve.streaming.job import STREAM_RETAINED_VERSIONS, StreamJob

# Maps each outbox route to the flag count column that triggers it.
ROUTES = {"alert": "is_true_anomaly_triggered", "review": "is_fn_suspect_flagged"}

_MESSAGE_SCHEMA = extend_schema(
    StructType(
        [FACT_SCHEMA[name] for name in ("metric_pk", "window_timestamp", *SERIES_KEYS)]
    ),
    flagged_readings=LongType(),
    payload=StringType(),
)
_SENT_MESSAGES = DataSet(
    "sent",
    extend_schema(_MESSAGE_SCHEMA, lot_id=StringType(), route=StringType()),
    "window_timestamp",
)
_SENT_COUNTS = {"alert": "alerts_sent", "review": "reviews_sent"}


class FactUpdater(StreamJob):
    """Incrementally updates ``facts`` to match a full rebuild, no matter how late logs arrive.

    Each batch is appended to ``landing``. Only the affected minutes are recomputed, and only their
    hourly partitions are rewritten. The upsert refreshes all columns and deletes any group that
    now fails validation.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: FlagRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder)
        self._rules = rules
        self.landing = LandingTable(
            spark, f"{folder}/landing", STREAM_RETAINED_VERSIONS
        )
        self.table = FactTable(spark, f"{folder}/facts")
        self.table.create_if_absent(hourly=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.landing.add_stream_batch(batch, batch_id)
        quarantine_path = f"{self.folder}/quarantine/{BATCH_ID}={batch_id}"
        with (
            rebuilt_groups(self.landing, batch, self._rules) as rebuilt,
            screened(batch, rebuilt, quarantine_path) as groups,
        ):
            self.table.upsert(
                select_valid_facts(groups),
                FACT_SCHEMA.names,
                select_rejected_groups(groups),
            )

    def result(self) -> DataFrame:
        return self.table.read()


class AlertOutbox(StreamJob):
    """Writes one message per new flagged fact to each matching route, ``alert`` or ``review``.

    This job only writes the outbox; a separate process forwards messages to the factory system.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.routes = {
            name: BatchLog(spark, f"{folder}/{name}", _MESSAGE_SCHEMA)
            for name in ROUTES
        }

    def transform(self, stream: DataFrame) -> DataFrame:
        payload = to_json(
            struct("metric_pk", *FACT_GRAIN, *FACT_MEASURES, *ROUTES.values())
        )
        counts_by_route = map_from_arrays(lit(list(ROUTES)), array(*ROUTES.values()))
        return (
            stream.filter(greatest(*ROUTES.values()) > 0)
            .withColumn("payload", payload)
            .select("*", explode(counts_by_route).alias("route", "flagged_readings"))
            .filter(col("flagged_readings") > 0)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_tasks = (
            partial(sink.write, batch.filter(col("route") == route), batch_id)
            for route, sink in self.routes.items()
        )
        run_concurrently(self.spark, *write_tasks)

    def result(self) -> DataFrame:
        route_dfs = (
            sink.read().select(lit(route).alias("route"), *_MESSAGE_SCHEMA.names)
            for route, sink in self.routes.items()
        )
        return reduce(DataFrame.union, route_dfs)


class KpiUpdater(StreamJob):
    """Writes the KPIs of all dashboard views to ``key_figures`` after each batch of new facts.

    The aggregation state is one row of running totals per view.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        views: DataFrame,
        costs: CostModel = DEFAULT_COSTS,
    ) -> None:
        super().__init__(spark, folder)
        self._views = views
        self._costs = costs
        self._zeros = compute_view_kpis(
            read_folders(spark, FACT_SCHEMA, []), views, costs
        )
        self.figures = BatchLog(spark, f"{folder}/key_figures", self._zeros.schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return aggregate_metrics(explode_by_view(stream, self._views), "view_id")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.figures.write(
            aggregate_view_kpis(batch, self._views, self._costs), batch_id
        )

    def result(self) -> DataFrame:
        latest = self.figures.batch_ids()[-1:]
        return self.figures.read(latest).drop(BATCH_ID) if latest else self._zeros


class FactChangeConsumer(StreamJob):
    """Consumes a fact table's change feed to keep the outbox and KPIs in sync.

    It reads the table's ``version_stream`` and applies each committed version in order. An updated
    fact is counted once, with its latest values, so KPIs can decrease. Each fact produces one
    message per route, when that route's count first becomes positive. Both outputs use the table
    version as their ``batch_id``.
    """

    def __init__(
        self,
        table: FactTable,
        folder: str,
        views: DataFrame,
        costs: CostModel = DEFAULT_COSTS,
    ) -> None:
        super().__init__(table.spark, folder)
        self._table = table
        self._views = views
        self._costs = costs
        initial_kpis = compute_view_kpis(
            read_folders(self.spark, FACT_SCHEMA, []), views, costs
        )
        self._zeros = initial_kpis.withColumns(
            dict.fromkeys(_SENT_COUNTS.values(), lit(0).cast("long"))
        )
        self.figures = BatchLog(
            self.spark, f"{folder}/dashboard/key_figures", self._zeros.schema
        )
        self.outbox = AlertOutbox(self.spark, f"{folder}/outbox")
        self.memory = VersionedFolder(
            self.spark, f"{folder}/memory", STREAM_RETAINED_VERSIONS
        )

    def catch_up(self, trigger_interval: str | None = None) -> None:
        """Apply all committed versions, and keep polling if ``trigger_interval`` is set."""
        self.start(self._table.version_stream(), trigger_interval).awaitTermination()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (latest_version,) = batch.agg(F.max("version")).first()
        for version in range(self._applied() + 1, latest_version + 1):
            with self.memory.load() as txn:
                self._apply(version, txn)
                txn.notes["applied"] = version

    def result(self) -> DataFrame:
        """Return the current KPIs and cumulative sent message counts for each view."""
        applied_version = self._applied()
        return (
            self.figures.read([applied_version]).drop(BATCH_ID)
            if applied_version >= 0
            else self._zeros
        )

    def _applied(self) -> int:
        return self.memory.current().notes.get("applied", -1)

    def _apply(self, version: int, txn: LoadTransaction) -> None:
        changes = self._table.changes(version)
        candidates = self.outbox.transform(changes.select("new.*"))
        sent_messages = txn.read_slices(
            _SENT_MESSAGES, collect_time_slices(candidates, col("window_timestamp"))
        )
        new_messages = txn.append(
            _SENT_MESSAGES,
            candidates.join(sent_messages, ["metric_pk", "route"], "anti"),
        )
        self.outbox.write_batch(new_messages, version)

        count_exprs = (
            count_if(col("route") == route).alias(name)
            for route, name in _SENT_COUNTS.items()
        )
        deltas = aggregate_metric_deltas(changes, *FILTERS).unionByName(
            new_messages.groupBy(*FILTERS).agg(*count_exprs), allowMissingColumns=True
        )
        partial_sums = explode_by_view(deltas, self._views).unionByName(
            self.result(), allowMissingColumns=True
        )
        kpis = aggregate_view_kpis(
            partial_sums, self._views, self._costs, *_SENT_COUNTS.values()
        )
        self.figures.write(kpis, version)
