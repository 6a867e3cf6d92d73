"""Replay a stored table through a streaming job to backfill its output or test it."""

from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame

from spikesieve.scratch import estimate_input_bytes, create_scratch_folder
from spikesieve.session import default_settings
from spikesieve.sources.files import Location
from spikesieve.sources.tables import BATCH_BYTES, stream_table
from spikesieve.streaming.job import StreamJob
from spikesieve.task_sizes import compute_task_count

MIN_BATCHES = 3
LOG_ARRIVAL_ORDER = ("received_at", "log_id")
FACT_ARRIVAL_ORDER = ("updated_at", "metric_pk")


def replay(
    job: StreamJob,
    df: DataFrame,
    *order_by: str,
    min_batches: int = MIN_BATCHES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream all rows through a job, unchanged and in the given order, and return its result.

    Rows are range-partitioned into batches of at most roughly ``batch_bytes`` of stored input. Each
    batch is moved into the job's source folder as files of bounded size, and the job resumes from
    its checkpoint to process it. End ``order_by`` with a unique key so that rows with the same
    arrival time can also be split.
    """
    if min_batches < 1 or batch_bytes < 1:
        raise ValueError("min_batches and batch_bytes must be positive")
    spark = df.sparkSession
    folder = Location(spark, create_scratch_folder(spark, "replay"))
    input_bytes = estimate_input_bytes(df) if df.inputFiles() else 0
    num_batches = max(min_batches, ceil(input_bytes / batch_bytes))
    num_files = num_batches * compute_task_count(spark, df.count() / num_batches)
    df.repartitionByRange(num_files, *order_by).write.parquet(f"{folder.path}/waiting")

    folder.make("arrived")
    # Read each batch in one trigger; the stream would otherwise split it by file age, out of order.
    stream_df = stream_table(spark, f"{folder.path}/arrived", df.schema, folder.size())
    # Adaptive query execution cannot coalesce stateful partitions, so use one per core.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    part_files = sorted(
        folder.matching("waiting/part-*"), key=lambda name: int(name.split("-")[1])
    )
    for start, end in pairwise(
        sorted({n * len(part_files) // num_batches for n in range(num_batches + 1)})
    ):
        for index in range(start, end):
            folder.move(part_files[index], f"arrived/{index}.parquet")
        with default_settings(spark, shuffle_conf):
            query = job.start(stream_df)
        query.awaitTermination()
    job.finish()
    return job.result()
