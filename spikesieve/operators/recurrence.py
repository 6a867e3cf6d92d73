"""Evaluate recurrences over series that are too long for a single task.

Each step of a recurrence depends on the previous step's state, which window functions cannot
express. Chunks are processed with a parallel scan: each is first reduced to a small *summary* of
its state transition. A pass over the summaries then computes the initial state from which each
chunk is evaluated. Chunks are only passed to Python as streams of Arrow batches.
"""

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from spikesieve.operators.batches import iter_sorted_groups
from spikesieve.operators.chunks import CHUNK, IS_OWNED, SeriesChunks
from spikesieve.scratch import materialize

# Null on data rows. One extra row per chunk stores its summary here, and later its initial state.
_CARRIED = "_carried"


class Recurrence(ABC):
    """A computation that passes state from each value of a series to the next."""

    initial_state: Any
    output_schema: StructType

    @abstractmethod
    def run(
        self, values: np.ndarray, state: Any
    ) -> tuple[np.ndarray, list[np.ndarray], Any]:
        """Return the indices that produce output, their output columns, and the final state."""

    @abstractmethod
    def summarise(self, values: np.ndarray) -> tuple:
        """Reduce values to a bounded-size summary that ``advance`` can use in their place."""

    @abstractmethod
    def combine(self, first: tuple, second: tuple) -> tuple:
        """Merge the summaries of two consecutive segments."""

    @abstractmethod
    def advance(self, summary: tuple, state: Any) -> Any:
        """Return the state after the summarised values. The summary is passed as a plain tuple."""


def run_recurrence(
    chunks: SeriesChunks,
    df: DataFrame,
    value: Column,
    recurrence: Recurrence,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Run a recurrence over the non-null values of each series. ``df`` is evaluated once.

    Args:
        df: ``chunks.rows``, with any additional columns that ``value`` needs.

    Returns:
        The keys, order columns, ``extra_cols`` and output columns of each row that produces output.
    """
    base_cols = [*chunks.keys, *chunks.order, *extra_cols]
    chunk_keys = chunks.chunk_keys
    inputs = (
        df.sortWithinPartitions(*chunks.window_keys, *chunks.order)
        .filter(col(IS_OWNED))
        .select(
            *base_cols,
            CHUNK,
            value.alias("value"),
            lit(None).cast("binary").alias(_CARRIED),
        )
    )
    if chunks.is_cut:
        staged = materialize(
            _append_chunk_summaries(inputs, chunk_keys, recurrence), "recurrence"
        )
        is_summary = col(_CARRIED).isNotNull()
        initial_states = _compute_initial_states(
            staged.filter(is_summary), chunks.keys, recurrence
        )
        inputs = (
            staged.filter(~is_summary).union(initial_states).repartition(*chunk_keys)
        )
        # The initial state row has nulls in the order columns, so it sorts first in its chunk.
        inputs = inputs.sortWithinPartitions(
            xxhash64(*chunk_keys), *chunk_keys, *chunks.order
        )
    schema = StructType(
        inputs.select(*base_cols).schema.fields + recurrence.output_schema.fields
    )

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk_batches in iter_sorted_groups(batches, chunk_keys):
            state = recurrence.initial_state
            for batch in chunk_batches:
                if pickled_state := batch[_CARRIED][0].as_py():
                    state = pickle.loads(pickled_state)
                if batch := _drop_null_values(batch):
                    indices, outputs, state = recurrence.run(
                        batch["value"].to_numpy(), state
                    )
                    columns = batch.select(base_cols).take(indices).columns
                    yield pa.record_batch([*columns, *outputs], schema.names)

    return inputs.mapInArrow(process_chunks, schema)


def _drop_null_values(piece: pa.RecordBatch) -> pa.RecordBatch:
    return piece.filter(piece["value"].is_valid())


def _append_chunk_summaries(
    inputs: DataFrame, chunk_keys: list[str], recurrence: Recurrence
) -> DataFrame:
    """Pass through rows with non-null values and append a summary row after each chunk."""

    def summarise_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_values, chunk_batches in iter_sorted_groups(batches, chunk_keys):
            summary = None
            for batch in filter(len, map(_drop_null_values, chunk_batches)):
                partial = recurrence.summarise(batch["value"].to_numpy())
                summary = (
                    partial if summary is None else recurrence.combine(summary, partial)
                )
                batch = pa.record_batch(batch.columns, batch.column_names)
                yield batch
            if summary is not None:
                summary_row = key_values | {_CARRIED: pickle.dumps(tuple(summary))}
                yield pa.RecordBatch.from_pylist([summary_row], batch.schema)

    return inputs.mapInArrow(summarise_chunks, inputs.schema.toNullable())


def _compute_initial_states(
    summaries: DataFrame, keys: list[str], recurrence: Recurrence
) -> DataFrame:
    """Replace each chunk's summary with the state after all preceding chunks of its series."""

    def propagate_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, series_batches in iter_sorted_groups(batches, keys):
            state = recurrence.initial_state
            for batch in series_batches:
                initial_states = []
                for summary in batch[_CARRIED]:
                    initial_states.append(pickle.dumps(state))
                    state = recurrence.advance(pickle.loads(summary.as_py()), state)
                yield batch.drop_columns(_CARRIED).append_column(
                    _CARRIED, pa.array(initial_states)
                )

    sorted_summaries = summaries.repartition(*keys).sortWithinPartitions(*keys, CHUNK)
    return sorted_summaries.mapInArrow(propagate_state, summaries.schema)
