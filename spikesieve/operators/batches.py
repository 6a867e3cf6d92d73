"""Iterate over groups in sorted Arrow batches without loading a whole group into memory."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Yield the key values and slices of each run of equal keys. No slice exceeds one batch."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = {0}.union(
                *(pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in keys)
            )
            yield from (batch[start:end] for start, end in pairwise(sorted(ends)))

    return groupby(
        iter_slices(), lambda batch: {key: batch[key][0].as_py() for key in keys}
    )
