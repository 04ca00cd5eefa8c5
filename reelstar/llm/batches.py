"""Batches of whole documents with a bounded amount of text, for the work inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelstar.llm.arrays import lengths_to_offsets, run_start_mask
from reelstar.operators.tasks import Batches, map_batches

# The text worked on at once. Its working arrays take some tens of times as much memory.
BATCH_BYTES = 1024**2


def map_texts(
    docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Run `work` on batches of whole documents that hold about `BATCH_BYTES` of text."""
    return map_batches(
        docs, lambda batches: map(work, split_text_batches(batches)), schema
    )


def split_text_batches(
    batches: Batches, n_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that exceed `n_bytes` of `text` by less than one document."""
    for batch in batches:
        bytes_before = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        starts = np.flatnonzero(run_start_mask(bytes_before // n_bytes))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
