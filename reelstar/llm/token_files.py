"""Read and write a corpus as compressed token ids, in files range-partitioned by `doc_id`.

Parquet is the container format, so writes use Spark's commit protocol on any file system.
Each row holds one `range_coder` block of whole documents, their ids and lengths, the file index,
and the block's token offset within that file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstar.llm import tokenizing
from reelstar.llm.arrays import to_binary_array, lengths_to_offsets
from reelstar.llm.batches import split_text_batches
from reelstar.llm.corpus import document_texts, partition_offsets
from reelstar.llm.range_coder import CorruptBlockError, decode_block, encode_block
from reelstar.operators.sizing import partitions_for
from reelstar.operators.tasks import Batches, map_batches

BLOCK_IDS = 2 * 1024**2

BLOCK_SCHEMA = (
    "file bigint, ids_before bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block binary"
)

# Blocks are large and already compressed, so limit each row group to a few of them.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 1024**2),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write each document's token ids, followed by `end_id`, to the new directory `path`.

    A block ends with the first document that brings it to `block_ids` tokens, so a very long
    document produces a larger block. Null or empty text is stored as just `end_id`. Empty input
    produces a directory that reads back as no rows.

    Rows with a null id are dropped and the rest are deduplicated by id. Other columns are ignored.
    """

    def encode_partition(batches: Batches) -> Batches:
        token_offset = 0
        for doc_ids, lengths, ids in _blocks(
            batches, tokenizer_path, end_id, block_ids
        ):
            yield pa.record_batch(
                {
                    "file": [TaskContext.get().partitionId()],
                    "ids_before": [token_offset],
                    "n_ids": [len(ids)],
                    "doc_ids": [doc_ids],
                    "lengths": [lengths],
                    "block": [encode_block(ids)],
                }
            )
            token_offset += len(ids)

    partitioned = document_texts(docs).repartitionByRange(
        partitions_for(docs), "doc_id"
    )
    blocks = map_batches(
        partitioned.sortWithinPartitions("doc_id"), encode_partition, BLOCK_SCHEMA
    )
    blocks.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    file_offsets = np.array(partition_offsets(blocks, col("file"), col("n_ids")))

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for file_index, token_offset, _, doc_ids, lengths, block in zip(
                *batch.columns
            ):
                ids = decode_block(block.as_py())
                doc_offsets = lengths_to_offsets(lengths.values.to_numpy())
                if doc_offsets[-1] != len(ids):
                    raise CorruptBlockError(
                        "the documents of a token block do not add up to its ids"
                    )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": file_offsets[file_index.as_py()]
                        + token_offset.as_py()
                        + doc_offsets[:-1],
                        "n_tokens": lengths.values,
                        "ids": to_binary_array(ids, doc_offsets),
                    }
                )

    return map_batches(
        blocks,
        decode_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _blocks(
    batches: Batches, tokenizer_path: str, end_id: int, block_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, document lengths and token ids of each block."""
    doc_ids = lengths = np.zeros(0, np.int64)
    ids = np.zeros(0, tokenizing.ID_TYPE)
    for batch in split_text_batches(batches, tokenizing.BATCH_BYTES):
        new_ids, doc_offsets = tokenizing.encoder_for(tokenizer_path).encode(
            batch["text"], end_id
        )
        doc_ids = np.append(doc_ids, batch["doc_id"].to_numpy())
        lengths = np.append(lengths, np.diff(doc_offsets))
        ids = np.append(ids, new_ids)
        while len(ids) >= block_ids:
            n_docs = np.searchsorted(lengths_to_offsets(lengths), block_ids)
            n_ids = lengths[:n_docs].sum()
            yield doc_ids[:n_docs], lengths[:n_docs], ids[:n_ids]
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            ids = ids[n_ids:]
    if len(ids):
        yield doc_ids, lengths, ids
