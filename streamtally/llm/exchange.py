"""Shuffles of very many small records, as one compressed row per sender and receiving part.

A row of its own for each fingerprint would cost several times the fingerprint's size.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from streamtally.llm.arrays import lengths_to_offsets, run_offsets

SHUFFLE_BLOCK_SCHEMA = "part int, size int, payload binary"


def serialize_blocks(records: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """One row for each part, holding the structured records that are addressed to it, column by column."""
    order = np.argsort(parts, kind="stable")
    columns = [records[name][order] for name in records.dtype.names]
    parts = parts[order]
    offsets = run_offsets(parts)
    codec = pa.Codec("zstd", 1)
    payloads = [
        codec.compress(
            b"".join(column[start:end].tobytes() for column in columns), asbytes=True
        )
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {
            "part": parts[offsets[:-1]].astype(np.int32),
            "size": np.diff(offsets).astype(np.int32),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def deserialize_blocks(parcels: pa.Table, dtype: np.dtype) -> np.ndarray:
    """The records in parcels."""
    offsets = lengths_to_offsets(parcels["size"].to_numpy())
    codec = pa.Codec("zstd")
    records = np.empty(offsets[-1], dtype)
    for (start, end), payload in zip(
        pairwise(offsets.tolist()), parcels["payload"], strict=True
    ):
        packed = codec.decompress(payload.as_buffer(), (end - start) * dtype.itemsize)
        for name, (kind, offset) in dtype.fields.items():
            records[name][start:end] = np.frombuffer(
                packed, kind, end - start, offset * (end - start)
            )
    return records


def hash_to_partition(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Spread 64-bit hashes evenly over parts, by their upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def group_by_partition(rows: DataFrame, parts: int) -> GroupedData:
    """Rows grouped by their ``part``, with a task for each."""
    return rows.repartitionById(parts, "part").groupBy("part")
