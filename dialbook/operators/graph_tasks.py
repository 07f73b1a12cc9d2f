"""Per-partition graph functions that run on executors. Imports nothing from this package."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

# A task processes a chunk once it has buffered this many batches or bytes, whichever comes first.
_MAX_CHUNK_BATCHES = 200
_MAX_CHUNK_BYTES = 8 * 2**20


def merge_connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its component within each chunk of edges.

    Node IDs stay in Arrow; as Python strings they would take several times the memory.
    """
    while chunk := _read_next_chunk(batches):
        encoded = _concat_endpoints(chunk, "a", "b").dictionary_encode()
        endpoints = encoded.indices.to_numpy()
        nodes = encoded.dictionary
        ranks = np.empty(len(nodes), dtype=np.int64)
        ranks[endpoints] = _concat_endpoints(chunk, "a_rank", "b_rank").to_numpy()
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[endpoints], 2)

        root = np.arange(len(nodes))
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            unmerged = root[a] != root[b]
            a, b = root[a[unmerged]], root[b[unmerged]]
        yield pa.record_batch(
            {"node": nodes.take(rank_order), "root": nodes.take(rank_order[root])}
        )


def _read_next_chunk(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
    chunk, num_bytes = [], 0
    for batch in islice(batches, _MAX_CHUNK_BATCHES):
        chunk.append(batch)
        num_bytes += batch.nbytes
        if num_bytes >= _MAX_CHUNK_BYTES:
            break
    return chunk


def _concat_endpoints(chunk: list[pa.RecordBatch], *columns: str) -> pa.Array:
    return pa.concat_arrays([batch[name] for name in columns for batch in chunk])
