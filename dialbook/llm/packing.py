"""Pack tokenized documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from dialbook.llm.corpus import chunk_texts, small_batches
from dialbook.llm.tokens import Vocabulary
from dialbook.llm.words import sizes_to_bounds, bounds_to_group_ids, concat_ranges
from dialbook.sources.workspace import stage

SEQUENCE_TOKENS = 4096
_PIECE_FIELDS = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ID_BYTES = 4


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into ``(doc_id, start, length, doc_tokens, ids)`` pieces.

    The vocabulary's end token is appended to each document, so a null or empty text yields one
    token. Only documents longer than ``capacity`` are split, into full pieces and a remainder.
    ``ids`` holds little-endian unsigned 32-bit integers. Every row is treated as a document,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        for batch in batches:
            offset = 0
            for texts in chunk_texts(batch["text"]):
                yield _pieces(
                    batch["doc_id"].slice(offset, len(texts)), *encode(texts), capacity
                )
                offset += len(texts)
        # The worker is reused, so release the memory Arrow would retain for this task's words.
        del encode
        pa.default_memory_pool().release_unused()

    text = make_valid_utf8("text").alias("text")
    return docs.select(col("doc_id").cast("long"), text).mapInArrow(
        tokenize_batches, _PIECE_FIELDS
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece ``(doc_id, start, length, ...)`` a ``sequence_id`` and an ``offset`` in it.

    Pieces are randomly partitioned into groups of about ``group_pieces``, and each group is packed
    independently, so task memory does not depend on corpus size. This costs about half a sequence
    of padding per group. Pieces of equal length are ordered by ``doc_id`` and ``start``. Other
    columns are preserved, except existing ``sequence_id`` and ``offset`` columns. Empty input
    returns no rows; a piece longer than ``capacity`` raises an error.
    """
    # Salt with the row ID to spread duplicate rows. The hash is staged, so retries get the same groups.
    row_hash = xxhash64(lit(seed), "doc_id", monotonically_increasing_id()).alias(
        "ticket"
    )
    hashed_pieces = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"), row_hash
    )
    with small_batches(pieces.sparkSession):
        staged_pieces = stage(hashed_pieces)
    n_groups = max(1, round(staged_pieces.count() / group_pieces))
    output_schema = StructType.fromDDL("sequence_id long, offset long").add(
        staged_pieces.schema["piece"]
    )
    return (
        staged_pieces.select("piece", pmod("ticket", lit(n_groups)).alias("group"))
        .groupBy("group")
        .applyInArrow(lambda rows: _pack_group(rows, capacity), output_schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return ``(sequence_id, n_tokens, n_padding, doc_ids, offsets, ids)`` per packed sequence.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    n_tokens = col("n_tokens")
    n_padding = when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)
    token_bytes = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    pad_bytes = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            n_padding.alias("n_padding"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            rpad(
                token_bytes, ((n_tokens + n_padding) * _ID_BYTES).cast("int"), pad_bytes
            ).alias("ids"),
        )
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length to the first bin with enough space and return the bins and offsets.

    Uses a tournament tree whose leaves hold each bin's free space and whose internal nodes hold the
    maximum of their children, so finding and updating a bin each take O(log n) time.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens does not fit into {capacity}"
        )
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _pack_group(rows: pa.Table, capacity: int) -> pa.Table:
    pieces = rows["piece"].combine_chunks()
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]
    pieces = pieces.take(pc.sort_indices(pa.Table.from_struct_array(pieces), sort_keys))
    bins, offsets = np.array(
        first_fit(pieces.field("length").to_pylist(), capacity), np.int64
    )
    first_id = rows["group"][0].as_py() << 32
    return pa.table(
        {"sequence_id": first_id + bins, "offset": offsets, "piece": pieces}
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = bounds_to_group_ids(sizes_to_bounds(piece_counts))
    starts = concat_ranges(0, piece_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    byte_bounds = (sizes_to_bounds(lengths) * _ID_BYTES).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_bounds),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
