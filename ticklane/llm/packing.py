"""Pack tokenized documents into as few training sequences as possible, splitting only when needed."""

import math
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklane.llm import bin_completion, token_ids
from ticklane.llm.batches import lengths_to_offsets, iter_slices
from ticklane.sources import scratch

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
# Approximate number of pieces per packing group, large enough to fill sequences tightly.
GROUP_ROWS = 4096

_TOKENIZER_FILE = "word_bpe_49k.json"
_SLICE_BYTES = 8 * 2**20
_GROUPS_PER_POOL = 64


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split documents that exceed ``capacity``.

    The columns are ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (token ids
    as little-endian uint32). Every piece except a document's last is full. A null or empty text
    yields one piece containing only the EOS token, and duplicate rows yield duplicate pieces. The
    default tokenizer is the word-level one in the ``TOKENIZER_DIR`` directory.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    tokenizer = token_ids.broadcast_tokenizer(documents.sparkSession, path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            row_offset = 0
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                encoded = token_ids.encode(tokenizer, texts)
                yield _build_piece_batch(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    encoded,
                    capacity,
                    eos_token_id,
                )
                row_offset += len(texts)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, schema
    )


def pack(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and its ``offset`` within that sequence.

    Pieces are hash-partitioned into groups by ``doc_id`` and ``piece``, and each group is packed by
    bin completion. The least-filled sequences, one per group, are then pooled and repacked, so
    grouping wastes very little space. Pieces are contiguous from offset 0, longest first with ties
    broken by id, so the result does not depend on input partitioning.

    Every row, including duplicates, is placed exactly once and keeps its other columns. A
    ``length`` that is null or outside the range 1 to ``capacity`` raises an error.
    """
    length = F.col("length").cast("long")
    length_error = F.raise_error(
        F.lit(f"a piece's length must be from 1 to {capacity}")
    )
    wrapped = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.when(length.between(1, capacity), length)
        .otherwise(length_error)
        .alias("length"),
        F.coalesce("doc_id", F.monotonically_increasing_id()).alias("id"),
        "piece",
    )
    placement_schema = StructType.fromDDL(
        "group long, bin long, offset long, emptiest boolean"
    )
    schema = StructType([*wrapped.schema.toNullable(), *placement_schema])

    def pack_groups(df: DataFrame) -> DataFrame:
        groups = df.select(*wrapped.columns, "group").groupBy("group")
        return groups.applyInArrow(lambda group: _pack_group(group, capacity), schema)

    with scratch.workspace(pieces.sparkSession) as materialize:
        materialized = materialize(wrapped)
        n_groups = max(1, math.ceil(materialized.count() / group_rows))
        bucketed = materialized.withColumn(
            "group", F.pmod(F.xxhash64("id", "piece"), n_groups)
        )
        first_pass = scratch.pin(pack_groups(bucketed))
    pool_id = F.expr(f"{n_groups} + group div {_GROUPS_PER_POOL}")
    second_pass = pack_groups(
        first_pass.filter("emptiest").withColumn("group", pool_id)
    )
    packed = first_pass.filter("NOT emptiest").union(second_pass)
    return packed.selectExpr(
        "row.*", "shiftleft(group, 32) + bin AS sequence_id", "offset"
    )


def build_manifest(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize, split and pack documents, replacing ``ids`` with an ``ids_crc32`` checksum."""
    pieces = tokenize_and_split(documents, tokenizer_path)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    doc_offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_token_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
    )
    piece_lengths = np.minimum(
        capacity, doc_lengths[doc_indices] - piece_indices * capacity
    )
    buffers = [
        None,
        pa.py_buffer((4 * lengths_to_offsets(piece_lengths)).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by([("id", "descending"), ("piece", "descending")])
    lengths = group["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)

    bins = sorted(bin_completion.pack(lengths, capacity), key=sum, reverse=True)
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for bin_id, piece_lengths in enumerate(bins):
        offset = 0
        for length in piece_lengths:
            row = rows_by_length[length].pop()
            bin_ids[row], offsets[row] = bin_id, offset
            offset += length
    for name, values in (
        ("bin", bin_ids),
        ("offset", offsets),
        ("emptiest", bin_ids == bin_id),
    ):
        group = group.append_column(name, pa.array(values))
    return group
