"""Helpers for processing Arrow text batches in size-bounded slices within Spark tasks."""

import struct
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklane.functions.columns import ColumnOrName

# Intermediate arrays are many times larger than the text; this size keeps them CPU cache-friendly.
SLICE_BYTES = 2**19

# Header of a packed integer array: the element count and the byte width of the largest element.
_PACKED_HEADER = "<IB"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text i is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``slice_bytes`` each. Nulls become empty."""
    texts = pc.fill_null(texts, "")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:stop]


def map_text_slices(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: ColumnOrName,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF. It must return one value per text."""

    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_slices(texts, slice_bytes)]
        )

    # Mark the UDF nondeterministic so Catalyst does not rerun it for each filter on its result.
    return F.arrow_udf(over_slices, result_type).asNondeterministic()(text)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    values = np.concatenate([np.empty(0, dtype), *rows])
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), values
    )


def pack_ints(values: np.ndarray) -> bytes:
    """Pack non-negative integers into one blob to avoid per-element storage and shuffle overhead.

    Bytes are grouped into planes by significance, which compresses better and faster.
    """
    byte_width = (int(values.max(initial=1)).bit_length() + 7) // 8
    byte_matrix = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)
    compressed = pa.compress(byte_matrix.T[:byte_width].flatten(), "zstd", asbytes=True)
    return struct.pack(_PACKED_HEADER, len(values), byte_width) + compressed


def unpack_ints(packed: pa.BinaryScalar) -> np.ndarray:
    buffer = packed.as_buffer()
    n, byte_width = struct.unpack_from(_PACKED_HEADER, buffer)
    planes = pa.decompress(
        buffer[struct.calcsize(_PACKED_HEADER) :], n * byte_width, "zstd"
    )
    values = np.zeros(n, "<i8")
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(byte_width, n)
    ):
        values.view(np.uint8)[byte_index::8] = plane
    return values


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space: the space, and the characters from tab to carriage return."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
