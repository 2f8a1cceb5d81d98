"""Document fingerprinting with content-defined chunking.

A rolling gear hash determines chunk boundaries, so an edit shifts only nearby boundaries and all
other chunks keep their digests. See Xia et al., "FastCDC" (USENIX ATC 2016).

A fingerprint is a sorted array with one integer per distinct chunk: the digest in the high 48 bits
and the chunk length in the low 16 bits. Fingerprints are plain columns, so they can be stored,
joined and compared in the JVM.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklane.functions.columns import ColumnOrName, to_column
from ticklane.llm.batches import as_bytes, to_list_array, map_text_slices

_LENGTH_BITS = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class Chunking:
    """Splits data into chunks with a target size of ``2 ** bits`` bytes (min 1/4x, max 4x).

    Uses normalised chunking: a boundary requires ``normalisation`` more zero bits in the hash
    before the target size, and that many fewer after it.
    """

    bits: int = 6
    normalisation: int = 1

    def __post_init__(self):
        if not (
            2 <= self.bits <= _LENGTH_BITS - 3 and 0 <= self.normalisation < self.bits
        ):
            raise ValueError(
                "bits must be from 2 to 13, and normalisation less than that"
            )

    def boundaries(self, data: bytes) -> list[int]:
        """Return the start offset of each chunk, followed by the end offset of the last."""
        hashes = _gear_hashes(data)
        target_size = 2**self.bits
        strict_matches = (hashes < 2 ** (32 - self.bits - self.normalisation)).tobytes()
        loose_matches = (hashes < 2 ** (32 - self.bits + self.normalisation)).tobytes()
        start, offsets = 0, [0]
        while start < len(data):
            start = (
                strict_matches.find(
                    1, start + target_size // 4 - 1, start + target_size
                )
                + 1
                or loose_matches.find(1, start + target_size, start + 4 * target_size)
                + 1
                or min(len(data), start + 4 * target_size)
            )
            offsets.append(start)
        return offsets

    def fingerprint(self, data: bytes) -> np.ndarray:
        chunks = {
            xxhash.xxh3_64_intdigest(data[start:end]) >> _LENGTH_BITS << _LENGTH_BITS
            | end - start
            for start, end in pairwise(self.boundaries(data))
        }
        return np.sort(np.fromiter(chunks, np.uint64, len(chunks)).view(np.int64))


def fingerprint(text: ColumnOrName, chunking: Chunking = Chunking()) -> Column:
    """Compute the fingerprint of a text's UTF-8 bytes, without truncation.

    The result is deterministic, so equal texts have equal fingerprints. Null or empty text
    produces an empty fingerprint.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [chunking.fingerprint(data) for data in as_bytes(texts)], np.int64
        )

    return map_text_slices(fingerprint_batch, "array<long>", text)


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Return the byte-weighted fraction (0 to 1) of ``query`` chunks also found in ``reference``.

    An empty text is considered contained only in another empty text.
    """
    ratio = F.try_divide(
        _total_bytes(F.array_intersect(query, reference)),
        _total_bytes(to_column(query)),
    )
    return F.when(F.size(query) > 0, ratio).otherwise(
        (F.size(reference) == 0).cast("double")
    )


def as_hex(chunks: ColumnOrName) -> Column:
    """Format a fingerprint as a hex string with 16 digits per chunk."""
    hex_chunks = F.transform(chunks, lambda chunk: F.lpad(F.hex(chunk), 16, "0"))
    return F.lower(F.array_join(hex_chunks, ""))


def _total_bytes(chunks: Column) -> Column:
    mask = 2**_LENGTH_BITS - 1
    return F.aggregate(
        chunks, F.lit(0).cast("long"), lambda acc, chunk: acc + chunk.bitwiseAND(mask)
    )


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, in five window-doubling steps."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes
