import random
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.support import random_words
from tests.support import make_df, collect_rows
from ticklane.llm import fingerprints
from ticklane.llm.fingerprints import Chunking, as_hex, containment, fingerprint


def reference_boundaries(data: bytes, bits: int, normalisation: int) -> list[int]:
    boundaries = [0]
    rolling_hash = 0
    target_size = 2**bits
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + int(fingerprints._GEAR_TABLE[byte])) % 2**32
        size = end - boundaries[-1]
        mask_bits = (
            bits + normalisation if size <= target_size else bits - normalisation
        )
        is_cut_point = (
            size >= target_size // 4 and rolling_hash >> (32 - mask_bits) == 0
        )
        if is_cut_point or size == 4 * target_size or end == len(data):
            boundaries.append(end)
    return boundaries


@pytest.mark.parametrize("bits, normalisation", [(6, 1), (4, 0), (9, 2)])
def test_chunk_boundaries_match_rolling_hash_reference(bits, normalisation):
    data = random.Random(1).randbytes(20_000) + b"a" * 5000
    for sample in (data, data[:3], b""):
        expected = reference_boundaries(sample, bits, normalisation)
        assert Chunking(bits, normalisation).boundaries(sample) == expected


def test_normalisation_reduces_chunk_size_variance():
    data = random.Random(2).randbytes(200_000)
    stddevs = [np.diff(Chunking(6, level).boundaries(data)).std() for level in range(3)]
    assert all(previous > current for previous, current in pairwise(stddevs))


def test_containment_is_shift_resistant_and_length_weighted(spark):
    rng = random.Random(3)
    text, other = (" é".join(random_words(rng, 100_000)) for _ in range(2))
    cases = [
        (text, text, 1),
        (text, "x" + text, pytest.approx(1, abs=0.001)),
        (text[5001:9000], text, pytest.approx(1, abs=0.1)),
        (text, text[: len(text) // 4] + other, pytest.approx(0.25, abs=0.01)),
        (text, other, pytest.approx(0, abs=0.001)),
        (None, "", 1),
        ("", "a", 0),
        ("a", None, 0),
    ]
    pairs = make_df(spark, [case[:2] for case in cases], "part STRING, whole STRING")
    fingerprints_df = pairs.select(
        *(fingerprint(name).alias(name) for name in pairs.columns)
    )
    actual = collect_rows(
        fingerprints_df.select(containment("part", "whole"), as_hex("part"))
    )
    assert [score for score, _ in actual] == [case[2] for case in cases]
    assert actual[0][1] == actual[1][1] and [
        len(hex_str) for _, hex_str in actual[-3:]
    ] == [0, 0, 16]
    assert pairs.limit(0).select(fingerprint("part")).collect() == []
