import math
import os
import random
import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import TEXT_SCHEMA, read_capture_rows
from tests.support import assert_same_rows, make_df, capture_dir
from ticklane.llm import bin_completion, packing, queries, token_ids

WORD_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's  ΟΔΟΣ e\u0301 \u0301\u00a0x\x1cy",
    "a<|endoftext|> 天😀",
    "no " * 99,
]


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum bin count, using DP over subsets to minimize (bin count, last bin's load)."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        transitions = (
            (*best[subset ^ 1 << i], x)
            for i, x in enumerate(lengths)
            if subset >> i & 1
        )
        candidates = (
            (n, load + x) if load + x <= capacity else (n + 1, x)
            for n, load, x in transitions
        )
        best.append(min(candidates))
    return best[-1][0]


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def check_contiguous_bin_loads(packed_rows: list) -> list[int]:
    loads = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    return list(loads.values())


def test_bin_completion_finds_the_optimum_where_best_fit_does_not():
    rng, n_improved = random.Random(1), 0
    for _ in range(150):
        lengths = [
            rng.randint(*rng.choice([(20, 45), (20, 45), (1, 100)])) for _ in range(9)
        ]
        bins = bin_completion.pack(lengths, 100)
        assert sorted(sum(bins, [])) == sorted(lengths) and max(map(sum, bins)) <= 100
        assert (
            bin_completion.lower_bound(lengths, 100)
            <= len(bins)
            == optimal_bin_count(lengths, 100)
        )
        n_improved += len(bins) < len(bin_completion.best_fit(lengths, 100))
    assert n_improved >= 3


def test_packs_all_items_when_search_budget_is_exhausted():
    lengths = random.Random(2).choices(range(700, 1700), k=1500)
    bins = bin_completion.pack(lengths, 4096, steps_per_item=0)
    assert sorted(sum(bins, [])) == sorted(lengths) and max(map(sum, bins)) <= 4096
    assert len(bins) <= len(bin_completion.best_fit(lengths, 4096))


@pytest.mark.parametrize(
    "path, by_word", [(WORD_TOKENIZER_PATH, True), (BYTE_TOKENIZER_PATH, False)]
)
def test_cached_encoding_matches_tokenizer_ids(spark, monkeypatch, path, by_word):
    monkeypatch.setattr(token_ids, "MEMORY_BYTES", 150)
    broadcast = token_ids.broadcast_tokenizer(spark, path)
    tokenizer = Tokenizer.from_file(path)
    for texts in (
        EDGE_CASE_TEXTS[3:],
        EDGE_CASE_TEXTS[:2],
        EDGE_CASE_TEXTS,
        ["no more"],
        EDGE_CASE_TEXTS[::-1],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert token_ids.encode(broadcast, pa.array(texts)).to_pylist() == expected
    assert broadcast.value.drops_white_space == by_word


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "no " * 15,
        "no " * 16,
        *("a " * (n % 11) for n in range(60)),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "nameless")]
    documents = make_df(spark, rows, TEXT_SCHEMA).selectExpr("*", "1 AS piece")
    pieces = packing.tokenize_and_split(documents, capacity=16).selectExpr(
        "*", "7 AS offset", "8 AS group"
    )
    packed_df = packing.pack(pieces, capacity=16, group_rows=25)
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:6] for row in packed_rows], [(*x, 8) for x in reference_pieces(rows, 16)]
    )
    loads = check_contiguous_bin_loads(packed_rows)
    assert max(loads) == 16 and len(loads) <= math.ceil(sum(loads) / 16) + 1
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_captured_documents_pack_into_the_minimum_number_of_sequences(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_capture_rows("documents", "sf0.001")
    ]
    packed_rows = queries.packed_pieces(spark, capture_dir("sf0.001")).collect()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_pieces(rows, 4096)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    loads = check_contiguous_bin_loads(packed_rows)
    assert max(loads) <= 4096 and len(loads) == math.ceil(sum(loads) / 4096)
