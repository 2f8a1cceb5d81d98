import random
import re

import pytest

from tests.llm.support import (
    TEXT_SCHEMA,
    apply_random_edits,
    random_words,
    read_capture_rows,
)
from tests.support import assert_same_rows, make_df, physical_plan, capture_dir
from ticklane.llm import line_dedup, queries
from ticklane.sources import scratch


def brute_force_dedup(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    seen_word_sets, results = [], {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        kept_lines = []
        for line in text.split("\n"):
            words = set(re.findall(r"[^ \t\r]+", line.lower()))
            overlaps = (
                (len(words & other), len(words) + len(other))
                for other in seen_word_sets
            )
            if not (
                words
                and any(100 * n >= threshold_pct * (total - n) for n, total in overlaps)
            ):
                kept_lines.append(line)
            seen_word_sets.append(words)
        n_lines = text.count("\n") + 1
        results[doc_id] = "\n".join(kept_lines), n_lines, n_lines - len(kept_lines)
    return [
        (
            doc_id,
            *results.get(
                doc_id, (text, 0 if text is None else text.count("\n") + 1, 0)
            ),
        )
        for doc_id, text in rows
    ]


def edge_case_documents() -> list[tuple]:
    rng = random.Random(1)
    bases = [
        random_words(rng, size, 900)
        for size in (1, 3, 5, 9, 10, 20, 40, 70, 130, 400, 3000)
    ]
    lines = [
        apply_random_edits(rng, base, rng.randrange(2 + len(base) // 3))
        for base in bases
        for _ in range(25)
    ]
    lines += [random_words(rng, rng.randrange(8), 9) for _ in range(200)]
    rng.shuffle(lines)
    texts = ["\n".join(map(" ".join, lines[start::60])) for start in range(60)]
    texts += [
        "a b c d\n\nA\tB  c d e\r\n \nx a b c",
        "d c b a a",
        "Ünï\nüNÏ\n",
        "",
        None,
    ]
    return [
        *enumerate(texts, -3),
        (-3, texts[0]),
        (None, "a b c d\na b c d"),
        (None, None),
    ]


@pytest.mark.parametrize("percent, crowd", [(80, 6), (55, 1000)])
def test_similarity_join_matches_brute_force(shuffling_spark, percent, crowd):
    rows = edge_case_documents()
    documents = make_df(shuffling_spark, rows, TEXT_SCHEMA).selectExpr(
        "*", "7 AS kept", "'x' AS n_lines"
    )
    deduped_df = line_dedup.remove_repeated_lines(
        documents, percent / 100, counter_bits=9, crowd=crowd
    )
    expected = [(*row, 7) for row in brute_force_dedup(rows, percent)]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed", "kept"), expected
    )


def test_deduplicates_captured_lines_without_python_udfs(spark, monkeypatch):
    plans, original_store = [], scratch._stored

    def record_plan_and_store(df, path):
        plans.append(physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_stored", record_plan_and_store)
    deduped_df = queries.deduplicated_lines(spark, capture_dir("sf0.001"))
    rows = [
        (row["doc_id"], row["text"])
        for row in read_capture_rows("documents", "sf0.001")
    ]
    assert_same_rows(deduped_df, brute_force_dedup(rows, 80))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", "".join(plans) + physical_plan(deduped_df)
    )
    # Projecting the frequency table as a separate column would copy it for every line.
    assert "AS commonness" not in "".join(plans)
