import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, random_words
from tests.support import append_parquet_file, make_df
from tests.test_task_retries import with_first_attempt_failure
from ticklane.sources import scratch

NO_LETTERS, NO_TEXT, COPY, REWRAPPED, WITH_FOOTER, FOREIGN = range(100, 106)


def synthetic_corpus() -> list[tuple]:
    rng = random.Random(1)
    words = [random_words(rng, 900, 10**6) for _ in range(41)]

    def wrap_lines(tokens: list[str], width: int) -> str:
        return "\n".join(
            " ".join(tokens[i : i + width]) for i in range(0, len(tokens), width)
        )

    texts = {i: wrap_lines(words[i], 30) for i in range(40)}
    texts[2] += "\nall rights reserved"
    texts |= {
        NO_LETTERS: "1 2 3",
        NO_TEXT: None,
        COPY: texts[0],
        REWRAPPED: wrap_lines(words[1], 90),
    }
    texts[WITH_FOOTER] = wrap_lines(words[40], 30) + "\nAll rights reserved"
    texts[FOREIGN] = "погода сегодня хорошая и дети играют в саду"
    sources = {i: "large" if 6 <= i < 40 else [None, "small"][i % 2] for i in texts}
    rows = [
        (i, x, "en" if i % 3 else None, sources[i], x and len(x))
        for i, x in texts.items()
    ]
    return [*rows, rows[3], (None, "w1 w2 w3", None, None, 8)]


def test_each_stage_is_correct_under_task_retries(spark):
    rows = synthetic_corpus()
    colliding_columns = dict.fromkeys(
        ["score", "n_lines", "kept", "slot", "document"], F.lit("mine")
    )
    docs = make_df(spark, rows, DOCUMENT_SCHEMA).withColumns(colliding_columns)
    dtypes = docs.dtypes
    ids = {row[0] for row in rows}
    dropped = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = (
            with_first_attempt_failure(docs)
            if name in ("language_id", "packing")
            else docs
        )
        docs = scratch.pin(stage(spark, input_df, "unused"))
        output = docs.collect()
        dropped[name] = ids - {row.doc_id for row in output}
        ids -= dropped[name]
        if name != "packing":
            n_duplicates = name in ("language_id", "line_dedup")
            assert docs.dtypes == dtypes and len(output) == len(ids) + n_duplicates
            assert all(
                row.n_chars == len(row.text) and set(row[5:]) == {"mine"}
                for row in output
            )
        if name == "line_dedup":
            assert [row.doc_id for row in output if "rights" in row.text] == [2]

    assert dropped["language_id"] == {NO_LETTERS, NO_TEXT, FOREIGN}
    assert (dropped["line_dedup"], dropped["near_dedup"]) == ({COPY}, {REWRAPPED})
    assert 8 < len(dropped["mixing"]) < 16 and dropped["mixing"] < set(range(6, 40))
    assert not dropped["packing"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    append_parquet_file(tmp_path / "documents.parquet", [], DOCUMENT_SCHEMA)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed.columns and packed.count() == 0
