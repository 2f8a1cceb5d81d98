import zlib

import pytest

from tests.llm.support import read_capture_rows
from tests.support import make_df, physical_plan, capture_dir, collect_rows
from ticklane.llm import corpus, language_id, queries

LABELLED_SCHEMA = "text STRING, lang STRING"
SAMPLES = [
    ("the weather is nice and the children are playing in the garden", "en"),
    ("das Wetter ist schön und die Kinder spielen im Garten", "de"),
    ("今天天气很好孩子们在花园里玩", "zh"),
    ("a text without a label", None),
    (None, "never learnt"),
]


def test_handles_edge_cases_and_column_name_collisions(spark):
    model = language_id.fit(make_df(spark, SAMPLES, LABELLED_SCHEMA))
    assert model.languages == ["de", "en", "zh"]
    expected = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
        ("SCHÖN!!", "de"),
        ("天气", "zh"),
    ]
    expected += [
        ("the " * 300 + "die Kinder " * 50_000, "de"),
        ("the", "en"),
        ("the", "en"),
    ]
    documents = make_df(spark, expected, "text STRING, score STRING").selectExpr(
        "*", "'x' AS lang"
    )
    scored_df = language_id.with_language(documents, model)
    actual = scored_df.collect()
    assert [(row.text, row.lang_pred) for row in actual] == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in actual
    )
    assert actual[-1] == actual[-2] and actual[0].lang == "x"
    assert physical_plan(scored_df.filter("score > 0.5")).count("ArrowEvalPython") == 1


def test_ties_pick_first_language_and_empty_model_predicts_undetermined(spark):
    tied_df = make_df(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    for train_df, expected in (tied_df, ("a", 0.5)), (tied_df.limit(0), ("und", 0.0)):
        scored_df = language_id.with_language(tied_df, language_id.fit(train_df))
        assert collect_rows(scored_df.select("lang_pred", "score")) == [expected] * 2
    with pytest.raises(ValueError, match="more than 1 languages"):
        language_id.fit(tied_df, max_languages=1)


def test_unseen_script_gets_known_language_with_low_confidence(spark):
    unseen_script_texts = [
        "погода сегодня хорошая и дети играют в саду возле старого дома",
        "ο καιρός είναι ωραίος και τα παιδιά παίζουν στον κήπο",
        "今天天气很好孩子们在花园里玩" * 2000,
    ]
    documents = corpus.read(spark, capture_dir("sf0.01"), "documents")
    model = language_id.fit(documents)
    texts = make_df(
        spark, [(text, None) for text in unseen_script_texts], LABELLED_SCHEMA
    )
    for row in language_id.with_language(texts, model).collect():
        assert row.lang_pred in model.languages and 0 <= row.score < 0.01

    mixed_script_df = documents.filter("n_chars > 500 AND text LIKE '% the %'")
    mixed_script_df = mixed_script_df.selectExpr(
        f"text || ' {unseen_script_texts[0]}' AS text"
    )
    scores = [
        row.score for row in language_id.with_language(mixed_script_df, model).collect()
    ]
    assert len(scores) > 100 and min(scores) > 0.5


def test_classifies_held_out_documents_accurately(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_capture_rows("documents")}
    predictions = queries.languages(spark, capture_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)
