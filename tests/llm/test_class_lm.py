import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import TEXT_SCHEMA, read_capture_rows, tokenize
from tests.support import assert_same_rows, make_df, physical_plan, capture_dir
from ticklane.llm import class_lm, exchange, queries
from ticklane.llm.batches import pack_ints, unpack_ints
from ticklane.llm.exchange import Clustering


def reference_counts(train_texts: list, eval_rows: list[tuple]) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in [*tokenize(text), None])
    total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_unigram_stats(tokens: list) -> tuple:
        base_score = sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
        return len(tokens), sum(token in counts for token in tokens), base_score

    return [
        (doc_id, *compute_unigram_stats([*tokenize(text), None]))
        for doc_id, text in eval_rows
    ]


def test_move_gain_equals_log_likelihood_delta():
    bigrams = np.random.default_rng(1).integers(0, 4, (9, 9)).astype(float)
    bigrams += bigrams.T + 5 * np.roll(np.eye(9), 1, axis=1)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())

    def make_clustering(classes: np.ndarray) -> Clustering:
        one_hot = np.eye(4)[classes]
        return Clustering(
            classes,
            off_diagonal @ one_hot,
            off_diagonal.T @ one_hot,
            bigrams.diagonal(),
        )

    initial = make_clustering(np.arange(9) % 3)
    gains = initial.gains(np.arange(9), initial.transitions())
    for word, target in product(range(9), range(4)):
        moved = make_clustering(np.where(np.arange(9) == word, target, initial.classes))
        delta = moved.log_likelihood() - initial.log_likelihood()
        assert gains[word, target] == pytest.approx(delta, abs=1e-9)


WORD_CLASSES = [
    ["the", "a", "some"],
    ["cat", "dog", "Ému", "owl"],
    ["runs", "sits", "eats"],
]
SENTENCES = [" ".join(words) for words in product(*WORD_CLASSES)] * 5 + [
    "A rare\tOWL hoots",
    None,
]


@pytest.fixture(scope="module")
def model(spark):
    documents = make_df(spark, enumerate(SENTENCES), TEXT_SCHEMA)
    return class_lm.fit(documents, n_classes=6, broadcast_words=10)


def test_parts_of_speech_get_disjoint_classes(model):
    def get_classes(words: list[str]) -> set:
        return set(model.classes[model.lexicon.look_up(pa.array(words))[0]])

    articles, animals, verbs = map(get_classes, WORD_CLASSES)
    assert not (articles & animals or animals & verbs or articles & verbs)


def test_next_token_probabilities_sum_to_one(model):
    words, counts = model.vocabulary.toArrow().combine_chunks().to_batches()[0].columns
    oov_units = np.arange(model.lexicon.n_own, model.lexicon.n_units)
    classes = model.classes[np.append(model.lexicon.look_up(words)[0], oov_units)]
    emissions = (
        np.append(counts, 0 * oov_units) + class_lm.SMOOTHING
    ) / model.class_totals[classes]
    assert model.transition_probabilities[:, classes] @ emissions == pytest.approx(1)


def test_scoring_handles_edge_cases_and_depends_on_word_order(spark, model):
    texts = [
        "the owl eats",
        "eats owl the",
        None,
        " ",
        "RARE ému",
        "a cat hoots " * 50_000,
    ]
    rows = [*enumerate(texts), (4, "RARE ému"), (None, "x" * 100_000)]
    scores = class_lm.score(
        make_df(spark, rows, TEXT_SCHEMA).selectExpr("*", "1 AS row", "2 AS n"), model
    )
    actual = scores.collect()
    assert_same_rows([row[:4] for row in actual], reference_counts(SENTENCES, rows))
    by_id = {row.doc_id: row for row in actual}
    assert by_id[0].score == pytest.approx(math.log10(1 / 36), abs=0.1)
    assert by_id[1].perplexity > 100 * by_id[0].perplexity
    assert class_lm.score(make_df(spark, [], TEXT_SCHEMA), model).collect() == []


def test_large_vocabulary_with_shared_suffix_is_clustered_by_context(spark):
    texts = [f"the n{i}ing will v{i}ing" for i in range(2500)]
    model = class_lm.fit(make_df(spark, enumerate(texts * 10), TEXT_SCHEMA))
    rows = [(0, "the n2499ing will v2499ing"), (1, "the v2499ing will n2499ing")]
    original, swapped = (
        class_lm.score(make_df(spark, rows, TEXT_SCHEMA), model)
        .orderBy("doc_id")
        .collect()
    )
    assert swapped.perplexity > 100 * original.perplexity


def test_scores_do_not_depend_on_which_words_are_broadcast(
    spark, shuffling_spark, model
):
    documents = make_df(shuffling_spark, enumerate(SENTENCES), TEXT_SCHEMA)
    join_model = class_lm.fit(documents, n_classes=6, broadcast_words=6)
    assert join_model.unlisted.count() == 4
    rows = list(enumerate([*SENTENCES[-9:], "owl owl the unseen cat"]))
    expected = class_lm.score(make_df(spark, rows, TEXT_SCHEMA), model).collect()
    assert_same_rows(
        class_lm.score(make_df(shuffling_spark, rows, TEXT_SCHEMA), join_model),
        expected,
    )


def test_vocabulary_join_does_not_rescan_or_shuffle_texts(shuffling_spark):
    n_rows_read = shuffling_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    documents = make_df(shuffling_spark, enumerate(SENTENCES), TEXT_SCHEMA).mapInArrow(
        count_rows, TEXT_SCHEMA
    )
    join_model = class_lm.fit(documents, n_classes=6, n_passes=1, broadcast_words=6)
    assert join_model.unlisted.count() == 4
    assert n_rows_read.value == 2 * len(SENTENCES)
    scores = class_lm.score(documents, join_model)
    assert len(scores.collect()) == len(SENTENCES)
    assert n_rows_read.value == 3 * len(SENTENCES)
    assert "text#" not in physical_plan(scores)


def test_scores_do_not_depend_on_batch_sizes(spark, model, monkeypatch):
    documents = make_df(spark, enumerate(SENTENCES), TEXT_SCHEMA)
    expected = class_lm.score(documents, model).collect()
    monkeypatch.setattr(class_lm, "_SLICE_BYTES", 200)
    monkeypatch.setattr(exchange, "_BLOCK_TOKENS", 16)
    monkeypatch.setattr(exchange, "_GROUP_WORDS", 700)
    small_batch_model = class_lm.fit(documents, n_classes=6, broadcast_words=3)
    assert_same_rows(class_lm.score(documents, small_batch_model), expected)


@pytest.mark.parametrize("numbers", [[], [0], [255, 256, 0], [2**63 - 1, 1, 2**32]])
def test_pack_ints_round_trips(numbers):
    assert (
        unpack_ints(pa.scalar(pack_ints(np.array(numbers, np.int64)))).tolist()
        == numbers
    )


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = class_lm.fit(make_df(spark, [], TEXT_SCHEMA))
    (row,) = class_lm.score(make_df(spark, [(1, "a b")], TEXT_SCHEMA), model).collect()
    assert (row.n_tokens, row.n_known, model.n_tokens) == (3, 0, 0)
    assert -math.inf < row.score < 0


def test_class_model_beats_unigram_baseline_on_held_out_documents(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_capture_rows("documents")]
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    ]
    actual = queries.text_scores(spark, capture_dir("sf0.01")).collect()
    unigram_stats = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual
    ]
    assert_same_rows(unigram_stats, reference_counts(train_texts, rows))
    held_out = [row for row in actual if row.held_out]
    assert len(held_out) == len(rows) - len(train_texts)
    assert {row.train_tokens for row in actual} == {
        sum(len(tokenize(x)) + 1 for x in train_texts)
    }
    assert sum(row.score > row.base_score for row in held_out) > 0.85 * len(held_out)
    assert sum(row.score - row.base_score for row in held_out) > 0
