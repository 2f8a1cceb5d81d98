"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous) = P(class of word | class of previous) * P(word | class of word)

Classes are learned by exchange clustering over *units*. Every word that meets the minimum count
gets a dedicated unit, with no top-k cutoff. Rare and out-of-vocabulary words have too little
context to be clustered individually, so they share one unit per suffix hash bucket. As a result,
every word has a class and every bigram is counted, while each word keeps its own emission
probability.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent words are
broadcast; counts, units and classes for the rest are looked up with a join. To keep raw text out
of that join, texts are first encoded as packed token codes, one multi-document slice at a time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from ticklane.llm import exchange
from ticklane.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    pack_ints,
    map_text_slices,
    iter_slices,
    split_words,
    unpack_ints,
)
from ticklane.operators.series import Series
from ticklane.sources import scratch

N_CLASSES = 32
N_PASSES = 8
BROADCAST_WORDS = 2**18
# Additive smoothing for word counts and class bigram counts.
SMOOTHING = 0.1

# End-of-text token, also the context of the first word. Words are never empty, so it cannot collide.
_END_TOKEN = ""
_N_SUFFIX_BUCKETS = 2048
_MAX_BROADCAST_WORD_LENGTH = 64
# Words below this count fall back to their suffix bucket. Buckets below it stay in a reserved class
# for rare units, separate from the end token's class.
_MIN_COUNT = 10
_END_CLASS, _RARE_CLASS, _FIRST_OPEN_CLASS = range(3)
_SLICE_BYTES = 8 * 2**20
_ENCODED_SCHEMA = "codes binary, lengths binary, endings binary, lacking array<string>"
_SUMS_SCHEMA = "n long, known long, log_counts double, log_rest double"


@dataclass(frozen=True)
class Lexicon:
    """Broadcast word counts: the end token, then the most frequent words by descending count.

    The first ``n_own`` entries have dedicated units. Suffix bucket units come next, and IDs from
    ``n_units`` onward are the dedicated units of words outside the lexicon.
    """

    frequent: Broadcast
    n_own: int

    @property
    def n_units(self) -> int:
        return self.n_own + _N_SUFFIX_BUCKETS

    @property
    def counts(self) -> np.ndarray:
        return self.frequent.value[1]

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or -1 if it is missing."""
        return pc.index_in(words, self.frequent.value[0]).fill_null(-1).to_numpy()

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit ID and count. The count is -1 for words outside the lexicon."""
        indices = self.places(words)
        units = np.where(
            (indices >= 0) & (indices < self.n_own),
            indices,
            self.n_own + _hash_suffixes(words),
        )
        return units, np.where(indices >= 0, self.counts[indices], -1)

    def units(self, extra_buckets: np.ndarray) -> np.ndarray:
        """Return the unit IDs of all lexicon words, then those of the given suffix buckets."""
        buckets = np.append(
            _hash_suffixes(self.frequent.value[0][self.n_own :]), extra_buckets
        )
        return np.append(np.arange(self.n_own), self.n_own + buckets)


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` holds each distinct training ``word`` and its count ``n``.

    A word's emission probability is its smoothed count divided by the class total. That total
    includes one unseen word for each suffix bucket in the class.

    ``classes`` maps the lexicon's units to classes. ``unlisted`` maps every other ``word`` with a
    dedicated unit to its class, stored in ``value``.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    lexicon: Lexicon
    classes: np.ndarray
    unlisted: DataFrame
    transition_probabilities: np.ndarray
    class_totals: np.ndarray


def fit(
    documents: DataFrame,
    n_classes: int = N_CLASSES,
    n_passes: int = N_PASSES,
    broadcast_words: int = BROADCAST_WORDS,
) -> ClassModel:
    """Fit a model on the full ``text`` of every row. See ``score`` for tokenization.

    Rows are not deduplicated. With empty input, all words are unknown and equally likely.
    ``broadcast_words`` affects performance only, not the result.
    """
    if n_classes <= _FIRST_OPEN_CLASS:
        raise ValueError(f"there must be more than {_FIRST_OPEN_CLASS} classes")
    texts = documents.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word string, n long")
    open_classes = range(_FIRST_OPEN_CLASS, n_classes)
    with scratch.workspace(documents.sparkSession) as pin:
        vocabulary = pin(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        lexicon = _build_lexicon(vocabulary, broadcast_words)
        words = pin(_with_units(vocabulary, lexicon))
        n_tokens, n_types, max_unit_id = words.selectExpr(
            "coalesce(sum(n), 0)", "count(*)", "coalesce(max(unit), 0)"
        ).first()
        if max_unit_id >= exchange.MAX_WORDS:
            raise ValueError(f"cannot number more than {exchange.MAX_WORDS} units")
        units = pin(_summarize_units(words, lexicon, open_classes))
        unlisted = words.filter(F.col("unit") >= lexicon.n_units)
        partitioner = exchange.BigramPartitioner(
            _collect_unit_token_counts(units, lexicon), n_tokens, units.count()
        )
        bigram_blocks = _partition_bigrams(
            texts, lexicon, unlisted.select("word", "unit"), partitioner, pin
        )
        initial_classes = units.withColumnRenamed("unit", "word")
        clustering = exchange.cluster(
            bigram_blocks, initial_classes, partitioner, open_classes, n_passes, pin
        )

        vocabulary = scratch.pin(vocabulary)
        classes = clustering.table.selectExpr("word AS unit", "class")
        unlisted = scratch.pin(
            unlisted.join(classes, "unit").selectExpr("word", "class AS value")
        )
        by_class = units.drop("class").join(classes, "unit").groupBy("class")
        class_totals = np.zeros(n_classes)
        for class_id, token_count, outcome_count in by_class.sum(
            "tokens", "outcomes"
        ).collect():
            class_totals[class_id] = token_count + SMOOTHING * outcome_count

    smoothed = clustering.transitions + SMOOTHING * (class_totals > 0)
    return ClassModel(
        vocabulary,
        n_tokens,
        n_types,
        lexicon,
        clustering.frequent,
        unlisted,
        smoothed / smoothed.sum(axis=1, keepdims=True),
        class_totals,
    )


def score(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` for each row.

    Text is split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token. Null
    or empty text yields only the end token. ``n_known`` counts tokens seen in training. ``score``
    is the log10 probability of the full text, and ``base_score`` is its unigram baseline.
    Duplicate rows and null IDs are scored normally, and other columns are ignored.
    """
    # Precompute every factor of a token's probability except the word's own count.
    with np.errstate(divide="ignore", invalid="ignore"):
        log_rest = np.log10(model.transition_probabilities / model.class_totals)
    lexicon = model.lexicon
    unit_classes = model.classes

    def score_slice(encoded: pa.Table, lookup: pa.Table) -> pa.Table:
        sums = _compute_score_sums(lexicon, unit_classes, log_rest, encoded, lookup)
        return pa.table({"doc_id": pc.list_flatten(encoded["doc_id"]), **sums})

    texts = documents.select(
        F.col("doc_id").alias("doc_id"), F.col("text").alias("text")
    )
    known_words = model.vocabulary.join(model.unlisted, "word", "left")
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_SUMS_SCHEMA)]
    ).toNullable()
    unigram_total = model.n_tokens + SMOOTHING * (model.n_types + 1)
    log_probability = F.col("log_counts") + F.col("log_rest")
    return _map_slices(
        texts, lexicon, known_words, score_slice, schema, scratch.pin
    ).select(
        "doc_id",
        F.col("n").alias("n_tokens"),
        F.col("known").alias("n_known"),
        (F.col("log_counts") - F.col("n") * float(np.log10(unigram_total))).alias(
            "base_score"
        ),
        log_probability.alias("score"),
        F.pow(F.lit(10), -log_probability / F.col("n")).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([_END_TOKEN], words.distinct.type)]),
        np.insert(words.codes, words.bounds[1:], len(words.distinct)),
        words.bounds + np.arange(len(words.bounds)),
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last three bytes of each word to a suffix bucket."""
    padded = pc.binary_join_element_wise(b"   ", words.cast(pa.binary()), b"")
    suffixes = pc.binary_slice(padded, -3).cast(pa.binary(3))
    suffix_bytes = np.frombuffer(
        suffixes.buffers()[1], np.uint8, 3 * len(words)
    ).reshape(-1, 3)
    hashes = (
        suffix_bytes @ np.array([1, 2**8, 2**16], np.uint32) * np.uint32(0x9E3779B1)
    )
    return (hashes >> 16).astype(np.int64) % _N_SUFFIX_BUCKETS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in map(_tokenize, iter_slices(batch["text"], _SLICE_BYTES)):
            yield pa.record_batch(
                {"word": tokens.distinct, "n": np.bincount(tokens.codes)}
            )


def _build_lexicon(vocabulary: DataFrame, broadcast_words: int) -> Lexicon:
    """Find a count threshold that keeps at most ``broadcast_words`` words, and broadcast them."""
    candidates = vocabulary.filter(
        F.octet_length("word").between(1, _MAX_BROADCAST_WORD_LENGTH)
    )
    histogram = (
        candidates.groupBy("n")
        .count()
        .orderBy(F.desc("n"))
        .limit(broadcast_words)
        .toArrow()
    )
    cumulative_words = np.cumsum(histogram["count"].to_numpy())
    threshold = (
        histogram["n"]
        .to_numpy()[cumulative_words <= broadcast_words]
        .min(initial=2**62)
    )

    is_end = F.col("word") == _END_TOKEN
    entries = (
        candidates.filter(F.col("n") >= int(threshold))
        .union(vocabulary.filter(is_end))
        .toArrow()
    )
    n_end_tokens = pc.sum(
        entries.filter(pc.field("word") == _END_TOKEN)["n"], min_count=0
    ).as_py()
    entries = entries.filter(pc.field("word") != _END_TOKEN)
    entries = entries.sort_by([("n", "descending"), ("word", "ascending")])
    words_and_counts = (
        pa.concat_arrays(
            [pa.array([_END_TOKEN], entries["word"].type), *entries["word"].chunks]
        ),
        np.append(n_end_tokens, entries["n"].to_numpy()),
    )
    n_dedicated = 1 + int((entries["n"].to_numpy() >= _MIN_COUNT).sum())
    return Lexicon(
        vocabulary.sparkSession.sparkContext.broadcast(words_and_counts), n_dedicated
    )


def _with_units(vocabulary: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add each word's ``unit`` ID, and a frequency ``rank`` for words with a dedicated unit."""
    meets_min_count = (F.col("n") >= _MIN_COUNT) & (F.col("word") != _END_TOKEN)
    eligible = vocabulary.filter(meets_min_count).selectExpr(
        "*", "n > 0 AS seen", "-n AS rarity"
    )
    ranked = Series(eligible, ["seen"], ["rarity", "word"]).annotate(
        {}, position="rank"
    )
    words = ranked.select("word", "n", "rank").unionByName(
        vocabulary.filter(~meets_min_count), allowMissingColumns=True
    )
    lexicon_unit = map_text_slices(
        lambda words: pa.array(lexicon.look_up(words)[0]), "long", "word", _SLICE_BYTES
    )
    unit_expr = (
        f"if(unit < {lexicon.n_own}, unit, coalesce({lexicon.n_units} + rank, unit))"
    )
    return words.withColumn("unit", lexicon_unit).withColumn("unit", F.expr(unit_expr))


def _summarize_units(
    words: DataFrame, lexicon: Lexicon, open_classes: range
) -> DataFrame:
    """Compute ``tokens``, ``outcomes`` and the initial ``class`` of each unit.

    ``outcomes`` counts the unit's distinct words, plus one unseen word for a suffix bucket.
    """
    lexicon_units = words.sparkSession.range(lexicon.n_units).selectExpr(
        "id AS unit", "0L AS n", f"int(id >= {lexicon.n_own}) AS outcomes"
    )
    combined = words.withColumn("outcomes", F.lit(1)).unionByName(
        lexicon_units, allowMissingColumns=True
    )
    units = combined.groupBy("unit").agg(
        F.expr("sum(n) AS tokens"),
        F.expr("greatest(sum(outcomes), 1) AS outcomes"),
        F.expr("max(rank) AS rank"),
    )
    # Assign open classes round-robin: first to words in rank order, then to suffix buckets.
    n_ranked = words.filter("rank IS NOT NULL").count()
    is_movable = (F.col("unit") > 0) & (F.col("tokens") >= _MIN_COUNT)
    running_count = F.count_if(is_movable).over(
        Window.partitionBy("rank").orderBy("unit")
    )
    round_robin_index = F.coalesce("rank", n_ranked + running_count) - 1
    rng_offset = F.expr(
        f"if(unit = 0, 0, coalesce(rank, unit + {1 + n_ranked - lexicon.n_own}))"
    )
    initial_class = (
        F.when(F.col("unit") == 0, _END_CLASS)
        .when(is_movable, open_classes.start + round_robin_index % len(open_classes))
        .otherwise(_RARE_CLASS)
    )
    return units.withColumns({"class": initial_class, "place": rng_offset})


def _collect_unit_token_counts(units: DataFrame, lexicon: Lexicon) -> np.ndarray:
    lexicon_units = (
        units.filter(F.col("unit") < lexicon.n_units).select("unit", "tokens").toArrow()
    )
    return lexicon_units.sort_by("unit")["tokens"].to_numpy()


def _map_slices(
    df: DataFrame,
    lexicon: Lexicon,
    lookup_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    pin: scratch.MaterializeFn,
) -> DataFrame:
    """Apply ``func`` to each encoded slice of ``df`` and its matching rows from ``lookup_df``.

    A row matches if its ``word`` is in the slice but not in the lexicon, and is passed with that
    word's ``code``. Join keys are deduplicated per slice, so repeated words do not skew the join.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                passthrough = {
                    name: _to_single_row_list(batch[name].slice(start, len(texts)))
                    for name in passthrough_cols
                }
                yield pa.record_batch(_encode_texts(texts, lexicon) | passthrough)
                start += len(texts)

    passthrough_cols = df.drop("text").columns
    passthrough_fields = [
        StructField(name, ArrayType(df.schema[name].dataType))
        for name in passthrough_cols
    ]
    encoded = df.mapInArrow(
        encode_batches,
        StructType([*StructType.fromDDL(_ENCODED_SCHEMA), *passthrough_fields]),
    )
    encoded = pin(encoded.withColumn("slice", F.monotonically_increasing_id()))
    lookup_keys = encoded.selectExpr(
        "slice AS asker", "posexplode(lacking) AS (code, word)"
    )
    matched = lookup_keys.join(lookup_df, "word").withColumn(
        "code", F.col("code") + len(lexicon.counts)
    )
    cogrouped = (
        encoded.drop("lacking")
        .groupBy("slice")
        .cogroup(matched.drop("word").groupBy("asker"))
    )
    return cogrouped.applyInArrow(func, schema)


def _encode_texts(
    texts: pa.Array, lexicon: Lexicon
) -> dict[str, list[bytes] | pa.Array]:
    """Encode texts as one ``_ENCODED_SCHEMA`` row of token ``codes`` and per-text ``lengths``.

    Codes index the lexicon's words, followed by the words missing from it. The missing words are
    stored in ``lacking`` and their suffix buckets in ``endings``.
    """
    tokens = _tokenize(texts)
    indices = lexicon.places(tokens.distinct)
    missing_words = tokens.distinct.filter(indices < 0)
    codes = np.where(
        indices < 0, len(lexicon.counts) + np.cumsum(indices < 0) - 1, indices
    )
    return {
        "codes": [pack_ints(codes[tokens.codes])],
        "lengths": [pack_ints(np.diff(tokens.bounds))],
        "endings": [pack_ints(_hash_suffixes(missing_words))],
        "lacking": _to_single_row_list(missing_words),
    }


def _to_single_row_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _apply_lookup_values(values: np.ndarray, lookup: pa.Table, name: str) -> np.ndarray:
    """Update ``values`` in place, by ``code``, with the non-null entries of ``lookup[name]``."""
    non_null = lookup.select(["code", name]).drop_null()
    values[non_null["code"].to_numpy()] = non_null[name].to_numpy()
    return values


def _partition_bigrams(
    texts: DataFrame,
    lexicon: Lexicon,
    unlisted: DataFrame,
    partitioner: exchange.BigramPartitioner,
    pin: scratch.MaterializeFn,
) -> DataFrame:
    """Partition unit bigrams into blocks. Slices wrap around so each text follows an end token."""

    def partition_slice(encoded: pa.Table, lookup: pa.Table) -> pa.Table:
        unit_by_code = _apply_lookup_values(
            lexicon.units(unpack_ints(encoded["endings"][0])), lookup, "unit"
        )
        units = unit_by_code[unpack_ints(encoded["codes"][0])]
        return partitioner.deal(np.roll(units, 1), units)

    return _map_slices(
        texts, lexicon, unlisted, partition_slice, exchange.BIGRAM_BLOCK_SCHEMA, pin
    )


def _compute_score_sums(
    lexicon: Lexicon,
    unit_classes: np.ndarray,
    log_rest: np.ndarray,
    encoded: pa.Table,
    lookup: pa.Table,
) -> dict[str, np.ndarray]:
    """Compute the ``_SUMS_SCHEMA`` columns for each text in an encoded slice."""
    codes, lengths, buckets = (
        unpack_ints(encoded[name][0]) for name in ("codes", "lengths", "endings")
    )
    counts = _apply_lookup_values(
        np.append(lexicon.counts, np.zeros_like(buckets)), lookup, "n"
    )
    classes = _apply_lookup_values(
        unit_classes[lexicon.units(buckets)], lookup, "value"
    )[codes]

    def sum_per_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1], dtype=dtype)

    return {
        "n": lengths,
        "known": sum_per_document((counts > 0)[codes], np.int64),
        "log_counts": sum_per_document(np.log10(counts + SMOOTHING)[codes], np.float64),
        "log_rest": sum_per_document(
            log_rest[np.roll(classes, 1), classes], np.float64
        ),
    }
