"""Encode text as token ids inside Spark tasks, using a ``tokenizers`` definition file."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ticklane.llm.batches import as_strings, iter_slices, split_words

# Size limit, in bytes, for each Python worker's cache of token ids by word.
MEMORY_BYTES = 96 * 2**20

_WHITESPACE_PROBE_TEXT = "It's one,  two\tor 3 .\nFour (5)\r\n\x0bsix\x0c é "
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition. Each worker reuses its own copy across tasks."""
    definition = Path(path).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(
        SimpleNamespace(definition=definition, tokenizer=None)
    )


def encode(tokenizer_broadcast: Broadcast, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, without adding special tokens.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenated ids of
    its words. Each distinct word is then tokenized only once, which is many times faster.
    """
    state = tokenizer_broadcast.value
    if state.tokenizer is None:
        _init_worker(state)
    if not state.drops_white_space:
        return _encode_texts(state.tokenizer, texts)
    words = split_words(texts)
    ids_by_word = _encode_with_cache(state, words.distinct).take(words.codes)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(words.bounds), ids_by_word.values
    )


def _init_worker(state: SimpleNamespace) -> None:
    """Build the worker's tokenizer, detect whether it drops whitespace and initialize the cache."""
    tokenizer = Tokenizer.from_str(state.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_ids, *ids_by_word = _encode_texts(
        tokenizer, pa.array([_WHITESPACE_PROBE_TEXT, *_WHITESPACE_PROBE_TEXT.split()])
    ).to_pylist()
    state.drops_white_space = text_ids == sum(ids_by_word, [])
    state.memory = pa.array([], pa.large_binary()), pa.array([], _TOKEN_IDS_TYPE)
    state.tokenizer = tokenizer


def _encode_with_cache(state: SimpleNamespace, words: pa.Array) -> pa.ListArray:
    words, (keys, ids) = words.cast(pa.large_binary()), state.memory
    # Hashing the few input words and probing with the many cache keys is cheaper than the reverse.
    word_indices = pc.index_in(keys, words).fill_null(-1).to_numpy()
    cache_indices = np.full(len(words), -1)
    cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)

    misses = np.flatnonzero(cache_indices < 0)
    cache_indices[misses] = len(keys) + np.arange(len(misses))
    keys = pa.concat_arrays([keys, words.take(misses)])
    ids = pa.concat_arrays([ids, _encode_texts(state.tokenizer, words.take(misses))])
    encoded = ids.take(cache_indices)
    state.memory = (
        (keys, ids) if keys.nbytes + ids.nbytes <= MEMORY_BYTES else (words, encoded)
    )
    return encoded


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    def encode_batch(batch: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            as_strings(batch), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    return pa.concat_arrays(
        [encode_batch(batch) for batch in iter_slices(texts, 2**13)]
    )
