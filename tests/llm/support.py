"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.support import capture_dir

TEXT_SCHEMA = "doc_id BIGINT, text STRING"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang STRING, source STRING, n_chars BIGINT"


def read_capture_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{capture_dir(scale)}/{table}.parquet").to_pylist()


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)
