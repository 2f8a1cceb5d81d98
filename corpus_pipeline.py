"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages but the last return documents with the input schema, including any extra columns.

An empty corpus produces an empty result. Other edge cases are handled as follows:

- Null or empty texts have no language and no lines, so either of the first two stages drops
  them. Later stages would keep them. Long texts are never truncated.
- A null ``lang`` only excludes a document from training. A null ``source`` is a separate source.
- Rows with a null ``doc_id`` are never treated as duplicates, and are mixed as one document.
- Among identical texts, the lowest ``doc_id`` is kept. Duplicate rows appear only once from the
  near-dedup stage onward.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.llm import (
    corpus,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
)
from ticklane.sources import scratch

# Keep a document only if its top language is more probable than all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop low-confidence documents."""
    corpus.configure(spark)
    scored_df = language_id.with_language(
        _nest_as_document(docs), language_id.fit(docs)
    )
    return scored_df.filter(F.col("score") > MIN_LANGUAGE_SCORE).select("document.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words."""
    corpus.configure(spark)
    deduped_df = line_dedup.remove_repeated_lines(
        _nest_as_document(docs), drop_emptied=True
    )
    document = F.col("document").withField("text", F.col("text"))
    document = document.withField("n_chars", F.length("text").cast("long"))
    return deduped_df.select(document.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    corpus.configure(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample oversized sources to their target weights and interleave all sources evenly."""
    corpus.configure(spark)
    mixture = mixing.Mixture.tempered(mixing.count_blocks_per_source(docs))
    return mixing.order_by_mixture(docs, mixing.interleave(docs, mixture))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a training sequence."""
    corpus.configure(spark)
    return packing.build_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.pin(stage(spark, docs, sf_dir))
    return docs


def _nest_as_document(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``document`` struct so an operator's output cannot overwrite them."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text")
