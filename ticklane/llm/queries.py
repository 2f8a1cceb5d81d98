"""Named corpus queries, each applying one operator to a full table.

A corpus is a directory containing ``documents``, ``pages``, ``labels`` and ``embeddings``, each
stored as ``NAME.parquet``. The ``sql`` directory has DuckDB SQL equivalents of some queries.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.llm import (
    class_lm,
    corpus,
    html_text,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    pivot_search,
    url_reputation,
)
from ticklane.llm.joins import lookup_join
from ticklane.llm.url_reputation import Rule
from ticklane.sources import scratch

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = html_text.with_main_text(corpus.read(spark, corpus_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.85 on three-word shingles."""
    documents = corpus.read(spark, corpus_dir, "documents")
    return near_duplicates.find_duplicate_components(
        documents, shingle_words=3, threshold=0.85
    )


def mixed_sources(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's position in a mixture weighted by the square root of source size."""
    documents = corpus.read(spark, corpus_dir, "documents")
    return mixing.interleave(
        documents, mixing.Mixture.tempered(mixing.count_blocks_per_source(documents))
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and count the removals per document."""
    documents = corpus.read(spark, corpus_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents)


def text_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained with a 10% holdout."""
    documents = corpus.read(spark, corpus_dir, "documents")
    held_out = _fold_id(10) == 0
    model = class_lm.fit(documents.filter(~held_out))
    return class_lm.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, quantized to steps of 1/256."""
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    overflow_error = (
        "raise_error(concat('a component of vector ', vec_id, ' does not fit a long'))"
    )
    quantize = f"if(abs(double(x)) < {2**55}, floor(256 * double(x)), {overflow_error})"
    quantized = f"if(vec_id IS NOT NULL AND {is_finite}, transform(embedding, x -> {quantize}), NULL)"
    vectors = corpus.read(spark, corpus_dir, "embeddings").withColumn(
        "embedding", F.expr(quantized)
    )
    return pivot_search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page counts as bad
    if its document is labelled toxic or low quality.
    """
    pages = corpus.read(spark, corpus_dir, "pages").select("page_id", "url")
    labels = corpus.read(spark, corpus_dir, "labels").groupBy("doc_id")
    labels = scratch.pin(labels.agg(F.expr("bool_or(quality = 0 OR toxic = 1) AS bad")))
    doc_id = F.regexp_extract(
        url_reputation.extract_path(F.col("url")), r"/(\d+)(/|\.\w+)?$", 1
    )
    page_labels = lookup_join(
        pages.withColumn("doc_id", doc_id.try_cast("long")), labels, "doc_id"
    )
    reputations = url_reputation.compute_host_reputations(page_labels)
    return url_reputation.with_verdict(pages, reputations, URL_RULES).drop("url")


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 25% holdout."""
    documents = corpus.read(spark, corpus_dir, "documents").withColumn(
        "held_out", _fold_id(4) == 2
    )
    model = language_id.fit(documents.filter("NOT held_out"))
    predictions = language_id.with_language(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing.build_manifest(corpus.read(spark, corpus_dir, "documents"))


def sql_statement(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
