"""Remove exact and near-duplicate lines using an exact similarity join.

When words are sorted in a global order, two similar lines must share a word in their prefixes.
Sorting the rarest words first keeps the candidate set small. See Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection" (WWW 2008), for the prefix, length and positional filters.

The filters only prune pairs that cannot reach the threshold, and everything runs in the JVM.
Hashes are only used to order and index words; similarity is verified on the words themselves.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklane.functions.columns import let, expand_struct
from ticklane.llm.joins import broadcast_if_small, lookup_join
from ticklane.session import setting
from ticklane.sources import scratch

SIMILARITY_THRESHOLD = 0.8
# Words are counted in hash buckets. The bucket count bounds the frequency table held by each task.
COUNTER_BITS = 20
# This many distinct lines sharing a prefix word and parity byte form a hot bucket of near-duplicates.
HOT_BUCKET_SIZE = 128

_N_REPRESENTATIVES = 4
# Short join keys reduce shuffle size. A collision only adds a candidate pair.
_KEY_BITS = 40
_WHITESPACE = " \t\r"
_POSITION_COLUMNS = ["doc_id", "line_no"]
_OTHER_POSITION_COLUMNS = ["other_doc_id", "other_line_no"]
_ICU_CASE_MAPPING_SETTING = "spark.sql.icu.caseMappings.enabled"
_FAST_AGGREGATE_BITS_SETTING = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"


def remove_repeated_lines(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    drop_emptied: bool = False,
    counter_bits: int = COUNTER_BITS,
    crowd: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Remove from ``text`` every line that matches an earlier line anywhere in the corpus.

    Lines are split on line feeds. Words are split on spaces, tabs and carriage returns, and compared
    case-insensitively. Lines match if the Jaccard similarity of their word sets is at least
    ``threshold``. Lines are ordered by ``doc_id``, then line number, and an earlier line counts even
    if it is also removed. ``counter_bits`` and ``crowd`` (hot bucket size) only affect performance.

    All rows and other columns are preserved; ``n_lines`` and ``n_removed`` are added or replaced.
    Blank lines are kept, null text stays null with zero lines, and text with every line removed
    becomes empty. There is no line length limit. Rows with a null ``doc_id`` are excluded from
    deduplication, and rows sharing a ``doc_id`` are treated as one document and get the same result.
    If ``drop_emptied`` is set, documents with no remaining words are dropped.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    jaccard = _JaccardBounds(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text").dropna()

    # Java's built-in case mapping is three times as fast as ICU's.
    with scratch.workspace(spark) as materialize, setting(
        spark, _ICU_CASE_MAPPING_SETTING, "false"
    ):
        with setting(spark, _FAST_AGGREGATE_BITS_SETTING, str(max(10, counter_bits))):
            lines = materialize(
                _deduplicate_exact_lines(_summarize_lines(texts, jaccard, counter_bits))
            )

        # One earlier match is enough to remove a line. Checking a few representatives first
        # resolves nearly all lines in a hot bucket and avoids comparing them pairwise.
        leader_pairs = _pair_with_group_leaders(
            _explode_prefix_words(lines), jaccard, crowd, materialize
        )
        known_duplicates = materialize(
            _verify_candidate_pairs(
                materialize(leader_pairs), texts, jaccard, materialize
            )
        )

        remaining_duplicates = _verify_candidate_pairs(
            materialize(_generate_candidate_pairs(lines, known_duplicates, jaccard)),
            texts,
            jaccard,
            materialize,
        )

        retained = scratch.pin(
            lines.join(
                known_duplicates.union(remaining_duplicates), _POSITION_COLUMNS, "anti"
            )
            .groupBy("doc_id")
            .agg(F.collect_list("line_no").alias("kept"))
        )
    return _rebuild_documents(documents, broadcast_if_small(retained), drop_emptied)


@dataclass(frozen=True)
class _JaccardBounds:
    """Filter bounds for a Jaccard threshold of p / q, computed with exact integer arithmetic."""

    p: int
    q: int

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of words a line must share with any match."""
        return F.call_function("div", size * self.p + self.q - 1, F.lit(self.q))

    def spare(self, size: Column) -> Column:
        """Return the number of words added to both the prefix and the required prefix overlap.
        This prunes pairs of long lines that share a rare word by chance."""
        return F.call_function("div", self.least_overlap(size) - 1, F.lit(48))

    def prefix_length(self, size: Column) -> Column:
        return size - self.least_overlap(size) + 1 + self.spare(size)

    def index_length(self, size: Column) -> Column:
        """Return the shorter prefix length needed to match lines of equal or greater size."""
        denominator = self.p + self.q
        overlap = F.call_function(
            "div", size * (2 * self.p) + denominator - 1, F.lit(denominator)
        )
        return size - overlap + 1 + self.spare(size)

    def is_enough(self, overlap: Column, total_size: Column) -> Column:
        return overlap * (self.p + self.q) >= total_size * self.p

    def allows(self, n_differing: Column, total_size: Column) -> Column:
        return n_differing * (self.p + self.q) <= total_size * (self.q - self.p)


def _split_words(text: Column) -> Column:
    """Split text into lowercase words. Consecutive separators produce empty strings."""
    # Splitting on a single literal character avoids the regex engine and is much faster.
    normalized = text
    has_other_separators = F.lit(False)
    for separator in _WHITESPACE.replace(" ", ""):
        normalized = F.replace(normalized, F.lit(separator), F.lit(" "))
        has_other_separators |= text.contains(separator)
    return F.split(
        F.lower(F.when(has_other_separators, normalized).otherwise(text)), " "
    )


def _is_blank(line: Column) -> Column:
    """Check whether a line is blank, short-circuiting on the first character for most lines."""
    return (line < "!") & (F.btrim(line, F.lit(_WHITESPACE)) == "")


def _build_frequency_masks(texts: DataFrame, counter_bits: int) -> Column:
    """Count words by the leading bits of their hashes and return an array of one mask per bucket.

    XORing a hash with its mask replaces the high byte with the bucket's log-scaled count.
    """
    flattened = texts.select(F.replace("text", F.lit("\n"), F.lit(" ")).alias("text"))
    words = flattened.select(F.explode(_split_words(F.col("text"))).alias("word"))
    buckets = words.select(
        F.shiftrightunsigned(F.xxhash64("word"), 64 - counter_bits).alias("id")
    )
    counts = (
        buckets.union(texts.sparkSession.range(2**counter_bits)).groupBy("id").count()
    )
    log_count = F.least(F.floor(3 * F.log2("count")), F.lit(127))
    mask = log_count.bitwiseXOR(F.shiftright(F.shiftleft("id", 8), counter_bits))
    sorted_masks = F.sort_array(F.collect_list(F.shiftleft("id", 8) + mask))
    return counts.select(
        F.transform(sorted_masks, lambda entry: F.shiftleft(entry, 56))
    ).scalar()


def _summarize_lines(
    texts: DataFrame, jaccard: _JaccardBounds, counter_bits: int
) -> DataFrame:
    """Compute each non-blank line's position, distinct word count, digest, parity and prefix.

    Each word flips one bit of ``parity``, so the Hamming distance between two parities is a lower
    bound on the number of words in which the lines differ.
    """

    def to_frequency_key(word_hash: Column) -> Column:
        mask = F.col("commonness")[F.shiftrightunsigned(word_hash, 64 - counter_bits)]
        return F.coalesce(mask, word_hash).bitwiseXOR(word_hash)

    def flip_parity_bit(parity: Column, word: Column) -> Column:
        bits = F.expr(f"array({', '.join(f'shiftleft(1L, {n})' for n in range(64))})")
        return parity.bitwiseXOR(bits[word.bitwiseAND(63)])

    hashes = F.transform(_split_words(F.col("line")), lambda word: F.xxhash64(word))
    distinct_hashes = F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))
    size = F.size("words").cast("long")
    return (
        texts.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(~_is_blank(F.col("line")))
        .withColumn("commonness", _build_frequency_masks(texts, counter_bits))
        .select(
            *_POSITION_COLUMNS,
            F.sort_array(F.transform(distinct_hashes, to_frequency_key)).alias("words"),
        )
        .select(
            *_POSITION_COLUMNS,
            size.alias("size"),
            F.xxhash64("words").alias("digest"),
            F.aggregate("words", F.lit(0).cast("long"), flip_parity_bit).alias(
                "parity"
            ),
            F.slice("words", 1, jaccard.prefix_length(size).cast("int")).alias(
                "prefix"
            ),
        )
    )


def _deduplicate_exact_lines(summaries: DataFrame) -> DataFrame:
    """Keep each line's first occurrence. Tasks deduplicate before the shuffle, avoiding skew."""
    window = Window.partitionBy("digest", "parity", "size", F.get("prefix", 0)).orderBy(
        *_POSITION_COLUMNS
    )
    ranked = summaries.withColumn("copy", F.row_number().over(window))
    return ranked.filter("copy = 1").drop("copy", "digest")


def _explode_prefix_words(lines: DataFrame) -> DataFrame:
    return lines.select("*", F.posexplode("prefix").alias("position", "word")).drop(
        "prefix"
    )


def _add_other_prefix(df: DataFrame, key: str = "word") -> DataFrame:
    return df.toDF(*(name if name == key else f"other_{name}" for name in df.columns))


def _other_is_earlier() -> Column:
    return F.expr(
        "other_doc_id < doc_id OR other_doc_id = doc_id AND other_line_no < line_no"
    )


def _candidate_filter(jaccard: _JaccardBounds) -> Column:
    """Build the parity, length and positional filters for two lines that share a prefix word."""
    size = F.col("size")
    other_size = F.col("other_size")
    min_size = F.least(size, other_size)
    total_size = size + other_size
    n_remaining = F.least(
        size - F.col("position"), other_size - F.col("other_position")
    )
    hamming_distance = F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity")))
    return (
        jaccard.allows(hamming_distance, total_size)
        & jaccard.is_enough(min_size, total_size)
        & jaccard.is_enough(n_remaining + jaccard.spare(min_size), total_size)
    )


def _size_bucket(size: Column) -> Column:
    return F.log2(size).cast("int")


def _generate_candidate_pairs(
    lines: DataFrame, known_duplicates: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Pair each unresolved line with earlier lines that share enough prefix words.

    When both lines are unresolved, the longer one probes the other's short prefix. Known duplicates
    never probe, so their full prefixes are indexed. Each word is indexed under the size buckets it
    could still match, so lines of very different lengths are never joined.
    """
    size = F.col("size")
    duplicate_flags = broadcast_if_small(known_duplicates).withColumn(
        "settled", F.lit(True)
    )
    flagged = lines.join(duplicate_flags, _POSITION_COLUMNS, "left")
    short_prefix = F.slice("prefix", 1, jaccard.index_length(size).cast("int"))
    index_prefix = F.when(F.col("settled"), F.col("prefix")).otherwise(short_prefix)
    min_size = F.when(F.col("settled"), jaccard.least_overlap(size)).otherwise(size)
    size_buckets = F.explode(
        F.sequence(_size_bucket(min_size), _size_bucket(size * jaccard.q / jaccard.p))
    )
    max_overlap = size - F.col("position") + jaccard.spare(size)
    index = _explode_prefix_words(
        flagged.withColumn("prefix", index_prefix).withColumn("band", size_buckets)
    )
    index = index.filter(
        jaccard.is_enough(max_overlap, F.expr("size + shiftleft(1L, band)"))
    )
    unresolved = flagged.filter("settled IS NULL").drop("settled")
    probes = _explode_prefix_words(unresolved.withColumn("band", _size_bucket(size)))
    join_key = F.expr(f"(word ^ band) & {2**_KEY_BITS - 1}")
    probes = probes.withColumn("word", join_key)
    index = index.withColumn("word", join_key)

    order_by_position = F.expr("other_settled OR other_size = size")
    is_ordered = F.when(order_by_position, _other_is_earlier()).otherwise(
        F.expr("other_size < size")
    )
    shared_words = probes.join(_add_other_prefix(index), "word").filter(
        _candidate_filter(jaccard) & is_ordered
    )
    extra_overlap = F.min(jaccard.spare(F.least("size", "other_size")))
    pairs = shared_words.groupBy(*_POSITION_COLUMNS, *_OTHER_POSITION_COLUMNS).agg(
        (F.count("*") > extra_overlap).alias("enough")
    )
    ordered_columns = (
        F.when(_other_is_earlier(), F.col(name)).otherwise(F.col(swapped)).alias(name)
        for name, swapped in zip(
            _POSITION_COLUMNS + _OTHER_POSITION_COLUMNS,
            _OTHER_POSITION_COLUMNS + _POSITION_COLUMNS,
        )
    )
    return pairs.filter("enough").select(*ordered_columns)


def _pair_with_group_leaders(
    words: DataFrame,
    jaccard: _JaccardBounds,
    crowd: int,
    materialize: scratch.MaterializeFn,
) -> DataFrame:
    """Pair hot-bucket lines with the earliest few. Near-duplicates usually share a parity byte."""
    is_frequent = F.shiftright("word", 56) >= F.floor(3 * F.log2(F.lit(crowd)))
    bucketed = words.filter(is_frequent).withColumn(
        "crowd", F.expr("word ^ (parity & 255)")
    )
    bucket_sizes = bucketed.groupBy("crowd").count().filter(F.col("count") >= crowd)
    largest_bucket = F.max_by("crowd", "count").alias("usual")
    hot_buckets = materialize(
        bucket_sizes.groupBy(F.expr("crowd | 255 AS key")).agg(largest_bucket)
    )
    members = materialize(
        lookup_join(
            bucketed.withColumn("key", F.expr("word | 255")),
            hot_buckets,
            "key",
            "inner",
        )
    )

    rank = F.row_number().over(Window.partitionBy("usual").orderBy(*_POSITION_COLUMNS))
    ranked = members.filter("crowd = usual").withColumn("turn", rank)
    leaders = materialize(
        _add_other_prefix(ranked.filter(F.col("turn") <= _N_REPRESENTATIVES), "usual")
    )
    pairs = lookup_join(members, leaders, "usual", "inner")
    candidates = pairs.filter(_candidate_filter(jaccard) & _other_is_earlier())
    return candidates.select(*_POSITION_COLUMNS, *_OTHER_POSITION_COLUMNS).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    jaccard: _JaccardBounds,
    materialize: scratch.MaterializeFn,
) -> DataFrame:
    """Return the positions of lines that meet the Jaccard threshold with an earlier candidate."""
    positions = pairs.select(*_POSITION_COLUMNS).union(
        pairs.select(*_OTHER_POSITION_COLUMNS)
    )
    line_numbers_by_doc = materialize(
        positions.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted"))
    )

    def select_candidate_lines(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda n: F.struct(n.alias("line_no"), F.get(lines, n))
        )

    exploded_lines = F.inline(let(F.split("text", "\n"), select_candidate_lines)).alias(
        "line_no", "line"
    )
    words = F.array_except(_split_words(F.col("line")), F.array(F.lit("")))
    lines = materialize(
        texts.join(broadcast_if_small(line_numbers_by_doc), "doc_id")
        .select("doc_id", exploded_lines)
        .select(*_POSITION_COLUMNS, words.alias("words"))
    )
    overlap = F.size(F.array_intersect("words", "other_words")).cast("long")
    is_similar = jaccard.is_enough(
        overlap, F.size("words").cast("long") + F.size("other_words")
    )
    earlier_lines = pairs.join(
        _add_other_prefix(lines), _OTHER_POSITION_COLUMNS
    ).selectExpr("doc_id AS later_doc_id", "line_no AS later_line_no", "other_words")
    # A semi-join stops at each line's first match.
    is_paired = F.expr("doc_id = later_doc_id AND line_no = later_line_no")
    return lines.join(earlier_lines, is_paired & is_similar, "semi").select(
        *_POSITION_COLUMNS
    )


def _rebuild_documents(
    documents: DataFrame, retained: DataFrame, drop_emptied: bool
) -> DataFrame:
    """Rebuild each document's text from its blank lines and the lines listed in ``retained``."""
    text = documents["text"]
    retained_line_numbers = F.coalesce(retained["kept"], F.array())
    has_null_id = documents["doc_id"].isNull()

    def rebuild_text(lines: Column) -> Column:
        exempt = F.transform(
            lines, lambda line, n: F.when(has_null_id | _is_blank(line), n)
        )
        line_numbers = F.sort_array(
            F.array_union(F.array_compact(exempt), retained_line_numbers)
        )
        return let(
            F.array_compact(F.transform(line_numbers, lambda n: F.get(lines, n))),
            lambda output_lines: F.struct(
                F.when(text.isNotNull(), F.array_join(output_lines, "\n")).alias(
                    "text"
                ),
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(output_lines)).cast("long").alias("n_removed"),
            ),
        )

    joined = documents.join(retained, documents["doc_id"] == retained["doc_id"], "left")
    if drop_emptied:
        joined = joined.filter(has_null_id | retained["doc_id"].isNotNull())
    result = let(F.coalesce(F.split(text, "\n"), F.array()), rebuild_text)
    return expand_struct(joined, result).drop(retained["doc_id"], retained["kept"])
