"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

Each word moves to the class with the largest likelihood gain (Kneser and Ney, 1993). The gain
depends only on how often each class precedes and follows the word, so a single pass over the bigram
counts covers all words and they move in parallel (Uszkoreit and Brants, ACL 2008). Parallel moves
can conflict, so a pass that does not improve is rolled back and retried with half as many moves.

Class assignments and neighbour counts are stored in DataFrames, and gains are computed on the
executors, one *group* of words at a time. Classes are broadcast only for a bounded number of
frequent words. Bigrams with any other neighbour are partitioned by that neighbour's group and
joined with the group's class assignments.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.llm.batches import lengths_to_offsets, pack_ints, unpack_ints
from ticklane.sources.scratch import MaterializeFn

# Sorted, delta-encoded indices and their counts, packed to avoid per-element overhead in each pass.
_SPARSE_COUNTS_SCHEMA = "steps binary, n binary"
# Output of ``BigramPartitioner.deal``. A block's neighbours are either all broadcast or all joined.
BIGRAM_BLOCK_SCHEMA = f"block long, group long, joined boolean, {_SPARSE_COUNTS_SCHEMA}"
MAX_WORDS = 2**31

# Cells of a group's count matrix. Each word has one cell per successor class, one per predecessor
# class, and one for bigrams with itself.
_CELLS_SCHEMA = f"group long, {_SPARSE_COUNTS_SCHEMA}"
_MEMBERS_SCHEMA = "word array<long>, place array<long>, class array<long>"
_GAIN_BATCH_SIZE = 2**16
_BLOCK_TOKENS = 2**20
_GROUP_WORDS = 2**13


@dataclass(frozen=True)
class Clustering:
    """Class assignments, with counts of the classes seen ``after`` and ``before`` each word.

    Bigrams of a word with itself (self-loops) are counted separately in ``doubled``.
    """

    classes: np.ndarray
    after: np.ndarray
    before: np.ndarray
    doubled: np.ndarray

    def transitions(self) -> np.ndarray:
        """Return the matrix of class-to-class transition counts."""
        n_classes = self.after.shape[1]
        counts = np.diag(np.bincount(self.classes, self.doubled, n_classes))
        np.add.at(counts, self.classes, self.after)
        return counts

    def log_likelihood(self) -> float:
        """Return the corpus log-likelihood, up to a constant independent of the clustering."""
        return _log_likelihood(self.transitions())

    def gains(self, words: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gain of moving each word to each class, with others fixed."""
        idx = np.arange(len(words))
        current = self.classes[words]
        after = self.after[words]
        before = self.before[words]
        self_loops = self.doubled[words, None]
        # Removing a word affects only the row and column of its current class.
        row = transitions[current] - after
        column = transitions.T[current] - before
        diagonal = np.tile(transitions.diagonal(), (len(words), 1))
        diagonal[idx, current] -= (
            after[idx, current] + before[idx, current] + self_loops[:, 0]
        )
        row[idx, current] = column[idx, current] = diagonal[idx, current]

        insertion_gains = _row_gains(transitions, current, row, column, after)
        insertion_gains += _row_gains(transitions.T, current, column, row, before)
        # The diagonal cell receives the row and column increments together, plus the self-loops.
        insertion_gains += _x_log_x(diagonal + after + before + self_loops) + _x_log_x(
            diagonal
        )
        insertion_gains -= _x_log_x(diagonal + after) + _x_log_x(diagonal + before)
        word_counts = after.sum(axis=1, keepdims=True) + self_loops
        class_totals = transitions.sum(axis=1) - word_counts * (
            np.arange(len(transitions)) == current[:, None]
        )
        insertion_gains -= 2 * (
            _x_log_x(class_totals + word_counts) - _x_log_x(class_totals)
        )
        return insertion_gains - insertion_gains[idx, current, None]


@dataclass(frozen=True)
class BigramPartitioner:
    """Partitions bigrams into similarly sized blocks, each with the neighbours of a set of words.

    ``frequent`` holds counts for the lowest of the ``n_words`` word IDs, whose classes are
    broadcast. Hot keys among them are salted across several blocks to avoid skew.
    """

    frequent: np.ndarray
    n_tokens: int
    n_words: int

    @property
    def n_groups(self) -> int:
        """Number of groups. A word's group is ``word_id % n_groups``; each block has one group."""
        return 1 + self.n_words // _GROUP_WORDS

    def deal(self, left: np.ndarray, right: np.ndarray) -> pa.Table:
        """Partition bigrams into ``BIGRAM_BLOCK_SCHEMA`` rows.

        Each bigram is stored as one *edge* from each of its words, or a single one for a self-loop.
        """
        edges, n = np.unique(
            np.append(
                left << 32 | right << 1, (right << 32 | left << 1 | 1)[left != right]
            ),
            return_counts=True,
        )
        n_blocks = self._n_blocks()
        block_ids, packed_counts = _pack_counts_by_key(
            self._block_of(edges, n_blocks), edges, n
        )
        group, needs_join = np.divmod(
            np.repeat(np.arange(len(n_blocks)), n_blocks)[block_ids], 2
        )
        return pa.table(
            {
                "block": block_ids,
                "group": group,
                "joined": needs_join == 1,
                **packed_counts,
            }
        )

    def _n_blocks(self) -> np.ndarray:
        """Return each group's block counts for broadcast and joined neighbours, interleaved."""
        groups = np.arange(len(self.frequent)) % self.n_groups
        broadcast_tokens = np.bincount(
            2 * groups, self.frequent, 2 * self.n_groups
        ).astype(np.int64)
        avg_joined_tokens = (self.n_tokens - self.frequent.sum()) // self.n_groups
        return 1 + (broadcast_tokens + avg_joined_tokens) // _BLOCK_TOKENS

    def _block_of(self, edges: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
        word, neighbour = (ids.astype(np.int32) for ids in _decode_links(edges)[:2])
        needs_join = neighbour >= len(self.frequent)
        partition_key = np.where(needs_join, neighbour, word)
        n_salts = np.append(1 + 8 * self.frequent // _BLOCK_TOKENS, 1)
        salted_key = partition_key // self.n_groups + neighbour % n_salts.take(
            partition_key, mode="clip"
        )
        subgroup = 2 * (partition_key % self.n_groups) + needs_join
        return lengths_to_offsets(n_blocks)[subgroup] + salted_key % n_blocks[subgroup]


@dataclass(frozen=True)
class WordClasses:
    """Clustering state: word ``groups``, classes of ``frequent`` words, and transition counts."""

    groups: DataFrame
    frequent: np.ndarray
    transitions: np.ndarray

    @property
    def table(self) -> DataFrame:
        """One row per ``word``, with its ``class``."""
        return self.groups.select(F.inline(F.arrays_zip("word", "class")))


def cluster(
    bigram_blocks: DataFrame,
    words: DataFrame,
    partitioner: BigramPartitioner,
    open_classes: range,
    n_passes: int,
    pin: MaterializeFn,
) -> WordClasses:
    """Optimize class assignments by moving words among ``open_classes``.

    ``open_classes`` must be the highest class IDs; words in other classes stay fixed.
    ``bigram_blocks`` is the output of ``partitioner.deal``. ``words`` is a materialized DataFrame
    of each ``word`` ID, its initial ``class``, and its zero-based offset (``place``) into each
    pass's random sequence.
    """
    n_classes = open_classes.stop
    n_words = partitioner.n_words
    n_frequent = len(partitioner.frequent)
    n_groups = partitioner.n_groups
    merged_blocks = pin(
        bigram_blocks.groupBy("block").applyInArrow(_merge, BIGRAM_BLOCK_SCHEMA)
    )
    broadcast_blocks = merged_blocks.filter("NOT joined")
    join_blocks = merged_blocks.filter("joined")
    has_join_blocks = not join_blocks.isEmpty()

    def compute_state(classes: DataFrame) -> WordClasses:
        frequent_rows = (
            classes.filter(F.col("word") < n_frequent).select("word", "class").toArrow()
        )
        frequent_classes = np.zeros(n_frequent, np.min_scalar_type(n_classes))
        frequent_classes[frequent_rows["word"].to_numpy()] = frequent_rows[
            "class"
        ].to_numpy()
        classes = classes.withColumn("group", F.col("word") % n_groups)
        partial_counts = _broadcast_neighbour_counts(
            broadcast_blocks, frequent_classes, n_classes, n_groups
        )
        if has_join_blocks:
            infrequent_classes = classes.filter(F.col("word") >= n_frequent).drop(
                "place"
            )
            partial_counts = partial_counts.unionByName(
                _joined_neighbour_counts(
                    join_blocks, infrequent_classes, n_classes, n_groups
                )
            )
        groups = pin(_with_counts(classes, partial_counts, n_classes, n_groups))
        return WordClasses(
            groups, frequent_classes, _collect_transitions(groups, n_classes)
        )

    best = compute_state(words.select("word", "place", "class"))
    move_fraction = 1.0
    targets = None
    for pass_index in range(n_passes):
        if targets is None:
            targets = pin(_find_target_classes(best, open_classes, n_groups))
            if targets.filter("target != class").isEmpty():
                break
        new_class = F.col("target")
        if move_fraction < 1:
            random_value = F.arrow_udf(_random_values_at, "double")(
                F.col("place") + pass_index * n_words
            )
            new_class = F.when(random_value < move_fraction, new_class).otherwise(
                F.col("class")
            )
        candidate = compute_state(
            targets.select("word", "place", new_class.alias("class"))
        )
        if _log_likelihood(candidate.transitions) > _log_likelihood(best.transitions):
            best, targets = candidate, None
        else:
            move_fraction /= 2
    return best


def _random_values_at(places: pa.Array) -> pa.Array:
    """Return values at the given offsets of a seeded random sequence, identical across tasks."""
    bit_generator = np.random.PCG64(0)
    rng = np.random.Generator(bit_generator)
    values = []
    for step in np.diff(places.to_numpy(), prepend=-1).tolist():
        bit_generator.advance(step - 1)
        values.append(rng.random())
    return pa.array(values, pa.float64())


def _decode_links(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode edges into word, neighbour and direction (0 for successor, 1 for predecessor)."""
    return edges >> 32, edges >> 1 & MAX_WORDS - 1, edges & 1


def _pack_counts(indices: np.ndarray, n: np.ndarray) -> dict[str, list[bytes]]:
    """Pack sorted indices and their counts into one ``_SPARSE_COUNTS_SCHEMA`` row."""
    return {"steps": [pack_ints(np.diff(indices, prepend=0))], "n": [pack_ints(n)]}


def _pack_counts_by_key(
    keys: np.ndarray, indices: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, dict[str, list[bytes]]]:
    """Return the distinct keys and the ``_SPARSE_COUNTS_SCHEMA`` columns, with one row per key."""
    sizes = np.bincount(keys)
    order = np.argsort(keys.astype(np.min_scalar_type(len(sizes))), kind="stable")
    distinct_keys = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(sizes[distinct_keys])
    deltas = np.diff(indices[order], prepend=0)
    deltas[offsets[:-1]] = indices[order[offsets[:-1]]]
    return distinct_keys, {
        name: [pack_ints(column[start:stop]) for start, stop in pairwise(offsets)]
        for name, column in (("steps", deltas), ("n", n[order]))
    }


def _unpack_counts(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for deltas, n in zip(rows["steps"], rows["n"]):
        yield np.cumsum(unpack_ints(deltas)), unpack_ints(n)


def _sum_by_key(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(n[order], starts)


def _nonzero(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(totals > 0)
    return indices, totals[indices]


def _merge(block: pa.Table) -> pa.Table:
    packed_counts = _pack_counts(
        *_sum_by_key(*map(np.concatenate, zip(*_unpack_counts(block))))
    )
    return pa.table(
        {name: block[name][:1] for name in ("block", "group", "joined")} | packed_counts
    )


def _broadcast_neighbour_counts(
    broadcast_blocks: DataFrame, classes: np.ndarray, n_classes: int, n_groups: int
) -> DataFrame:
    """Compute ``_CELLS_SCHEMA`` partial counts for neighbours whose classes are broadcast."""
    width = 2 * n_classes + 1

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, (edges, n) in zip(
                batch["group"].to_pylist(), _unpack_counts(batch)
            ):
                word, neighbour, direction = _decode_links(edges)
                col_index = np.where(
                    word == neighbour,
                    width - 1,
                    direction * n_classes + classes[neighbour],
                )
                totals = np.bincount(word // n_groups * width + col_index, n)
                yield pa.record_batch(
                    {"group": [group], **_pack_counts(*_nonzero(totals))}
                )

    return broadcast_blocks.mapInArrow(count_neighbours, _CELLS_SCHEMA)


def _joined_neighbour_counts(
    join_blocks: DataFrame, classes: DataFrame, n_classes: int, n_groups: int
) -> DataFrame:
    """Compute ``_CELLS_SCHEMA`` partial counts for neighbours whose classes require a join.

    Counts are computed in the neighbour's group, then re-keyed by the word's group.
    """
    width = 2 * n_classes + 1

    def count_neighbours(blocks: pa.Table, members: pa.Table) -> pa.Table:
        if not len(blocks):
            return blocks.select(["group", "steps", "n"])
        class_lookup = np.bincount(
            members["word"].to_numpy() // n_groups, members["class"].to_numpy()
        )
        class_lookup = class_lookup.astype(np.int64)
        partial_counts = []
        for edges, n in _unpack_counts(blocks):
            word, neighbour, direction = _decode_links(edges)
            col_index = direction * n_classes + class_lookup[neighbour // n_groups]
            cells, totals = _sum_by_key(
                word * width + np.where(word == neighbour, width - 1, col_index), n
            )
            row_index, group = np.divmod(cells // width, n_groups)
            groups, packed_counts = _pack_counts_by_key(
                group, row_index * width + cells % width, totals
            )
            partial_counts.append(pa.table({"group": groups, **packed_counts}))
        return pa.concat_tables(partial_counts)

    return (
        join_blocks.groupBy("group")
        .cogroup(classes.groupBy("group"))
        .applyInArrow(count_neighbours, _CELLS_SCHEMA)
    )


def _with_counts(
    classes: DataFrame, partial_counts: DataFrame, n_classes: int, n_groups: int
) -> DataFrame:
    """Return one row per group with its members, partial transition counts and count matrix."""

    def aggregate_group(members: pa.Table, cells: pa.Table) -> pa.Table:
        members = members.sort_by("word")
        columns = {
            name: members[name].to_numpy() for name in ("word", "place", "class")
        }
        counts = _build_count_matrix(
            cells, columns["word"][-1] // n_groups + 1, n_classes
        )
        clustering = _build_clustering(
            columns["class"], counts[columns["word"] // n_groups]
        )
        columns["transitions"] = clustering.transitions().ravel()
        arrays = {name: [values] for name, values in columns.items()}
        return pa.table(arrays | _pack_counts(*_nonzero(counts.ravel())))

    cogrouped = classes.groupBy("group").cogroup(partial_counts.groupBy("group"))
    return cogrouped.applyInArrow(
        aggregate_group,
        f"{_MEMBERS_SCHEMA}, transitions array<double>, {_SPARSE_COUNTS_SCHEMA}",
    )


def _build_count_matrix(
    partial_counts: pa.Table | pa.RecordBatch, n_rows: int, n_classes: int
) -> np.ndarray:
    """Sum a group's sparse counts into a dense matrix, with row index ``word_id // n_groups``."""
    counts = np.zeros((n_rows, 2 * n_classes + 1))
    for cells, n in _unpack_counts(partial_counts):
        counts.ravel()[cells] += n
    return counts


def _build_clustering(classes: np.ndarray, counts: np.ndarray) -> Clustering:
    return Clustering(classes, *np.hsplit(counts[:, :-1], 2), counts[:, -1])


def _collect_transitions(groups: DataFrame, n_classes: int) -> np.ndarray:
    by_cell = groups.select(F.posexplode("transitions").alias("cell", "n")).groupBy(
        "cell"
    )
    totals = by_cell.agg(F.sum("n").alias("n")).toArrow()
    transitions = np.zeros((n_classes, n_classes))
    transitions.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return transitions


def _find_target_classes(
    state: WordClasses, open_classes: range, n_groups: int
) -> DataFrame:
    """Return each word with its ``target``, the class with the largest log-likelihood gain."""
    transitions = state.transitions

    def find_targets(group: pa.RecordBatch) -> pa.RecordBatch:
        columns = {
            name: group[name].flatten().to_numpy()
            for name in ("word", "place", "class")
        }
        counts = _build_count_matrix(
            group, columns["word"][-1] // n_groups + 1, open_classes.stop
        )
        clustering = _build_clustering(
            columns["class"], counts[columns["word"] // n_groups]
        )
        columns["target"] = _best_classes(clustering, transitions, open_classes)
        return pa.record_batch(columns)

    def map_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            find_targets(batch.slice(i, 1))
            for batch in batches
            for i in range(len(batch))
        )

    return state.groups.mapInArrow(
        map_groups, "word long, place long, class long, target long"
    )


def _best_classes(
    clustering: Clustering, transitions: np.ndarray, open_classes: range
) -> np.ndarray:
    best = clustering.classes.copy()
    movable = np.flatnonzero(best >= open_classes.start)
    batch_size = max(1, _GAIN_BATCH_SIZE // len(transitions))
    for start in range(0, len(movable), batch_size):
        words = movable[start : start + batch_size]
        gains = clustering.gains(words, transitions)[:, open_classes.start :]
        has_gain = gains.max(axis=1) > 0
        best[words[has_gain]] = open_classes.start + gains[has_gain].argmax(axis=1)
    return best


def _row_gains(
    transitions: np.ndarray,
    current: np.ndarray,
    row: np.ndarray,
    column: np.ndarray,
    increments: np.ndarray,
) -> np.ndarray:
    """Return the gain from adding each word's ``increments`` to each row of ``transitions``.

    ``row`` and ``column`` hold the counts of the word's ``current`` class with the word removed.
    All other cells are the same for every word, so gains are computed once per distinct increment.
    """
    idx = np.arange(len(current))
    gains = _x_log_x_delta(column, increments[idx, current, None])
    for class_id, counts in enumerate(transitions.T):
        unique_increments, inverse = np.unique(
            np.where(current == class_id, 0, increments[:, class_id]),
            return_inverse=True,
        )
        gains += _x_log_x_delta(counts, unique_increments[:, None]).take(
            inverse, axis=0
        )
    gains[idx, current] = _x_log_x_delta(row, increments).sum(axis=1)
    return gains


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _log_likelihood(transitions: np.ndarray) -> float:
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
