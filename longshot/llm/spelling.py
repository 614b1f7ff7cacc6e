"""Group the spelling variants in a corpus under their most frequent form.

Two words are *neighbours* if their edit distance is one (a single insertion, deletion or
substitution). The squared distance between their letter-count vectors is then at most two, and a
Gram matrix gives that distance for a whole block of words at once. Only candidate pairs that pass
this filter are compared letter by letter.

A *block* holds words of two consecutive lengths that match outside one segment. An edit falls in
one third of a word, so each word starts in three blocks for each of two lengths. Oversized blocks
are split recursively into thirds of their segment. Each pair of neighbours is found exactly once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.llm.arrays import Ragged, numbered, lengths_to_offsets, concat_ranges
from longshot.llm.documents import valid_utf8_text
from longshot.llm.tasks import bounded_slices
from longshot.llm.texts import code_points
from longshot.operators.keyed import join_lookup
from longshot.session import materialize_iteration

LATIN_LETTERS = r"A-Za-z\u00C0-\u00FF"
# Larger blocks are split further, unless their segment is already a single letter.
MAX_BLOCK_WORDS = 1024

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NUM_SEGMENTS = 3
_GRAM_ROWS = 128
# Letters beyond this limit share count columns, which can add candidates but never loses a match.
_COUNTED_LETTERS = 128
_MAX_COMPARISONS_PER_BATCH = 2**20


@dataclass(frozen=True)
class SpellingRules:
    """Vocabulary thresholds and the minimum frequency ratio of a canonical form to its variant."""

    min_length: int = 6
    min_count: int = 5
    min_ratio: int = 5

    def __post_init__(self):
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError(
                "words need a letter, and a form has to be commoner than its variants"
            )


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``letters``, with A-Z lowercased.

    Texts are not truncated, and null or empty texts yield no words. Null ``doc_id`` values are
    preserved, duplicate rows yield duplicate words, and other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        valid_utf8_text(), F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    is_ascii = F.octet_length("run") == F.length("run")
    word = F.when(is_ascii, F.lower("run")).otherwise(
        F.translate("run", _CAPITALS, _CAPITALS.lower())
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def _split_into_blocks(df: DataFrame) -> DataFrame:
    """Emit each word once per subsegment, with a ``block`` key hashed from the rest of the word.

    ``shorter`` is the length of a block's shorter words, and ``first`` and ``end`` are the segment
    bounds within them. Blocks that cannot contain a pair are dropped.
    """
    word = F.col("word")
    start = F.col("first")
    width = F.col("end") - F.col("first")
    n_segments = F.least(width, F.lit(_NUM_SEGMENTS))
    segments = df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), n_segments - 1))
    ).withColumns(
        {
            name: start
            + F.floor(width * (F.col("piece") + offset) / n_segments).cast("int")
            for offset, name in enumerate(("first", "end"))
        }
    )
    affixes = F.left(word, start), F.right(word, F.col("shorter") - F.col("end"))
    block_key = F.xxhash64("shorter", "first", "end", *affixes).alias("block")
    keyed = segments.select(block_key, "word", "n", "shorter", "first", "end")
    sizes = keyed.groupBy("block").agg(
        F.count("*").alias("size"),
        F.bool_or(F.length(word) == F.col("shorter")).alias("has_short"),
    )
    candidate_blocks = sizes.where((F.col("size") > 1) & F.col("has_short")).drop(
        "has_short"
    )
    return materialize_iteration(
        join_lookup(keyed, candidate_blocks.hint("merge"), ["block"], "inner")
    )


def _blocks(vocabulary: DataFrame, min_length: int) -> DataFrame:
    length = F.length("word")
    pending = vocabulary.withColumn("shorter", F.explode(F.array(length - 1, length)))
    pending = pending.where(F.col("shorter") >= min_length)
    pending = pending.withColumns({"first": F.lit(0), "end": F.col("shorter")})
    needs_split = (F.col("size") > MAX_BLOCK_WORDS) & (
        F.col("end") - F.col("first") > 1
    )
    completed = []
    while not completed or not pending.isEmpty():
        blocks = _split_into_blocks(pending)
        completed.append(blocks.where(~needs_split).drop("size"))
        pending = blocks.where(needs_split)
    return reduce(DataFrame.union, completed)


def _align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``block`` so that no block spans multiple batches."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        block_ids = combined["block"].to_numpy()
        last_block_start = int(np.searchsorted(block_ids, block_ids[-1]))
        if last_block_start:
            yield combined[:last_block_start]
        carryover = [combined[last_block_start:]]
    yield from carryover


def _find_candidate_pairs(
    words: Ragged, block_ids: np.ndarray, is_short: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within each block whose letter counts have squared distance at most two.

    The left word of each pair is one of the block's shorter words.
    """
    alphabet, letter_ids = numbered(words.values)
    width = min(len(alphabet), _COUNTED_LETTERS)
    flat_counts = np.bincount(
        words.owners * width + letter_ids % width, minlength=len(words) * width
    )
    counts = flat_counts.reshape(-1, width).astype(float)
    sq_norms = (counts**2).sum(axis=1)
    short_indices = np.flatnonzero(is_short)
    for start in range(0, len(short_indices), _GRAM_ROWS):
        rows = short_indices[start : start + _GRAM_ROWS]
        col_start = block_ids.searchsorted(block_ids[rows[0]])
        cols = slice(col_start, block_ids.searchsorted(block_ids[rows[-1]], "right"))
        sq_distances = (
            sq_norms[rows, None] + sq_norms[cols] - 2 * counts[rows] @ counts[cols].T
        )
        left, right = np.nonzero(
            (sq_distances <= 2) & (block_ids[rows, None] == block_ids[cols])
        )
        left, right = rows[left], col_start + right
        dedup_mask = (left < right) | ~is_short[right]
        yield left[dedup_mask], right[dedup_mask]


def _find_edit_positions(
    words: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the position of the single edit that turns each left word into the right, or -1.

    An insertion at the end of the left word is reported at its last letter.
    """
    left_starts = words.offsets[left]
    right_starts = words.offsets[right]
    lengths = words.offsets[left + 1] - left_starts
    length_diff = words.offsets[right + 1] - right_starts - lengths
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    offsets = lengths_to_offsets(lengths)[:-1]
    left_chars = words.values[concat_ranges(left_starts, lengths)]
    prefix_mismatch = left_chars != words.values[concat_ranges(right_starts, lengths)]
    suffix_mismatch = (
        left_chars != words.values[concat_ranges(right_starts + length_diff, lengths)]
    )
    prefix_lengths = np.minimum.reduceat(
        np.where(prefix_mismatch, positions, np.repeat(lengths, lengths)), offsets
    )
    last_mismatch = np.maximum.reduceat(
        np.where(suffix_mismatch, positions, -1), offsets
    )
    return np.where(
        last_mismatch + length_diff <= prefix_lengths,
        np.minimum(prefix_lengths, lengths - 1),
        -1,
    )


def _neighbours_in_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's neighbour count within its block and its first neighbour in sort order."""
    for batch in _align_batches_to_blocks(batches):
        words = code_points(batch["word"])
        block_ids, short_lengths, starts, ends = (
            batch[name].to_numpy() for name in ("block", "shorter", "first", "end")
        )
        n_neighbours = np.zeros(len(batch), np.int64)
        best_indices = np.full(len(batch), len(batch))
        for left_indices, right_indices in _find_candidate_pairs(
            words, block_ids, words.lengths == short_lengths
        ):
            for chunk in bounded_slices(
                short_lengths[left_indices], _MAX_COMPARISONS_PER_BATCH
            ):
                left = left_indices[chunk]
                right = right_indices[chunk]
                positions = _find_edit_positions(words, left, right)
                in_segment = (starts[left] <= positions) & (positions < ends[left])
                for sources, targets in (
                    (left[in_segment], right[in_segment]),
                    (right[in_segment], left[in_segment]),
                ):
                    np.add.at(n_neighbours, sources, 1)
                    np.minimum.at(best_indices, sources, targets)
        matched = np.flatnonzero(n_neighbours)
        best_neighbours = batch.take(best_indices[matched])
        columns = [
            batch["word"].take(matched),
            n_neighbours[matched],
            best_neighbours["word"],
            best_neighbours["n"],
        ]
        yield pa.record_batch(columns, ["word", "n_near", "form", "form_n"])


def _with_canonical_forms(vocabulary: DataFrame, rules: SpellingRules) -> DataFrame:
    blocks = _blocks(vocabulary, rules.min_length).repartition("block")
    block_neighbours = blocks.sortWithinPartitions(
        "block", F.desc("n"), "word"
    ).mapInArrow(
        _neighbours_in_blocks, "word string, n_near long, form string, form_n long"
    )
    neighbours = block_neighbours.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min_by("form", F.struct(-F.col("form_n"), "form")).alias("form"),
        F.max("form_n").alias("form_n"),
    )
    is_variant = F.col("form_n") >= rules.min_ratio * F.col("n")
    return vocabulary.join(neighbours.hint("merge"), "word", "left").select(
        "word",
        F.when(is_variant, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, F.col("form_n")).alias("form_n"),
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve each variant to its root form by pointer jumping, doubling the hops on each pass."""
    roots = variants.select("word", F.col("form").alias("root"))
    while True:
        next_hops = roots.toDF("root", "further").hint("merge")
        joined = materialize_iteration(join_lookup(roots, next_hops, ["root"]))
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where(F.isnotnull("further")).isEmpty():
            return roots


def variant_groups(
    occurrences: DataFrame, rules: SpellingRules = SpellingRules()
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` per eligible word.

    ``occurrences`` has one row per occurrence of a ``word``, as returned by ``extract_words``.
    ``n`` is the word's frequency and ``n_near`` its neighbour count. ``form`` is its most frequent
    neighbour, with ties broken by code point order, or null unless that neighbour is at least
    ``min_ratio`` times as frequent as the word. Following ``form`` transitively leads to the
    ``root``, which identifies the group.

    Null words are skipped, words are compared in full regardless of length, duplicate rows are all
    counted, empty input returns no rows, and other columns are ignored.
    """
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # Make the length filter depend on the count to prevent predicate pushdown into word extraction.
    is_eligible = (
        F.length(F.when(F.col("n") >= rules.min_count, F.col("word")))
        >= rules.min_length
    )
    words = materialize_iteration(
        _with_canonical_forms(materialize_iteration(counts.where(is_eligible)), rules)
    )
    roots = _resolve_roots(words.where(F.isnotnull("form")))
    return words.join(roots.hint("merge"), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
