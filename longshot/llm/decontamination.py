"""Seed-and-align detection of verbatim or edited benchmark items in training documents.

Texts are compared as terms, ignoring case, punctuation and whitespace. An item's *seeds* are its
rarer trigrams, which may skip one word. A passage with enough seed hits is aligned to the item
using Smith-Waterman, which tolerates substitutions, insertions and deletions.

A leak requires a minimum total weight of matching words. An item's most frequent words therefore
need no seeds as long as their combined weight is below that threshold. This keeps phrases shared
by many items and documents out of the join.

The corpus is scanned for trigram counts, seed hits and the passages to align. Only Bloom filters
are broadcast, and only texts with a candidate passage are shuffled, so the benchmark can be any
size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.numbers import array_sum
from longshot.llm.arrays import GOLDEN_RATIO_64, Ragged, lengths_to_offsets
from longshot.llm.bloom import BloomFilter
from longshot.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    valid_utf8_text,
    exclude_documents,
)
from longshot.llm.tasks import WorkerCache, map_blocks
from longshot.llm.texts import TermTokenizer, ngram_hashes
from longshot.operators.keyed import join_lookup
from longshot.session import materialize_iteration

MATCH, MISMATCH, GAP = 2, -1, -1
# Sentinel for a masked word. It aligns with any word and scores zero.
BLANK = -1
# Weight of a word that is not shared with any other item.
WORD_WEIGHT_SCALE = 1000

# Word offsets of each trigram pattern. All use the same hash, so a trigram tolerates one edit.
_TRIGRAM_OFFSETS = np.array([[0, 1, 2], [0, 1, 3], [0, 2, 3]])
# Seeds cover _MARGIN extra weight so that a single chance hit does not trigger an alignment.
# The margin excludes words that are over _MARGIN_COST times more frequent than the rest.
_MARGIN, _MARGIN_COST = 4 * WORD_WEIGHT_SCALE, 16
_UNIT_COLUMNS = ("terms", "whole", "weights")


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying an alignment as a leak.

    A word in an n-gram of length ``context_words`` shared by ``n`` items has weight
    ``1 / (1 + ln n)``. This downweights boilerplate, while a long passage shared by many questions
    can still reach the threshold.

    An alignment is a leak if it scores at least ``min_similarity`` of a verbatim copy. The
    threshold is at least the weight of ``min_words`` unshared words (or the item's total weight,
    if lower) and is capped at ``enough_words``.
    """

    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 16
    context_words: int = 5

    def needed(self, total_weight: int) -> int:
        """Return the matching word weight required to leak an item with this ``total_weight``."""
        threshold = max(
            self.min_similarity * total_weight, self.min_words * WORD_WEIGHT_SCALE
        )
        return int(min(threshold, total_weight, self.enough_words * WORD_WEIGHT_SCALE))


def word_weights(item_counts: np.ndarray) -> np.ndarray:
    """Compute each word's weight from the number of items that share it."""
    return np.rint(WORD_WEIGHT_SCALE / (1 + np.log(item_counts))).astype(np.int64)


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray, weights: np.ndarray
) -> tuple[int, int, int]:
    """Return the best local alignment score and its earliest end offsets in both sequences.

    Each step is scaled by its item word's weight. Insertions use the preceding item word's weight.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    min_weight = min(weights[weights > 0], default=1)
    scores = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, (term, weight) in enumerate(zip(item.tolist(), weights.tolist()), 1):
        diagonal = scores[:-1] + np.where(
            passage == term, weight * MATCH, weight * MISMATCH
        )
        scores[1:] = np.maximum(np.maximum(diagonal, scores[1:] + weight * GAP), 0)
        # With a linear gap penalty, horizontal gaps reduce to a running maximum.
        gaps = gap_penalties * (weight or min_weight)
        scores = np.maximum.accumulate(scores - gaps) + gaps
        if scores[end := scores.argmax()] > best[0]:
            best = (int(scores[end]), item_end, int(end))
    return best


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in ``passage``."""
    weights = (item != BLANK).astype(np.int64)
    score, item_end, end = _find_best_alignment_end(item, passage, weights)
    _, _, length = _find_best_alignment_end(
        item[:item_end][::-1], passage[:end][::-1], weights[:item_end][::-1]
    )
    return score, end - length, end


def _extract_trigrams(
    terms: Ragged, bloom: BloomFilter | None = None
) -> tuple[Ragged, np.ndarray]:
    """Return each row's trigram hashes and word positions, optionally filtered by ``bloom``."""
    words = terms.values.view(np.uint64)
    hashes = []
    positions = []
    for pattern in _TRIGRAM_OFFSETS:
        first, second, third = (
            words[offset:][: max(len(words) - pattern[2], 0)] for offset in pattern
        )
        trigrams = ((first * GOLDEN_RATIO_64 + second) * GOLDEN_RATIO_64 + third).view(
            np.int64
        )
        starts = (
            np.flatnonzero(bloom.may_contain(trigrams))
            if bloom
            else np.arange(len(trigrams))
        )
        hashes.append(trigrams[starts])
        positions.append(starts[:, None] + pattern)
    hashes = np.concatenate(hashes)
    positions = np.concatenate(positions)
    row_ids = np.searchsorted(terms.offsets, positions[:, 0], "right") - 1
    valid_idx = np.flatnonzero(positions[:, 2] < terms.offsets[row_ids + 1])
    valid_idx = valid_idx[np.argsort(row_ids[valid_idx], kind="stable")]
    offsets = lengths_to_offsets(np.bincount(row_ids[valid_idx], minlength=len(terms)))
    return (
        Ragged(hashes[valid_idx], offsets),
        positions[valid_idx] - terms.offsets[row_ids[valid_idx], None],
    )


def _iter_item_parts(
    item: np.ndarray, item_counts: np.ndarray, rules: LeakRules
) -> Iterator[tuple]:
    """Yield an item, then its increasingly shared passages, while they meet the leak threshold.

    Each tuple has the ``_UNIT_COLUMNS`` values, the threshold, and whether it is a shared passage.
    """
    weights = word_weights(item_counts)
    threshold = rules.needed(weights.sum())
    for depth, min_count in enumerate(np.unique(item_counts)):
        included = item_counts >= min_count
        if weights[included].sum() < threshold:
            return
        span = slice(included.argmax(), len(included) - included[::-1].argmax())
        own_terms, all_terms = (
            np.where(mask, item, BLANK)[span]
            for mask in (item_counts == min_count, included)
        )
        yield own_terms, all_terms, (weights * included)[span], threshold, depth > 0


def _prepare_benchmark_items(
    benchmark: DataFrame, tokenizer: WorkerCache, rules: LeakRules
) -> DataFrame:
    """Return each distinct ``item`` or shared passage with its lowest ``item_id`` and threshold.

    ``needed`` is the threshold, ``whole`` holds all the words, and ``weights`` their weights. In
    ``terms``, more widely shared words are masked with ``BLANK``, so a passage is aligned once
    regardless of how many items contain it.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        terms = tokenizer.get().hashes(batch["text"])
        ngrams = ngram_hashes(terms, rules.context_words)
        return {"terms": terms.to_lists(), "runs": ngrams.to_lists()}

    def split_items(batch: pa.RecordBatch) -> dict:
        terms, starts, n_items = (
            Ragged.of_lists(batch[name]) for name in ("terms", "at", "n_items")
        )
        parts = []
        for row in range(len(batch)):
            item_counts = np.ones(len(terms[row]), np.int64)
            for offset in range(rules.context_words):
                np.maximum.at(item_counts, starts[row] + offset, n_items[row])
            parts += [
                (row, *part)
                for part in _iter_item_parts(terms[row], item_counts, rules)
            ]
        rows, *unit_arrays, thresholds, is_passage = zip(*parts)
        return {
            **{
                name: Ragged.of_rows(arrays, np.int64).to_lists()
                for name, arrays in zip(_UNIT_COLUMNS, unit_arrays)
            },
            "item_id": batch["item_id"].take(pa.array(rows)),
            "needed": pa.array(thresholds),
            "is_passage": pa.array(is_passage),
        }

    texts = benchmark.select(
        F.col("item_id").cast("long"), valid_utf8_text().alias("text")
    )
    items = map_blocks(
        texts, tokenize_batch, "item_id long, terms array<long>, runs array<long>"
    )
    items = items.where(F.size("terms") >= _TRIGRAM_OFFSETS.shape[1])
    items = items.groupBy("terms", "runs").agg(F.min("item_id").alias("item_id"))
    items = materialize_iteration(items.withColumn("item", F.xxhash64("terms")))

    item_ngrams = items.select("item", F.posexplode("runs").alias("at", "run"))
    ngram_counts = item_ngrams.groupBy("run").agg(
        F.count_distinct("item").alias("n_items")
    )
    shared = join_lookup(
        item_ngrams, ngram_counts.where(F.col("n_items") > 1), ["run"], "inner"
    )
    shared = shared.groupBy("item").agg(
        F.collect_list(F.struct("at", "n_items")).alias("shared")
    )
    items = items.join(shared, "item", "left")
    unit_schema = ", ".join(f"{name} array<long>" for name in _UNIT_COLUMNS)
    parts = map_blocks(
        items.select("item_id", "terms", "shared.at", "shared.n_items"),
        split_items,
        f"{unit_schema}, item_id long, needed long, is_passage boolean",
    )
    min_aggs = (F.min(name).alias(name) for name in ("item_id", "needed", "is_passage"))
    return materialize_iteration(
        parts.groupBy(*_UNIT_COLUMNS)
        .agg(*min_aggs)
        .withColumn("item", F.xxhash64(*_UNIT_COLUMNS))
    )


def _compute_trigram_costs(
    corpus: DataFrame, items: DataFrame, tokenizer: WorkerCache
) -> DataFrame:
    """Return, per ``item``, the ``grams`` found in the corpus and each one's join cardinality."""

    def explode_trigrams(batch: pa.RecordBatch) -> dict:
        trigrams, positions = _extract_trigrams(Ragged.of_lists(batch["whole"]))
        position_lists = Ragged(
            positions.ravel(), np.arange(len(positions) + 1) * positions.shape[1]
        ).to_lists()
        return {
            "item": batch["item"].take(trigrams.owners),
            "gram": trigrams.values,
            "places": position_lists,
        }

    schema = "item long, gram long, places array<long>"
    item_trigrams = materialize_iteration(
        map_blocks(items.select("item", "whole"), explode_trigrams, schema)
    )
    bloom = BloomFilter(item_trigrams.select("gram"))

    def count_trigrams(batch: pa.RecordBatch) -> dict:
        trigrams, _ = _extract_trigrams(tokenizer.get().hashes(batch["text"]), bloom)
        return dict(
            zip(("gram", "count"), np.unique(trigrams.values, return_counts=True))
        )

    counts = map_blocks(corpus.select("text"), count_trigrams, "gram long, count long")
    combined = counts.unionByName(
        item_trigrams.select("gram", "item"), allowMissingColumns=True
    )
    costs = combined.groupBy("gram").agg(
        (1.0 * F.sum("count") * F.count("item")).alias("cost")
    )
    costs_by_item = join_lookup(
        item_trigrams, costs.where(F.col("cost") > 0), ["gram"], "inner"
    ).groupBy("item")
    return materialize_iteration(
        costs_by_item.agg(
            F.collect_list(F.struct("gram", "places", "cost")).alias("grams")
        )
    )


def _prune_seed_weights(
    weights: np.ndarray, costs: np.ndarray, threshold: int
) -> np.ndarray:
    """Return ``weights`` with the costliest words zeroed, removing under ``threshold`` in total."""
    order = np.flatnonzero(weights)
    order = order[np.argsort(-costs[order], kind="stable")]
    cum_weights = np.cumsum(weights[order])
    cutoff_cost = costs[order[np.searchsorted(cum_weights, threshold)]]
    is_pruned = (cum_weights <= threshold - _MARGIN) | (
        costs[order] > _MARGIN_COST * (cutoff_cost + 1)
    )
    seed_weights = weights.copy()
    seed_weights[order[is_pruned]] = 0
    return seed_weights


def _select_seeds(
    items: DataFrame, costs: DataFrame, rules: LeakRules, threshold_ratio: float
) -> DataFrame:
    """Return each seed ``gram`` of an ``item`` and the seed words it ``covers``.

    ``rest`` is the weight that seeds must cover for a passage to reach ``threshold_ratio`` of the
    leak threshold.
    """

    def compute_seed_weights(batch: pa.RecordBatch) -> dict:
        terms, weights, positions, trigram_costs = (
            Ragged.of_lists(batch[name])
            for name in ("terms", "weights", "places", "cost")
        )
        seed_weights, min_coverages = [], []
        for row, threshold in enumerate(batch["needed"].to_pylist()):
            row_weights = weights[row]
            own_weights = weights[row] * (terms[row] != BLANK)
            # A shared passage that meets the threshold alone is seeded separately, so use only the
            # item's own words.
            if (row_weights - own_weights).sum() >= threshold:
                row_weights = own_weights
                threshold = min(
                    threshold,
                    rules.min_similarity * own_weights.sum(),
                    own_weights.sum(),
                )
            word_costs = np.zeros(len(row_weights))
            np.maximum.at(
                word_costs,
                positions[row],
                np.repeat(trigram_costs[row], _TRIGRAM_OFFSETS.shape[1]),
            )
            seed_weights.append(
                _prune_seed_weights(
                    row_weights, word_costs, int(threshold_ratio * threshold)
                )
            )
            min_coverages.append(
                int(threshold_ratio * threshold)
                - (row_weights - seed_weights[-1]).sum()
            )
        return {
            "seeded": Ragged.of_rows(seed_weights, np.int64).to_lists(),
            "rest": pa.array(min_coverages),
        }

    def attach_weight(position: Column) -> Column:
        return F.struct(
            position.alias("place"), F.get("seeded", position).alias("weight")
        )

    item_costs = items.join(costs, "item").withColumn(
        "places", F.flatten("grams.places")
    )
    item_costs = item_costs.select(
        "item", "terms", "weights", "needed", "places", "grams.cost"
    )
    item_weights = map_blocks(
        item_costs, compute_seed_weights, "item long, seeded array<long>, rest long"
    )
    trigrams = item_weights.join(costs, "item").select(
        "item", "seeded", "rest", F.inline("grams")
    )
    covered_words = F.filter(
        F.transform("places", attach_weight), lambda word: word["weight"] > 0
    )
    candidates = trigrams.withColumns(
        {"length": F.size("seeded"), "covers": covered_words}
    )
    seeds = candidates.where(F.size("covers") > 0)
    return materialize_iteration(
        seeds.select("gram", "item", "length", "rest", "covers")
    )


def _find_candidate_spans(
    corpus: DataFrame, seeds: DataFrame, tokenizer: WorkerCache
) -> DataFrame:
    """Find word ranges (``first``, ``end``) with enough seed coverage to align with an ``item``."""
    bloom = BloomFilter(seeds.select("gram"))

    def find_seed_hits(batch: pa.RecordBatch) -> dict:
        trigrams, positions = _extract_trigrams(
            tokenizer.get().hashes(batch["text"]), bloom
        )
        digests = batch["digest"].take(trigrams.owners)
        return {"digest": digests, "gram": trigrams.values, "at": positions[:, 0]}

    hits = map_blocks(
        corpus.drop("doc_id"), find_seed_hits, "digest long, gram long, at long"
    ).distinct()
    # Windows overlap by half, so a copy up to twice the item's length fits entirely within one.
    stride = 2 * F.col("length")
    windows = F.explode(
        F.array(*(F.floor(F.col("at") / stride) + offset for offset in range(2)))
    )
    covered_words = F.array_distinct(F.flatten(F.collect_set("covers")))
    clusters = (
        join_lookup(hits, seeds, ["gram"], "inner")
        .withColumn("window", windows)
        .groupBy("digest", "item", "length", "rest", "window")
        .agg(
            array_sum(covered_words["weight"]).alias("covered"),
            F.greatest(F.min("at") - stride, F.lit(0)).alias("first"),
            (F.max("at") + stride).alias("end"),
        )
    )
    candidates = clusters.where(F.col("covered") >= F.col("rest"))
    return materialize_iteration(
        candidates.select("digest", "item", "first", "end").distinct()
    )


def _extract_passages(
    corpus: DataFrame, spans: DataFrame, items: DataFrame, tokenizer: WorkerCache
) -> DataFrame:
    """Extract each span's ``passage`` and join it to its item. Identical texts are deduplicated."""
    bloom = BloomFilter(spans.select("digest"))

    def tokenize_candidates(batch: pa.RecordBatch) -> dict:
        candidates = batch.filter(bloom.may_contain(batch["digest"].to_numpy()))
        words = tokenizer.get().hashes(candidates["text"])
        return {"digest": candidates["digest"], "words": words.to_lists()}

    texts = map_blocks(
        corpus.drop("doc_id"), tokenize_candidates, "digest long, words array<long>"
    )
    passage = F.slice("words", F.col("first") + 1, F.col("end") - F.col("first"))
    joined = spans.join(texts.dropDuplicates(["digest"]).hint("merge"), "digest")
    passages = joined.select("digest", "item", "first", passage.alias("passage"))
    # Repartition explicitly: alignment is expensive relative to row size, and a single text can
    # contain any number of passages.
    n_partitions = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return join_lookup(passages, items, ["item"], "inner").repartition(
        n_partitions, "digest", "item", "first"
    )


def _is_leak(
    unit: list[np.ndarray], passage: np.ndarray, threshold: int, is_similar: bool
) -> bool:
    """Return whether the passage meets ``threshold`` and is not just a shared-passage match."""
    own_terms, all_terms, weights = unit

    def meets_threshold(term_weights: np.ndarray) -> bool:
        return (
            term_weights.sum() >= threshold
            and _find_best_alignment_end(all_terms, passage, term_weights)[0]
            >= MATCH * threshold
        )

    return meets_threshold(weights) and (
        is_similar or not meets_threshold(weights * (own_terms == BLANK))
    )


def _align_texts(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules,
    threshold_ratio: float = 1.0,
) -> DataFrame:
    tokenizer = WorkerCache(docs.sparkSession, TermTokenizer)
    corpus = select_keyed_text(docs)
    items = _prepare_benchmark_items(benchmark, tokenizer, rules)
    seeds = _select_seeds(
        items, _compute_trigram_costs(corpus, items, tokenizer), rules, threshold_ratio
    )
    passages = _extract_passages(
        corpus, _find_candidate_spans(corpus, seeds, tokenizer), items, tokenizer
    )

    def align_batch(batch: pa.RecordBatch) -> dict:
        *unit_arrays, passage = (
            Ragged.of_lists(batch[name]) for name in (*_UNIT_COLUMNS, "passage")
        )
        terms, _, weights = unit_arrays
        results = [
            smith_waterman(terms[row], passage[row]) for row in range(len(batch))
        ]
        (score, start, end), passage_offset = (
            np.array(results).T,
            batch["first"].to_numpy(),
        )
        length = terms.where(terms.values != BLANK).lengths
        thresholds = batch["needed"].to_numpy()
        is_similar = score >= MATCH * rules.min_similarity * length
        is_leak = score * WORD_WEIGHT_SCALE >= MATCH * thresholds
        for row in np.flatnonzero(
            weights.where(weights.values != WORD_WEIGHT_SCALE).lengths
        ):
            unit = [column[row] for column in unit_arrays]
            is_leak[row] = _is_leak(
                unit, passage[row], thresholds[row], is_similar[row]
            )
        doc_offsets = {"start": passage_offset + start, "end": passage_offset + end}
        return {"length": length, "score": score, "is_leak": is_leak, **doc_offsets}

    schema = (
        "digest long, item long, item_id long, is_passage boolean, "
        "length long, score long, start long, end long, is_leak boolean"
    )
    best = F.min_by(
        F.struct("score", "start", "end"), F.struct(-F.col("score"), "start", "end")
    )
    alignments = map_blocks(passages, align_batch, schema)
    per_item = alignments.groupBy("digest", "item", "item_id", "is_passage", "length")
    return per_item.agg(
        best.alias("best"), F.bool_or("is_leak").alias("is_leak")
    ).select(
        "digest",
        "item_id",
        (F.col("best.score") / MATCH / F.col("length")).alias("similarity"),
        F.col("best.start").alias("start_word"),
        F.col("best.end").alias("end_word"),
        "is_leak",
        "is_passage",
    )


def compute_alignments(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    threshold_ratio: float = 0.25,
) -> DataFrame:
    """Return the best alignment for each candidate pair of document and benchmark item.

    A pair is a candidate if its seed hits reach ``threshold_ratio`` of the leak threshold. The
    result has ``doc_id``, ``digest``, ``item_id`` and ``is_leak``, plus the ``similarity`` (1 for
    a verbatim copy), ``start_word`` and ``end_word`` of the item's own words. Ties in score go to
    the earliest passage.
    """
    alignments = _align_texts(docs, benchmark, rules, min(threshold_ratio, 1.0)).drop(
        "is_passage"
    )
    return (
        select_keyed_text(docs)
        .join(alignments, "digest")
        .select(*DOCUMENT_KEY, *alignments.columns[1:])
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's ``contaminated`` flag, ``n_items`` leaked and most similar leaked item.

    ``benchmark`` must have ``item_id`` and ``text``. Items with identical terms are deduplicated
    to the lowest ID, and ties in similarity also go to the lowest ID. Texts and items that are
    null or shorter than a seed never match. Null IDs and duplicate rows are preserved, an empty
    corpus returns no rows, an empty benchmark flags nothing, and other columns are ignored.

    A long passage shared by many items counts as an additional item with the lowest of their IDs.
    Actual benchmark items take precedence over it in a tie.
    """
    leaks = _align_texts(docs, benchmark, rules).where("is_leak")
    leak = F.struct("item_id", "similarity", "start_word", "end_word")
    per_text = leaks.groupBy("digest").agg(
        F.count("*").alias("n_items"),
        F.min_by(leak, F.struct(-F.col("similarity"), "is_passage", leak)).alias(
            "closest"
        ),
    )
    return join_lookup(
        select_keyed_text(docs).select(*DOCUMENT_KEY), per_text, ["digest"]
    ).select(
        *DOCUMENT_KEY,
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows flagged by ``flag_contamination``, preserving all columns."""
    return exclude_documents(
        docs, flag_contamination(docs, benchmark, rules).where("contaminated")
    )
