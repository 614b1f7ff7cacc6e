"""SimHash near-duplicate detection using the pigeonring principle (Qin and Xiao, 2018).

The 64 bits are split into ``m`` segments arranged in a ring. If two fingerprints are within Hamming
distance ``t``, there is a starting segment from which every chain of ``l`` consecutive segments
differs in at most ``l * t / m`` bits. The chain's prefix (its head) determines the bucket key, so
pairs that violate the bound there are never compared. The rest of the chain prunes the candidate
pairs in each bucket, and the full Hamming distance is computed only for those that remain.

Identical fingerprints are deduplicated first. Tasks emit spanning trees instead of all pairs, and
process large buckets block by block to bound memory use.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from longshot.llm.arrays import Ragged, concat_ranges
from longshot.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    temp_column_name,
    with_findings,
    exclude_documents,
)
from longshot.llm.tasks import bounded_slices, map_blocks
from longshot.llm.texts import runs
from longshot.operators.components import connected_components
from longshot.operators.keyed import join_lookup
from longshot.operators.reshape import column_named
from longshot.session import materialize_iteration

BITS = 64
SEED = 42
_BUCKET_KEY = ["start", "mask", "key"]
_MAX_PAIRS_PER_BATCH = 2**19


@dataclass(frozen=True)
class SegmentRing:
    """Segment layout and chain thresholds for a Hamming distance of up to ``max_distance``."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < BITS // 2:
            raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")

    @property
    def segments(self) -> int:
        """The segment count, chosen so that a chain's budget grows one bit every two segments."""
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: range | set[int]) -> int:
        """Return a signed 64-bit mask of the segments at ``offsets`` from ``start``."""
        segment_ids = {(start + offset) % self.segments for offset in offsets}
        bits = sum(
            1 << bit
            for bit in range(BITS)
            if bit * self.segments // BITS in segment_ids
        )
        return bits - (bits >> (BITS - 1) << BITS)

    def key_masks(self, prefix_length: int) -> list[tuple[int, int]]:
        """Return (start, mask) for each way a chain of ``prefix_length`` can stay within budget.

        Each mask excludes the differing segments, so such a pair has the same masked value.
        """
        match_patterns = [
            set(range(prefix_length)) - set(differing)
            for differing in combinations(
                range(prefix_length), self.budget(prefix_length)
            )
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(differing, 1)
            )
        ]
        return [
            (start, self.mask(start, pattern))
            for start in range(self.segments)
            for pattern in match_patterns
        ]

    def head_for(self, n_fingerprints: int) -> int:
        """Return the cheapest prefix length. Longer ones give more keys but fewer collisions."""

        def estimate_cost(prefix_length: int) -> float:
            key_bits = (
                (prefix_length - self.budget(prefix_length)) * BITS / self.segments
            )
            return len(self.key_masks(prefix_length)) * (
                1 + n_fingerprints / 2**key_bits
            )

        return min(
            {min(length, self.segments) for length in (4, 6, 8)}, key=estimate_cost
        )


def _simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    normalized = [
        b" ".join((raw or b"").lower().split())
        for raw in texts.cast("binary").to_pylist()
    ]
    utf8 = Ragged.of_binary(pa.array(normalized, pa.binary()))
    words = runs(utf8.values != ord(" "), utf8.offsets)
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    last_words = first_words + np.repeat(
        np.minimum(n_words, shingle_words) - 1, n_shingles
    )

    buffer = utf8.values.tobytes()
    spans = (words.starts[first_words], words.ends[last_words])
    hashes = [
        xxh64_intdigest(buffer[start:end], SEED)
        for start, end in zip(*map(np.ndarray.tolist, spans))
    ]
    hash_bytes = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)

    # Deriving bit counts from a histogram of byte values takes 8 passes instead of 64.
    row_offsets = 256 * np.repeat(np.arange(len(normalized)), n_shingles)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(row_offsets + column, minlength=256 * len(normalized)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for column in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, bitorder="little").view(np.int64)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``digest`` and the 64-bit SimHash ``fingerprint`` of each full text.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, so ties give 0. A text shorter than a shingle counts as
    one shingle. Null and blank texts have fingerprint 0.
    """

    def hash_batch(batch: pa.RecordBatch) -> dict:
        return {"fingerprint": _simhashes(batch["text"], shingle_words)}

    return map_blocks(
        select_keyed_text(docs),
        hash_batch,
        "doc_id long, digest long, fingerprint long",
    )


def _spanning_edges(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a spanning forest that links each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([sources, targets]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[roots] != nodes
    return pa.record_batch(
        {"source": nodes[is_child], "target": nodes[roots[is_child]]}
    )


def _find_edges(tiles: DataFrame, ring: SegmentRing, prefix_length: int) -> DataFrame:
    """Return spanning edges for near-duplicates across each tile's ``left`` and ``right`` block."""
    chain_lengths = range(prefix_length, ring.segments, 2)
    chain_masks = np.array(
        [[ring.mask(s, range(n)) for s in range(ring.segments)] for n in chain_lengths]
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = Ragged.of_lists(batch["left"])
            right = Ragged.of_lists(batch["right"])
            tile_ids = left.owners
            offsets = right.offsets[tile_ids]
            counts = right.lengths[tile_ids]
            starts = batch["start"].to_numpy()[tile_ids]
            for chunk in bounded_slices(counts, _MAX_PAIRS_PER_BATCH):
                probes = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
                diff_bits = (
                    left.values[probes]
                    ^ right.values[concat_ranges(offsets[chunk], counts[chunk])]
                )
                for length, masks in zip(chain_lengths, chain_masks):
                    chain_diff = (diff_bits & masks[starts[probes]]).view(np.uint64)
                    within_budget = np.bitwise_count(chain_diff) <= ring.budget(length)
                    probes = probes[within_budget]
                    diff_bits = diff_bits[within_budget]
                distance = np.bitwise_count(diff_bits.view(np.uint64))
                is_match = (distance > 0) & (distance <= ring.max_distance)
                sources = left.values[probes[is_match]]
                yield _spanning_edges(sources, sources ^ diff_bits[is_match])

    edges = tiles.select("start", "left", "right").mapInArrow(
        search_tiles, "source long, target long"
    )
    return materialize_iteration(edges.distinct())


def _blocks(members: DataFrame, keys: list[str], block_size: int) -> DataFrame:
    """Split each group of ``size`` fingerprints into blocks of about ``block_size``.

    ``in_all`` and ``in_any`` are the bitwise AND and OR of a block's ``members``.
    """
    n_blocks = F.ceil(F.coalesce("size", F.lit(1)) / block_size)
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks).alias("block")
    return members.groupBy(*keys, block).agg(
        F.collect_list("fingerprint").alias("members"),
        F.bit_and("fingerprint").alias("in_all"),
        F.bit_or("fingerprint").alias("in_any"),
    )


def _components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.select([edges[name].cast("string") for name in edges.columns])
    )
    as_longs = components.select(
        F.col("node").cast("long"), F.col("component").cast("long")
    )
    return as_longs.toDF("fingerprint", "component")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_lookup(df, components, ["fingerprint"])
    return labelled.withColumn("component", F.coalesce("component", "fingerprint"))


def _sizes(members: DataFrame, keys: list[str]) -> DataFrame:
    return members.groupBy(*keys).agg(F.count("*").alias("size"))


def find_unresolved_tiles(
    bucket_members: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return each bucket's (``left``, ``right``) block pairs that may contain a missing edge.

    ``bucket_members`` holds each bucket's fingerprints with their current ``component``. A
    component that fills at least half a block (a ``family``) gets dedicated blocks, which need not
    be compared with each other. The remaining members are pooled under a null ``family``. A block
    pair is also pruned if more than ``max_distance`` bits are set in all members of one block and
    none of the other, as happens between the near-duplicates of two different texts.
    """
    component_keys = [*_BUCKET_KEY, "component"]
    family_keys = [*_BUCKET_KEY, "family"]
    large_components = _sizes(bucket_members, component_keys).where(
        2 * F.col("size") >= block_size
    )
    large_components = large_components.select(
        *component_keys, F.struct("size", "component").alias("family")
    )
    members = join_lookup(bucket_members, large_components, component_keys)
    members = join_lookup(members, _sizes(members, family_keys), family_keys)
    blocks = materialize_iteration(_blocks(members, family_keys, block_size))

    # Put the smaller component on the left to avoid a self-join of each bucket's largest one.
    largest = (
        blocks.dropna(subset="family")
        .groupBy(*_BUCKET_KEY)
        .agg(F.max("family").alias("family"))
    )
    left_blocks = join_lookup(blocks, largest, family_keys, "anti")
    block = F.struct("family", "block", "members", "in_all", "in_any")
    tiles = left_blocks.select(*_BUCKET_KEY, block.alias("a")).join(
        blocks.select(*_BUCKET_KEY, block.alias("b")), _BUCKET_KEY
    )
    a, b = F.col("a"), F.col("b")
    is_ordered = F.when(
        a["family"].isNull(), b["family"].isNotNull() | (a["block"] <= b["block"])
    ).otherwise(a["family"] < b["family"])
    distance_lower_bound = F.expr(
        "bit_count(a.in_all & ~b.in_any | b.in_all & ~a.in_any)"
    )
    return tiles.where(is_ordered & (distance_lower_bound <= max_distance)).select(
        "start", a["members"].alias("left"), b["members"].alias("right")
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return the connected ``component`` of each distinct ``fingerprint`` with a near-duplicate.

    The first pass compares fingerprints within each block. Even in a multi-block bucket this
    connects most of a near-duplicate group, and further pairs within a component are redundant.
    The second pass therefore searches only the block pairs from ``find_unresolved_tiles``.
    """
    ring = SegmentRing(max_distance)
    prefix_length = ring.head_for(distinct_fingerprints.count())
    starts, masks = (
        F.lit(list(values)) for values in zip(*ring.key_masks(prefix_length))
    )
    exploded_masks = F.inline(F.arrays_zip(starts.alias("start"), masks.alias("mask")))
    members = distinct_fingerprints.select("fingerprint", exploded_masks)
    members = members.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))

    hot_buckets = materialize_iteration(
        _sizes(members, _BUCKET_KEY).where(F.col("size") > block_size)
    )
    blocks = _blocks(
        join_lookup(members, hot_buckets, _BUCKET_KEY), _BUCKET_KEY, block_size
    )
    blocks = blocks.where(F.size("members") > 1).select("start", "members", "members")
    edges = _find_edges(blocks.toDF("start", "left", "right"), ring, prefix_length)
    components = _components(edges)
    if hot_buckets.isEmpty():
        return components

    hot_members = _with_component(
        join_lookup(members, hot_buckets, _BUCKET_KEY, "semi"), components
    )
    tiles = find_unresolved_tiles(
        materialize_iteration(hot_members), max_distance, block_size
    )
    return _components(
        edges.union(_find_edges(tiles.hint("rebalance"), ring, prefix_length))
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 512,
) -> DataFrame:
    """Label each row of ``compute_fingerprints`` with its near-duplicate group.

    A group is a connected component of fingerprints linked within Hamming distance
    ``max_distance``. ``component_id`` is the group's smallest ``doc_id``, or null if no member has
    one. ``leads`` flags that canonical document, with ties on id broken by the smallest digest.

    Null and blank texts are grouped like any others, duplicate rows are preserved, empty input
    returns no rows, and other columns are ignored. ``block_size`` affects the query plan but never
    the result.
    """
    fingerprints = materialize_iteration(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEY)
    distinct = materialize_iteration(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    labelled = _with_component(
        distinct, link_fingerprints(distinct, max_distance, block_size)
    )
    canonical_docs = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    canonical_lookup = join_lookup(labelled, canonical_docs, ["component"]).select(
        "fingerprint", "leader"
    )
    return join_lookup(fingerprints, canonical_lookup, ["fingerprint"]).select(
        *fingerprints.columns,
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the canonical row of each group from ``near_duplicate_groups``, with all columns.

    If several rows share the canonical document's key, the one whose JSON sorts first is kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(*DOCUMENT_KEY, "leads").count()
    duplicates = materialize_iteration(
        key_counts.where(~F.col("leads") | (F.col("count") > 1))
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_keys = duplicates.where("leads").select(*DOCUMENT_KEY)
    n_repeated = repeated_keys.count()
    if not n_repeated:
        return unique_docs

    temp_col = temp_column_name("repeated")
    flagged = with_findings(
        docs, repeated_keys, temp_col, len(DOCUMENT_KEY) * n_repeated
    )
    row = F.struct(*map(column_named, docs.columns))
    grouped = flagged.where(F.col(temp_col).isNotNull()).groupBy(temp_col)
    return unique_docs.union(
        grouped.agg(F.min_by(row, F.to_json(row)).alias("row")).select("row.*")
    )
