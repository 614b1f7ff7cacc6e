"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from longshot.llm import queries, simhash
from tests.llm.support import (
    sorted_rows,
    documents,
    create_df,
    edge_case_rows,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(values, max_distance):
    """Return connected components by brute force, linking values with Hamming distance <= max_distance."""
    unvisited = np.unique(np.array(values, np.uint64))
    groups = []
    while unvisited.size:
        group, unvisited = [unvisited[0]], unvisited[1:]
        for member in group:
            is_neighbour = np.bitwise_count(unvisited ^ member) <= max_distance
            group.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
        groups.append(frozenset(map(int, group)))
    return groups


def reference_result(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    component_ids = {}
    for group in reference_connected_components(
        [value for _, value in fingerprints], 4
    ):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(ids, default=None))
    return [(doc_id, value, component_ids[value]) for doc_id, value in fingerprints]


def flipped(value, bits):
    return value ^ sum(1 << bit for bit in bits)


@settings(deadline=None, max_examples=150)
@given(
    st.sets(st.integers(0, 63), max_size=6),
    st.integers(0, 2),
    st.sampled_from([4, 6, 8]),
)
def test_near_duplicates_share_key_with_all_chains_within_distance_budget(
    bits, slack, head_length
):
    ring = simhash.SegmentRing(len(bits) + slack)
    diff_mask = flipped(0, bits)

    def is_within_budget(start):
        chains = ((n, ring.mask(start, range(n))) for n in range(ring.segments + 1))
        return all(
            (diff_mask & mask).bit_count() <= ring.budget(n) for n, mask in chains
        )

    keys = ring.key_masks(min(head_length, ring.segments))
    assert any(is_within_budget(start) for start, mask in keys if not diff_mask & mask)


def test_key_count_scales_with_corpus_size():
    ring = simhash.SegmentRing(4)
    assert [ring.head_for(10**power) for power in (3, 8, 11)] == [4, 6, 8]
    assert [len(ring.key_masks(head_length)) for head_length in (4, 6, 8)] == [
        18,
        45,
        126,
    ]


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(4, 512), (4, 8), (1, 8), (0, 8)]
)
def test_components_match_reference_for_chains_and_dense_clusters(
    spark, max_distance, block_size
):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(400):
        values.append(flipped(values[-1], rng.sample(range(64), rng.randint(1, 5))))
    values += [flipped(values[0], rng.sample(range(40, 64), 9)) for _ in range(300)]
    values += [flipped(values[1], pair) for pair in combinations(range(0, 64, 3), 2)]

    signed_rows = [
        (value,)
        for value in np.unique(np.array(values, np.uint64)).view(np.int64).tolist()
    ]
    fingerprints_df = create_df(spark, signed_rows, "fingerprint long")
    components = {}
    for value, component in sorted_rows(
        simhash.link_fingerprints(fingerprints_df, max_distance, block_size)
    ):
        components.setdefault(component, set()).add(value % 2**64)
    expected = {
        group
        for group in reference_connected_components(values, max_distance)
        if len(group) > 1
    }
    assert set(map(frozenset, components.values())) == expected


@pytest.mark.parametrize(("bits_apart", "n_tiles"), [(4, 8 * 8), (5, 0)])
def test_clusters_in_same_bucket_are_compared_only_within_max_distance(
    spark, bits_apart, n_tiles
):
    centres = (0, -1 << (64 - bits_apart))
    rows = [
        (0, 0, 0, centre + low_bits, centre)
        for centre in centres
        for low_bits in range(4096)
    ]
    bucket_df = create_df(
        spark, rows, "start int, mask long, key long, fingerprint long, component long"
    )
    assert simhash.find_unresolved_tiles(bucket_df, 4, 512).count() == n_tiles


def test_unresolved_tiles_cover_all_cross_component_near_duplicates(spark):
    rng = random.Random(0)
    component_ids = {
        n: rng.choice([-1, -1, -2, -3, n]) for n in rng.sample(range(2**10), 300)
    }
    rows = [(0, 0, 0, *member) for member in component_ids.items()]
    bucket_df = create_df(
        spark, rows, "start int, mask long, key long, fingerprint long, component long"
    )
    tiles = sorted_rows(simhash.find_unresolved_tiles(bucket_df, 2, 4))
    candidate_pairs = {
        frozenset((a, b)) for _, left, right in tiles for a in left for b in right
    }
    near_pairs = (
        (a, b) for a, b in combinations(component_ids, 2) if (a ^ b).bit_count() <= 2
    )
    assert {
        frozenset((a, b)) for a, b in near_pairs if component_ids[a] != component_ids[b]
    } <= candidate_pairs


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows() + [
        (60, "TWO words"),
        (61, "a b c d e"),
        (None, generate_prose(3)),
    ]
    groups = simhash.near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    )
    actual = sorted_rows(groups.select("doc_id", "fingerprint", "component_id"))
    assert sorted_rows(
        [(n, value % 2**64, component_id) for n, value, component_id in actual]
    ) == sorted_rows(reference_result(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_prose(0, 3000)
    rows = [
        (7, long_text),
        (4, long_text + " more"),
        (None, long_text),
        (9, long_text.upper()),
    ]
    rows += [
        (4, generate_prose(1)),
        (8, generate_prose(2), "fr"),
        (8, generate_prose(2), "de"),
        (None, generate_prose(3)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (20, None), (21, ""), (None, generate_prose(3))])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.select("doc_id", "text", "lang")) == sorted_rows(
        [
            (4, long_text + " more", "en"),
            (4, generate_prose(1), "en"),
            (8, generate_prose(2), "de"),
            (None, generate_prose(3), "en"),
            (20, None, "en"),
        ]
    )


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_brute_force_reference(spark, sample_dir):
    expected = reference_result(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ]
    )
    result = queries.simhash_groups(spark, sample_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,fingerprint:string,component_id:bigint>"
    )
    assert sorted_rows(result) == sorted_rows(
        [(n, f"{value:016x}", component_id) for n, value, component_id in expected]
    )
