import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from pitchcast.llm import queries
from pitchcast.llm.components import label_connected_components, compute_star_edges
from pitchcast.llm.pigeonring import build_chains, find_near_duplicate_edges
from pitchcast.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component using all-pairs Hamming distance."""
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a, b in itertools.combinations(list(components), 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def reference_simhash_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(
        [fingerprint for _, fingerprint in fingerprints], 3
    )
    ids_by_component = {}
    for doc_id, fingerprint in fingerprints:
        ids_by_component.setdefault(components[fingerprint], []).append(doc_id)
    component_stats = {
        component: (min(set(ids) - {None}, default=None), len(ids))
        for component, ids in ids_by_component.items()
    }
    return sort_rows(
        (doc_id, f"{fingerprint:016x}", *component_stats[components[fingerprint]])
        for doc_id, fingerprint in fingerprints
    )


def make_near_duplicate_corpus():
    words, rows = generate_prose(1, 1500).split(), []
    for doc_id in range(60, 0, -1):
        words[7 * doc_id] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return [
        *rows,
        (None, rows[0][1]),
        (70, "two Words"),
        (71, "TWO\nwords"),
        (72, "a b c d"),
        *make_edge_case_rows(),
    ]


def chain_accepts_difference(chain, diff_mask):
    return not diff_mask & chain.key and all(
        (diff_mask & mask).bit_count() <= max_bits for mask, max_bits in chain.budgets
    )


def test_chains_cover_all_differences_within_three_bits():
    chains = build_chains(3)
    for bits in itertools.chain.from_iterable(
        itertools.combinations(range(64), count) for count in range(4)
    ):
        assert any(
            chain_accepts_difference(chain, sum(1 << bit for bit in bits))
            for chain in chains
        )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 5, 8])
def test_repeated_bucket_splits_preserve_matching_pairs(max_distance):
    rng = random.Random(max_distance)
    for _ in range(20):
        diff_mask, key_mask = (
            sum(1 << bit for bit in rng.sample(range(64), max_distance)),
            0,
        )
        while 64 - key_mask.bit_count() > max_distance:
            key_mask, previous_mask = (
                next(
                    c.key
                    for c in build_chains(max_distance, key_mask)
                    if chain_accepts_difference(c, diff_mask)
                ),
                key_mask,
            )
            assert key_mask.bit_count() > previous_mask.bit_count()


def test_chain_budgets_prune_nearly_all_random_key_collisions():
    rng = random.Random(0)
    assert (
        sum(
            chain_accepts_difference(chain, rng.getrandbits(64) & ~chain.key)
            for chain in build_chains(3) * 100
        )
        <= 1
    )


@pytest.mark.parametrize("max_bucket", [2048, 40])
def test_near_duplicate_edges_yield_same_components_as_all_pairs(make, max_bucket):
    rng = random.Random(1)
    centers = [rng.getrandbits(64) for _ in range(3)] + [0]
    fingerprints = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for c in centers * 200
    }
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    edges = find_near_duplicate_edges(
        make("fingerprint bigint", [(value,) for value in fingerprints]), 3, max_bucket
    ).toArrow()
    root_by_node = dict(
        zip(
            *compute_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy()),
            strict=True,
        )
    )
    assert {v: root_by_node.get(v, v) for v in fingerprints} == {
        v: min(component)
        for v, component in find_connected_components(fingerprints, 3).items()
    }


@pytest.mark.parametrize("max_task_links", [1_000_000, 3])
def test_labels_connected_components_of_path_and_star_graphs(
    make, no_broadcasts, max_task_links
):
    edges = (
        [(node, node + 1) for node in range(100)]
        + [(-1, -node) for node in range(2, 50)]
        + [(500, 501)] * 2
    )
    nodes_by_label = {}
    for node, label in collect_sorted_rows(
        label_connected_components(make("a bigint, b bigint", edges), max_task_links)
    ):
        nodes_by_label.setdefault(label, []).append(node)
    assert sorted(nodes_by_label.values()) == [
        [*range(-49, 0)],
        [*range(101)],
        [500, 501],
    ]
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def test_simhash_sets_tied_bits_to_zero():
    assert compute_simhash(b"a b c d") == xxhash.xxh64_intdigest(
        b"a b c", 42
    ) & xxhash.xxh64_intdigest(b"b c d", 42)


def test_groups_match_reference_on_edge_cases(make):
    rows = make_near_duplicate_corpus()
    expected = reference_simhash_clusters(rows)
    assert (
        collect_sorted_rows(find_near_duplicate_groups(documents(make, rows)))
        == expected
    )
    assert len({row[1] for row in expected if row[2] == 1}) > 3


def test_dedup_keeps_exactly_one_row_per_group(make, no_broadcasts):
    rows = make_near_duplicate_corpus()
    components = find_connected_components(
        [reference_fingerprint(text) for _, text in rows], 3
    )
    first_row_by_component = {
        components[reference_fingerprint(row[1])]: row
        for row in reversed(sort_rows(rows))
    }
    docs = documents(make, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        first_row_by_component.values()
    )


def test_empty_input_returns_no_rows(make):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(make, []))) == []


def test_groups_match_reference_on_stored_documents(spark, data_dir):
    assert collect_sorted_rows(
        queries.simhash_groups(spark, data_dir)
    ) == reference_simhash_clusters(read_table_rows(data_dir))
