import random
from itertools import combinations

import pytest
import xxhash

from quayside.llm import queries
from quayside.llm.components import connected_components
from quayside.llm.pivots import find_spanning_edges
from quayside.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_values, create_df, read_stored_rows, collect_tuples

ALL_BITS = 2**64 - 1


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)),
        2,
    )


def signed(number):
    return number - (number >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= distance
    ]


def test_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        row["doc_id"]: simhash(row["text"])
        for row in read_stored_rows(data_dir, "documents")
    }
    component_ids = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert any(
        fingerprints[doc_id] != fingerprints[component_ids[doc_id]]
        for doc_id in fingerprints
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_values(queries.near_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize(("distance", "cell_size"), [(4, 64), (2, 1024), (0, 1024)])
def test_spanning_edges_preserve_connectivity_in_dense_cells(
    spark, distance, cell_size
):
    rng = random.Random(distance)

    def flip_random_bits(number, max_bits):
        return number ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits))
        )

    centres = [rng.getrandbits(64) for _ in range(100)]
    hashes = [
        *centres,
        *(flip_random_bits(centre, 6) for centre in centres * 3),
        *(flip_random_bits(centres[0], 7) for _ in range(500)),
    ]
    fingerprints = {fingerprint: fingerprint for fingerprint in map(signed, hashes)}
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = collect_tuples(
        find_spanning_edges(fingerprints_df, distance, cell_size=cell_size)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_connected_components_of_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, (None, 1)])
    )
    assert_values(
        result, [(node, root) for node, root in component_ids.items() if node != root]
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, None, 1),
        (2, " \t\n", 1),
        (3, "One  two\nthree", 3),
        (4, "one two THREE ", 3),
        (5, "É", 5),
        (6, "é", 6),
        (7, "five words tie many bits", 7),
        (None, "five words tie many bits", 7),
        (None, "alone\0", None),
        (9, f"{long_text} more", 8),
        *[(8, long_text, 8)] * 2,
        (9, "another text of that id", 9),
    ]
    result = find_near_duplicate_groups(
        documents(spark, [row[:2] for row in rows]).coalesce(2)
    )
    assert_values(
        result,
        [(doc_id, signed(simhash(text)), group_id) for doc_id, text, group_id in rows],
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (None, text),
        *[(7, "twice")] * 2,
        (7, "other"),
        *[(None, None)] * 2,
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_values(
        deduplicated_df.select("doc_id", "text"),
        [(2, f"{text} more"), (7, "twice"), (7, "other"), (None, None)],
    )
    assert_colliding_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
