import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, prose, read_table_rows
from wardmill.llm import gray_index, queries, simhash
from wardmill.llm.components import connected_components


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for left, right in edges:
        if right not in components.get(left, ()):
            merged = components.get(left, {left}) | components.get(right, {right})
            components.update(dict.fromkeys(merged, merged))
    return components


def close_pairs(codes, max_distance=4):
    return [
        (left, right)
        for left, right in combinations(codes, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    codes = [reference_simhash(text) for _, text in rows]
    components = reference_components(close_pairs(set(codes)))

    def get_min_doc_id(code):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, codes)
            if other in components.get(code, {code})
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return Counter(
        (doc_id, code, get_min_doc_id(code)) for (doc_id, _), code in zip(rows, codes)
    )


def clustered_codes(seed, n_clusters, cluster_size):
    """Generate codes by random walk so that clusters form chains rather than cliques."""
    rng, codes = random.Random(seed), set()
    for _ in range(n_clusters):
        code = rng.getrandbits(64)
        for _ in range(cluster_size):
            code ^= sum(
                1 << bit for bit in rng.sample(range(20, 64), rng.randint(1, 5))
            )
            codes.add(code)
    return sorted(codes)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    original = prose(rng, 400)
    near_duplicates = [(100 + n, f"{original} {prose(rng, n % 12)}") for n in range(60)]
    tokenization_cases = [
        (200, "Some  Words\tIN capitals"),
        (201, "some words in capitals"),
        (202, "two words"),
    ]
    return [
        *((n, prose(rng, 40)) for n in range(30)),
        *near_duplicates,
        *tokenization_cases,
        (300, prose(rng, 70_000)),
        *EDGE_CASE_ROWS,
    ]


def test_gray_rank_sorts_in_gray_code_order(spark):
    codes = spark.range(256).select(F.shiftleft("id", 56).alias("code"))
    ordered = [
        row.code >> 56 & 255
        for row in codes.orderBy(gray_index.gray_rank(F.col("code"))).collect()
    ]
    assert ordered == [rank ^ rank >> 1 for rank in range(256)]


@pytest.mark.parametrize("distance", [0, 4, 9])
def test_tree_search_matches_brute_force(distance):
    codes = clustered_codes(distance, 10, 70)
    code_array = np.array(codes, np.uint64)
    batches = gray_index.GrayTree(code_array).search(code_array, distance, own=True)
    actual = sorted(
        (codes[left], codes[right]) for batch in batches for left, right in zip(*batch)
    )
    assert actual == close_pairs(codes, distance)


@pytest.mark.parametrize("n_codes", [10, 10**8, 10**11])
def test_close_pairs_share_a_bucket_under_at_least_one_mask(n_codes):
    masks = gray_index.choose_view_masks(n_codes, 4)
    rng = random.Random(0)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)
    assert n_codes >> min(mask.bit_count() for mask in masks) <= 1024


def test_multi_page_buckets_preserve_connectivity(spark):
    codes = np.array(clustered_codes(5, 3, 150), np.uint64).view(np.int64).tolist()
    codes_df = spark.createDataFrame([(code,) for code in codes], "code long")
    edges = gray_index.find_spanning_edges(codes_df, 4, page_size=4).collect()
    assert reference_components(edges) == reference_components(close_pairs(codes))


def test_connected_components_of_path_and_star_graphs(spark, as_if_large):
    path = random.Random(2).sample(range(-500, 500), 40)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1900, 2100)),
        (7000, 7000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_in_memory=8
    ).collect()
    expected = [
        (node, min(members))
        for node, members in reference_components(edges).items()
        if node > min(members)
    ]
    assert sorted(actual) == sorted(expected)


def test_groups_match_brute_force(spark, as_if_large, rows):
    actual = simhash.near_duplicate_groups(
        create_docs_df(spark, rows).withColumn("simhash", F.lit("x")), page_size=8
    ).collect()
    assert Counter(
        (row.doc_id, row.simhash % 2**64, row.component_id) for row in actual
    ) == expected_groups(rows)
    assert len({row.simhash for row in actual if row.component_id == 100}) > 10


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, rows):
    docs = create_docs_df(spark, rows).withColumns(
        {name: F.lit(name) for name in ("simhash", "id_hash", "_own_0", "a.b")}
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = {
        (doc_id, code)
        for doc_id, code, min_doc_id in expected_groups(rows)
        if doc_id == min_doc_id
    }
    actual = deduplicated_df.collect()
    assert Counter(
        (row.doc_id, reference_simhash(row.text)) for row in actual
    ) == Counter(representatives)
    assert {row[2:] for row in actual} == {("simhash", "id_hash", "_own_0", "a.b")}


def test_query_matches_reference(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    expected = [
        (doc_id, f"{code:016x}", min_doc_id)
        for doc_id, code, min_doc_id in expected_groups(rows)
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, small_dir).collect())
    ) == sorted(expected)


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(create_docs_df(spark, [])).collect() == []
