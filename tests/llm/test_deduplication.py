"""Tests that exact and near deduplication match brute-force results regardless of partitioning."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from flowsieve.frames import create_local_dataframe
from flowsieve.llm import corpus as corpus_module
from flowsieve.llm.components import connected_components
from flowsieve.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from flowsieve.llm.gray_index import find_near_duplicate_edges, with_gray_rank
from flowsieve.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
)
from tests.llm.brute_force import hamming_clusters, simhash, smallest_reachable
from tests.llm.made_up import make_corpus, sort_rows, make_edge_case_rows, generate_text
from tests.support import session_setting


def make_rows_with_duplicates() -> list[tuple]:
    """Return skewed rows, a third of which have the same text apart from whitespace."""
    hot_key_rows = [
        (100 + n, " " * (n % 3) + generate_text("hot", 20)) for n in range(40)
    ]
    spacing_rows = [
        (200, "a b"),
        (201, "a\t\nb"),
        (202, "\x0ba\x0cb"),
        (203, "a\xa0b"),
        (204, "A b"),
        (None, "ab  "),
    ]
    return (
        make_edge_case_rows()
        + hot_key_rows
        + spacing_rows
        + [(300 + n, generate_text(n % 50, 12)) for n in range(60)]
    )


@pytest.mark.parametrize(("fan_in", "digest_bits"), [(8, 64), (2, 3)])
def test_find_exact_duplicates_handles_multiple_rounds_and_hash_collisions(
    spark, fan_in, digest_bits
):
    rows = [
        (id_, text or "", re.sub(r"[\x20\x09-\x0D]", "", text or ""))
        for id_, text in make_rows_with_duplicates()
    ]
    sizes = Counter(key for _, _, key in rows)
    lowest_priority_first = sorted(
        rows, key=lambda row: (-len(row[1]), row[0] is None, row[0] or 0), reverse=True
    )
    keep_ids = {key: id_ for id_, _, key in lowest_priority_first}
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        result = find_exact_duplicates(
            make_corpus(spark, make_rows_with_duplicates()), fan_in, digest_bits
        ).collect()

    expected = [
        (id_, keep_ids[key], sizes[key], hashlib.sha256(key.encode()).hexdigest())
        for id_, _, key in rows
    ]
    assert sort_rows(
        (r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in result
    ) == sort_rows(expected)
    assert Counter(row.doc_id for row in result if row.kept) == Counter(
        keep_ids.values()
    )
    assert [row.doc_id for row in result if row.repeats_kept] == [4]
    assert keep_ids["ab"] == 201


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_drop_exact_duplicates_keeps_one_row_per_group_and_preserves_schema(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(corpus_module, "BROADCAST_KEYS", broadcast_keys)
    docs_df = make_corpus(spark, make_edge_case_rows())
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_rows(row[:2] for row in deduped_df.collect()) == sort_rows(
        {row for row in make_edge_case_rows() if row[1]}
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "two Words",
        "Ä b\xa0c D\x0be f f f f",
        generate_text(1, 70_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) == simhash(text)


def test_gray_order_changes_one_bit_at_a_time(spark):
    values = [
        (int(value),)
        for value in (np.arange(256, dtype=np.uint64) << 56).view(np.int64)
    ]
    ordered = (
        with_gray_rank(create_local_dataframe(spark, values, "fingerprint long"))
        .orderBy("rank")
        .toPandas()
        .fingerprint
    )
    bits = ordered.to_numpy().view(np.uint64)
    assert bits[0] == 0 and set(np.bitwise_count(bits[1:] ^ bits[:-1])) == {1}


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(2, 1 << 20), (2, 100), (5, 400)]
)
def test_gray_index_preserves_connectivity_without_emitting_all_pairs(
    spark, max_distance, page_size
):
    rng = random.Random(7)
    values = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))}
    for _ in range(900):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
        )
        values.add(rng.choice(sorted(values)) ^ flip_mask)
    values |= {0xABCD << 40 | low_bits for low_bits in range(512)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()

    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in signed], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, max_distance, page_size
    ).collect()
    assert smallest_reachable(signed, edges) == hamming_clusters(
        dict(zip(signed, signed, strict=True)), max_distance
    )
    assert len(edges) < 4 * len(signed)


def test_connected_components_handles_long_path_and_large_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(600, n) for n in range(601, 1000)]
        + [(-5, -5), (-7, -8), (-8, -7)]
    )
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), links_per_home=100
        ).collect()
    )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert roots.keys() == expected.keys()
    assert (
        len({(roots[node], expected[node]) for node in expected})
        == len(set(roots.values()))
        == 4
    )


def test_near_duplicate_clusters_match_brute_force(spark):
    near_duplicates = [
        (500 + n, f"{generate_text('base', 900)} {generate_text(n, 1 + n % 4)}")
        for n in range(40)
    ]
    rows = make_rows_with_duplicates() + near_duplicates
    ranked = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = {index: simhash(text) for index, (_, text) in enumerate(ranked)}
    roots = hamming_clusters(fingerprints, 2)
    sizes = Counter(roots.values())

    result = find_near_duplicates(make_corpus(spark, rows)).collect()
    expected = [
        (ranked[index][0], fingerprints[index], ranked[root][0], sizes[root])
        for index, root in roots.items()
    ]
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.component_size)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert Counter(row.doc_id for row in result if row.kept) == Counter(
        ranked[root][0] for root in sizes
    )
    assert len({row.fingerprint for row in result if row.component_id == 500}) > 1


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs_df = make_corpus(spark, make_edge_case_rows())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = {(1, None)} | {
        row for row in make_edge_case_rows() if (row[1] or "").strip()
    }
    assert sort_rows(row[:2] for row in deduped_df.collect()) == sort_rows(expected)
