import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from scanlens.llm import simhash
from scanlens.session import settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    apply_random_edits,
    has_extra_columns,
    generate_text,
)
from tests.support import assert_rows_equal, records


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def close(left: int, right: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= 4


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    """Return the ID, text, fingerprint and group index of each document."""
    variants = [
        apply_random_edits(generate_text(n % 4, 400), n // 8, n) for n in range(48)
    ]
    rows = [
        *enumerate(
            [
                *variants,
                "É a\u00a0B\x1fc",
                "é A\u00a0b\x1fC",
                "a\tb\r\nc  d e",
                "A b c d E",
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return [
        (*row, fingerprint, group)
        for row, fingerprint, group in zip(
            rows, fingerprints, find_connected_components(fingerprints, close)
        )
    ]


def test_groups_match_brute_force(spark, expected):
    group_indices = [group for *_, group in expected]
    assert 4 < len({(group, fingerprint) for *_, fingerprint, group in expected}) - len(
        set(group_indices)
    )
    groups = simhash.near_duplicate_groups(
        documents(spark, [row[:2] for row in expected], "fingerprint")
    )
    assert_rows_equal(
        groups,
        [
            (doc_id, fingerprint, expected[group][0], group_indices.count(group))
            for doc_id, _, fingerprint, group in expected
        ],
    )


def test_deduplication_keeps_one_unchanged_row_per_group_and_shuffles_text_once(
    spark, expected, capsys
):
    docs = documents(spark, [row[:2] for row in expected])
    result = simhash.drop_near_duplicates(docs)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result.explain()
        deduplicated = result.toArrow()
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((cast\()?_key_", capsys.readouterr().out
            )
        )
        <= 2
    )
    assert deduplicated.column_names == docs.columns and has_extra_columns(
        records(deduplicated)
    )
    assert_rows_equal(
        deduplicated.select(["doc_id", "text"]),
        {expected[group][:2] for *_, group in expected},
    )


def test_large_buckets_preserve_connectivity_without_emitting_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "_SLICE", 100)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(2)]
    fingerprints = sorted(
        {
            rng.choice(centres)
            ^ sum(1 << bit for bit in rng.sample(range(24), rng.randrange(9)))
            for _ in range(700)
        }
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        edge_rows = simhash.spanning_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
        ).collect()
    edges = {frozenset(row) for row in edge_rows}
    assert find_connected_components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    ) == find_connected_components(fingerprints, close)
    assert len(edge_rows) < sum(close(*pair) for pair in combinations(fingerprints, 2))


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10, 5), (10**8, 15), (3 * 10**10, 35)]
)
def test_block_masks_tolerate_four_bit_flips_at_each_corpus_size(fingerprints, tables):
    masks = simhash.block_masks(fingerprints, 4)
    rng = random.Random(2)
    flips = [sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)]
    assert len(masks) == tables and all(
        any(not mask & flipped for mask in masks) for flipped in flips
    )


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_window_size_does_not_affect_fingerprints(monkeypatch):
    texts = [
        generate_text(n, n).replace("a ", "A \n ").encode() + b"   " * (n % 2)
        for n in range(40)
    ]
    baseline = [simhash._simhash(text, 4) for text in texts]
    monkeypatch.setattr(simhash, "_WINDOW_BYTES", 2)
    assert [simhash._simhash(text, 4) for text in texts] == baseline
