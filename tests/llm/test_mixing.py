import math
import struct
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from scanlens.llm import mixing
from scanlens.session import settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, has_extra_columns
from tests.support import MANY_PARTITIONS_CONF, assert_rows_equal, records

CORPUS = [(n, "x" * 10, None, "web") for n in range(9000)] + [
    (-n, "x" * 100, None, "books") for n in range(1, 101)
]


def test_mix_matches_weights_with_poisson_counts_and_global_shuffle(spark, monkeypatch):
    weights = {"web": 3, "books": 1, "absent": 5}
    docs = documents(spark, [*CORPUS, (9001, "x", None, "unlisted")])
    mixed = records(
        mixing.mix_sources(docs, weights, epochs=2).select(
            "doc_id", "source", "copy_no", "shuffle_key"
        )
    )
    source_counts = Counter(row["source"] for row in mixed)
    assert source_counts == {
        "web": pytest.approx(15_000, rel=0.03),
        "books": pytest.approx(500, rel=0.15),
    }
    copy_counts = Counter(row["doc_id"] for row in mixed)
    for count, observed_freq in Counter(copy_counts[n] for n in range(9000)).items():
        expected_freq = (
            9000 * math.exp(-5 / 3) * (5 / 3) ** count / math.factorial(count)
        )
        assert abs(observed_freq - expected_freq) < 4 * math.sqrt(expected_freq) + 2
    assert {(row["doc_id"], row["copy_no"]) for row in mixed} == {
        (n, copy_no) for n in copy_counts for copy_no in range(copy_counts[n])
    }
    assert mixed == sorted(mixed, key=lambda row: row["shuffle_key"])

    monkeypatch.setattr(mixing, "_BROADCAST_STEPS", 0)
    with settings(spark, MANY_PARTITIONS_CONF):
        assert (
            records(
                mixing.mix_sources(docs.repartition(3), weights, epochs=2).select(
                    *mixed[0]
                )
            )
            == mixed
        )


def test_default_weights_scale_with_square_root_of_source_size(spark):
    rates = mixing.repetition_rates(documents(spark, CORPUS))
    assert_rows_equal(
        rates, [("web", 9000, 90_000, 75_000 / 90_000), ("books", 100, 10_000, 2.5)]
    )


def test_large_rate_does_not_underflow_or_duplicate_copy_numbers(spark):
    mixed = mixing.mix_sources(
        documents(spark, [(1, "x", None, "tiny")]), epochs=50_000
    )
    row_count, distinct_count, upper_bound = mixed.selectExpr(
        "count(*)", "count(DISTINCT copy_no)", "max(copy_no) + 1"
    ).first()
    assert row_count == distinct_count == upper_bound == pytest.approx(50_000, abs=1000)


def test_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS, "copy_no", "shuffle_key")
    mixed = records(mixing.mix_sources(docs, epochs=12))
    assert {(row["doc_id"], row["text"]) for row in mixed} == set(
        EDGE_CASE_ROWS
    ) and has_extra_columns(mixed)
    assert set(
        Counter(row["copy_no"] for row in mixed if row["doc_id"] == 905).values()
    ) == {2}
    assert list(mixed[0]) == docs.columns


def test_empty_table_and_negative_weights(spark):
    assert mixing.mix_sources(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="negative"):
        mixing.mix_sources(documents(spark, []), {"web": -1})


def test_copy_counts_match_inverse_poisson_cdf_of_id_hash(spark):
    rates = {"web": 5 / 3, "books": 5.0}
    seed = 7
    expected = []
    for doc_id, *_, source in CORPUS:
        id_hash = xxh64_intdigest(
            struct.pack("<q", doc_id), xxh64_intdigest(struct.pack("<i", seed), 42)
        )
        remaining_mass = (id_hash >> 11) / 2**53
        count = 0
        rate = rates[source]
        while (
            remaining_mass := remaining_mass
            - math.exp(-rate) * rate**count / math.factorial(count)
        ) >= 0:
            expected.append((doc_id, count))
            count += 1
    mixed = mixing.mix_sources(
        documents(spark, CORPUS), {"web": 3, "books": 1}, epochs=2, seed=seed
    )
    assert_rows_equal(mixed.select("doc_id", "copy_no"), expected)
