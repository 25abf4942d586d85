"""Incremental imports process only the records their exports reference. All exports are synthetic."""

from dataclasses import replace

import pytest
from scanlens.operators.joins import KeyBloomFilter
from tests.support import assert_rows_equal


def track_input_row_counts(
    monkeypatch, module, func_name: str, arg_index: int
) -> list[int]:
    """Patch a function and return a list that records the row count of one positional argument on each call."""
    original, counts = getattr(module, func_name), []
    monkeypatch.setattr(
        module,
        func_name,
        lambda *args: counts.append(args[arg_index].count()) or original(*args),
    )
    return counts


@pytest.mark.parametrize("words", [2, 1 << 19])
def test_bloom_filter_has_no_false_negatives_at_any_fill_ratio(
    spark, monkeypatch, words
):
    monkeypatch.setattr("scanlens.operators.joins._FILTER_WORDS", words)
    df = spark.range(1000).selectExpr("id", "nullif(id, 0) AS key")
    candidates_df, unmatched_df = KeyBloomFilter(df.filter("id < 50"), ["key"]).split(
        df
    )
    assert_rows_equal(candidates_df.union(unmatched_df), df)
    assert unmatched_df.filter("id < 50").isEmpty() and unmatched_df.count() > 400
