import random

from hypothesis import given, settings
from hypothesis import strategies as st

from scanlens.llm import tokens
from scanlens.llm.decontamination import (
    find_best_match_end,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, has_extra_columns
from tests.support import assert_rows_equal, records


def reference_best_match_end(pattern: list, text: list) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for stop, symbol in enumerate(text, start=1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], stop))
    return best


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match_end(pattern, text) == reference_best_match_end(pattern, text)


def test_results_match_brute_force_search(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = "ab cd ef gh ij kl".split()
    items = [rng.choices(vocabulary, k=rng.randint(5, 80)) for _ in range(20)] + [
        vocabulary[:4],
        vocabulary[3:5],
    ]
    texts = []
    for _ in range(60):
        words = list(rng.choice(items))
        for _ in range(rng.randrange(len(words) // 2)):
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(2)
            )
        texts.append(
            rng.choices(vocabulary, k=rng.randrange(9))
            + words
            + rng.choices(vocabulary, k=rng.randrange(9))
        )
    distances = {
        (doc_id, item_id): reference_best_match_end(item, text)[0]
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = [
        (doc_id, item_id, edits, len(items[item_id]))
        for (doc_id, item_id), edits in distances.items()
        if edits <= len(items[item_id]) // 5
    ]
    assert len(expected) > 40
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    items_df = benchmark(spark, enumerate(map(" ".join, items)))
    result_df = find_benchmark_items(docs_df, items_df, block_characters=1500)
    assert_rows_equal(
        result_df.selectExpr("doc_id", "inline(matches)").drop("start", "stop"),
        expected,
    )

    concatenated_df = documents(spark, [(1, " ".join(map(" ".join, texts)))])
    unchunked_matches = find_benchmark_items(concatenated_df, items_df).first().matches
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 100)
    assert (
        find_benchmark_items(concatenated_df, items_df).first().matches
        == unchunked_matches
    )


def test_edge_case_rows(spark):
    item = "What is the capital of the île Maurice?"
    near_duplicate = "WHAT is the  capitol of the ÎLE\nMaurice"
    items_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, "Twice"),
            (3, None),
            (4, ""),
            (5, "?"),
            (None, "这是一个测试问题"),
        ],
    )
    contaminated_rows = [
        (1, f"{LONG_TEXT} 😀 {near_duplicate}."),
        (2, f"{item} {item}"),
        (3, "once or twice"),
        (4, "看这是一个测验问题吧"),
    ]
    docs_df = documents(spark, contaminated_rows + EDGE_CASE_ROWS, "matches")
    results = records(find_benchmark_items(docs_df, items_df))
    start = len(LONG_TEXT) + 3
    assert [[tuple(match.values()) for match in row["matches"]] for row in results] == [
        [(1, 1, start, start + len(near_duplicate), 8)],
        [(1, 0, 0, len(item) - 1, 8)],
        [(2, 0, 8, 13, 1)],
        [(None, 1, 1, 9, 8)],
        *[[]] * 4,
        *[[(2, 0, 0, 5, 1)]] * 2,
        [],
    ]
    clean_rows = [
        row for row, result in zip(records(docs_df), results) if not result["matches"]
    ]
    assert (
        has_extra_columns(results)
        and records(drop_contaminated(docs_df, items_df)) == clean_rows
    )


def test_empty_tables(spark):
    assert (
        find_benchmark_items(documents(spark, [(1, "text")]), benchmark(spark, []))
        .first()
        .matches
        == []
    )
    assert (
        find_benchmark_items(
            documents(spark, []), benchmark(spark, [(1, "text")])
        ).collect()
        == []
    )
