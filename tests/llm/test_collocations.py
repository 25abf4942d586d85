import random
import re
from collections import Counter

import numpy as np
import pytest

from scanlens.llm import collocations as mining
from scanlens.llm.collocations import MisraGries, collocations, frequent_phrases
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal


def reference_counts(rows: list[tuple], min_count: int) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in (
            re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower())
            if text
            else []
        ):
            words = [word.decode() for word in re.findall(rb"[^ \t]+", segment)]
            counts[lang or "und", ()] += len(words)
            for size in range(1, 6):
                counts.update(
                    (lang or "und", tuple(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    return Counter(
        {
            key: count
            for key, count in counts.items()
            if count >= min_count or not key[1]
        }
    )


def reference_collocations(counts: Counter, top_k: int, percent: int) -> list[tuple]:
    ranked = []
    for lang in {lang for lang, _ in counts}:
        phrase_counts = {
            words: count
            for (other, words), count in counts.items()
            if other == lang and len(words) > 1
        }
        total_words, scored = counts[lang, ()], []
        for words, count in phrase_counts.items():
            phrase = " ".join(words)
            containing_phrases = (
                other
                for other in phrase_counts
                if other != words and f" {phrase} " in f" {' '.join(other)} "
            )
            if all(
                100 * phrase_counts[other] < percent * count
                for other in containing_phrases
            ):
                splits = (
                    (k, counts[lang, words[:k]], counts[lang, words[k:]])
                    for k in range(1, len(words))
                )
                score, _, left, right = min(
                    (1000 * count * total_words // (left * right), k, left, right)
                    for k, left, right in splits
                )
                scored.append((phrase, count, left, right, total_words, score))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        ranked += [
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        ]
    return ranked


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "😀",
        "～",
        "new york",
        "New\tYork city",
        "ha ha ha",
        "x y",
        "in the long run",
    ]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\r\n", "\x0b", "?!"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        for _ in range(90)
    ]
    rows = [
        (doc_id, text, rng.choice(["en", "en", "de", "und", None]))
        for doc_id, text in enumerate(texts)
    ]
    return rows + rows[:3] + [(*row, "fr") for row in EDGE_CASE_ROWS]


def test_misra_gries_retains_frequent_keys_in_any_merge_order():
    rng = np.random.default_rng(1)
    keys = rng.zipf(1.1, 40_000).astype(np.uint32).astype(np.uint64)
    threshold = 50
    capacity = len(keys) // threshold + 1
    summaries = [
        MisraGries(np.sort(part) << 32 | 1) for part in np.array_split(keys, 37)
    ]
    while len(summaries) > 1:
        first, second = (summaries.pop(rng.integers(len(summaries))) for _ in range(2))
        summaries.append(first.merge([MisraGries.unpacked(second.packed())], capacity))
    (summary,), counts = summaries, Counter(keys.tolist())
    assert 0 < summary.error < threshold and len(summary.counters) <= capacity
    assert all(
        0 <= counts[counter >> 32] - counter % 2**32 <= summary.error
        for counter in summary.counters.tolist()
    )
    assert {key for key, count in counts.items() if count >= threshold} <= set(
        summary.reaching(threshold).tolist()
    )


@pytest.mark.parametrize(
    ("window_bytes", "bitmap_bytes"), [(1 << 20, 1 << 20), (700, 8)]
)
def test_counts_are_exact_for_any_window_and_bitmap_size(
    spark, rows, monkeypatch, window_bytes, bitmap_bytes
):
    for limit_name in ("_WINDOW_BYTES", "_COUNTERS_PER_MERGE", "_TALLY_BYTES"):
        monkeypatch.setattr(mining, limit_name, window_bytes)
    result_df = frequent_phrases(
        documents(spark, rows, "phrase", "count"),
        min_count=7,
        max_bitmap_bytes=bitmap_bytes,
    )
    assert_rows_equal(
        result_df,
        [
            (lang, " ".join(words), len(words), count)
            for (lang, words), count in reference_counts(rows, 7).items()
        ],
    )


@pytest.mark.parametrize(("top", "percent"), [(2000, 100), (25, 80)])
def test_collocations_match_reference_implementation(spark, rows, top, percent):
    result_df = collocations(
        frequent_phrases(documents(spark, rows), min_count=9), top, percent
    )
    assert_rows_equal(
        result_df, reference_collocations(reference_counts(rows, 9), top, percent)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    total_words = 9 * 10**15 + 1
    left = 3 * 10**14 + 7
    right = 7 * 10**13 + 3
    count = 10**13 + 9
    rows = [
        ("en", "", 0, total_words),
        ("en", "x", 1, left),
        ("en", "y", 1, right),
        ("en", "x y", 2, count),
    ]
    result_df = collocations(
        spark.createDataFrame(
            rows, "lang string, phrase string, words int, count bigint"
        )
    )
    assert_rows_equal(
        result_df,
        [
            (
                "en",
                1,
                "x y",
                count,
                left,
                right,
                total_words,
                1000 * count * total_words // (left * right),
            )
        ],
    )


def test_empty_table(spark):
    assert collocations(frequent_phrases(documents(spark, []))).collect() == []
