import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scanlens.llm import language, queries, tokens
from scanlens.llm.language import (
    LanguageIdentifier,
    identify_language,
    train_language_identifier,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, has_extra_columns, generate_text
from tests.support import records

LETTERS_BY_LANGUAGE = {
    "north": "bdfgklmnprst",
    "south": "cjlmnqrsvxzñ",
    "east": "бвгдклмнпрст",
}
LABELLED_ROWS = [
    (n, generate_text(n, 30, LETTERS_BY_LANGUAGE[lang]), lang)
    for n, lang in enumerate(list(LETTERS_BY_LANGUAGE) * 250)
]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [*LABELLED_ROWS, (998, None, "west"), (999, "unlabelled", None)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "_SHARD_BYTES", 200_000)
        return train_language_identifier(documents(spark, rows))


def reference_cross_entropy(training_texts: list[str], text: str) -> float:
    """Compute cross-entropy with a textbook implementation of an interpolated Kneser-Ney 4-gram model."""

    def extract_ngrams(value: str) -> list[str]:
        padded = "   " + "".join(
            word + " " for word in re.findall(r"[^\W\d_]+", value.lower())
        )
        return [padded[start : start + 4] for start in range(len(padded) - 3)]

    counts = {
        4: Counter(ngram for value in training_texts for ngram in extract_ngrams(value))
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        table = counts[len(ngram)]
        successor_counts = [
            count for candidate, count in table.items() if candidate[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        n1, n2 = (list(table.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        return (
            max(table[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


@pytest.mark.parametrize("window", [1000, 2])
def test_cross_entropies_match_reference_implementation(
    identifier, monkeypatch, window
):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", window)
    assert identifier.models["north"].shard_count > 1
    texts = ["The Kalomi, 12 bedu!", "a", "ñoxa  the 中 бага"]
    entropies, _ = identifier.cross_entropies(pa.array(texts))
    corpora = {
        lang: [text for _, text, label in LABELLED_ROWS if label == lang]
        for lang in identifier.models
    }
    assert list(corpora) == sorted(LETTERS_BY_LANGUAGE)
    assert entropies == pytest.approx(
        np.array(
            [
                [reference_cross_entropy(corpus, text) for corpus in corpora.values()]
                for text in texts
            ]
        )
    )


def test_identifies_unseen_texts_and_rejects_unknown_languages(identifier):
    for lang, letters in LETTERS_BY_LANGUAGE.items():
        predictions = identifier.identify(
            pa.array([generate_text(5000 + n, 5 + n, letters) for n in range(100)])
        ).to_pylist()
        assert {row["closest_language"] for row in predictions} == {lang}
        assert sum(row["language"] == lang for row in predictions) >= 95
    for prediction in identifier.identify(
        pa.array([generate_text(1, 50, "βγδζθκ"), "wyhw hywy " * 30])
    ).to_pylist():
        assert (
            prediction["language"] == "und" != prediction["closest_language"]
            and prediction["confidence"] < 0.5
        )


def test_scores_full_text_and_breaks_ties_by_language_name(identifier):
    mixed_text = (
        generate_text(1, 2000)
        + " "
        + generate_text(2, 9000, LETTERS_BY_LANGUAGE["south"])
    )
    assert (
        identifier.identify(pa.array([mixed_text]))[0]["closest_language"].as_py()
        == "south"
    )
    tied_identifier = LanguageIdentifier(
        dict.fromkeys("ab", identifier.models["north"])
    )
    (prediction,) = tied_identifier.identify(pa.array([generate_text(3)])).to_pylist()
    assert (prediction["language"], prediction["confidence"]) == ("a", 0.5)


def test_edge_case_rows(spark, identifier):
    rows = records(
        identify_language(
            documents(spark, [*EDGE_CASE_ROWS, (906, "12 \u0301?")], "language"),
            identifier,
        )
    )
    undetermined = [row for row in rows if row["closest_language"] == "und"]
    assert [row["doc_id"] for row in undetermined] == [901, 902, 903, 906]
    assert {
        (row["language"], row["confidence"], row["cross_entropy"])
        for row in undetermined
    } == {("und", 0, None)}
    assert len(rows) == 8 and rows[3]["language"] == "north" and has_extra_columns(rows)


def test_empty_tables(spark):
    empty_identifier = train_language_identifier(documents(spark, []))
    assert (
        identify_language(documents(spark, [(1, "some words")]), empty_identifier)
        .first()
        .language
        == "und"
    )
    assert identify_language(documents(spark, []), empty_identifier).collect() == []


def test_pruned_models_distinguish_languages(spark):
    pruned_identifier = train_language_identifier(
        documents(spark, LABELLED_ROWS[:90]), max_ngrams=900
    )
    predictions = pruned_identifier.identify(
        pa.array(
            [
                generate_text(7000, 40, letters)
                for letters in LETTERS_BY_LANGUAGE.values()
            ]
        )
    )
    assert predictions.field("closest_language").to_pylist() == list(
        LETTERS_BY_LANGUAGE
    )
    continuations = np.arange(1 << 16, dtype=np.uint64) | np.uint64(
        ord("t") << 48 | ord("h") << 32 | ord("e") << 16
    )
    assert np.exp2(
        -pruned_identifier.models["north"].bits(continuations)
    ).sum() == pytest.approx(1)


def get_model_table_sizes(spark, text: str, **options) -> list[int]:
    return (
        train_language_identifier(documents(spark, [(1, text, "only")]), **options)
        .models["only"]
        .sizes()
    )


def test_max_ngrams_preserves_lower_order_ngrams(spark):
    text = " ".join([generate_text(1, 300)] * 40)
    padded = f"   {text} "
    lower_order_sizes = [
        len({padded[end - n : end] for end in range(4, len(padded) + 1)})
        for n in (1, 2, 3)
    ]
    sizes = get_model_table_sizes(spark, text, max_ngrams=sum(lower_order_sizes) + 300)
    assert sizes[:3] == lower_order_sizes and 0 < sizes[3] <= 300


def test_models_support_over_a_million_ngrams(spark):
    # Synthetic text: random characters from a large CJK range.
    text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x6E00), k=340_000)))
    assert sum(get_model_table_sizes(spark, text)) > 1_000_000


def test_held_out_accuracy_on_sample_documents(spark, data_root):
    folder = data_root / "sf0.01"
    predictions_df = queries.document_languages(spark, str(folder)).join(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )
    held_out = records(
        predictions_df.filter("held_out").select("lang", "lang_pred", "score")
    )
    assert (
        sum(row["lang"] == row["lang_pred"] for row in held_out)
        >= 0.98 * len(held_out)
        > 100
    )
    assert all(0 <= row["score"] <= 1 for row in held_out)
