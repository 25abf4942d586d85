import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scanlens.llm.token_counts import ChunkingConfig, count_tokens, find_splice
from scanlens.llm.vocabularies import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, has_extra_columns, generate_text
from tests.support import assert_rows_equal, records

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]

# Synthetic fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [*"aeist'İΣ1.😀 \n\t\x0b\x1c\xa0\u0301\u0323\u1100\u1161\u11a8"]
TEXT_FRAGMENTS += ["  ", "'ll", "the", "计测", "<|endoftext|>", "<s>"]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=str(get_tokenizer_path(name))).encode
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_spliced_chunks_match_full_text_token_count(name):
    rng = random.Random(1)
    encoder = Vocabulary.read(get_tokenizer_path(name)).encoder()
    splice_count = 0
    for _ in range(600):
        text = "".join(
            rng.choices(rng.sample(TEXT_FRAGMENTS, rng.randint(1, 9)), k=300)
        )
        start = rng.randrange(100)
        stop = start + rng.randrange(60, 200)
        _, tail = encoder.edges(text[:stop], 0, 0, stop - start)
        head, _ = encoder.edges(text[start:], start, stop - start, 0)
        counts = encoder.counts(pa.array([text[:stop], text[start:], text]))
        assert counts[2] == len(library(name)(text))
        if splice := find_splice(tail, head, encoder.context):
            splice_count += 1
            assert counts[0] + counts[1] - splice[1] == counts[2], (text, start, stop)
    assert splice_count > 160


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_counts_match_reference_tokenizer(spark, name):
    adversarial_texts = [
        "x" + "a" * 9000,
        "=" * 3001,
        " " * 2500,
        "e" + "́" * 1500 + "̣",
        "<|endoftext|>" * 200,
        "计测" * 900,
    ]
    rows = [
        *enumerate(
            f"{generate_text(n, 300)} {text}{generate_text(n + 9, 300)}"
            for n, text in enumerate(adversarial_texts)
        ),
        (7, adversarial_texts[0]),
    ]
    rows += [rows[1], (None, rows[2][1]), (1, generate_text(5, 900)), *EDGE_CASE_ROWS]
    docs = documents(spark, rows, "n_tokens", "splices", "head")
    result = count_tokens(
        docs, get_tokenizer_path(name), ChunkingConfig(characters=1000, reach=100)
    ).toArrow()
    expected = [(doc_id, text, len(library(name)(text or ""))) for doc_id, text in rows]
    assert_rows_equal(result.select(["doc_id", "text", "n_tokens"]), expected)
    assert has_extra_columns(records(result))
    assert max(len(row["splices"]) for row in records(result)) > 200


def test_short_overlap_is_widened_without_dropping_chunk_boundary(spark):
    text = generate_text(1, 3000)
    row = count_tokens(
        documents(spark, [(1, text)]),
        get_tokenizer_path(TOKENIZER_FILES[0]),
        ChunkingConfig(4000, reach=2),
    ).first()
    assert (
        row.n_tokens == len(library(TOKENIZER_FILES[0])(text))
        and len(row.splices) == len(text) // 4000
    )


def test_widened_overlaps_remove_covered_chunk_boundaries():
    chunking = ChunkingConfig(characters=100, reach=10)
    assert chunking.seams(405, {}) == [
        (0, 0),
        (100, 10),
        (200, 10),
        (300, 10),
        (405, 0),
    ]
    assert chunking.seams(700, {300: 160}) == [
        (0, 0),
        (100, 10),
        (300, 160),
        (500, 10),
        (600, 10),
        (700, 0),
    ]
    assert chunking.seams(700, {300: 1280}) == [(0, 0), (700, 0)]


def test_empty_table_and_invalid_utf8(spark):
    assert (
        count_tokens(
            documents(spark, []), get_tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )
    malformed_docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert count_tokens(malformed_docs, get_tokenizer_path(TOKENIZER_FILES[0])).select(
        "n_tokens"
    ).first()[0] == len(library(TOKENIZER_FILES[0])("a�"))
