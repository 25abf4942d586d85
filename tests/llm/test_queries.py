"""Test the built-in queries against SQL and brute-force references, and check native operator query plans."""

import re

import pyarrow.parquet as pq

from scanlens.llm import queries
from tests.llm.corpus import make_documents_table
from tests.llm.test_token_counts import library
from tests.support import assert_rows_equal, records, run_sql


def test_url_verdicts_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_rows_equal(
        queries.url_verdicts(spark, data_dir),
        run_sql(data_dir, queries.URL_VERDICTS_SQL),
    )


def test_top_collocations_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_sql(data_dir, queries.TOP_COLLOCATIONS_SQL)
    assert expected.num_rows > 0
    assert_rows_equal(queries.top_collocations(spark, data_dir), expected)


def test_token_counts_match_reference_tokenizer(spark, data_root):
    expected = []
    for row in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist():
        token_count = len(library(queries.TOKENIZER_FILE)(row["text"]))
        expected.append(
            (row["doc_id"], len(row["text"].encode()), token_count, token_count > 2048)
        )
    assert_rows_equal(
        queries.document_token_counts(spark, str(data_root / "sf0.01")).drop(
            "n_splices"
        ),
        expected,
    )


def test_base_license_phrases_are_all_reported(spark, data_root, tmp_path, capsys):
    texts = pq.read_table(data_root / "sf0.01/documents.parquet")["text"].to_pylist()
    texts += [
        None,
        "cc by nc CC-BY-NC-SA under the MIT license, Apache License version 2",
        "apache license version 20 écc by nc",
    ]
    pq.write_table(
        make_documents_table(enumerate(texts)), tmp_path / "documents.parquet"
    )
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    result = queries.document_licenses(spark, str(tmp_path))
    for row in records(result):
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (texts[row["doc_id"]] or "").encode().lower(),
        )
        matches = {
            pos: label
            for phrase, label in phrases.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.encode().split()
        }
        expected = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            ",".join(sorted({*matches.values()})),
        )
        assert tuple(row.values())[1:6] == expected and {*matches.values()} <= {
            *row["labels"].split(",")
        }
    result.explain()
    assert "Python" not in capsys.readouterr().out
