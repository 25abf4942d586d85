"""Queries that run the corpus operators on a data folder's tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from scanlens.functions.literals import constant_table
from scanlens.llm.collocations import collocations, frequent_phrases
from scanlens.llm.decontamination import find_benchmark_items
from scanlens.llm.frames import read_documents, read_table
from scanlens.llm.language import identify_language, train_language_identifier
from scanlens.llm.license_rules import RULES
from scanlens.llm.licenses import scan_licenses
from scanlens.llm.line_templates import drop_recurring_lines
from scanlens.llm.mixing import mix_sources
from scanlens.llm.simhash import near_duplicate_groups
from scanlens.llm.surrogates import replace_personal_data
from scanlens.llm.token_counts import count_tokens
from scanlens.llm.toxicity import (
    MAX_SEVERITY,
    SeverityModel,
    score_severity,
    train_severity_model,
)
from scanlens.llm.url_filter import ALLOW, BLOCK, apply_url_rules

# Spark redacts config keys containing "secret" in its logs.
SURROGATE_KEY_SETTING = "spark.scanlens.surrogates.secret"
SAMPLE_DATA_KEY = "public key for sample data"

URL_RULES = [
    {"host": "org", "path": "/", "verdict": ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": BLOCK},
    {"host": "com", "path": "/fr/", "verdict": ALLOW},
    {"host": "com", "path": "/de/", "verdict": BLOCK},
]

# Every occurrence of these phrases is reported, even if a longer match suppresses it.
BASE_LICENSE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def document_languages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% that are not ``held_out``.

    ``rejected`` flags texts that have no letters or fit the predicted language much worse than its training texts do.
    """
    docs = read_documents(spark, data_folder).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 5 = 0")
    )
    return identify_language(
        docs, train_language_identifier(docs.filter("NOT held_out"))
    ).selectExpr(
        "doc_id",
        "held_out",
        "closest_language AS lang_pred",
        "confidence AS score",
        "cross_entropy",
        "language = 'und' AS rejected",
    )


def documents_with_surrogates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Replace PII in each document with surrogates. Set ``spark.scanlens.surrogates.secret`` for real data."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, SAMPLE_DATA_KEY)
    pseudonymized = replace_personal_data(
        read_documents(spark, data_folder), secret_key
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "size(surrogates) AS n_replaced", "surrogates"
    )


def toxicity_model(spark: SparkSession, data_folder: str) -> SeverityModel:
    """Train a severity model on the documents graded in the ``toxic`` column of the ``labels`` table."""
    labels = read_table(spark, data_folder, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return train_severity_model(read_documents(spark, data_folder), labels)


def toxicity_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's expected severity, most likely grade and whether it exceeds ``MAX_SEVERITY``."""
    scored = score_severity(
        read_documents(spark, data_folder), toxicity_model(spark, data_folder)
    )
    return scored.select(
        "doc_id", "severity", "grade", (col("severity") > MAX_SEVERITY).alias("toxic")
    )


def simhash_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's SimHash (four-word shingles) and near-duplicate group (Hamming distance up to 4)."""
    groups = near_duplicate_groups(
        read_documents(spark, data_folder), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def mixed_documents(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    return mix_sources(read_documents(spark, data_folder))


def url_verdicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Apply ``URL_RULES`` and return each page's allow/block verdict and matching rule."""
    rules = constant_table(spark, URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(read_table(spark, data_folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
  VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
         ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
urls AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def documents_without_boilerplate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove lines whose template appears in at least two distinct documents (three for short ones)."""
    cleaned = drop_recurring_lines(
        read_documents(spark, data_folder), report="dropped_lines"
    )
    return cleaned.selectExpr(
        "doc_id", "text", "size(dropped_lines) AS n_dropped", "dropped_lines"
    )


def document_licenses(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of ``BASE_LICENSE_PHRASES`` matches."""
    base_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(RULES)
        if rule.pattern.lower() in BASE_LICENSE_PHRASES
    ]
    scanned = scan_licenses(read_documents(spark, data_folder))
    return scanned.withColumn(
        "base", F.filter("detections", lambda match: match.rule.isin(base_rule_ids))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, licenses)), ',') AS labels",
        "license_score AS score",
    )


def benchmark_contamination(spark: SparkSession, data_folder: str) -> DataFrame:
    """Flag and locate benchmark items in each document, allowing up to 20% of an item's words to differ."""
    results = find_benchmark_items(
        read_documents(spark, data_folder), read_table(spark, data_folder, "benchmark")
    )
    return results.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "matches",
    )


def document_token_counts(
    spark: SparkSession, data_folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte count, token count and whether it exceeds ``CONTEXT_TOKENS``.

    ``TOKENIZER_FILE`` is read from ``tokenizer_folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = Path(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(read_documents(spark, data_folder), tokenizer_file).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "size(splices) AS n_splices",
    )


def top_collocations(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top 2000 collocations per language among 2- to 5-grams with at least 100 occurrences."""
    phrases = frequent_phrases(
        read_documents(spark, data_folder), min_count=100, max_words=5
    )
    return collocations(phrases, top=2000, absorbed_percent=100)


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
  FROM (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents)),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS MATERIALIZED (
  SELECT lang, gram, count(*) AS f
  FROM (
    SELECT lang, unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS gram
    FROM pieces, range(1, 6) sizes(size))
  GROUP BY ALL HAVING f >= 100),
absorbed AS (
  SELECT lang, gram[start:stop] AS gram, f
  FROM frequent, range(1, 6) starts(start), range(1, 6) stops(stop)
  WHERE start < stop AND stop <= len(frequent.gram) AND stop - start + 1 < len(frequent.gram)),
scored AS (
  SELECT c.lang, array_to_string(c.gram, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r, n,
         (1000::HUGEINT * c.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
  FROM (SELECT *, unnest(range(1, len(gram))) AS cut FROM frequent ANTI JOIN absorbed USING (lang, gram, f)) c
  JOIN frequent head ON head.lang = c.lang AND head.gram = c.gram[:cut]
  JOIN frequent rest ON rest.lang = c.lang AND rest.gram = c.gram[cut + 1:]
  JOIN totals ON totals.lang = c.lang
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.gram ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
