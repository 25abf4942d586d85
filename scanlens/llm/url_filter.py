"""Allow or block URLs by host and path rules, scaling to hundreds of millions of rules.

Spark sorts the rules by a 64-bit xxhash of their key and writes them to shard files. Executors memory-map the
shards, so all their tasks share one copy and load only the memory pages they access. Each batch of URLs is
looked up by vectorised binary search, and matches are checked against the full key to rule out hash collisions.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from scanlens.functions.arrays import let
from scanlens.functions.text import ascii_lower
from scanlens.llm.frames import with_struct_fields
from scanlens.llm.hashing import find_matching_indices
from scanlens.llm.mapped import memory_map_shards, publish_shards
from scanlens.operators.joins import find_hot_keys, salted_join, unique_column_name
from scanlens.storage import write_scratch_table

ALLOW, BLOCK = "allow", "block"

# Must match the seed of Spark's xxhash64.
_SEED = 42
# Separates host and path in a key; it never occurs in a URL's host or path.
_JOINT = "?"
_SHARD_BYTES = 32 << 20
_ENTRY_BYTES = 32


def url_parts(url: Column | str) -> Column:
    """Parse a URL into a struct of ASCII-lowercased ``host`` and ``path``; both are empty if there is no ``://``."""
    text, pattern = coalesce(url, lit("")), "://([^/?#]*)([^?#]*)"
    host = ascii_lower(regexp_extract(text, pattern, 1))
    path = regexp_extract(text, pattern, 2)
    return struct(host.alias("host"), path.alias("path"))


def _entries(rules: DataFrame) -> DataFrame:
    """Build index entries: a ``verdict`` per rule ``key``, plus each host's path ``lengths`` at its empty-path key."""
    valid_verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    rules = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        concat(ascii_lower("host"), lit(_JOINT)).alias("host"),
        coalesce("path", lit("")).alias("path"),
        valid_verdict.otherwise(
            raise_error(concat(lit("Unknown verdict: "), "verdict"))
        ).alias("verdict"),
    )
    stacked = rules.selectExpr(
        "stack(2, host, NULL, length(path), host || path, verdict, NULL) AS (key, verdict, length)"
    )
    return stacked.groupBy("key").agg(
        F.max("verdict").alias("verdict"), collect_set("length").alias("lengths")
    )


def _publish(entries: DataFrame, index_bytes: int) -> list[str]:
    """Publish the entries as shards sorted by digest and return the shard names."""
    ordered = entries.withColumn("digest", xxhash64("key"))
    ordered = ordered.repartitionByRange(
        ceil(index_bytes / _SHARD_BYTES), "digest"
    ).sortWithinPartitions("digest")
    return publish_shards(ordered)


def lookup_entries(shards: list[pa.RecordBatch], keys: list[str]) -> dict[str, dict]:
    """Return the entries that exactly match ``keys``. Each shard must be sorted by ``digest``."""
    digests = np.array(
        [xxh64_intdigest(key.encode(), _SEED) for key in keys], np.uint64
    ).view(np.int64)
    query_keys = pa.array(keys, pa.string())
    entries_by_key = {}
    for shard in shards:
        shard_digests = shard["digest"].to_numpy()
        in_range = np.flatnonzero(
            (digests >= shard_digests[0]) & (digests <= shard_digests[-1])
        )
        query_indices, shard_indices = find_matching_indices(
            shard_digests, digests[in_range]
        )
        hash_matches = shard.take(shard_indices)
        exact_matches = hash_matches.filter(
            pc.equal(hash_matches["key"], query_keys.take(in_range[query_indices]))
        )
        entries_by_key.update(
            (entry["key"], entry) for entry in exact_matches.to_pylist()
        )
    return entries_by_key


def _match_by_shard_lookup(names: list[str], max_key_length: int) -> Column:
    """Look up the longest rule matching each row's ``host`` and ``path`` in the published shards."""

    def build_host_keys(host: str) -> list[str]:
        starts = range(max(len(host) - max_key_length, 0), len(host))
        return [
            host[start:] + _JOINT
            for start in starts
            if start == 0 or host[start - 1] == "."
        ]

    @arrow_udf("rule string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shards = memory_map_shards(names)
        for hosts, paths in batches:
            host_keys = {
                host: build_host_keys(host) for host in hosts.unique().to_pylist()
            }
            host_entries = lookup_entries(
                shards, list({key for keys in host_keys.values() for key in keys})
            )
            # Look up paths only for hosts that have rules, and only at the prefix lengths those rules use.
            candidates = [
                [
                    key + path[:length]
                    for key in host_keys[host]
                    if key in host_entries
                    for length in host_entries[key]["lengths"]
                ]
                for host, path in zip(hosts.to_pylist(), paths.to_pylist())
            ]
            entries = lookup_entries(
                shards, list({key for keys in candidates for key in keys})
            )
            verdicts = {key: entry["verdict"] for key, entry in entries.items()}
            longest_matches = [
                max(filter(verdicts.get, keys), key=len, default=None)
                for keys in candidates
            ]
            columns = {
                "rule": pc.replace_substring(
                    pa.array(longest_matches, pa.string()), _JOINT, ""
                ),
                "verdict": pa.array(map(verdicts.get, longest_matches), pa.string()),
            }
            yield pa.record_batch(columns).to_struct_array()

    return match_rules("host", "path")


def _match_by_shuffle_join(
    pages: DataFrame, entries: DataFrame, max_key_length: int, output: str
) -> DataFrame:
    """Match like ``_match_by_shard_lookup`` using shuffle joins, for an index too large to ship to every executor."""

    def skew_join(left: DataFrame, right: DataFrame, key: str, **options) -> DataFrame:
        return salted_join(
            left, right, key, find_hot_keys(left.groupBy(key).count()), **options
        )

    def build_host_keys(labels: Column) -> Column:
        suffixes = transform(
            labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
        )
        return transform(suffixes, lambda suffix: concat(suffix, lit(_JOINT)))

    parts_col = unique_column_name(pages, "_parts")
    pages = pages.withColumn(parts_col, struct("host", "path"))
    urls = write_scratch_table(pages.select(col(parts_col).alias("url")).distinct())
    # No rule can match a longer host suffix. If truncation splits a label, that key is too long to match.
    host_suffix = F.right("url.host", lit(max_key_length))
    hosts = urls.withColumn(
        "key", explode(let(split(host_suffix, r"\."), build_host_keys))
    )
    candidates = (
        skew_join(hosts, entries.drop("verdict"), "key")
        .selectExpr("url", "key", "explode(lengths) AS length")
        .selectExpr(
            "url", "length(key) AS host_length", "key || left(url.path, length) AS key"
        )
    )
    matches = skew_join(
        write_scratch_table(candidates),
        entries.drop("lengths").filter("verdict IS NOT NULL"),
        "key",
    )
    longest_match = expr(
        f"max_by(struct(replace(key, '{_JOINT}') AS rule, verdict), struct(length(key), host_length))"
    )
    best_matches = matches.groupBy("url").agg(longest_match).toDF(parts_col, output)
    return skew_join(
        pages, best_matches, parts_col, how="left", spread_by=to_json(struct("*"))
    ).drop(parts_col)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_index_bytes: int = 8 << 30,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and the ``verdict`` for each row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's. The longest host plus path wins; ties go to the longer host, then to ``block``. If no
    rule matches, as for a null or malformed URL or an empty rule table, ``rule`` is null and the verdict is
    ``default``. A null rule path is treated as empty, rules without a host or a verdict are ignored, and rules
    are deduplicated. Each row of ``pages`` produces exactly one output row.

    An index of up to ``max_index_bytes`` is stored on each executor's disk, which avoids shuffling ``pages``.
    A larger index falls back to shuffle joins, with the same result.
    """
    entries = write_scratch_table(_entries(rules))
    index_bytes, max_key_length = entries.selectExpr(
        f"coalesce(sum(octet_length(key) + {_ENTRY_BYTES}), 1)",
        "coalesce(max(length(key)), 0)",
    ).first()
    pages = with_struct_fields(pages, url_parts("url"))
    match_col = unique_column_name(pages, "_found")
    if index_bytes <= max_index_bytes:
        pages = pages.withColumn(
            match_col,
            _match_by_shard_lookup(_publish(entries, index_bytes), max_key_length),
        )
    else:
        pages = _match_by_shuffle_join(pages, entries, max_key_length, match_col)
    verdict = coalesce(f"{match_col}.verdict", lit(default)).alias("verdict")
    return with_struct_fields(
        pages, struct(col(f"{match_col}.rule").alias("rule"), verdict)
    ).drop(match_col)
