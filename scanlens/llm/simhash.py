"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonhole blocking.

Fingerprints within Hamming distance d differ in at most d blocks, so they share a bucket for some
combination of blocks (Manku, Jain and Das Sarma, 2007). Only distinct fingerprints are bucketed, skewed
buckets are split into tiles for separate tasks, and each tile emits a spanning forest of its verified
edges. Connectivity is preserved, and groups of duplicates are never expanded into pairs.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    nvl,
    row_number,
)
from xxhash import xxh64_intdigest

from scanlens.llm.frames import document_key, lookup_original_values
from scanlens.llm.tokens import byte_chunks
from scanlens.operators.components import connected_components
from scanlens.operators.joins import find_hot_keys, salted_join, unique_column_name
from scanlens.session import run_concurrently
from scanlens.storage import write_scratch_table

BITS = 64
SEED = 42

_USUAL_BUCKET = 256
_SLICE = 1024
_WINDOW_BYTES = 1 << 18
_REST_OF_WORD = re.compile(rb"\S*+")


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words, start = np.zeros(BITS, np.uint32), 0, [], 0
    while start < len(text):
        stop = _REST_OF_WORD.match(text, start + _WINDOW_BYTES).end()
        words = (
            words[max(len(words) + 1 - shingle_words, 0) :]
            + text[start:stop].lower().split()
        )
        shingle_size = (
            shingle_words
            if n_shingles or stop < len(text)
            else min(shingle_words, len(words))
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles, start = n_shingles + len(hashes), stop
    return np.packbits(bit_counts > n_shingles // 2).view("<i8")[0]


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a bigint: the strict bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words`` forms
    a single shingle; null texts and texts without words have fingerprint 0. Long texts are processed in
    windows, so they need little memory beyond the text itself.
    """

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(text, shingle_words)
                for chunk in byte_chunks(texts)
                for text in chunk
            ],
            pa.int64(),
        )

    return fingerprints(text)


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    The block count, and therefore the key length, increases with ``n_fingerprints`` to keep buckets small.
    """
    n_blocks = max_distance + 1
    while n_blocks < 2 * max_distance and n_fingerprints > _USUAL_BUCKET * 2 ** (
        BITS * (1 - max_distance / n_blocks)
    ):
        n_blocks += 1
    boundaries = [1 << BITS * block // n_blocks for block in range(n_blocks + 1)]
    single_block_masks = [
        upper - lower for lower, upper in zip(boundaries, boundaries[1:])
    ]
    return [
        sum(masks)
        for masks in combinations(single_block_masks, n_blocks - max_distance)
    ]


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each run of equal ``tiles`` and link each fingerprint to its union-find root."""
    bits = fingerprints.view(np.uint64)
    tile_end = np.searchsorted(tiles, tiles, "right")
    root = np.arange(len(tiles))
    left = np.arange(len(tiles))
    offset = 1
    while len(left := left[left + offset < tile_end[left]]):
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        while len(matches := matches[root[matches] != root[matches + offset]]):
            pair_roots = root[matches], root[matches + offset]
            root[np.maximum(*pair_roots)] = np.minimum(*pair_roots)
            while (root[root] != root).any():
                root = root[root]
        offset += 1
    non_roots = np.flatnonzero(root != np.arange(len(tiles)))
    return pa.record_batch(
        {"a": fingerprints[root[non_roots]], "b": fingerprints[non_roots]}
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for a sorted partition, buffering each batch's last tile since it may continue in the next."""
    tiles = fingerprints = np.zeros(0, np.int64)
    for batch in batches:
        tiles = np.concatenate([tiles, batch["tile"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _build_spanning_forest(
            tiles[:last_tile_start], fingerprints[:last_tile_start], max_distance
        )
        tiles = tiles[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield _build_spanning_forest(tiles, fingerprints, max_distance)


def spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int = 4
) -> DataFrame:
    """Return ``fingerprint`` edges (``a``, ``b``) with the same connectivity as all pairs within ``max_distance``."""
    masks = np.array(
        block_masks(distinct_fingerprints.count(), max_distance), np.uint64
    ).view(np.int64)
    bucket_exprs = ", ".join(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(masks)
    )
    entries = distinct_fingerprints.selectExpr(
        "fingerprint", f"explode(array({bucket_exprs})) AS bucket"
    )
    skewed_buckets = write_scratch_table(
        entries.groupBy("bucket").count().filter(f"count > {_SLICE}")
    )
    # Each pair of slices in a skewed bucket forms a tile. Every other bucket is a single tile.
    tiles = (
        salted_join(
            entries, skewed_buckets, "bucket", find_hot_keys(skewed_buckets), "left"
        )
        .withColumn("slices", expr(f"ceil(coalesce(count, 1) / {_SLICE})"))
        .selectExpr(
            "*",
            "pmod(hash(fingerprint), slices) AS own",
            "explode(sequence(0, slices - 1)) AS other",
        )
        .filter("own <> other OR slices = 1")
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "fingerprint",
        )
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return sorted_tiles.mapInArrow(
        partial(_link_tiles, max_distance=max_distance), "a bigint, b bigint"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return write_scratch_table(docs.select(document_key().alias("key"), fingerprint))


def _group(rows: DataFrame, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """Return each fingerprint's connected component, and each component's minimum key and row count."""
    distinct_fingerprints = write_scratch_table(
        rows.groupBy("fingerprint").agg(
            F.min("key").alias("key"), count("*").alias("copies")
        )
    )
    components = connected_components(
        spanning_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    members = write_scratch_table(members)
    groups = members.groupBy("component").agg(
        F.min("key").alias("first"), F.sum("copies").alias("group_size")
    )
    return members.drop("key"), groups


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for every row of ``docs``.

    Rows are linked if their ``simhash`` differs in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint 0 and are matched as usual.
    Duplicate rows are all returned and counted. ``component_id`` is null only if every id in the group is
    null. Other columns are ignored, and empty input produces an empty result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members, groups = _group(fingerprints, max_distance)
    groups = write_scratch_table(groups.filter("group_size > 1"))
    labeled = salted_join(
        members,
        groups,
        "component",
        find_hot_keys(groups.select("component", "group_size")),
    )
    return salted_join(
        fingerprints,
        labeled,
        "fingerprint",
        find_hot_keys(members.select("fingerprint", "copies")),
        "left",
    ).select(
        "key.doc_id",
        "fingerprint",
        coalesce("first.doc_id", "key.doc_id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id, unchanged, per ``near_duplicate_groups`` group.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.

    Near-duplicates may stop matching once their shared lines are removed. If ``originals`` provides the texts from
    before that step, a row is kept only if it also ranks first when ``docs`` is grouped by those original texts.
    """
    spark = docs.sparkSession
    if originals is None:
        _, groups = _group(_compute_fingerprints(docs, shingle_words), max_distance)
    else:
        original_hashes = lookup_original_values(
            docs,
            originals.withColumn("earlier", simhash("text", shingle_words)),
            "earlier",
        )
        steps = partial(_compute_fingerprints, docs, shingle_words), partial(
            write_scratch_table, original_hashes
        )
        current_rows, original_hashes = run_concurrently(spark, *steps)
        original_rows = current_rows.join(
            original_hashes.hint("merge"), "key", "left"
        ).withColumn("fingerprint", nvl("earlier", "fingerprint"))
        (_, groups), (_, original_groups) = run_concurrently(
            spark,
            *(
                partial(_group, rows, max_distance)
                for rows in (current_rows, original_rows)
            ),
        )
        groups = groups.join(original_groups.hint("merge"), "first", "left_semi")
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_place")
    canonical_keys = groups.select(col("first").alias(key_col))
    # Cast to the exact stored key type so the window and the join share a single shuffle of the texts.
    keyed = docs.withColumn(
        key_col, document_key().cast(canonical_keys.schema[key_col].dataType)
    )
    ranked = keyed.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )
