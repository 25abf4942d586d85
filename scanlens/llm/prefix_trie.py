"""Build a trie of conversation prefixes, with totals for every subtree.

A node is a distinct sequence of leading turns. Training on the trie instead of on each conversation processes a shared
prefix once, and the totals give the resulting savings under any node.

Totals are computed by time-forward processing (Chiang et al., 1995). Spark sorts the nodes in reverse level order, and
a task passes each node's totals to its parent through a spillable priority queue. A shard is a subtree with fewer than
``shard_conversations`` members, so even a prefix shared by a third of all conversations is split into many shards. The
totals of the shard roots feed the next tier, whose shards may be ``shard_conversations`` times larger, and so on up to
the root. The number of tiers is logarithmic in the number of conversations and independent of their depth.
"""

import hashlib
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lag,
    lead,
    length,
    lit,
    log,
    row_number,
    shiftright,
    struct,
    when,
)

from scanlens.functions.text import fingerprint
from scanlens.llm.spilling_queue import SpillingQueue
from scanlens.operators.joins import find_hot_keys, salted_join, union_all
from scanlens.storage import qualify_path, new_scratch_path, write_scratch_table

_NODE_KEY = ["conv_id", "depth"]
_AGGREGATE_COLUMNS = ["n_children", "n_leaves", "saved_tokens"]
_PASSTHROUGH_COLUMNS = [*_NODE_KEY, "parent_conv_id", "n_convs", "is_shard_root"]
_ID_BITS_PER_BLOCK = 12
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the smallest conversation ID with that prefix.

    ``nodes`` also has ``parent_conv_id``, the member count ``n_convs``, ``n_children``, and two totals over the node
    and its descendants: ``n_leaves`` and ``saved_tokens``, the sum of each node's tokens times ``n_convs - 1``.
    ``endings`` maps each conversation (``member``) to its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def _build_prefix_paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: str | None
) -> DataFrame:
    """Return a row per conversation and ``depth`` from 0, with a 128-bit ``prefix`` hash and that turn's ``tokens``."""
    filled = turns.withColumns(
        {name: coalesce(name, lit("")) for name in ("role", "text")}
    )
    token_count = coalesce(col(tokens) if tokens else length("text"), lit(0)).cast(
        "bigint"
    )
    hashed_turns = filled.select(
        "conv_id",
        "turn",
        fingerprint("role", "text").alias("content"),
        token_count.alias("tokens"),
    )
    if conversations is not None:
        hashed_turns = union_all([hashed_turns, conversations.select("conv_id")])
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "content")
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Hash each turn with its depth so that the XOR of the hashes is order-sensitive.
    hash_halves = (
        bit_xor(expr(f"IF(depth > 0, xxhash64('{salt}', depth, content), 0)")).over(
            cumulative_window
        )
        for salt in "ab"
    )
    root = "struct(0L AS depth, struct(0L, 0L) AS prefix, 0L AS tokens)"
    path_nodes = f"array(IF(opens, {root}, NULL), IF(depth > 0, struct(depth, prefix, tokens), NULL))"
    return (
        hashed_turns.withColumn("conv_id", col("conv_id").cast("bigint"))
        .filter("conv_id IS NOT NULL")
        .withColumns(
            {
                "depth": count("content").over(cumulative_window),
                "opens": row_number().over(turn_window) == 1,
            }
        )
        .withColumn("prefix", struct(*hash_halves))
        .selectExpr("conv_id", f"inline({path_nodes})")
        .filter("depth IS NOT NULL")
    )


def _assign_nodes_to_shards(paths: DataFrame, shard_conversations: int) -> DataFrame:
    """Assign each node a parent, tier and shard, keeping rows where ``member`` is its smallest ID or ends there."""
    aggregates = F.min("conv_id").alias("smallest"), count("*").alias("n_convs")
    shared_prefixes = write_scratch_table(
        paths.groupBy("prefix").agg(*aggregates).filter("n_convs > 1")
    )
    path_nodes = salted_join(
        paths,
        shared_prefixes.hint("merge"),
        "prefix",
        find_hot_keys(shared_prefixes.select("prefix", "n_convs")),
        "left",
    )
    path_window = Window.partitionBy("member").orderBy("depth")
    return (
        path_nodes.selectExpr(
            "conv_id AS member",
            "nvl(smallest, conv_id) AS conv_id",
            "depth",
            "nvl(n_convs, 1) AS n_convs",
            "tokens",
        )
        .withColumn("tier", floor(log(float(shard_conversations), "n_convs")))
        .withColumns(
            {
                "parent_conv_id": lag("conv_id").over(path_window),
                "is_shard_root": ~lag("tier").over(path_window).eqNullSafe(col("tier")),
                "ends": lead("depth").over(path_window).isNull(),
            }
        )
        .withColumn(
            "shard", F.max(when(col("is_shard_root"), col("conv_id"))).over(path_window)
        )
        .filter("member = conv_id OR ends")
    )


def _roll_up_totals(
    capacity: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute subtree totals for a task's shards. Nodes must be sorted by descending depth, then by ``conv_id``."""
    with closing(SpillingQueue(4, capacity, folder)) as queue:
        for batch in batches:
            columns = (
                batch[name].to_pylist()
                for name in (
                    *_NODE_KEY,
                    "parent_conv_id",
                    "is_shard_root",
                    *_AGGREGATE_COLUMNS,
                )
            )
            totals = []
            for (
                conv_id,
                depth,
                parent,
                is_shard_root,
                n_children,
                n_leaves,
                saved_tokens,
            ) in zip(*columns):
                for _, _, child_leaves, child_saved_tokens in queue.pop_before(
                    (-depth, conv_id + 1)
                ):
                    n_children, n_leaves, saved_tokens = (
                        n_children + 1,
                        n_leaves + child_leaves,
                        saved_tokens + child_saved_tokens,
                    )
                totals.append((n_children, n_leaves or 1, saved_tokens))
                if not is_shard_root:
                    queue.push((1 - depth, parent, n_leaves or 1, saved_tokens))
            yield pa.record_batch(
                {name: batch[name] for name in _PASSTHROUGH_COLUMNS}
                | dict(zip(_AGGREGATE_COLUMNS, np.array(totals).T))
            )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: str | None = None,
    shard_conversations: int = 256,
    queue_capacity: int = 500_000,
) -> PrefixTrie:
    """Build the prefix trie from ``turns``, which has an integer ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` may list additional ``conv_id`` values; those without turns end at the root. ``tokens`` names
    a column with each turn's size, which must be the same for equal turns. The default size is the text length in
    code points. Texts of any length are hashed with SHA-256 before the shuffle. A task sorts the digests of one
    conversation, and holds at most ``queue_capacity`` queue entries in memory.

    A null role or text is treated as empty, and a null ``turn`` sorts first. Duplicate rows are separate turns, and
    ties on turn number are broken by digest. Rows with a null ``conv_id`` and all other columns are ignored. If there
    are no conversations, the trie has no nodes, not even the root.
    """
    if shard_conversations < 2:
        raise ValueError("A shard must have room for at least two conversations.")
    spark = turns.sparkSession
    path_nodes = write_scratch_table(
        _assign_nodes_to_shards(
            write_scratch_table(_build_prefix_paths(turns, conversations, tokens)),
            shard_conversations,
        )
    )
    roll_up = partial(
        _roll_up_totals,
        queue_capacity,
        qualify_path(spark, new_scratch_path(spark, "queues")),
    )
    schema = ", ".join(
        f"{name} {'boolean' if name == 'is_shard_root' else 'bigint'}"
        for name in (*_PASSTHROUGH_COLUMNS, *_AGGREGATE_COLUMNS)
    )
    initial_totals = [
        "0L AS n_children",
        "0L AS n_leaves",
        "(n_convs - 1) * tokens AS saved_tokens",
    ]
    completed_tiers = []
    for tier in range((path_nodes.agg(F.max("tier")).first()[0] or 0) + 1):
        nodes = path_nodes.filter(f"member = conv_id AND tier = {tier}").selectExpr(
            *_PASSTHROUGH_COLUMNS, "shard", *initial_totals
        )
        if completed_tiers:
            shard_roots = (
                union_all(completed_tiers)
                .filter("is_shard_root")
                .withColumn("n_children", lit(1))
            )
            parent_key = col("parent_conv_id").alias("conv_id"), expr(
                "depth - 1 AS depth"
            )
            child_totals = shard_roots.groupBy(*parent_key).agg(
                struct(*(F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS)).alias(
                    "below"
                )
            )
            nodes = nodes.join(child_totals.hint("merge"), _NODE_KEY, "left")
            nodes = nodes.withColumns(
                {
                    name: expr(f"{name} + nvl(below.{name}, 0)")
                    for name in _AGGREGATE_COLUMNS
                }
            )
        sorted_nodes = (
            nodes.drop("below")
            .repartition("shard")
            .sortWithinPartitions(desc("depth"), "conv_id")
        )
        completed_tiers.append(
            write_scratch_table(sorted_nodes.mapInArrow(roll_up, schema))
        )
    return PrefixTrie(
        union_all(completed_tiers).drop("is_shard_root"),
        path_nodes.filter("ends").select("member", *_NODE_KEY),
    )


def with_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Return the nodes with the ``role`` and ``text`` of their last turn, so each shared prefix appears once.

    ``turns`` must be the input the trie was built from, and is interpreted as in ``build_prefix_trie``. The root has a
    null role and text. Only digests are sorted per conversation; texts are partitioned by individual turn.
    """
    filled = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    keyed_turns = filled.withColumn(
        "turn", struct("turn", fingerprint("role", "text").alias("content"))
    )
    depth = (
        row_number().over(Window.partitionBy("conv_id").orderBy("turn")).alias("depth")
    )
    turn_depths = keyed_turns.filter("conv_id IS NOT NULL").select(
        "conv_id", depth, "turn"
    )
    return (
        trie.nodes.join(turn_depths.hint("merge"), _NODE_KEY, "left")
        .join(
            keyed_turns.dropDuplicates(["conv_id", "turn"]).hint("merge"),
            ["conv_id", "turn"],
            "left",
        )
        .drop("turn")
    )


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(batch[name].to_pylist() for name in (*_NODE_KEY, "members"))
            )
        )
        for node_key, blocks in groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256(next(blocks)[2].encode())
            for *_, members in blocks:
                digest.update(f",{members}".encode())
            yield *node_key, digest.hexdigest()

    for rows in batched(iter_digests(), _ROWS_PER_BATCH):
        yield pa.record_batch(
            list(map(list, zip(*rows))), names=[*_NODE_KEY, "ends_sha256"]
        )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated conversation IDs ending there.

    Blocks of adjacent IDs are concatenated in parallel. Only the hash, which cannot be parallelised, streams over
    all of a node's IDs.
    """
    member_ids = expr(
        "array_join(CAST(sort_array(collect_list(member)) AS array<string>), ',') AS members"
    )
    blocks = trie.endings.groupBy(
        *_NODE_KEY, shiftright("member", _ID_BITS_PER_BLOCK).alias("block")
    ).agg(member_ids)
    sorted_blocks = blocks.repartition(*_NODE_KEY).sortWithinPartitions(
        *_NODE_KEY, "block"
    )
    digests = sorted_blocks.mapInArrow(
        _hash_id_lists, "conv_id bigint, depth bigint, ends_sha256 string"
    )
    return trie.nodes.join(digests.hint("merge"), _NODE_KEY, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
