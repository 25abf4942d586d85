"""Join and union helpers shared across operators."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from scanlens.storage import write_scratch_table

_HOT_KEY_ROW_THRESHOLD = 128
_MAX_HOT_KEYS = 1000
# Several small salt buckets per partition balance better than one large bucket.
_SALTS_PER_PARTITION = 4
# Cap the number of 64-bit words in a Bloom filter so it can always be broadcast.
_FILTER_WORDS = 1 << 19

# Maps each hot key's hash to its fraction of all hot-key rows.
HotKeys = dict[int, float]


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a column name that starts with ``prefix`` and does not exist in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while prefix in existing_names:
        prefix += "_"
    return prefix


def find_hot_keys(key_counts: DataFrame) -> HotKeys:
    """Return the most frequent keys from a two-column DataFrame of keys and row counts.

    Any omitted key has few rows or accounts for less than 0.1% of all rows.
    """
    top_keys = (
        key_counts.toDF("key", "size")
        .filter(f"size > {_HOT_KEY_ROW_THRESHOLD}")
        .orderBy(desc("size"))
        .limit(_MAX_HOT_KEYS)
    )
    counts = top_keys.select(xxhash64("key"), "size").collect()
    total = sum(row_count for _, row_count in counts)
    return {key_hash: row_count / total for key_hash, row_count in counts}


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    hot_keys: HotKeys,
    how: str = "inner",
    spread_by: Column | str = "*",
) -> DataFrame:
    """Inner or left join on ``key``, salting the skewed keys reported by ``find_hot_keys``.

    Hot-key ``rows`` are salted by the hash of ``spread_by``, with more buckets for more frequent keys. Matching
    rows in ``other`` are replicated for each salt. ``hot_keys`` affects only load balancing, never the result.
    """
    total_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = {
        f"{key_hash}L": ceil(fraction * total_salts)
        for key_hash, fraction in hot_keys.items()
        if fraction * total_salts > 1
    }
    if not salt_counts:
        return rows.join(other, key, how)
    salt_column = unique_column_name(rows, "_salt")
    map_entries = ", ".join(
        f"{key_hash}, {count}" for key_hash, count in salt_counts.items()
    )
    is_hot = expr(f"xxhash64({key}) IN ({', '.join(salt_counts)})")
    num_salts = when(is_hot, expr(f"map({map_entries})[xxhash64({key})]")).otherwise(1)
    salted = rows.withColumn(
        salt_column, when(is_hot, pmod(F.hash(spread_by), num_salts)).otherwise(0)
    )
    replicated = other.withColumn(salt_column, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, salt_column], how).drop(salt_column)


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A plain join would reuse the aggregate's partitioning and send all rows of a hot key to one
    task. Null-safe equality hashes differently, which reshuffles the aggregate and enables the split.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        aggregate.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


class KeyBloomFilter:
    """A Bloom filter over the ``key`` columns of ``build_rows``, used to split other tables without a shuffle.

    Key columns must have the same types on the build and probe sides. Null keys match each other.
    """

    def __init__(self, build_rows: DataFrame, key: list[str]):
        key_hash = f"xxhash64({', '.join(key)})"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        self._word = expr(f"pmod(shiftright({key_hash}, 18), {_FILTER_WORDS})")
        self._may_occur = expr(f"(~coalesce(_bits, 0L) & ({mask})) = 0")
        words = build_rows.groupBy(self._word.alias("_word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        )
        self._words = write_scratch_table(words)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches.

        The false positive rate grows with the number of keys in the filter.
        """
        probed = rows.join(broadcast(self._words), self._word == col("_word"), "left")
        return probed.filter(self._may_occur).select(*rows.columns), probed.filter(
            ~self._may_occur
        ).select(*rows.columns)


def with_addresses(rows: DataFrame, hosts: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``address`` of each row's host."""
    return rows.join(hosts.selectExpr("id AS host_id", "address"), "host_id", how)


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    combined, *others = dfs
    for df in others:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined
