"""Mix sources to target weights by Poisson replication."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    greatest,
    isnull,
    length,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scanlens.functions.arrays import let
from scanlens.functions.literals import constant
from scanlens.operators.joins import find_hot_keys, salted_join, unique_column_name
from scanlens.storage import write_scratch_table

_BROADCAST_STEPS = 1_000_000
_COPIES_PER_ROW = 64


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``documents`` count, total ``characters`` and mean repetition ``rate`` for each ``source``.

    At these rates the mix has ``epochs`` times the corpus's characters, allocated in proportion to
    ``weights``. Null and unweighted sources get a rate of zero, and weights for sources without documents
    are ignored. Without ``weights``, each source, including null, is weighted by its size to the power
    ``exponent``, which upsamples small sources. A null or empty text counts as one character.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("Weights and epochs cannot be negative.")
    characters = F.sum(greatest(length("text"), lit(1))).alias("characters")
    sizes = write_scratch_table(
        docs.groupBy("source").agg(count("*").alias("documents"), characters)
    )
    if weights is None:
        weight = F.pow("characters", exponent)
    else:
        weight = coalesce(
            constant(dict(weights), "map<string, double>")[col("source")], lit(0.0)
        )
    total_weight, total_characters = sizes.agg(
        F.sum(weight), F.sum("characters")
    ).first()
    characters_per_weight = (
        epochs * total_characters / total_weight if total_weight else 0.0
    )
    return sizes.withColumn("rate", weight * characters_per_weight / col("characters"))


def _poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Tabulate each source's Poisson CDF as ``steps``, starting at the ``lowest`` count.

    Counts beyond nine standard deviations have a probability below the resolution of a 53-bit draw.
    Summing ratios in log space avoids underflow for rates in the millions.
    """
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    count_range = "sequence(greatest(0, floor(rate - 9 * sqrt(rate))), ceil(rate + 9 * sqrt(rate)) + 20)"
    return (
        rates.filter("rate > 0")
        .selectExpr("source", "rate", f"explode({count_range}) AS count")
        .withColumn(
            "log_mass",
            F.sum(expr("ln(rate / greatest(count, 1))")).over(cumulative_window),
        )
        .withColumn(
            "mass", exp(col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "step",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.min("count").alias("lowest"),
            sort_array(collect_list("step")).alias("steps"),
        )
    )


def _seeded_uniform(seed: int, *extra_cols: Column | str) -> Column:
    """Hash the seed, document ID (or text if the ID is null) and ``extra_cols`` to a uniform value in [0, 1)."""
    bits = xxhash64(
        lit(seed), "doc_id", when(isnull("doc_id"), col("text")), *extra_cols
    )
    return shiftrightunsigned(bits, 11) / 2.0**53


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row a Poisson-distributed number of times using ``repetition_rates``, and shuffle all copies.

    Counts use inverse transform sampling on a hash of the ID, so they are deterministic across reruns and
    task retries. Adds a zero-based ``copy_no`` and a ``shuffle_key`` by which the result is globally sorted.
    Duplicate rows get the same count and shuffle keys. Rows with a null ID are hashed by text. Texts are
    unchanged, and empty input returns an empty result.
    """
    docs = docs.drop("copy_no", "shuffle_key")
    join_key, cdf_col, count_col, start_col = (
        unique_column_name(docs, prefix)
        for prefix in ("_source", "_law", "_count", "_first")
    )
    cdfs = write_scratch_table(_poisson_cdfs(rates))
    total_steps, max_copies = cdfs.selectExpr(
        "coalesce(sum(size(steps)), 0)", "coalesce(max(lowest + size(steps)), 0)"
    ).first()
    # Wrap the source in a struct to make the join null-safe.
    keyed = docs.withColumn(join_key, struct("source"))
    cdf_lookup = cdfs.select(
        struct("source").alias(join_key), struct("lowest", "steps").alias(cdf_col)
    )
    if total_steps <= _BROADCAST_STEPS:
        keyed = keyed.join(broadcast(cdf_lookup), join_key)
    else:
        hot_keys = find_hot_keys(rates.select(struct("source"), "documents"))
        keyed = salted_join(
            keyed, cdf_lookup, join_key, hot_keys, spread_by=_seeded_uniform(seed)
        )
    cdf_index = let(
        _seeded_uniform(seed),
        lambda draw: size(F.filter(f"{cdf_col}.steps", lambda step: step <= draw)),
    )
    counted = (
        keyed.withColumn(count_col, col(f"{cdf_col}.lowest") + cdf_index)
        .drop(join_key, cdf_col)
        .filter(f"{count_col} > 0")
    )

    chunks = counted.withColumn(
        start_col, expr(f"explode(sequence(0, {count_col} - 1, {_COPIES_PER_ROW}))")
    )
    if max_copies > _COPIES_PER_ROW:
        # Repartition heavily replicated documents so that a single task does not generate all their copies.
        is_single_chunk = col(count_col) <= _COPIES_PER_ROW
        chunks = chunks.filter(is_single_chunk).union(
            chunks.filter(~is_single_chunk).repartition(
                _seeded_uniform(seed, start_col)
            )
        )
    copy_numbers = expr(
        f"explode(sequence({start_col}, least({start_col} + {_COPIES_PER_ROW}, {count_col}) - 1))"
    )
    copies = (
        chunks.withColumn("copy_no", copy_numbers)
        .withColumn("shuffle_key", _seeded_uniform(seed, "copy_no"))
        .drop(count_col, start_col)
    )
    # The keys are uniform, so equal-width range partitions give a global order without a sampling pass.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = copies.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample each ``source`` to its target share and shuffle. See ``repetition_rates`` and ``replicate``."""
    return replicate(docs, repetition_rates(docs, weights, exponent, epochs), seed)
