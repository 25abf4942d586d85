"""Match a rule library of any size in a single scan of the services or pages, using an n-gram index.

Rules are deduplicated by predicate. Each predicate is indexed by its required port and service name, and by one
n-gram of the literal its pattern requires: the n-gram shared with the fewest other predicates. Each row is
equi-joined to the index on its port, name and n-grams, and only the resulting candidates are evaluated. The cost
therefore scales with the text length and the number of candidate matches, not with the number of rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bit_get,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    struct,
    substr,
    to_json,
    transform,
    xxhash64,
)

from scanlens.functions.arrays import let
from scanlens.functions.literals import constant
from scanlens.functions.patterns import line_matches_by_matcher, like_parts
from scanlens.operators.joins import join_aggregate
from scanlens.rules import BannerRule, RuleTable
from scanlens.session import run_concurrently
from scanlens.storage import write_scratch_table

# N-gram sizes in bytes. Each literal uses the largest size that fits; the empty n-gram matches any text.
_GRAM_SIZES = (0, 1, 3, 6)
_BITMAP_WORDS = 1 << 14
_BROADCAST_BYTES = 64 << 20


def _ngram_hash(text: Column, start: Column, size: Column | int) -> Column:
    return xxhash64(substr(text, start, lit(size)))


def _ngram_positions(text: Column, size: Column | int) -> Column:
    return sequence(lit(1), greatest(length(text) - size + 1, lit(1)))


def _build_ngram_index(predicates: DataFrame) -> DataFrame:
    """Return one row per predicate and alternative ``literal``, with the literal's rarest ``gram`` and its ``size``."""
    text = col("literal").cast("binary")
    size = col("size")
    max_size = array_max(
        F.filter(lit(list(_GRAM_SIZES)), lambda n: n <= octet_length("literal"))
    )
    literal_ngrams = array_distinct(
        transform(
            _ngram_positions(text, size), lambda start: _ngram_hash(text, start, size)
        )
    )
    ngrams = (
        predicates.select("literal")
        .distinct()
        .withColumn("size", max_size)
        .withColumn("gram", explode(literal_ngrams))
    )
    rarest_ngrams = (
        join_aggregate(ngrams, ngrams.groupBy("gram").count(), ["gram"])
        .groupBy("literal", "size")
        .agg(expr("min(struct(count, gram)).gram AS gram"))
    )
    return write_scratch_table(join_aggregate(predicates, rarest_ngrams, ["literal"]))


def _build_ngram_bitmap(index: DataFrame) -> Column:
    """Build a fixed-size bitmap literal of the indexed n-grams, used to discard most others before the join."""
    nonzero_words = index.groupBy(expr(f"gram >> 6 & {_BITMAP_WORDS - 1}")).agg(
        expr("bit_or(1L << int(gram & 63))")
    )
    words = dict(nonzero_words.collect())
    return constant(
        [words.get(word_index, 0) for word_index in range(_BITMAP_WORDS)],
        "array<bigint>",
    )


def _candidate_ngrams(text_column: str, sizes: list[int], bitmap: Column) -> Column:
    """Return the distinct n-gram hashes of ``text_column`` that may be in the index."""

    def is_in_bitmap(ngram: Column) -> Column:
        word = bitmap[shiftright(ngram, 6).bitwiseAND(_BITMAP_WORDS - 1)]
        return bit_get(word, ngram.bitwiseAND(63).cast("int")) == 1

    def extract_ngrams(text: Column, size: int) -> Column:
        return F.filter(
            transform(
                _ngram_positions(text, size),
                lambda start: _ngram_hash(text, start, size),
            ),
            is_in_bitmap,
        )

    def extract_all_ngrams(text: Column) -> Column:
        return concat(
            array(_ngram_hash(text, lit(1), 0)),
            *(extract_ngrams(text, size) for size in sizes if size),
        )

    return array_distinct(
        let(coalesce(text_column, lit("")).cast("binary"), extract_all_ngrams)
    )


def _candidates(
    rows: DataFrame, text_column: str, predicates: DataFrame, equal: Sequence[str] = ()
) -> DataFrame:
    """Join each row to the predicates whose ``literal`` occurs in its ``text_column``.

    For each column in ``equal``, the predicate's ``wanted_`` value must also be null or match the row's value.
    """
    index = _build_ngram_index(predicates)
    constraint_columns = [f"wanted_{name}" for name in equal]
    index_stats = index.agg(
        collect_set("size"),
        collect_set(array(*map(isnotnull, constraint_columns)).cast("array<boolean>")),
        F.sum(octet_length(to_json(struct("*")))),
    )
    (sizes, constraint_masks, index_bytes), bitmap = run_concurrently(
        index.sparkSession, index_stats.first, lambda: _build_ngram_bitmap(index)
    )

    def join_to_index(probe_rows: DataFrame, hinted_index: DataFrame) -> DataFrame:
        # Exploding a precomputed column stays in whole-stage codegen, which avoids copying the text for each n-gram.
        keyed = (
            probe_rows.withColumn(
                "own_grams", _candidate_ngrams(text_column, sizes, bitmap)
            )
            .withColumn("own_gram", explode_outer("own_grams"))
            .withColumn(
                "uses", explode(constant(constraint_masks, "array<array<boolean>>"))
            )
        )
        equality_conditions = (
            f"IF(uses[{i}], {name}, NULL) <=> wanted_{name}"
            for i, name in enumerate(equal)
        )
        return keyed.join(
            hinted_index, expr(" AND ".join(["own_gram = gram", *equality_conditions]))
        )

    if (index_bytes or 0) <= _BROADCAST_BYTES:
        joined = join_to_index(rows, broadcast(index))
    elif rows.isStreaming:
        joined = join_to_index(rows, index.hint("merge"))
    else:
        # Carry only row IDs through the index join, then join back so each text is shuffled just once.
        rows = write_scratch_table(
            rows.withColumn("row", monotonically_increasing_id())
        )
        joined = rows.join(
            join_to_index(rows, index.hint("merge"))
            .select("row", *index.columns)
            .hint("merge"),
            "row",
        )
    return joined.filter(f"literal = '' OR contains({text_column}, literal)")


def match_rule_predicates(rows: DataFrame, key: str, rules: RuleTable) -> DataFrame:
    """Return ``key`` and ``test`` for each row and rule predicate it matches. The result may contain duplicates.

    Banner rules require ``port``, ``name`` and ``info``. Page rules require ``body`` and its lowercase copy ``lowered``.
    """
    predicates = rules.rows.dropDuplicates(["test"])
    if rules.rule_class is BannerRule:
        constraint_exprs = (
            "port AS wanted_port",
            "service_name AS wanted_name",
            "info_pattern IS NULL AS any_info",
        )
        pattern_parts = like_parts(coalesce("info_pattern", lit("%%")))
        predicates = predicates.withColumns(pattern_parts).selectExpr(
            "test", *constraint_exprs, *pattern_parts
        )
        candidates = _candidates(rows, "info", predicates, equal=["port", "name"])
        match_condition = (
            "any_info OR (info IS NOT NULL AND (regex IS NULL OR info RLIKE regex))"
        )
    else:
        predicates = predicates.selectExpr(
            "test", "matcher", "explode(matcher.literals) AS literal"
        )
        candidates = _candidates(rows, "lowered", predicates)
        match_condition = line_matches_by_matcher("body", "matcher")
    # A filter would be pushed into the join condition and disable whole-stage codegen for the join.
    return candidates.selectExpr(
        key, f"explode(IF({match_condition}, array(test), NULL)) AS test"
    )
