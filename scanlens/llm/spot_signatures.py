"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008), using DataFrame functions.

A signature is a very common word (the anchor) plus the next few content words. Anchors are frequent in prose
but rare in menus and advertisements, so the signature set represents a page's main content. Sets are compared
by Jaccard similarity, for which their size ratio is an upper bound.

Texts are read once and never shuffled. The matching tables grow with the corpus, so they use sort-merge joins.
"""

from functools import partial
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    concat,
    concat_ws,
    count,
    crc32,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    md5,
    min_by,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from scanlens.functions.arrays import let
from scanlens.llm.frames import document_key
from scanlens.llm.neighbours import with_next_row
from scanlens.operators.components import connected_components
from scanlens.operators.joins import (
    HotKeys,
    find_hot_keys,
    salted_join,
    unique_column_name,
)
from scanlens.storage import materialize_and_clean_up, write_scratch_table

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = tuple(
    "a an the is are was were be der die das ein eine ist sind le la les un une est sont el los las una es son".split()
)
# Other function words in these languages. Like anchors, they are skipped when building chains.
FUNCTION_WORDS = tuple("""and as at by for from in it of on or that this to with
    auf dem den des für im mit nicht sich und von zu
    au dans de du en et par pas pour que qui sur
    al con del lo no para por se su y""".split())

# Prose in these languages rarely has this many consecutive words without an anchor.
_BARE_WORDS = 64
# Floating-point tolerance, so pairs exactly at the threshold are not pruned.
_SLACK = 1e-9
_BITMAPS = [f"bitmap_{i}" for i in range(4)]


def spot_signatures(
    text: Column | str,
    chain_length: int = 4,
    distance: int = 1,
    anchors: tuple[str, ...] = ANCHORS,
    function_words: tuple[str, ...] = FUNCTION_WORDS,
) -> Column:
    """Return the sorted, distinct 64-bit signature hashes of the full text, ignoring case and punctuation.

    A chain takes every ``distance``-th content word after its anchor, up to ``chain_length`` words or the end of
    the text; an empty chain produces no signature. In long gaps without anchors, such as text in another language,
    a fixed quarter of the vocabulary acts as anchors so that a footer cannot represent the whole text. If there
    are still no signatures, every word starts a chain. A text without words is hashed as a single signature, so
    the set is never empty. Null is treated as the empty string.
    """
    text = coalesce(text, lit(""))
    stopwords = sorted({*anchors, *function_words})

    def hash_chain(anchor: Column, tokens: Column, offset: Column) -> Column:
        return xxhash64(
            anchor,
            *(
                get(tokens, offset + distance * n - 1)
                for n in range(1, chain_length + 1)
            ),
        )

    def hash_gap_chains(words: Column, positions: Column) -> Column:
        def expand_gap(left: Column, right: Column) -> Column:
            return when(
                right - left > _BARE_WORDS, sequence(left + 1, right - 1)
            ).otherwise(array())

        def find_gaps(anchor_pos: Column) -> Column:
            return zip_with(
                array_prepend(anchor_pos, -1),
                array_append(anchor_pos, F.size(words)),
                expand_gap,
            )

        gap_positions = flatten(
            let(F.filter(positions, lambda i: words[i].isin(*anchors)), find_gaps)
        )
        chain_starts = F.filter(gap_positions, lambda i: crc32(words[i]) % 4 == 0)
        return transform(chain_starts, lambda i: hash_chain(words[i], words, i + 1))

    def hash_all_chains(words: Column, content_words: Column) -> Column:
        def hash_from_positions(positions: Column) -> Column:
            def hash_if_anchor(i: Column, n: Column) -> Column:
                # If the n-th stopword is at position i, then i - n content words precede it.
                has_chain = i - n + distance <= F.size(content_words)
                return when(
                    words[i].isin(*anchors) & has_chain,
                    hash_chain(words[i], content_words, i - n),
                )

            return concat(
                array_compact(transform(positions, hash_if_anchor)),
                hash_gap_chains(words, positions),
            )

        stopword_positions = array_compact(
            transform(words, lambda word, i: when(word.isin(stopwords), i))
        )
        start_words = F.slice(
            words, 1, greatest(F.size(words) - chain_length * distance, lit(1))
        )
        unanchored_hashes = transform(
            start_words, lambda word, i: hash_chain(word, words, i + 1)
        )
        fallback = when(F.size(words) > 0, unanchored_hashes).otherwise(
            array(xxhash64(text))
        )
        return let(
            let(stopword_positions, hash_from_positions),
            lambda hashes: when(F.size(hashes) > 0, hashes).otherwise(fallback),
        )

    def extract_signatures(words: Column) -> Column:
        return let(
            F.filter(words, lambda word: ~word.isin(stopwords)),
            lambda content: hash_all_chains(words, content),
        )

    all_words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return sort_array(array_distinct(let(all_words, extract_signatures)))


def fingerprint(signatures: Column | str) -> Column:
    """Encode a signature set as a string with 16 hex digits per signature."""
    return lower(
        array_join(transform(signatures, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def length_partition(size: Column, threshold: float = 0.8) -> Column:
    """Return the length partition for a set size. Sets that meet ``threshold`` are in the same or adjacent ones."""
    return floor(F.log(size) / (_SLACK - log(threshold)))


def thresholded_jaccard(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    The intersection is skipped when the size ratio alone is below the threshold.
    """
    sizes = F.size(left), F.size(right)

    def compute_similarity(overlap: Column) -> Column:
        jaccard = overlap / (sizes[0] + sizes[1] - overlap)
        return when(jaccard >= threshold, jaccard).otherwise(0.0)

    fails_length_filter = least(*sizes) / greatest(*sizes) < threshold
    return when(fails_length_filter, 0.0).otherwise(
        let(F.size(array_intersect(left, right)), compute_similarity)
    )


def _digest(*cols: Column | str) -> Column:
    return unhex(md5(concat_ws(":", *cols)))


def _build_profiles(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's ``size`` and ``shared`` signatures (rarest first), dropping sets that share too few to match.

    These two columns form the set's profile, identified by ``node``, and determine its similarity to every other
    set. Near-duplicates that differ only in their unique signatures therefore share a profile and are matched once.
    Profiles with more frequent signatures sort first by ``node``, so a cluster's first profile is a central one.
    """
    entries = signature_sets.selectExpr(
        "set_id", "size(signatures) AS size", "explode(signatures) AS signature"
    )
    counts = write_scratch_table(
        entries.groupBy("signature").count().filter("count > 1")
    )
    shared_signatures = expr(
        "sort_array(collect_list(struct(count, signature))).signature AS shared"
    )
    return (
        salted_join(entries, counts.hint("merge"), "signature", find_hot_keys(counts))
        .groupBy("set_id", "size")
        .agg(
            shared_signatures,
            expr("unhex(hex(~bigint(16 * sum(count) / sqrt(size)))) AS rarity"),
        )
        .filter(F.size("shared") >= F.col("size") * (threshold - _SLACK))
        .select(
            "set_id",
            "size",
            "shared",
            concat("rarity", _digest("size", fingerprint("shared"))).alias("node"),
        )
    )


def _bitmap_word(number: int) -> Column:
    """Compute one word of an XOR bitmap with a bit flipped per shared signature (Sandes, Teodoro and Melo, 2020)."""
    filter_sql = (
        f"filter(shared, signature -> pmod(signature >> 6, {len(_BITMAPS)}) = {number})"
    )
    return expr(
        f"aggregate({filter_sql}, 0L, (bits, signature) -> bits ^ shiftleft(1L, int(signature & 63)))"
    )


def _build_prefix_index(profiles: DataFrame, threshold: float) -> DataFrame:
    """Build a prefix-filter index in which similar profiles share a ``bucket``.

    A bucket covers one signature across two adjacent length partitions. Each profile is indexed only by its rarest
    signatures: if another profile shares none of them, the remaining ones are too few to reach the threshold.
    """
    partition = length_partition(F.col("size"), threshold)
    prefix_length = (
        F.size("shared") - ceil(F.col("size") * (threshold - _SLACK)).cast("int") + 1
    )
    bitmaps = (_bitmap_word(i).alias(name) for i, name in enumerate(_BITMAPS))
    prefix = F.slice("shared", 1, prefix_length).alias("rarest")
    return (
        profiles.select(
            "node", "size", F.size("shared").alias("n_shared"), prefix, *bitmaps
        )
        .selectExpr("*", "posexplode(rarest) AS (place, signature)")
        .withColumn("partition", explode(array(partition, partition + 1)))
        .withColumns(
            {
                "bucket": xxhash64("signature", "partition"),
                "rest": expr("n_shared - place"),
            }
        )
        .drop("rarest", "place", "signature", "partition")
    )


def _filter_candidate_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return ``a``, ``b`` and their similarity upper ``bound`` for entries that could match their ``other``.

    Each differing bitmap bit implies a signature present in only one set. In the bucket of the pair's rarest
    common signature, the overlap is also bounded by the smaller ``rest`` (suffix length).
    """
    hamming_sql = " + ".join(f"bit_count({name} ^ other.{name})" for name in _BITMAPS)
    max_overlap = expr(
        f"least(rest, other.rest, (n_shared + other.n_shared - ({hamming_sql})) >> 1)"
    )
    upper_bound = max_overlap / (expr("size + other.size") - max_overlap)
    candidates = pairs.select(
        F.col("node").alias("a"),
        F.col("other.node").alias("b"),
        upper_bound.alias("bound"),
    )
    return candidates.filter(F.col("bound") >= threshold)


def _with_bucket_representative(
    index: DataFrame, threshold: float
) -> tuple[DataFrame, HotKeys]:
    """Return candidate entries with their bucket's representative as ``other``, along with the hot bucket keys.

    An entry's ``rest`` bounds the size of the sets it can match. The smaller side of a match could also match its own
    size, so an entry is pruned if all entries with that property in its bucket are too large for it.
    """
    max_match_size = F.col("rest") * (1 + 1 / threshold + _SLACK) - F.col("size")
    buckets = index.groupBy("bucket").agg(
        count("*").alias("entries"),
        F.min(when(max_match_size >= F.col("size"), F.col("size"))).alias("smallest"),
        min_by(struct(*index.drop("bucket").columns), "node").alias("other"),
    )
    buckets = write_scratch_table(
        buckets.filter("entries > 1 AND smallest IS NOT NULL")
    )
    hot_buckets = find_hot_keys(buckets.select("bucket", "entries"))
    joined = salted_join(
        index, buckets.drop("entries").hint("merge"), "bucket", hot_buckets
    )
    candidates = joined.filter(max_match_size >= F.col("smallest")).filter(
        "node <> other.node"
    )
    return write_scratch_table(candidates.drop("smallest")), hot_buckets


def _candidates(pairs: DataFrame) -> DataFrame:
    return write_scratch_table(
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )


def _verified(pairs: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    """Return profile pairs (``a``, ``b``) that meet ``threshold``. A self-pair represents two sets with one profile."""
    hot_nodes = find_hot_keys(
        pairs.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    )
    for side, other_side in ("ba", "ab"):
        side_profiles = profiles.selectExpr(
            f"node AS {side}", f"size AS size_{side}", f"shared AS shared_{side}"
        )
        pairs = salted_join(
            pairs, side_profiles.hint("merge"), side, hot_nodes, spread_by=other_side
        )
    similarity = let(
        F.size(array_intersect("shared_a", "shared_b")),
        lambda n: n / (expr("size_a + size_b") - n),
    )
    return write_scratch_table(pairs.filter(similarity >= threshold).select("a", "b"))


def _filter_multi_component_buckets(
    index: DataFrame, hot_buckets: HotKeys, components: DataFrame
) -> DataFrame:
    """Return entries of multi-component buckets, with their ``component`` and the bucket's ``largest`` component."""
    members = index.drop("other", "component", "largest").join(
        components.hint("merge"), "node", "left"
    )
    members = write_scratch_table(
        members.withColumn("component", coalesce("component", "node"))
    )
    largest = expr("max_by(component, struct(count, component)) AS largest")
    buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest, count("*").alias("parts"))
    )
    multi_component_buckets = buckets.filter("parts > 1").drop("parts")
    return write_scratch_table(
        salted_join(
            members, multi_component_buckets.hint("merge"), "bucket", hot_buckets
        )
    )


def _cross_component_pairs(
    members: DataFrame, hot_buckets: HotKeys, threshold: float
) -> DataFrame:
    """Return candidate pairs from different components, where ``b`` is outside its bucket's largest component."""
    other = struct(*members.drop("bucket", "largest").columns).alias("other")
    minority_members = members.filter("component <> largest").select("bucket", other)
    pairs = salted_join(members, minority_members.hint("merge"), "bucket", hot_buckets)
    return _filter_candidate_pairs(
        pairs.filter("component <> other.component"), threshold
    )


def _find_components(profiles: DataFrame, threshold: float) -> DataFrame:
    """Return ``node`` and ``component`` for profiles with a match, equivalent to an all-pairs comparison.

    A near-duplicate cluster is connected using one comparison per entry in each pass: first with its bucket's
    representative, then with its best candidate. Only candidates that remain disconnected are compared exhaustively.
    """
    index, hot_buckets = _with_bucket_representative(
        write_scratch_table(_build_prefix_index(profiles, threshold)), threshold
    )
    self_pairs = profiles.filter("sets > 1").selectExpr("node AS a", "node AS b")
    edges = _verified(
        _candidates(
            _filter_candidate_pairs(index, threshold).drop("bound").union(self_pairs)
        ),
        profiles,
        threshold,
    )
    components = materialize_and_clean_up(partial(connected_components, edges))
    for best_only in (True, False):
        index = _filter_multi_component_buckets(index, hot_buckets, components)
        pairs = _cross_component_pairs(index, hot_buckets, threshold)
        pairs = _candidates(
            pairs.groupBy("b").agg(expr("max_by(a, struct(bound, a)) AS a"))
            if best_only
            else pairs
        )
        if pairs.isEmpty():
            break
        new_edges = _verified(pairs, profiles, threshold)
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            components = materialize_and_clean_up(partial(connected_components, edges))
    return components


def _group_signature_sets(signed: DataFrame, threshold: float) -> DataFrame:
    """Return ``set_id``, ``copies`` (row count) and ``group_id`` for sets in groups with more than one row."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    signature_sets = write_scratch_table(
        signed.groupBy("set_id", "signatures").agg(
            F.min("doc_id").alias("first"), count("*").alias("copies")
        )
    )
    set_profiles = materialize_and_clean_up(
        lambda: _build_profiles(signature_sets, threshold)
    )
    profiles = write_scratch_table(
        set_profiles.groupBy("node", "size", "shared").agg(count("*").alias("sets"))
    )
    components = _find_components(profiles, threshold)
    hot_nodes = find_hot_keys(profiles.select("node", "sets"))
    set_components = salted_join(
        set_profiles.select("set_id", "node"),
        components.hint("merge"),
        "node",
        hot_nodes,
    )
    members = write_scratch_table(
        signature_sets.join(set_components.hint("merge"), "set_id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("set_id", "first", "copies", "nvl(component, set_id) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("first").alias("group_id"), count("*").alias("sets")
    )
    labeled = salted_join(
        members,
        groups.hint("merge"),
        "component",
        find_hot_keys(groups.select("component", "sets")),
    )
    return labeled.select("set_id", "copies", "group_id")


def _materialize_with_set_ids(signed: DataFrame) -> tuple[DataFrame, str]:
    """Materialize the rows with a digest of their ``signatures``; return them and the digest column's name."""
    set_id_col = unique_column_name(signed, "_set_id")
    return (
        write_scratch_table(
            signed.withColumn(set_id_col, _digest(fingerprint("signatures")))
        ),
        set_id_col,
    )


def _with_group_ids(
    rows: DataFrame, signed: DataFrame, set_id_col: str, threshold: float
) -> DataFrame:
    """Cluster the signature sets in ``signed`` and add ``group_id`` to ``rows``, which must derive from ``signed``."""
    signature_sets = signed.select(
        "doc_id", "signatures", F.col(set_id_col).alias("set_id")
    )
    group_col = unique_column_name(rows, "_group")
    groups = materialize_and_clean_up(
        lambda: _group_signature_sets(signature_sets, threshold)
    )
    group_lookup = groups.drop("copies").toDF(set_id_col, group_col)
    hot_sets = find_hot_keys(groups.drop("group_id"))
    labeled = salted_join(
        rows,
        group_lookup.hint("merge"),
        set_id_col,
        hot_sets,
        "left",
        spread_by="doc_id",
    )
    return labeled.withColumn("group_id", coalesce(group_col, "doc_id")).drop(
        set_id_col, group_col
    )


def matching_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return each row's ``doc_id`` and ``group_id``, the smallest id in its connected component of similar texts.

    Texts are similar if the ``thresholded_jaccard`` of their ``spot_signatures`` is at least ``threshold``. Pruning
    introduces no false negatives. Null and empty texts form one group, duplicate rows are all returned, and
    ``group_id`` is null only if every id in the group is null. Other columns are ignored, and empty input produces
    an empty result.
    """
    signed, set_id_col = _materialize_with_set_ids(
        docs.select("doc_id", spot_signatures("text").alias("signatures"))
    )
    return _with_group_ids(signed, signed, set_id_col, threshold).select(
        "doc_id", "group_id"
    )


def fingerprint_documents(
    docs: DataFrame, revision: str | None = None, threshold: float = 0.8
) -> DataFrame:
    """Replace ``text`` with ``signatures`` in every row of ``docs`` and add group and similarity columns.

    ``group_id`` is as in ``matching_groups``. ``near_next`` is the ``thresholded_jaccard`` with document ``next_id``,
    which has the next lower id, wrapping from lowest to highest. ``revision`` names a column with another version of
    each text; it is replaced by ``revised_signatures`` and ``near_revised``, their similarity to ``signatures``.

    Texts are never truncated, and null is treated as empty. Null ids sort above all others, ties on id are broken by
    text hash, and duplicate rows are adjacent. Other columns are preserved unless an output column has the same name.
    A lone document is compared with itself, and empty input produces an empty result.
    """
    key_col = unique_column_name(docs, "_key")
    next_signatures_col = unique_column_name(docs, "_following")
    text_cols = {
        "signatures": "text",
        **({"revised_signatures": revision} if revision else {}),
    }
    signed = docs.withColumns(
        {
            key_col: document_key(),
            **{name: spot_signatures(col) for name, col in text_cols.items()},
        }
    )
    signed, set_id_col = _materialize_with_set_ids(
        signed.drop(*(col for col in text_cols.values() if col not in text_cols))
    )
    scored = with_next_row(
        signed, F.col(key_col), {"next_id": "doc_id", next_signatures_col: "signatures"}
    )
    scored = scored.withColumn(
        "near_next", thresholded_jaccard("signatures", next_signatures_col)
    ).drop(key_col, next_signatures_col)
    if revision:
        scored = scored.withColumn(
            "near_revised", thresholded_jaccard("signatures", "revised_signatures")
        )
    return _with_group_ids(scored, signed, set_id_col, threshold)
