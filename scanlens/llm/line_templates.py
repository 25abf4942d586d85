"""Drop lines that match a template recurring across documents.

Lines are parsed like log messages (He, Zhu, Zheng and Lyu, 2017). Obviously variable tokens are masked, and a
fixed-depth tree routes each line to a leaf by its token count and leading tokens.

Log parsers merge a leaf's lines sequentially, which is order-dependent and needs the whole leaf in one task.
Here the leaf is a grouping key, so a leaf of any size can be distributed across the cluster:

1. A field, i.e. a (position, token) pair, is variable if no other line in the leaf has it. It is replaced with a
   wildcard, and lines that become equal share a template. A line with too many variable fields is its own template.
2. Templates with enough fields in common pool their document counts. If k fields may differ, two similar templates
   share one of their k + 1 rarest fields, so only those are indexed (prefix filtering). Common leading text therefore
   generates no candidate pairs on its own.
"""

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh32_intdigest, xxh64_intdigest

from scanlens.functions.arrays import let
from scanlens.llm.frames import join_by_document_key, document_key
from scanlens.llm.hashing import ranges
from scanlens.llm.tokens import byte_chunks
from scanlens.operators.joins import HotKeys, find_hot_keys, salted_join
from scanlens.session import run_concurrently
from scanlens.storage import materialize_and_clean_up, write_scratch_table

_WILDCARD = b"<*>"
# Matches numbers, dates, IDs, email addresses, paths and URLs.
_VARIABLE = re.compile(rb"[0-9@/]")

# Leaves with more than _LEAF_LINES lines are salted. Every _TOKENS_PER_LINE tokens in a line count as an extra line.
_LEAF_LINES = 1024
_TOKENS_PER_LINE = 512
_LINE = {
    "line_no": "int",
    "start": "int",
    "tokens": "int",
    "fewest": "int",
    "leaf": "bigint",
    "shape": "bigint",
}


@dataclass(frozen=True)
class TemplateTree:
    """Line parser and recurrence thresholds. The same rule applies to lines of any length.

    A line's leaf is determined by its first ``leading_tokens`` tokens and its token count. Two lines in a leaf are
    similar if the fraction of tokens matching by position is at least ``similarity``. A line is shared if at least
    ``min_documents`` distinct texts, including its own, contain a similar line. Exact duplicates of a document count
    once, so they do not turn its content into boilerplate.

    Short lines can match by chance, so each line gets an evidence score: the number of tokens in the contiguous run
    of shared lines around it, plus ``document_weight`` for each other text. A shared line recurs if the score reaches
    ``min_evidence``: by default ten tokens in two texts, or any length in three. With 0, every shared line recurs.
    """

    min_documents: int = 2
    similarity: float = 0.7
    leading_tokens: int = 2
    min_evidence: int = 20
    document_weight: int = 10

    def evidence(self, tokens: Column, doc_count: Column) -> Column:
        return tokens + self.document_weight * (doc_count - 1)

    def recurs(self, tokens: Column, doc_count: Column) -> Column:
        return (doc_count >= self.min_documents) & (
            self.evidence(tokens, doc_count) >= self.min_evidence
        )

    @property
    def sketch_bits(self) -> int:
        """Theta sketch size (log2) that counts texts exactly up to the number at which any line recurs."""
        return max(
            4,
            max(
                self.min_documents, 1 + ceil(self.min_evidence / self.document_weight)
            ).bit_length(),
        )

    def _cut(self, line: bytes) -> tuple[list[bytes], list[bytes]]:
        """Tokenize a line and return its masked tokens and its fields (the tokens after the leading ones)."""
        tokens = line.split()
        if _VARIABLE.search(line):
            masked = [
                _WILDCARD if _VARIABLE.search(token) else token for token in tokens
            ]
            # A mostly numeric line is data, so leave it unmasked to avoid matching unrelated rows.
            if 3 * masked.count(_WILDCARD) <= 2 * len(tokens):
                tokens = masked
        return tokens, tokens[self.leading_tokens :] or [b""]

    def template(self, line: bytes, fixed_positions: list[int] | None) -> str:
        """Render the line with wildcards for fields outside ``fixed_positions``. None keeps all fields."""
        tokens, fields = self._cut(line)
        positions = set(
            range(len(fields)) if fixed_positions is None else fixed_positions
        )
        rendered_fields = [
            field if position in positions else _WILDCARD
            for position, field in enumerate(fields)
        ]
        return (
            b" ".join(tokens[: self.leading_tokens] + rendered_fields)
            .strip()
            .decode(errors="replace")
        )

    def _lines(self, text: bytes) -> Iterator[tuple]:
        """Yield the ``_LINE`` columns and the packed field hashes for each non-blank line.

        ``start`` is the line's token offset, ``fewest`` is the minimum number of fixed fields, and ``shape`` is the
        hash of the masked line.
        """
        start = 0
        for line_no, line in enumerate(text.split(b"\n")):
            tokens, fields = self._cut(line)
            if tokens:
                leaf = xxh64_intdigest(
                    b" ".join(tokens[: self.leading_tokens]), len(tokens)
                )
                packed = array("I", map(xxh32_intdigest, fields)).tobytes()
                min_fixed = max(
                    len(fields) - floor((1 - self.similarity) * len(tokens) + 1e-9), 1
                )
                yield line_no, start, len(
                    tokens
                ), min_fixed, leaf - 2**63, xxh64_intdigest(
                    packed, leaf
                ) - 2**63, packed
                start += len(tokens)

    def parse_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        types = [
            pa.int32() if sql_type == "int" else pa.int64()
            for sql_type in _LINE.values()
        ] + [pa.binary()]
        for batch in batches:
            row_offset = 0
            for chunk in byte_chunks(batch["text"]):
                lines = [
                    (row, *line)
                    for row, text in enumerate(chunk, start=row_offset)
                    for line in self._lines(text)
                ]
                row_offset += len(chunk)
                if lines:
                    row_indices, *columns = zip(*lines)
                    arrays = [
                        batch["key"].take(pa.array(row_indices)),
                        *map(pa.array, columns, types),
                    ]
                    yield pa.record_batch(arrays, names=["key", *_LINE, "fields"])


def _unpack_fields(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each field's line index and its encoding: position in the high 32 bits, token hash in the low 32."""
    sizes = pc.binary_length(packed).to_numpy() // 4
    line_indices, positions = ranges(np.zeros(len(sizes), np.int64), sizes)
    return line_indices, positions << 32 | np.frombuffer(
        b"".join(packed.to_pylist()), np.uint32
    )


def _filter_candidate_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter out lines that cannot be similar to any other, which removes nearly all prose.

    Input must be sorted by leaf and shape. Only leaves fully contained in a batch can be pruned. A shape that may be
    similar to another keeps its ``fields``, on its first line only.
    """
    for batch in batches:
        shapes = batch["shape"].to_numpy()
        leaves = batch["leaf"].to_numpy()
        shape_starts = np.flatnonzero(np.r_[True, shapes[1:] != shapes[:-1]])
        shape_counts = np.diff(shape_starts, append=len(batch))
        leaves = leaves[shape_starts]
        is_candidate = (
            batch["partial"].to_numpy(False)[shape_starts]
            | (leaves == leaves[0])
            | (leaves == leaves[-1])
        )
        to_check = np.flatnonzero(
            ~is_candidate
            & ((leaves == np.roll(leaves, 1)) | (leaves == np.roll(leaves, -1)))
        )
        line_indices, fields = _unpack_fields(
            batch["fields"].take(shape_starts[to_check])
        )
        codes = (
            pa.array(leaves[to_check][line_indices] ^ fields)
            .dictionary_encode()
            .indices.to_numpy()
        )
        shared_counts = np.bincount(
            line_indices, np.bincount(codes)[codes] > 1, len(to_check)
        )
        is_candidate[to_check] = (
            shared_counts >= batch["fewest"].to_numpy()[shape_starts[to_check]]
        )

        output_rows = np.flatnonzero(
            np.repeat(is_candidate | (shape_counts > 1), shape_counts)
        )
        field_rows = shape_starts[is_candidate]
        line_indices, fields = _unpack_fields(batch["fields"].take(field_rows))
        offsets = np.searchsorted(
            field_rows[line_indices], np.append(output_rows, len(batch))
        ).astype(np.int32)
        lines = batch.select(["key", *_LINE]).take(output_rows)
        yield lines.append_column("fields", pa.ListArray.from_arrays(offsets, fields))


def _join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to ``groups``, using its row ``count`` per ``key`` to salt hot keys."""
    # The groups grow with the corpus, so they are never broadcast.
    return salted_join(
        rows, groups.hint("merge"), key, find_hot_keys(groups.select(key, "count"))
    )


def _find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    return find_hot_keys(rows.groupBy(key).count())


def _parse_lines(docs: DataFrame, tree: TemplateTree, sift: bool = True) -> DataFrame:
    """Parse documents into lines. With ``sift``, keep only lines that may be similar to another."""
    keyed = docs.select(document_key().alias("key"), "text")
    schema = ", ".join(map(" ".join, [keyed.dtypes[0], *_LINE.items()]))

    def parse_and_filter() -> DataFrame:
        lines = write_scratch_table(
            keyed.mapInArrow(tree.parse_batches, f"{schema}, fields binary")
        )
        weights = lines.groupBy("leaf").agg(
            expr(f"sum(1 + tokens DIV {_TOKENS_PER_LINE}) AS weight")
        )
        is_hot_leaf = xxhash64("leaf").isin(
            list(find_hot_keys(weights.filter(col("weight") > _LEAF_LINES)))
        )
        salt = when(is_hot_leaf, F.hash("key", "line_no"))
        partitioned = lines.withColumn(
            "partial", is_hot_leaf | lit(not sift)
        ).repartition(col("leaf"), salt)
        return partitioned.sortWithinPartitions("leaf", "shape").mapInArrow(
            _filter_candidate_lines, f"{schema}, fields array<bigint>"
        )

    return materialize_and_clean_up(parse_and_filter)


def _generalise_shapes(lines: DataFrame) -> DataFrame:
    """Return the ``template`` and ``fixed`` fields (rarest first) of each shape with enough fixed fields."""
    shapes = (
        lines.filter("size(fields) > 0")
        .select("shape", "leaf", "fewest", "fields")
        .dropDuplicates(["shape"])
    )
    entries = shapes.selectExpr("* EXCEPT (fields)", "explode(fields) AS field")
    entries = entries.withColumn("bucket", xxhash64("leaf", "field"))
    counts = write_scratch_table(entries.groupBy("bucket").count().filter("count > 1"))
    fixed_fields = expr("sort_array(collect_list(struct(count, field))).field AS fixed")
    return write_scratch_table(
        _join_groups(entries, counts, "bucket")
        .groupBy("shape", "leaf", "fewest")
        .agg(fixed_fields, F.sum("count").alias("commonness"))
        .filter("size(fixed) >= fewest")
        .withColumn("template", xxhash64("leaf", "fixed"))
    )


def _with_templates(lines: DataFrame, shape_templates: DataFrame) -> DataFrame:
    positions = lines.select("key", "line_no", "start", "tokens", "shape")
    templates = shape_templates.select("shape", "template")
    joined = salted_join(
        positions,
        templates.hint("merge"),
        "shape",
        _find_hot_keys(lines, "shape"),
        "left",
    )
    return write_scratch_table(
        joined.withColumn("template", coalesce("template", "shape")).drop("shape")
    )


def _compared(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    """Verify candidate pairs and, for each similar pair, emit each template with the other's statistics."""
    pairs = write_scratch_table(
        candidates.filter("template <> other").select("template", "other").distinct()
    )
    hot_keys_by_side = run_concurrently(
        pairs.sparkSession,
        lambda: _find_hot_keys(pairs, "other"),
        lambda: _find_hot_keys(pairs, "template"),
    )
    for join_key, spread_by, hot_keys in zip(
        ("other", "template"), ("template", "other"), hot_keys_by_side
    ):
        attributes = templates.selectExpr(
            f"template AS {join_key}",
            f"struct(fixed, fewest, first, texts) AS of_{join_key}",
        )
        pairs = salted_join(
            pairs, attributes.hint("merge"), join_key, hot_keys, spread_by=spread_by
        )
    stack_args = "template, of_other.first, of_other.texts, other, of_template.first, of_template.texts"
    similar_pairs = pairs.filter(
        "size(array_intersect(of_template.fixed, of_other.fixed)) >= of_template.fewest"
    )
    return write_scratch_table(
        similar_pairs.selectExpr(f"stack(2, {stack_args}) AS (template, first, texts)")
    )


def _aggregate_template_stats(
    template_stats: DataFrame, match_stats: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the ``first`` document and the number of ``documents`` containing each template or a known match."""
    doc_count = theta_sketch_estimate(theta_union_agg("texts", tree.sketch_bits)).alias(
        "documents"
    )
    combined = template_stats.select(
        "template", "first", "texts", "tokens"
    ).unionByName(match_stats, allowMissingColumns=True)
    return combined.groupBy("template").agg(
        doc_count, F.min("first").alias("first"), F.min("tokens").alias("tokens")
    )


def _match_similar_templates(
    templates: DataFrame, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    """Compare enough pairs to decide if each template recurs and, with ``keep_first``, matches an earlier text."""
    index = templates.withColumn(
        "field", expr("explode(slice(fixed, 1, size(fixed) - fewest + 1))")
    ).selectExpr(
        "xxhash64(leaf, field) AS bucket",
        "template",
        "first",
        "struct(commonness, count, template) AS typical",
    )
    doc_order = struct("first", "template")
    representatives = F.array(
        F.max("typical").template, F.min(doc_order).template, F.max(doc_order).template
    ).alias("models")
    buckets = index.groupBy("bucket").agg(
        count("*").alias("count"), F.min("first").alias("earliest"), representatives
    )
    buckets = write_scratch_table(buckets.filter("count > 1"))
    members = write_scratch_table(
        _join_groups(index.drop("typical"), buckets, "bucket")
    )

    # Comparing with a bucket's most typical, first and last templates resolves near-duplicate clusters in linear time.
    match_stats = _compared(members.withColumn("other", explode("models")), templates)
    is_resolved = tree.recurs(col("tokens"), col("documents")).alias("settled")
    status = _aggregate_template_stats(templates, match_stats, tree).select(
        "template", is_resolved, col("first").alias("known")
    )
    # Compare each unresolved template with all other templates in its buckets.
    members = members.filter("NOT array_contains(models, template)")
    is_unresolved = (
        f"NOT settled OR ({keep_first} AND known = first AND earliest < first)"
    )
    unresolved = members.join(status.hint("merge"), "template").filter(is_unresolved)
    unresolved = write_scratch_table(
        unresolved.select("bucket", "template", "first", "settled")
    )
    if unresolved.isEmpty():
        return match_stats
    others = members.selectExpr("bucket", "template AS other", "first AS other_first")
    remaining_pairs = salted_join(
        others,
        unresolved.hint("merge"),
        "bucket",
        find_hot_keys(buckets.select("bucket", "count")),
    )
    return match_stats.unionByName(
        _compared(
            remaining_pairs.filter("NOT settled OR other_first < first"), templates
        )
    )


def _find_recurring_lines(
    lines: DataFrame, shape_templates: DataFrame, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    """Return the recurring lines. With ``keep_first``, return only those with a similar line in an earlier text."""
    template_stats = write_scratch_table(
        lines.groupBy("template", "tokens").agg(
            count("*").alias("count"),
            F.min("key").alias("first"),
            theta_sketch_agg("key.text_hash", tree.sketch_bits).alias("texts"),
        )
    )
    templates = (
        shape_templates.drop("shape")
        .dropDuplicates(["template"])
        .join(template_stats.hint("merge"), "template")
    )
    merged_stats = _aggregate_template_stats(
        template_stats,
        _match_similar_templates(write_scratch_table(templates), tree, keep_first),
        tree,
    )
    shared = merged_stats.filter(col("documents") >= tree.min_documents).select(
        "template", "documents", "first"
    )

    doc_window = Window.partitionBy("key").orderBy("start")
    run_window = Window.partitionBy("key", "gaps")
    end = col("start") + col("tokens")
    recurring = (
        salted_join(
            lines,
            shared.hint("merge"),
            "template",
            find_hot_keys(template_stats.select("template", "count")),
        )
        .withColumn("gaps", col("start") > lag(end).over(doc_window))
        .withColumn("gaps", count_if("gaps").over(doc_window))
        .withColumn(
            "stretch", F.max(end).over(run_window) - F.min("start").over(run_window)
        )
        .filter(tree.recurs(col("stretch"), col("documents")))
    )
    return (
        recurring.filter("key.text_hash <> first.text_hash")
        if keep_first
        else recurring
    )


def recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return the templates of the lines that ``drop_recurring_lines`` drops, for review.

    Each ``template`` shows its variable fields as ``<*>``. ``lines`` counts its own recurring lines, and
    ``documents`` counts the distinct texts that contain them.
    """

    @arrow_udf("string")
    def render_template(examples: pa.Array, fixed_positions: pa.Array) -> pa.Array:
        return pa.array(
            map(tree.template, examples.to_pylist(), fixed_positions.to_pylist()),
            pa.string(),
        )

    parsed = _parse_lines(docs, tree, sift=False)
    shape_templates = _generalise_shapes(parsed)
    aggregates = count_distinct("key.text_hash").alias("documents"), count("*").alias(
        "lines"
    )
    positions = shape_templates.selectExpr(
        "template", "transform(fixed, it -> it >> 32) AS fixed"
    ).distinct()
    examples = (
        _find_recurring_lines(
            _with_templates(parsed, shape_templates),
            shape_templates,
            tree,
            keep_first=False,
        )
        .groupBy("template")
        .agg(F.min(struct("key", "line_no")).alias("example"), *aggregates)
        .join(positions.hint("merge"), "template", "left")
        .groupBy("example.key")
        .agg(collect_list(struct("example.line_no", "fixed", "documents", "lines")))
    )
    texts, doc_examples = join_by_document_key(docs.select("doc_id", "text"), examples)
    examples_with_text = let(
        split("text", "\n"),
        lambda lines: transform(
            doc_examples, lambda x: x.withField("line", lines[x.line_no])
        ),
    )
    template = render_template(col("line").cast("binary"), "fixed").alias("template")
    return (
        texts.select(inline(examples_with_text))
        .select(template, "documents", "lines")
        .distinct()
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    report: str | None = None,
) -> DataFrame:
    """Return every row of ``docs`` with recurring lines, as defined by ``tree``, removed from ``text``.

    Lines are split on line feeds and may have any length. Blank lines and line order are preserved. With
    ``keep_first``, a line is kept unless a different text with a smaller ID contains a similar one, so no content
    is lost entirely. ``report`` names an optional output column for the zero-based numbers of the dropped lines.

    Null and empty texts are unchanged, and a text with all lines dropped becomes empty. Repeats within a text and
    duplicate rows count once and are treated identically. IDs may be null or duplicated. Other columns are
    unchanged, and empty input returns an empty result.
    """

    def collect_dropped_line_numbers() -> DataFrame:
        parsed = _parse_lines(docs, tree)
        shape_templates = _generalise_shapes(parsed)
        lines = _find_recurring_lines(
            _with_templates(parsed, shape_templates), shape_templates, tree, keep_first
        )
        return lines.groupBy("key").agg(
            sort_array(collect_set("line_no")).alias("dropped")
        )

    result, dropped_line_nos = join_by_document_key(
        docs, materialize_and_clean_up(collect_dropped_line_numbers)
    )

    def remove_lines(all_lines):
        retained_line_nos = array_except(
            sequence(lit(0), size(all_lines) - 1), dropped_line_nos
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    cleaned = when(isnull(dropped_line_nos), col("text")).otherwise(
        let(split("text", "\n"), remove_lines)
    )
    result = result.withColumn("text", cleaned)
    if report:
        result = result.withColumn(report, coalesce(dropped_line_nos, F.array()))
    return result.drop(dropped_line_nos)
