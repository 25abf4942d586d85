"""Exact token counts for texts of any length, using overlap resynchronisation.

A long text is split into chunks that overlap at each boundary (seam). Chunks are encoded independently across the
cluster, so tokens near a chunk's edge may be wrong. Adjacent chunks are spliced in the middle of a run of tokens
whose IDs, offsets and word starts match in both. Such a splice point is stable because:

* Special tokens, normalization and pre-tokenization patterns depend on only a few characters of context, and the run
  extends further than that on both sides. From there on, both chunks see the same words as the full text.
* Words are encoded independently. Within a word, a token sequence is the byte-pair encoding if and only if every
  adjacent pair is the encoding of its own text (Berglund and van der Merwe, 2023), and splicing at a shared token
  creates no new pairs. Other models are spliced only at word boundaries.

If there is no such run, as in long repetitions or whitespace, the overlap is widened and the chunks at that seam
are re-encoded. A seam is dropped once its overlap extends past the text, so the passes converge to the exact count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    when,
)

from scanlens.llm.frames import join_by_document_key, document_key, with_struct_fields
from scanlens.llm.vocabularies import Token, Vocabulary
from scanlens.operators.joins import union_all
from scanlens.storage import write_scratch_table

_OVERLAP_GROWTH_FACTOR = 8
# A chunk spans two consecutive seams (or text ends) and extends past each by that seam's reach.
_EXTENT_COLUMNS = ["left_seam", "left_reach", "right_seam", "right_reach"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and overlap: seams are ``characters`` apart, and chunks initially extend past them by ``reach``."""

    characters: int = 16_384
    reach: int = 128

    def __post_init__(self):
        if not 0 < 2 * self.reach <= self.characters:
            raise ValueError("The reach must be positive and at most half a chunk.")

    def seams(
        self, length: int, reach_overrides: dict[int, int]
    ) -> list[tuple[int, int]]:
        """Return each seam's position and reach, including the text ends. If overlaps intersect, keep the wider one."""
        reaches = (
            dict.fromkeys(range(self.characters, length, self.characters), self.reach)
            | reach_overrides
        )
        covered = np.zeros(length // self.reach + 1, bool)
        selected_seams = [(0, 0), (length, 0)]
        for position, reach in sorted(
            reaches.items(), key=lambda seam: (-seam[1], seam[0])
        ):
            overlap = covered[
                max(position - reach, 0)
                // self.reach : -(-(position + reach) // self.reach)
            ]
            if not overlap.any():
                overlap[:] = True
                if reach < position < length - reach:
                    selected_seams.append((position, reach))
        return sorted(selected_seams)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text, reach_overrides = (
                    batch["text"][row].as_py(),
                    batch["widened"][row].as_py() or [],
                )
                extents = [
                    (*left, *right)
                    for left, right in pairwise(
                        self.seams(len(text), dict(reach_overrides))
                    )
                ]
                yield pa.record_batch(
                    {
                        "key": batch["key"].take([row] * len(extents)),
                        **dict(zip(_EXTENT_COLUMNS, np.array(extents, np.int32).T)),
                        "text": [
                            text[left - left_reach : right + right_reach]
                            for left, left_reach, right, right_reach in extents
                        ],
                    }
                )


def find_splice(
    tail: list[Token], head: list[Token], context: int
) -> tuple[int, int] | None:
    """Return the splice offset between a chunk's ``tail`` and the next chunk's ``head``, and the surplus token count.

    All tokens must match from ``context`` firm tokens before the splice to ``context`` firm tokens after it.
    """
    head_index_by_token = {token: i for i, token in enumerate(head) if token.firm}
    firm_indices = [i for i, token in enumerate(tail) if token.firm]
    for first, middle, last in zip(
        firm_indices, firm_indices[context:], firm_indices[2 * context :]
    ):
        head_start = head_index_by_token.get(tail[first])
        if (
            head_start is not None
            and tail[first : last + 1]
            == head[head_start : head_start + last - first + 1]
        ):
            return tail[middle].start, len(tail) - first + head_start
    return None


def _encode_chunks(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's token count, along with the tokens in its overlaps as packed integers."""
    encoder = vocabulary.encoder()
    for batch in batches:
        heads, tails = [], []
        for text, left, left_reach, _, right_reach in zip(
            batch["text"], *(batch[name].to_pylist() for name in _EXTENT_COLUMNS)
        ):
            head, tail = encoder.edges(
                text.as_py(), left - left_reach, 2 * left_reach, 2 * right_reach
            )
            heads.append(np.array(head, np.int32).tobytes())
            tails.append(np.array(tail, np.int32).tobytes())
        token_columns = {
            "tokens": encoder.counts(batch["text"]),
            "head": heads,
            "tail": tails,
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("key", *_EXTENT_COLUMNS)} | token_columns
        )


def _splice(context: int) -> Column:
    def unpack_tokens(packed: pa.Scalar) -> list[Token]:
        return list(
            map(
                Token._make,
                np.frombuffer(packed.as_py(), np.int32)
                .reshape(-1, len(Token._fields))
                .tolist(),
            )
        )

    @arrow_udf("array<int>")
    def splice(tails: pa.Array, heads: pa.Array) -> pa.Array:
        splices = [
            find_splice(unpack_tokens(tail), unpack_tokens(head), context)
            for tail, head in zip(tails, heads)
        ]
        return pa.array(splices, pa.list_(pa.int32()))

    return splice("tail", "head")


def _aggregate_chunk_counts(chunks: DataFrame, context: int) -> DataFrame:
    """Aggregate ``n_tokens``, ``splices`` and seam reaches per text. The first two are invalid if a seam ``failed``."""
    left = chunks.selectExpr(
        "key", "right_seam AS seam", "right_reach AS reach", "tokens", "tail"
    )
    right = chunks.selectExpr("key", "left_seam AS seam", "head")
    adjacent_chunks = left.join(right.hint("merge"), ["key", "seam"]).withColumn(
        "splice", _splice(context)
    )
    return (
        union_all([adjacent_chunks, left.filter("reach = 0")])
        .groupBy("key")
        .agg(
            expr("sum(tokens - coalesce(splice[1], 0)) AS n_tokens"),
            expr("sort_array(collect_list(splice[0])) AS splices"),
            expr(
                "collect_list(struct(seam, reach, splice IS NULL AS failed)) FILTER (WHERE reach > 0) AS seams"
            ),
        )
        .withColumn("failed", array_contains("seams.failed", True))
    )


def _count_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunking: ChunkingConfig
) -> DataFrame:
    """Return ``key``, ``n_tokens`` and ``splices`` for each distinct key."""
    key_schema = f"key {dict(texts.dtypes)['key']}, " + ", ".join(
        f"{name} int" for name in _EXTENT_COLUMNS
    )
    context = vocabulary.encoder().context
    chunk_key = ["key", *_EXTENT_COLUMNS]
    pending = texts.withColumn("widened", expr("CAST(NULL AS map<int, int>)"))
    encoded = None
    completed = []
    for pass_number in count(1):
        chunks = pending.mapInArrow(chunking.cut, f"{key_schema}, text string")
        reused = []
        if encoded is not None:
            reused = [encoded.join(chunks, chunk_key, "left_semi")]
            chunks = chunks.join(encoded, chunk_key, "left_anti")
        distinct_chunks = chunks.repartition(*chunk_key).dropDuplicates(chunk_key)
        newly_encoded = distinct_chunks.mapInArrow(
            partial(_encode_chunks, vocabulary),
            f"{key_schema}, tokens bigint, head binary, tail binary",
        )
        encoded = write_scratch_table(union_all([newly_encoded, *reused]))
        totals = write_scratch_table(_aggregate_chunk_counts(encoded, context))
        completed.append(
            totals.filter("NOT failed").select("key", "n_tokens", "splices")
        )
        if totals.filter("failed").isEmpty():
            return union_all(completed)
        # Scale the reach by pass number, so failures that cascade from seam to seam also resolve in a few passes.
        reach = min(chunking.reach * _OVERLAP_GROWTH_FACTOR**pass_number, 2**31 - 1)
        widened_expr = f"map_from_arrays(seams.seam, transform(seams, it -> IF(it.failed, {reach}, it.reach))) AS widened"
        pending = texts.join(
            totals.filter("failed").selectExpr("key", widened_expr), "key"
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add ``n_tokens``, the exact token count of the full text, and ``splices``, the splice offsets in code points.

    No BOS or EOS token is added, and special tokens within a text are counted as the tokenizer library counts them.
    Texts that fit in one chunk have no splices and are counted without a shuffle; only longer texts are shuffled.
    Tokenizer memory is bounded by one chunk, or by the longest span over which encodings fail to resynchronise.

    Null text is treated as empty and has no tokens. Invalid UTF-8 bytes count as replacement characters. Each input
    row produces one output row, even with null IDs or duplicate rows, and empty input returns an empty result.
    """
    vocabulary = Vocabulary.read(tokenizer_file)
    text = make_valid_utf8(coalesce("text", lit("")))
    is_long = when(
        octet_length("text") > chunking.characters,
        F.length("text") > chunking.characters,
    )

    @arrow_udf("bigint")
    def count_one_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        return (pa.array(encoder.counts(texts)) for texts in batches)

    long_docs = docs.filter(is_long)
    token_counts = _count_in_chunks(
        long_docs.select(document_key().alias("key"), text.alias("text")),
        vocabulary,
        chunking,
    )
    long_docs, result_col = join_by_document_key(
        long_docs, token_counts.select("key", struct("n_tokens", "splices"))
    )
    single_chunk_result = struct(
        count_one_chunk(text).alias("n_tokens"),
        expr("CAST(array() AS array<int>) AS splices"),
    )
    short_docs = with_struct_fields(
        docs.filter(~is_long.eqNullSafe(True)), single_chunk_result
    )
    return short_docs.union(
        with_struct_fields(long_docs, col(result_col)).drop(result_col)
    )
