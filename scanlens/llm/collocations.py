"""Frequent phrase mining and collocation scoring.

Most n-grams in a corpus occur only once, and counting all of them by text would shuffle many times the corpus size.
The first pass therefore shuffles only short hashes. These are hash-partitioned, and each partition merges its
partial summaries into one Misra-Gries summary (Agarwal et al., 2012). With more counters than the partition's total
count (its mass) divided by the threshold, every frequent n-gram is retained as a candidate.

The second pass computes exact counts, by text, for the n-grams that pass a Bloom filter of the candidates. Hash
collisions or a saturated filter can only add false positives, which are then removed based on their exact counts.
"""

import re
import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    struct,
)
from xxhash import xxh64_intdigest

from scanlens.llm.hashing import splitmix64
from scanlens.llm.tokens import ngram_hashes, slices
from scanlens.operators.joins import find_hot_keys, join_aggregate, salted_join
from scanlens.operators.numbering import with_position
from scanlens.storage import write_scratch_table

UNDETERMINED = "und"

_PIECE_ENDS = b".,;:!?\x0b\x0c\r"
# Lowercase ASCII letters, and normalize word delimiters to spaces and segment delimiters to newlines.
_FOLDING = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + _PIECE_ENDS,
    string.ascii_lowercase.encode() + b" " + b"\n" * len(_PIECE_ENDS),
)
_REST_OF_WORD = re.compile(rb"[^ \n]*+")

_WINDOW_BYTES = 1 << 20
_TALLY_BYTES = 16 << 20
_TEXT_BYTES_PER_PARTITION = 8 << 20
_TEXT_BYTES_PER_COUNTING_TASK = 256 << 20
_COUNTERS_PER_MERGE = 1 << 20
_BITS_PER_SURVIVOR = 32
_LOW_HALF = np.uint64(2**32 - 1)


class MisraGries(NamedTuple):
    """Heavy-hitters summary. Each counter packs a key (high 32 bits) and a count, underestimated by up to ``error``."""

    counters: np.ndarray
    error: int = 0

    def merge(self, others: Iterable["MisraGries"], capacity: int) -> "MisraGries":
        """Sum the counts by key, then subtract the (capacity + 1)-th largest count, if any, from all of them.

        Each decrement applies to more than ``capacity`` keys, so the error never exceeds mass / (capacity + 1).
        """
        summaries = [self, *others]
        counters = np.sort(np.concatenate([summary.counters for summary in summaries]))
        keys = counters & ~_LOW_HALF
        starts = np.flatnonzero(np.diff(keys, prepend=_LOW_HALF))
        counts = np.minimum(np.add.reduceat(counters & _LOW_HALF, starts), _LOW_HALF)
        decrement = (
            np.partition(counts, -capacity - 1)[-capacity - 1]
            if len(counts) > capacity
            else np.uint64(0)
        )
        keep_mask = counts > decrement
        error = sum(summary.error for summary in summaries) + int(decrement)
        return MisraGries(
            keys[starts[keep_mask]] | counts[keep_mask] - decrement, error
        )

    def packed(self) -> bytes:
        """Serialize the summary for a shuffle. Most counts are 1, so those are omitted to save space."""
        is_singleton = self.counters & _LOW_HALF == 1
        keys = self.counters >> 32
        counts = self.counters[~is_singleton] & _LOW_HALF
        header = np.array([self.error, len(counts)], np.uint64)
        return (
            np.concatenate([header, counts, keys[~is_singleton], keys[is_singleton]])
            .astype(np.uint32)
            .tobytes()
        )

    @classmethod
    def unpacked(cls, packed: bytes) -> "MisraGries":
        values = np.frombuffer(packed, np.uint32).astype(np.uint64)
        error, num_counts = values[:2].tolist()
        counters = values[2 + num_counts :] << 32 | 1
        counters[:num_counts] += values[2 : 2 + num_counts] - 1
        return cls(counters, error)

    def reaching(self, threshold: int) -> np.ndarray:
        """Return the keys whose true count may be at least ``threshold``."""
        return (
            self.counters[(self.counters & _LOW_HALF) + self.error >= threshold] >> 32
        )


class _TextWindow:
    """A window of normalized text in one language. Only n-grams starting in its first ``own_bytes`` are counted."""

    def __init__(self, lang: str, text: bytes, own_bytes: int):
        raw = np.frombuffer(text, np.uint8)
        is_newline = raw == ord("\n")
        boundaries = np.flatnonzero(
            np.diff(~is_newline & (raw != ord(" ")), prepend=False, append=False)
        )
        buffers = [
            None,
            pa.py_buffer(np.append(boundaries, len(text))),
            pa.py_buffer(text),
        ]
        words_and_delimiters = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries), buffers
        )
        self.lang = lang
        self.words = words_and_delimiters.take(
            np.arange(0, len(boundaries), 2)
        ).dictionary_encode()
        self.own_words = int(np.searchsorted(boundaries[::2], own_bytes))
        self._piece = np.searchsorted(np.flatnonzero(is_newline), boundaries[::2])

    def ngrams(
        self, max_words: int, key_bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to ``max_words``, yield the n-gram keys and a mask of the n-grams within a single segment."""
        seed = xxh64_intdigest(self.lang.encode())
        vocab_hashes = np.fromiter(
            map(xxh64_intdigest, self.words.dictionary.to_pylist(), repeat(seed)),
            np.uint64,
        )
        for last_offset, hashes in enumerate(
            ngram_hashes(vocab_hashes[self.words.indices.to_numpy()], max_words)
        ):
            yield splitmix64(hashes) >> 64 - key_bits, self._piece[
                : len(hashes)
            ] == self._piece[last_offset:]


def _iter_windows(
    batches: Iterator[pa.RecordBatch], max_words: int, window_bytes: int
) -> Iterator[_TextWindow]:
    overlap_re = re.compile(rb"(?: ++[^ \n]++){0,%d}" % (max_words - 1))
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in slices(
                batch["text"].filter(pc.equal(batch["lang"], lang)), window_bytes
            ):
                stream = b"\n".join(texts.to_pylist()).translate(_FOLDING)
                start = 0
                while start < len(stream):
                    # A stream is only much longer than a window if it contains a long text.
                    is_last = len(stream) - start < 3 * window_bytes // 2
                    stop = (
                        len(stream)
                        if is_last
                        else _REST_OF_WORD.match(stream, start + window_bytes).end()
                    )
                    yield _TextWindow(
                        lang.as_py(),
                        stream[start : overlap_re.match(stream, stop).end()],
                        stop - start,
                    )
                    start = stop
            pa.default_memory_pool().release_unused()


class _TwoPassCounter(NamedTuple):
    """``mapInArrow`` functions for both passes. The bits of a key above the low 32 are its hash partition ID."""

    min_count: int
    max_words: int
    key_bits: int
    window_bytes: int

    def summarise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an exact summary per window and hash partition, pre-aggregating each hot n-gram into one counter."""
        for window in _iter_windows(batches, self.max_words, self.window_bytes):
            owned = slice(window.own_words)
            valid_keys = [
                keys[owned][is_valid[owned]]
                for keys, is_valid in window.ngrams(self.max_words, self.key_bits)
            ]
            keys, counts = np.unique(np.concatenate(valid_keys), return_counts=True)
            partitions = (keys >> 32).view(np.int64)
            starts = np.flatnonzero(np.diff(partitions, prepend=-1))
            counters = keys << 32 | counts.view(np.uint64)
            packed = [
                MisraGries(counters[start:stop]).packed()
                for start, stop in pairwise([*starts, len(keys)])
            ]
            columns = {
                "partition": partitions[starts].astype(np.int32),
                "mass": np.add.reduceat(counts, starts),
            }
            yield pa.record_batch(columns | {"summary": pa.array(packed, pa.binary())})

    def survivors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the summaries of each hash partition in turn and yield the candidate frequent keys."""
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[name] for name in ("partition", "mass", "summary")))
        )
        for (partition, mass), summaries in groupby(
            rows, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            capacity = mass // self.min_count + 1
            merged = MisraGries(np.zeros(0, np.uint64))
            pending = []
            num_counters = 0
            for *_, packed in summaries:
                pending.append(MisraGries.unpacked(packed.as_py()))
                num_counters += len(pending[-1].counters)
                if num_counters >= _COUNTERS_PER_MERGE:
                    merged = merged.merge(pending, capacity)
                    pending = []
                    num_counters = 0
            candidate_keys = merged.merge(pending, capacity).reaching(self.min_count)
            yield pa.record_batch(
                {"key": candidate_keys.view(np.int64) | partition << 32}
            )

    def count(
        self, bitmap: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a task's exact counts, pre-aggregated up to a memory limit as frequent phrases recur across windows."""

        def sum_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            grouped = pa.Table.from_batches(partial_counts).group_by(
                ["lang", "words", "phrase"], use_threads=False
            )
            return (
                grouped.aggregate([("count", "sum")])
                .rename_columns({"count_sum": "count"})
                .to_batches()
            )

        pending, aggregated_bytes, added_bytes = [], 0, 0
        for window_counts in self._count_windows(bitmap, batches):
            pending.append(window_counts)
            added_bytes += window_counts.nbytes
            if added_bytes > aggregated_bytes:
                pending = sum_counts(pending)
                aggregated_bytes = sum(batch.nbytes for batch in pending)
                added_bytes = 0
            if aggregated_bytes > _TALLY_BYTES:
                yield from pending
                pending, aggregated_bytes = [], 0
        yield from pending and sum_counts(pending)

    def _count_windows(
        self, bitmap: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield exact per-window counts of n-grams that pass the Bloom filter along with all their sub-n-grams."""
        space = pa.scalar(b" ", pa.large_binary())

        def make_batch(
            lang: str, length: int, phrases: pa.Array, counts: np.ndarray
        ) -> pa.RecordBatch:
            columns = {
                "lang": pa.repeat(lang, len(counts)),
                "words": np.full(len(counts), length, np.int32),
            }
            return pa.record_batch(
                columns | {"phrase": phrases.cast(pa.binary()), "count": counts}
            )

        for window in _iter_windows(batches, self.max_words, self.window_bytes):
            yield make_batch(
                window.lang, 0, pa.array([b""]), np.array([window.own_words])
            )
            vocab, word_ids = window.words.dictionary, window.words.indices.to_numpy()
            is_candidate = np.ones(len(word_ids) + 1, bool)
            ngram_ids = np.zeros(len(word_ids), np.int64)
            for last_offset, (keys, is_valid) in enumerate(
                window.ngrams(self.max_words, self.key_bits)
            ):
                is_candidate = is_valid & is_candidate[:-1] & is_candidate[1:]
                probe_keys = keys[is_candidate].view(np.int64)
                blocks = bitmap[probe_keys >> 6 & len(bitmap) - 1]
                is_candidate[is_candidate] = (
                    blocks >> (probe_keys & 63) & blocks >> probe_keys % 61 & 1
                )
                starts = np.flatnonzero(is_candidate[: window.own_words])
                # An n-gram's ID is derived from its prefix ID and its last word ID, so equal IDs guarantee
                # identical n-grams.
                encoded = pa.array(
                    ngram_ids[starts] * len(vocab) + word_ids[starts + last_offset]
                ).dictionary_encode()
                ngram_ids[starts] = ids = encoded.indices.to_numpy()
                start_by_id = np.zeros(len(encoded.dictionary), np.int64)
                start_by_id[ids] = starts
                words = (
                    vocab.take(word_ids[start_by_id + i])
                    for i in range(last_offset + 1)
                )
                yield make_batch(
                    window.lang,
                    last_offset + 1,
                    pc.binary_join_element_wise(*words, space),
                    np.bincount(ids),
                )


def _build_bloom_filter(candidates: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a blocked Bloom filter with two bits set per ``key``. Its size is a power of two, at most ``max_bytes``."""
    target_blocks = 1 << (candidates.count() * _BITS_PER_SURVIVOR // 64).bit_length()
    bitmap = np.zeros(min(target_blocks, 1 << (max_bytes // 16).bit_length()), np.int64)
    bitmask = expr(
        "bit_or(shiftleft(1L, int(key & 63)) | shiftleft(1L, int(key % 61)))"
    )
    blocks = candidates.groupBy(expr(f"key >> 6 & {len(bitmap) - 1}")).agg(bitmask)
    block_indices, bits = (column.to_numpy() for column in blocks.toArrow().columns)
    bitmap[block_indices] = bits
    return bitmap


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    max_bitmap_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``words`` and exact ``count`` for phrases with at least ``min_count`` occurrences.

    Texts are split into segments on line breaks and ``. , ; : ! ?``, then into words on spaces and tabs. ASCII
    letters are lowercased. A phrase is 1 to ``max_words`` consecutive words of one segment, joined by spaces. Counts
    are per language and include overlapping occurrences. The empty phrase holds each language's total word count.

    Tasks process a few megabytes at a time regardless of text length, and share a Bloom filter of at most
    ``max_bitmap_bytes``. Below about one byte per frequent phrase, the second pass shuffles more for the same result.

    A null ``lang`` is treated as ``und``. Null and empty texts are skipped, duplicate rows are each counted, other
    columns are ignored, and an empty input produces an empty result.
    """
    if not (0 < min_count < 2**31 and max_words > 0):
        raise ValueError(
            "The threshold and the number of words must be positive integers."
        )
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNDETERMINED))
    texts = docs.filter("text <> ''").select(
        lang.alias("lang"), col("text").cast("binary")
    )
    text_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    partition_bits = (text_bytes // _TEXT_BYTES_PER_PARTITION + 1).bit_length()
    counter = _TwoPassCounter(min_count, max_words, 32 + partition_bits, _WINDOW_BYTES)

    summaries = (
        texts.mapInArrow(
            counter.summarise, "partition int, mass bigint, summary binary"
        )
        .repartitionById(2**partition_bits, "partition")
        .withColumn("mass", F.sum("mass").over(Window.partitionBy("partition")))
        .sortWithinPartitions("partition")
    )
    bitmap = _build_bloom_filter(
        write_scratch_table(summaries.mapInArrow(counter.survivors, "key bigint")),
        max_bitmap_bytes,
    )
    # Every task emits nearly every frequent phrase, so coalesce small input files to a multiple of the core count.
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        texts.coalesce(
            num_cores * (1 + text_bytes // (num_cores * _TEXT_BYTES_PER_COUNTING_TASK))
        )
        .mapInArrow(
            partial(counter.count, bitmap),
            "lang string, words int, phrase binary, count bigint",
        )
        .groupBy("lang", col("phrase").cast("string"), "words")
        .agg(F.sum("count").alias("count"))
        .filter((col("count") >= min_count) | (col("words") == 0))
    )


def _score_weakest_splits(phrase_counts: DataFrame) -> DataFrame:
    """Return each multi-word phrase's count ``a`` and the ``l``, ``r``, ``n`` and ``score`` of its weakest split."""
    totals = phrase_counts.filter("words = 0").selectExpr("lang", "count AS n")
    splits = phrase_counts.filter("words > 1").selectExpr(
        "*", "explode(sequence(1, words - 1)) AS cut"
    )
    parts = splits.selectExpr(
        "lang",
        "phrase",
        "count AS a",
        "cut",
        "explode(array(cut, cut - words)) AS taken",
    )
    parts = parts.withColumn(
        "part", expr("struct(lang, substring_index(phrase, ' ', taken) AS phrase)")
    )
    part_counts = phrase_counts.selectExpr("struct(lang, phrase) AS part", "count")
    # Salt the join to handle skew: common words start or end a large share of all phrases.
    split_counts = (
        salted_join(
            parts,
            part_counts.hint("merge"),
            "part",
            find_hot_keys(parts.groupBy("part").count()),
        )
        .groupBy("lang", "phrase", "a", "cut")
        .agg(
            expr("max(count) FILTER (WHERE taken > 0) AS l"),
            expr("max(count) FILTER (WHERE taken < 0) AS r"),
        )
    )
    score = expr(
        "(CAST(a AS decimal(19)) * n * 1000) DIV (CAST(l AS decimal(19)) * r)"
    ).alias("score")
    return (
        join_aggregate(split_counts, totals, ["lang"])
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(struct(score, "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def collocations(
    phrase_counts: DataFrame, top: int = 2000, absorbed_percent: int = 100
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language from the output of ``frequent_phrases``.

    A phrase occurs ``a`` times in ``n`` words. A split into parts that occur ``l`` and ``r`` times scores
    floor(1000 a n / (l r)), computed exactly. The lowest ``score`` is used, with ties going to the earlier split.
    A phrase is excluded if a longer frequent phrase contains it and has at least ``absorbed_percent`` of its count.
    ``rank`` is 1-based, ordered by score descending, then count descending, then the phrase's bytes.
    """
    phrase_counts = write_scratch_table(phrase_counts)
    # A phrase is never more frequent than its subphrases, so checking one-word extensions is sufficient.
    subphrase_expr = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))"
    extensions = phrase_counts.filter("words > 2").selectExpr(
        "lang", f"{subphrase_expr} AS phrase", "count"
    )
    max_extension_counts = extensions.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer")
    )
    candidates = (
        _score_weakest_splits(phrase_counts)
        .join(max_extension_counts.hint("merge"), ["lang", "phrase"], "left")
        .filter(f"longer IS NULL OR 100 * longer < {absorbed_percent:d} * a")
        .drop("longer")
    )
    ranked = with_position(
        write_scratch_table(candidates),
        [desc("score"), desc("a"), "phrase"],
        per="lang",
    )
    return ranked.filter(col("position") <= top).selectExpr(
        "lang", "position AS rank", *candidates.columns[1:]
    )
