"""Detect benchmark contamination in documents using approximate string matching.

An item that allows up to k edits is split into k + 1 pieces, so any match must contain at least one piece
unchanged. Exact piece matches identify the candidate positions, which are then verified with Myers' bit-parallel
algorithm (1999). Edit distance is measured in words, ignoring case and punctuation.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, size, sort_array

from scanlens.llm.frames import document_key, lookup_original_values
from scanlens.llm.hashing import SortedHashIndex, ranges
from scanlens.llm.tokens import Words, ngram_hashes, text_chunks, word_windows
from scanlens.operators.joins import unique_column_name
from scanlens.storage import materialize, write_scratch_table

# Maximum number of leading words of a piece used as its lookup key.
_KEY_WORDS = 5
_PAIRS_PER_BATCH = 20_000


def find_best_match_end(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a span of ``text``, and the earliest such span's end."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    # Vertical deltas: bit i marks an increase (v_pos) or decrease (v_neg) from row i to i + 1 of the current column.
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for stop, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, stop)
    return best


class _PieceIndex:
    """Index of benchmark items that stores their word hashes and maps each piece's hash to its item and offset."""

    def __init__(self, items: pa.Table, error_rate: float):
        self._ids = items["item_id"].combine_chunks()
        chunks = map(Words, text_chunks(items["text"].combine_chunks()))
        hashes, lengths = zip(
            *((words.hashes(), np.diff(words.bounds)) for words in chunks)
        )
        self._words = np.concatenate(hashes)
        self._lengths = np.concatenate(lengths)
        self._bounds = np.cumsum([0, *self._lengths])
        self._budgets = (self._lengths * error_rate + 1e-9).astype(int)
        pieces = np.fromiter(self._cut_items(), np.dtype((np.int64, 3)))
        self._pieces = []
        for key_length, keys in enumerate(
            ngram_hashes(self._words, _KEY_WORDS), start=1
        ):
            selected = pieces[pieces[:, 2] == key_length]
            self._pieces.append(
                SortedHashIndex(
                    keys[self._bounds[selected[:, 0]] + selected[:, 1]], selected[:, :2]
                )
            )

    def _cut_items(self) -> Iterator[tuple[int, int, int]]:
        """Split the items into pieces and yield each piece's item index, word offset and key length."""
        for item, (num_words, num_pieces) in enumerate(
            zip(self._lengths.tolist(), (self._budgets + 1).tolist())
        ):
            for piece in range(num_pieces):
                start = num_words * piece // num_pieces
                stop = num_words * (piece + 1) // num_pieces
                yield item, start, min(stop - start, _KEY_WORDS)

    def _has_enough_words(
        self, word_lookup: SortedHashIndex, pairs: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (text, item) pairs where the item words missing from the text fit the edit budget.

        Thousands of items may share a piece, such as "which of the following". This prefilter rejects most cheaply.
        """
        rows, items = np.divmod(pairs, len(self._lengths))
        pair_indices, positions = ranges(self._bounds[items], self._lengths[items])
        is_missing = word_lookup.get(
            self._words[positions] + rows[pair_indices].view(np.uint64), True
        )
        return np.bincount(pair_indices, is_missing, len(pairs)) <= self._budgets[items]

    def _candidates(
        self, words: Words, hashes: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to the candidate start positions, in words, implied by exact piece matches."""
        lookups = (
            index.find(keys)
            for index, keys in zip(self._pieces, ngram_hashes(hashes, _KEY_WORDS))
        )
        hit_positions, matched_pieces = map(np.concatenate, zip(*lookups))
        rows, (items, offsets) = words.owner[hit_positions], matched_pieces.T
        pairs, pair_indices = np.unique(
            rows * len(self._lengths) + items, return_inverse=True
        )
        row_word_keys = pc.unique(
            (hashes + words.owner.view(np.uint64))[np.isin(words.owner, rows)]
        ).to_numpy()
        word_lookup = SortedHashIndex(row_word_keys, np.zeros(len(row_word_keys), bool))
        batches = np.array_split(pairs, len(pairs) // _PAIRS_PER_BATCH + 1)
        is_candidate = np.concatenate(
            [self._has_enough_words(word_lookup, batch) for batch in batches]
        )[pair_indices]
        starts = defaultdict(set)
        for row, item, start in np.column_stack([rows, items, hit_positions - offsets])[
            is_candidate
        ].tolist():
            starts[row, item].add(start)
        return starts

    def _verify(
        self, item: int, text: np.ndarray, starts: list[int]
    ) -> tuple[int, int, int] | None:
        """Return (edits, first word index, last word index) of the best match near the sorted ``starts``, or None."""
        pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
        max_edits, windows = int(self._budgets[item]), []
        for start in starts:
            # Merge overlapping windows so that no word is checked twice for the same item.
            lower = (
                windows.pop()[0]
                if windows and start - max_edits <= windows[-1][1]
                else max(start - max_edits, 0)
            )
            windows.append((lower, start + len(pattern) + max_edits))
        edits, lower, stop = min(
            (edits, lower, lower + stop)
            for lower, upper in windows
            for edits, stop in [
                find_best_match_end(pattern, text[lower:upper].tolist())
            ]
        )
        if edits > max_edits:
            return None
        _, length = find_best_match_end(pattern[::-1], text[lower:stop][::-1].tolist())
        return edits, stop - length, stop - 1

    def _best_matches(
        self, texts: list[str]
    ) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Map each (text, item) pair to its best (edits, start, stop). Windows overlap by the maximum match length."""
        matches = defaultdict(list)
        for first_row, offset, words in word_windows(
            texts, int((self._lengths + self._budgets).max(initial=0))
        ):
            hashes = words.hashes()
            for (row, item), starts in self._candidates(words, hashes).items():
                base, end = words.bounds[row : row + 2].tolist()
                if verified := self._verify(
                    item, hashes[base:end], sorted(start - base for start in starts)
                ):
                    edits, first_word, last_word = verified
                    start, stop = words.span(base + first_word, base + last_word)
                    matches[first_row + row, item].append(
                        (edits, offset + start, offset + stop)
                    )
        return {
            pair: min(matches[pair], key=lambda match: (match[0], match[2], -match[1]))
            for pair in sorted(matches)
        }

    def search(self, texts: pa.Array) -> pa.Array:
        matches, num_rows = [], 0
        for chunk in text_chunks(texts):
            matches += [
                (num_rows + row, item, *match)
                for (row, item), match in self._best_matches(chunk).items()
            ]
            num_rows += len(chunk)
        rows, items, edits, starts, stops = np.array(matches, np.int32).reshape(-1, 5).T
        span_columns = {
            "start": starts,
            "stop": stops,
            "item_words": self._lengths[items].astype(np.int32),
        }
        match_batch = pa.record_batch(
            {"item_id": self._ids.take(items), "edits": edits, **span_columns}
        )
        offsets = np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, match_batch.to_struct_array())


def _matches(items: DataFrame, error_rate: float) -> Column:
    index = _PieceIndex(items.toArrow(), error_rate)
    id_type = items.schema["item_id"].dataType.simpleString()

    @arrow_udf(
        f"array<struct<item_id: {id_type}, edits: int, start: int, stop: int, item_words: int>>"
    )
    def search(texts: pa.Array) -> pa.Array:
        return index.search(texts)

    return search("text")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_characters: int = 16_000_000,
    output: str = "matches",
) -> DataFrame:
    """Add an ``output`` column listing the ``benchmark`` items (``item_id``, ``text``) found anywhere in each text.

    An item of n words matches if at most n x ``error_rate`` word insertions, deletions or substitutions turn it
    into a span of the text. Each match has ``item_id``, the minimum number of ``edits``, and ``start`` and ``stop``
    as 0-based code point offsets. Ties are broken by earliest end, then by shortest span. Matches are sorted by
    item. The same rule applies to items of any length, and very short items can match by chance, so each match
    also reports the item's length as ``item_words``.

    Items are indexed in blocks of about ``block_characters``. Documents are scanned once per block and are never
    shuffled. Texts on either side that are null, empty or have no words never match, and items are deduplicated.
    The result has one row per row of ``docs``, with empty arrays if the benchmark is empty. Very long texts are
    processed in overlapping windows, so they need little memory beyond the text itself.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    items = benchmark.select("item_id", "text").filter("text <> ''").distinct()
    num_blocks = ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_characters
    )
    for block in range(num_blocks):
        matches = _matches(
            items.filter(f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"),
            error_rate,
        )
        if block:
            # Materialize the results of earlier blocks so that only one index is in memory at a time.
            docs = materialize(docs)
            matches = concat(output, matches)
        docs = docs.withColumn(output, sort_array(matches))
    return docs


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows in which ``find_benchmark_items`` finds a match, leaving the others unchanged.

    Line-level deduplication can fragment an item that leaked into several documents. If the ``originals`` from
    before that step are provided, documents derived from a contaminated original are dropped too.
    """

    def filter_by_match(df: DataFrame, has_match: bool) -> DataFrame:
        matches_col = unique_column_name(df, "_matches")
        with_matches = find_benchmark_items(
            df, benchmark, error_rate, output=matches_col
        )
        return with_matches.filter((size(matches_col) > 0) == has_match).drop(
            matches_col
        )

    if originals is None:
        return filter_by_match(docs, False)
    key = unique_column_name(docs, "_key")
    leaked = filter_by_match(
        originals.selectExpr("doc_id", "text", "true AS leaked"), True
    )
    leaked_keys = write_scratch_table(
        lookup_original_values(docs, leaked, "leaked").select(col("key").alias(key))
    )
    return (
        filter_by_match(docs, False)
        .withColumn(key, document_key())
        .join(leaked_keys, key, "left_anti")
        .drop(key)
    )
