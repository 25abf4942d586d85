"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of all labelled texts and derives the continuation counts and context
totals. Executors write the trained models as sorted hash arrays, in shard files that tasks memory-map.
No process loads a full model, and a task reads only the pages for the n-grams it looks up. A text is
assigned the language with the lowest cross-entropy (bits per character), unless that value is far above
the cross-entropy of the language's held-out texts.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import batched, pairwise
from math import ceil, inf
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    get,
    lit,
    log2,
    percentile_approx,
    shiftrightunsigned,
)

from scanlens.functions.literals import constant
from scanlens.llm.frames import with_struct_fields
from scanlens.llm.hashing import splitmix64
from scanlens.llm.mapped import memory_map_shards, publish_shards
from scanlens.llm.tokens import (
    folded_code_points,
    isolate_long_texts,
    text_chunks,
    window_end,
)
from scanlens.operators.joins import union_all
from scanlens.session import run_concurrently
from scanlens.storage import write_scratch_table

UNDETERMINED = "und"
# Four 16-bit symbols are packed into one 64-bit integer, with the most recent symbol in the lowest bits.
ORDER = 4
SYMBOL_BITS = 16

_FLUSH_NGRAMS = 1 << 21
_CHUNKS_PER_LOOKUP = 12
_BYTES_PER_NGRAM = 40
_SHARD_BYTES = 64 << 20
# Distributes n-grams evenly across shards.
_SHARD_PRIME = 1_000_003
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 10
_SHARPNESS_GRID = [2.0**power for power in range(-5, 4)]


def _entropy_noise_factor(symbols: np.ndarray | Column) -> np.ndarray | Column:
    """Return the cross-entropy noise for a text of length ``symbols``, relative to a very long text."""
    return 1 + 10 / symbols**0.5


def _extract_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each symbol, and the offsets of each text in that array.

    Symbols are lowercase letters plus one separator after each word. A text without letters has no symbols.
    """
    code_points, raw_offsets = folded_code_points(
        [text if any(map(str.isalpha, text)) else "" for text in texts], "LM"
    )
    symbol_indices = np.flatnonzero((code_points != 0) | (np.roll(code_points, 1) != 0))
    symbols = code_points[symbol_indices]
    offsets = np.searchsorted(symbol_indices, raw_offsets)
    # Map the rare code points above 16 bits into the surrogate range, which no character uses.
    is_non_bmp = symbols > 0xFFFF
    symbols[is_non_bmp] = 0xD800 + symbols[is_non_bmp] % 0x800
    ngrams = symbols.copy()
    for lag in range(1, ORDER):
        ngrams[lag:] |= symbols[:-lag] << SYMBOL_BITS * lag
    for length in range(1, ORDER):
        ngrams[offsets[:-1][np.diff(offsets) >= length] + length - 1] &= np.uint64(
            (1 << SYMBOL_BITS * length) - 1
        )
    return ngrams, offsets


def _ngram_windows(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Run ``_extract_ngrams`` in bounded memory, yielding (first text index, n-grams, offsets) per window.

    Long texts are split across multiple windows.
    """
    chunk_offset = 0
    for chunk in text_chunks(texts):
        for text_idx, (text, *other_texts) in isolate_long_texts(chunk):
            start, prev_ngram, is_last = 0, 0, False
            while not is_last:
                stop = window_end(text, start)
                ngrams, offsets = _extract_ngrams([text[start:stop], *other_texts])
                for i in range(min(ORDER - 1, len(ngrams))):
                    ngrams[i] |= np.uint64(prev_ngram) << SYMBOL_BITS * (i + 1)
                yield chunk_offset + text_idx, ngrams, offsets
                start = stop
                prev_ngram = ngrams[-1] if len(ngrams) else prev_ngram
                is_last = stop == len(text)
        chunk_offset += len(chunk)


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated Kneser-Ney character model for one language.

    P(symbol | context) = discounted n-gram probability + context back-off weight x P(symbol | shorter context).

    ``shards`` stores the tables for all languages. This model's tables start at ``first_table``, with two
    per order: discounted probabilities and back-off weights.
    """

    shards: list[str]
    shard_count: int
    first_table: int

    def _tables(self) -> Iterator[tuple[int, int, pa.RecordBatch]]:
        """Yield (shard ID, table index within this model, rows) for each non-empty table slice in each shard."""
        for shard in memory_map_shards(self.shards):
            table_ids = np.arange(
                self.first_table, self.first_table + 2 * ORDER + 1, dtype=np.int32
            )
            for table_idx, (start, stop) in enumerate(
                pairwise(np.searchsorted(shard["table"].to_numpy(), table_ids))
            ):
                if start < stop:
                    yield shard["shard"][0].as_py(), table_idx, shard[start:stop]

    def sizes(self) -> list[int]:
        """Return the number of n-grams of each order."""
        return [
            sum(len(rows) for _, idx, rows in self._tables() if idx == 2 * order)
            for order in range(ORDER)
        ]

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last symbol given its context."""
        suffixes = [
            ngrams & np.uint64((1 << SYMBOL_BITS * order) - 1)
            for order in range(1, ORDER + 1)
        ]
        encoded = [
            pa.array(keys).dictionary_encode()
            for suffix in suffixes
            for keys in (suffix, suffix >> SYMBOL_BITS)
        ]
        keys = [arr.dictionary.to_numpy() for arr in encoded]
        shard_ids = [
            table_keys.view(np.int64) % _SHARD_PRIME % self.shard_count
            for table_keys in keys
        ]
        values = [
            np.full(len(table_keys), table_idx % 2, float)
            for table_idx, table_keys in enumerate(keys)
        ]
        for shard_id, table_idx, rows in self._tables():
            stored_hashes = rows["hash"].to_numpy()
            key_indices = np.flatnonzero(shard_ids[table_idx] == shard_id)
            query_hashes = splitmix64(keys[table_idx][key_indices])
            positions = np.minimum(
                np.searchsorted(stored_hashes, query_hashes), len(stored_hashes) - 1
            )
            hits = stored_hashes[positions] == query_hashes
            values[table_idx][key_indices[hits]] = rows["value"].to_numpy()[
                positions[hits]
            ]
        probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for discounted_probs, backoffs in batched(
            (vals[arr.indices.to_numpy()] for vals, arr in zip(values, encoded)), 2
        ):
            probability = discounted_probs + backoffs * probability
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and their calibration parameters, fitted on held-out texts.

    ``usual_bits`` is each language's median cross-entropy, ``tolerance`` is how far a long text may exceed it,
    and ``sharpness`` scales the softmax that converts cross-entropy differences to probabilities.
    """

    models: dict[str, CharacterModel]
    usual_bits: dict[str, float] = field(default_factory=dict)
    tolerance: float = inf
    sharpness: float = 1.0

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (texts x languages) matrix of bits per symbol, and the symbol count of each text."""
        bits = np.zeros((len(texts), len(self.models)))
        symbol_counts = np.zeros(len(texts), np.int64)
        for windows in batched(_ngram_windows(texts), _CHUNKS_PER_LOOKUP):
            # Deduplicate n-grams across several megabytes of text so each is looked up only once.
            encoded = (
                pa.chunked_array([ngrams for _, ngrams, _ in windows])
                .combine_chunks()
                .dictionary_encode()
            )
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy()
            text_indices = np.concatenate(
                [
                    first_idx + np.arange(len(offsets) - 1)
                    for first_idx, _, offsets in windows
                ]
            )
            lengths = np.concatenate([np.diff(offsets) for *_, offsets in windows])
            non_empty = np.flatnonzero(lengths)
            starts = (np.cumsum(lengths) - lengths)[non_empty]
            np.add.at(symbol_counts, text_indices, lengths)
            for i, model in enumerate(self.models.values()):
                np.add.at(
                    bits[:, i],
                    text_indices[non_empty],
                    np.add.reduceat(model.bits(unique_ngrams)[inverse], starts),
                )
        return bits / np.maximum(symbol_counts, 1)[:, None], symbol_counts

    def identify(self, texts: pa.Array) -> pa.Array:
        bits, symbol_counts = self.cross_entropies(texts)
        is_scorable = (symbol_counts > 0) & bool(self.models)
        bits = np.column_stack([bits, np.where(is_scorable, inf, -1.0)])
        languages = np.array([*self.models, UNDETERMINED], object)
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        symbol_counts = np.maximum(symbol_counts, 1)
        odds = np.exp(
            self.sharpness
            * np.sqrt(symbol_counts)[:, None]
            * (min_bits[:, None] - bits)
        )
        baseline_bits = np.array(
            [self.usual_bits.get(lang, inf) for lang in languages]
        )[best_idx]
        margin = self.tolerance - (min_bits - baseline_bits) / _entropy_noise_factor(
            symbol_counts
        )
        is_rejected = ~is_scorable | (margin < 0)
        fit_weight = np.where(margin < 0, np.exp(np.minimum(margin, 0)) / 2, 1)
        columns = {
            "language": pa.array(
                np.where(is_rejected, UNDETERMINED, languages[best_idx]), pa.string()
            ),
            "closest_language": pa.array(languages[best_idx], pa.string()),
            "confidence": pa.array(is_scorable * fit_weight / odds.sum(axis=1)),
            "cross_entropy": pa.array(min_bits, mask=~is_scorable),
        }
        return pa.record_batch(columns).to_struct_array()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts for a partition, flushing whenever the buffer exceeds ``_FLUSH_NGRAMS``."""
    partial_counts = defaultdict(list)

    def flush() -> Iterator[pa.RecordBatch]:
        while partial_counts:
            (lang, held_out), parts = partial_counts.popitem()
            ngrams, inverse = np.unique(
                np.concatenate([ngrams for ngrams, _ in parts]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts for _, counts in parts])
            ).astype(np.int64)
            key_columns = {
                "lang": pa.repeat(lang, len(ngrams)),
                "held_out": pa.repeat(held_out, len(ngrams)),
            }
            yield pa.record_batch(
                {**key_columns, "gram": ngrams.view(np.int64), "count": counts}
            )

    num_buffered = 0
    for batch in batches:
        for lang, held_out in set(
            zip(batch["lang"].to_pylist(), batch["held_out"].to_pylist())
        ):
            group_mask = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["held_out"], held_out)
            )
            for _, window_ngrams, _ in _ngram_windows(batch["text"].filter(group_mask)):
                ngrams, counts = np.unique(window_ngrams, return_counts=True)
                partial_counts[lang, held_out].append((ngrams, counts))
                num_buffered += len(ngrams)
                if num_buffered > _FLUSH_NGRAMS:
                    yield from flush()
                    num_buffered = 0
    yield from flush()


def _adjusted_counts(counts_df: DataFrame) -> DataFrame:
    """Compute Kneser-Ney adjusted counts and their per-context totals.

    The highest order uses raw counts; lower orders use continuation counts (distinct predecessors).
    """
    order_dfs = [
        counts_df.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("order", lit(ORDER))
    ]
    for order in range(ORDER - 1, 0, -1):
        suffix = col("gram").bitwiseAND((1 << SYMBOL_BITS * order) - 1).alias("gram")
        order_dfs.append(
            order_dfs[-1]
            .groupBy("lang", suffix)
            .count()
            .withColumn("order", lit(order))
        )
    # Window partitions are bounded: a context has at most one row per symbol.
    context_window = Window.partitionBy(
        "lang", "order", shiftrightunsigned("gram", SYMBOL_BITS)
    )
    return union_all(order_dfs).withColumns(
        {
            "total": F.sum("count").over(context_window),
            "magnitude": F.ceil(log2("count")),
        }
    )


def _pruning_cutoffs(histogram: Counter, budget: float) -> list[int]:
    """Return the minimum count magnitude to keep for each order.

    The n-gram budget is allocated to lower orders first, because higher orders back off to them.
    """
    cutoffs = []
    for order in range(1, ORDER + 1):
        sizes = [
            sum(histogram[order, magnitude] for magnitude in range(cutoff, 64))
            for cutoff in range(65)
        ]
        cutoffs.append(
            next(cutoff for cutoff, size in enumerate(sizes) if size <= budget)
        )
        budget -= sizes[cutoffs[-1]]
    return cutoffs


def _sort_by_hash(shard: pa.RecordBatch) -> pa.RecordBatch:
    hashes = splitmix64(shard["gram"].to_numpy().view(np.uint64))
    sort_indices = np.lexsort([hashes, shard["table"].to_numpy()])
    return (
        shard.drop_columns("gram")
        .append_column("hash", pa.array(hashes))
        .take(sort_indices)
    )


def _estimate_models(
    counts_df: DataFrame, max_ngrams: int | None
) -> dict[str, CharacterModel]:
    """Estimate one model per language, optionally pruned to at most ``max_ngrams`` n-grams in total."""
    adjusted_df = write_scratch_table(_adjusted_counts(counts_df))
    histograms = defaultdict(Counter)
    for lang, order, magnitude, num_ngrams in (
        adjusted_df.groupBy("lang", "order", "magnitude").count().collect()
    ):
        histograms[lang][order, magnitude] = num_ngrams

    if max_ngrams is not None:
        cutoffs_by_lang = {
            lang: _pruning_cutoffs(hist, max_ngrams / len(histograms))
            for lang, hist in histograms.items()
        }
        cutoffs = constant(cutoffs_by_lang, "map<string, array<int>>")
        adjusted_df = adjusted_df.filter(
            col("magnitude") >= cutoffs[col("lang")][col("order") - 1]
        )

    def estimate_discount(histogram: Counter, order: int) -> float:
        singletons = histogram[order, 0]
        doubletons = histogram[order, 1]
        return (
            singletons / (singletons + 2 * doubletons)
            if singletons and doubletons
            else 0.75
        )

    first_tables = {lang: 2 * ORDER * i for i, lang in enumerate(sorted(histograms))}
    discounts = [
        estimate_discount(histograms[lang], order)
        for lang in first_tables
        for order in range(1, ORDER + 1)
    ]
    table_id = constant(first_tables, "map<string, int>")[col("lang")] + 2 * (
        col("order") - 1
    )
    discounted_prob = (
        col("count") - constant(discounts, "array<double>")[expr("table DIV 2")]
    ) / col("total")
    probs_df = adjusted_df.withColumn("table", table_id).select(
        "table", "gram", discounted_prob.alias("value")
    )
    context_keys = expr("table + 1 AS table"), shiftrightunsigned(
        "gram", SYMBOL_BITS
    ).alias("gram")
    entries_df = probs_df.union(probs_df.groupBy(*context_keys).agg(1 - F.sum("value")))

    shard_count = max(
        ceil(
            sum(map(Counter.total, histograms.values()))
            * _BYTES_PER_NGRAM
            / _SHARD_BYTES
        ),
        1,
    )
    sharded_df = entries_df.withColumn(
        "shard", expr(f"int(pmod(gram, {_SHARD_PRIME}) % {shard_count})")
    )
    shards = publish_shards(
        sharded_df.repartitionById(shard_count, "shard"), _sort_by_hash
    )
    return {
        lang: CharacterModel(shards, shard_count, first_table)
        for lang, first_table in first_tables.items()
    }


def _calibrate(
    identifier: LanguageIdentifier, held_out: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Fit the baseline cross-entropies, rejection tolerance and sharpness on held-out texts."""

    @arrow_udf("bits array<double>, symbols bigint")
    def score_texts(texts: pa.Array) -> pa.Array:
        bits, symbol_counts = identifier.cross_entropies(texts)
        bits_array = pa.array(bits.tolist(), pa.list_(pa.float64()))
        return pa.record_batch(
            {"bits": bits_array, "symbols": symbol_counts}
        ).to_struct_array()

    lang_to_idx = constant(
        {lang: i for i, lang in enumerate(identifier.models)}, "map<string, int>"
    )
    scored_df = (
        write_scratch_table(
            with_struct_fields(held_out, score_texts("text")).drop("text")
        )
        .withColumn("own", get("bits", lang_to_idx[col("lang")]))
        .filter("symbols > 0 AND own IS NOT NULL")
    )
    medians = (
        scored_df.groupBy("lang")
        .agg(percentile_approx("own", 0.5), count("*"))
        .collect()
    )
    baseline_bits = {
        lang: median
        for lang, median, num_texts in medians
        if num_texts >= _MIN_CALIBRATION_TEXTS
    }
    if not baseline_bits:
        return identifier
    excess = (
        col("own") - constant(baseline_bits, "map<string, double>")[col("lang")]
    ) / _entropy_noise_factor(col("symbols"))
    log_loss_exprs = [
        expr(
            f"avg(ln(aggregate(bits, 0D, (odds, b) -> odds + exp(least({value} * sqrt(symbols) * (own - b), 30)))))"
        )
        for value in _SHARPNESS_GRID
    ]
    quantile, stddev, *losses = scored_df.agg(
        percentile_approx(excess, 1 - false_rejection_rate),
        F.stddev(excess),
        *log_loss_exprs,
    ).first()
    # Tail quantiles are unreliable on small samples, so use the normal approximation when it is larger.
    tolerance = max(quantile, stddev * NormalDist().inv_cdf(1 - false_rejection_rate))
    sharpness = next(
        value
        for value, loss in zip(_SHARPNESS_GRID, losses)
        if loss <= min(losses) + 1e-4
    )
    return replace(
        identifier, usual_bits=baseline_bits, tolerance=tolerance, sharpness=sharpness
    )


def train_language_identifier(
    labelled_df: DataFrame,
    max_ngrams: int | None = None,
    false_rejection_rate: float = 0.005,
) -> LanguageIdentifier:
    """Train an identifier on the full ``text`` and ``lang`` of every row where both are non-null.

    By default the models keep every n-gram, so they grow with the corpus; each executor stores them on disk.
    Set ``max_ngrams`` to cap their size: each language keeps its lower orders first, and the rarest
    higher-order n-grams are pruned, with their probability mass moved to the back-off weights.

    The rejection threshold is calibrated to reject about ``false_rejection_rate`` of a language's own texts.
    Calibration scores a 10% held-out split with models trained on the other 90%; the final models use all
    the data. A language with fewer than ten held-out texts never rejects. Duplicate rows are counted each
    time, and empty input produces an identifier with no languages.
    """
    examples_df = labelled_df.filter(
        "lang IS NOT NULL AND text IS NOT NULL"
    ).selectExpr(
        "string(lang) AS lang",
        f"pmod(xxhash64(text), {_CALIBRATION_FOLDS}) = 0 AS held_out",
        "text",
    )
    partial_df = examples_df.mapInArrow(
        _count_ngrams, "lang string, held_out boolean, gram bigint, count bigint"
    )
    counts_df = write_scratch_table(
        partial_df.groupBy("lang", "held_out", "gram").agg(
            F.sum("count").alias("count")
        )
    )

    def calibrate() -> LanguageIdentifier:
        provisional = LanguageIdentifier(
            _estimate_models(counts_df.filter("NOT held_out"), max_ngrams)
        )
        return _calibrate(
            provisional, examples_df.filter("held_out"), false_rejection_rate
        )

    calibrated, models = run_concurrently(
        labelled_df.sparkSession,
        calibrate,
        lambda: _estimate_models(counts_df, max_ngrams),
    )
    return replace(calibrated, models=models)


def identify_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``language``, ``closest_language``, ``confidence`` and ``cross_entropy``, based only on the full text.

    ``closest_language`` has the lowest cross-entropy, in bits per symbol, with ties broken by language name.
    ``confidence`` is its probability among the trained languages. ``language`` equals ``closest_language``,
    or ``und`` if the text is rejected, in which case confidence is below 0.5 and decreases as the fit worsens.
    If the text is null or has no letters, or no languages were trained, both language columns are ``und``,
    confidence is 0 and cross-entropy is null.

    Returns one row per input row, without a shuffle. Very long texts are processed in windows, so they need
    little memory beyond the text itself.
    """

    @arrow_udf(
        "language string, closest_language string, confidence double, cross_entropy double"
    )
    def identify(texts: pa.Array) -> pa.Array:
        return identifier.identify(texts)

    return with_struct_fields(docs, identify("text"))
