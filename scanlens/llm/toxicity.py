"""Toxicity severity scoring with cumulative-link ordinal regression.

A text's score is the sum of the weights of the words and word prefixes it contains,
and P(grade <= g) = logistic(threshold of g - score). All grades share the weights and differ only in
their ordered thresholds. Features are binary per text, so a long benign text cannot dilute an insult.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    expr,
    sqrt,
    xxhash64,
)

from scanlens.llm.frames import with_struct_fields
from scanlens.llm.hashing import SortedHashIndex, ranges
from scanlens.llm.tokens import text_chunks, word_windows
from scanlens.storage import write_scratch_table

# Prefix features let a weight generalize to other inflections of a word.
STEM_LETTERS = (4, 6)
# Midpoint between non-toxic and the mildest toxic grade.
MAX_SEVERITY = 0.5

_CHUNKS_PER_PARTIAL_COUNT = 32
# The low bits of a feature hash are reserved for the text's index within its chunk.
_TEXT_BITS = np.uint64((1 << 20) - 1)
_EXAMPLES_PER_BLOCK = 1000
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-3


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _extract_features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every feature occurrence, one window at a time."""
    for first_text_index, _, words in word_windows(texts):
        hash_arrays = [
            words.hashes(prefix_length) for prefix_length in (None, *STEM_LETTERS)
        ]
        yield np.tile(first_text_index + words.owner, len(hash_arrays)), np.concatenate(
            hash_arrays
        ) & ~_TEXT_BITS


def _distinct_features_per_text(texts: list[str]) -> np.ndarray:
    """Return feature hashes, deduplicated within each text."""
    window_keys = [
        pc.unique(hashes | text_indices.view(np.uint64))
        for text_indices, hashes in _extract_features(texts)
    ]
    return (
        window_keys[0]
        if len(window_keys) == 1
        else pc.unique(pa.chunked_array(window_keys))
    ).to_numpy() & ~_TEXT_BITS


def _known_features(
    texts: list[str], vocabulary: SortedHashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs for in-vocabulary features."""
    packed_pairs = np.zeros(0, np.int64)
    for text_indices, hashes in _extract_features(texts):
        matches, feature_indices = vocabulary.find(hashes)
        packed_pairs = np.union1d(
            packed_pairs, text_indices[matches] << 32 | feature_indices
        )
    return np.divmod(packed_pairs, 1 << 32)


@dataclass(frozen=True)
class SeverityModel:
    """Fitted model: ``vocabulary`` maps features to indices in ``weights``; ``thresholds`` separate the ``grades``."""

    vocabulary: SortedHashIndex
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        scores = []
        for chunk in text_chunks(texts):
            text_indices, feature_indices = _known_features(chunk, self.vocabulary)
            scores.append(
                np.bincount(text_indices, self.weights[feature_indices], len(chunk))
            )
        cumulative_probabilities = _logistic(
            self.thresholds - np.concatenate(scores)[:, None]
        )
        probabilities = np.diff(
            cumulative_probabilities, axis=1, prepend=0.0, append=1.0
        )
        columns = {
            "severity": probabilities @ self.grades,
            "grade": self.grades[probabilities.argmax(axis=1)],
        }
        return pa.record_batch(columns).to_struct_array()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per feature and grade."""
    for batch in batches:
        for grade in batch["grade"].unique():
            grade_texts = batch["text"].filter(pc.equal(batch["grade"], grade))
            for chunks in batched(text_chunks(grade_texts), _CHUNKS_PER_PARTIAL_COUNT):
                features, text_counts = np.unique(
                    np.concatenate(list(map(_distinct_features_per_text, chunks))),
                    return_counts=True,
                )
                grades = pa.repeat(grade, len(text_counts))
                yield pa.record_batch(
                    {
                        "feature": features.view(np.int64),
                        "grade": grades,
                        "texts": text_counts,
                    }
                )


def _select_features(
    examples: DataFrame, counts_by_grade: dict[int, int]
) -> np.ndarray:
    """Select features that shift the rate of texts above any threshold by over two standard errors, strongest first."""
    text_count, shifts = F.sum("texts"), []
    for threshold in sorted(counts_by_grade)[:-1]:
        base_rate = sum(
            n for grade, n in counts_by_grade.items() if grade > threshold
        ) / sum(counts_by_grade.values())
        feature_rate = expr(f"sum(IF(grade > {threshold}, texts, 0))") / text_count
        shifts.append(
            F.abs(feature_rate - base_rate)
            - 2 * sqrt(base_rate * (1 - base_rate) / text_count)
        )
    partial_counts = examples.mapInArrow(
        _count_features, "feature bigint, grade int, texts bigint"
    )
    totals = partial_counts.groupBy("feature").agg(
        text_count.alias("texts"), array_max(array(*shifts)).alias("shift")
    )
    significant = (
        totals.filter("texts > 1 AND shift > 0").select("feature", "shift").toArrow()
    )
    return (
        significant.sort_by([("shift", "descending"), ("feature", "ascending")])[
            "feature"
        ]
        .to_numpy()
        .view(np.uint64)
    )


class _OrdinalRegressionSolver:
    """Minimises the negative log-likelihood plus an L1 penalty by cyclic coordinate descent.

    Each step is a Newton step within a trust region, as in Genkin, Lewis and Madigan (2007).
    """

    def __init__(
        self,
        blocks: list[pa.ListArray],
        n_features: int,
        levels: np.ndarray,
        penalty: float,
    ):
        """Set up the solver from ``blocks``, which hold one list of feature indices per example, in order."""
        self._blocks = blocks
        self._levels = levels
        self._penalty = penalty
        counts = sum(
            np.bincount(features, minlength=n_features)
            for _, features in self._entries()
        )
        rows_by_feature = np.empty(counts.sum(), np.int32)
        write_offsets = np.cumsum(counts) - counts
        for rows, features in self._entries():
            block_counts = np.bincount(features, minlength=n_features)
            rows_by_feature[ranges(write_offsets, block_counts)[1]] = rows[
                np.argsort(features, kind="stable")
            ]
            write_offsets += block_counts
        self._rows_with = np.split(rows_by_feature, write_offsets[:-1])
        self._scores = np.zeros(len(levels))
        self.weights = np.zeros(n_features)
        cumulative_counts = np.cumsum(np.bincount(levels))[:-1]
        # Level k lies between cutpoints k and k + 1.
        self.cuts = np.array(
            [
                -np.inf,
                *np.log(cumulative_counts / (len(levels) - cumulative_counts)),
                np.inf,
            ]
        )

    def _entries(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row and feature indices of the sparse feature matrix, one block at a time."""
        row_offset = 0
        for block in self._blocks:
            yield row_offset + np.repeat(
                np.arange(len(block)), block.value_lengths()
            ), block.flatten().to_numpy()
            row_offset += len(block)

    def _tails(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities of a level above and below each row's observed level."""
        scores = self._scores[rows]
        levels = self._levels[rows]
        return _logistic(scores - self.cuts[levels + 1]), _logistic(
            self.cuts[levels] - scores
        )

    def _move_weight(self, feature: int) -> float:
        rows = self._rows_with[feature]
        weight = self.weights[feature]
        p_higher, p_lower = self._tails(rows)
        curvature = p_higher @ (1 - p_higher) + p_lower @ (1 - p_lower) + self._penalty
        target = weight - (p_higher - p_lower).sum() / curvature
        soft_thresholded = np.sign(target) * max(
            abs(target) - self._penalty / curvature, 0
        )
        step = min(max(soft_thresholded - weight, -1), 1)
        self.weights[feature] += step
        self._scores[rows] += step
        return abs(step)

    def _move_cut(self, cut_index: int) -> float:
        p_higher, _ = self._tails(self._levels == cut_index - 1)
        _, p_lower = self._tails(self._levels == cut_index)
        gaps = np.diff(self.cuts[cut_index - 1 : cut_index + 2])
        gap_terms = 1 / np.expm1(gaps)
        level_counts = np.array([len(p_higher), len(p_lower)])
        gradient = p_lower.sum() - p_higher.sum() + (level_counts * gap_terms) @ [-1, 1]
        curvature = (
            p_higher @ (1 - p_higher)
            + p_lower @ (1 - p_lower)
            + level_counts @ (gap_terms * (1 + gap_terms))
            + self._penalty
        )
        # Clip the step to half the gap to the adjacent cutpoint so the cutpoints stay ordered.
        step = np.clip(-gradient / curvature, -min(1, gaps[0] / 2), min(1, gaps[1] / 2))
        self.cuts[cut_index] += step
        return abs(step)

    def sweep(self) -> float:
        """Update the active weights by descending gradient magnitude, then all cutpoints. Return the largest step."""
        residuals = np.subtract(*self._tails(slice(None)))
        abs_gradients = abs(
            sum(
                np.bincount(features, residuals[rows], len(self.weights))
                for rows, features in self._entries()
            )
        )
        active_set = np.flatnonzero(
            (self.weights != 0) | (abs_gradients > self._penalty)
        )
        steps = [
            self._move_weight(feature)
            for feature in active_set[
                np.argsort(-abs_gradients[active_set], kind="stable")
            ]
        ]
        return max([0, *steps, *map(self._move_cut, range(1, len(self.cuts) - 1))])


def _fit(
    n_features: int, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit the model to a sample's ``grade`` and ``features`` columns and yield its parameters as a single row."""
    sample = pa.Table.from_batches(list(batches))
    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    blocks = [block["features"] for block in sample.to_batches(_EXAMPLES_PER_BLOCK)]
    solver = _OrdinalRegressionSolver(blocks, n_features, levels, penalty)
    for _ in range(_MAX_ITERATIONS):
        if solver.sweep() < _CONVERGENCE_TOLERANCE:
            break
    nonzero_indices = np.flatnonzero(solver.weights)
    model = {
        "used": nonzero_indices,
        "weights": solver.weights[nonzero_indices],
        "thresholds": solver.cuts[1:-1],
        "grades": grades,
    }
    yield pa.record_batch({name: pa.array([values]) for name, values in model.items()})


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    penalty: float = 0.25,
) -> SeverityModel:
    """Train the model on the documents listed in ``labels`` (``doc_id``, integer ``grade``).

    At most ``max_examples`` labels are sampled by a hash of their ID. Distributed feature selection scans the
    full texts and keeps every informative feature. A single task then fits the model on the feature indices.
    ``penalty`` is the L1 regularization strength; it must be positive and drives most weights to zero.

    Labels with a null ID or grade, or no matching document, are ignored. Duplicate IDs use the highest grade.
    If there is only one distinct grade, the model always predicts it; if there are none, it predicts 0.
    """
    deduplicated_labels = (
        labels.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    sample = write_scratch_table(
        deduplicated_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    counts_by_grade = dict(examples.groupBy("grade").count().collect()) or {0: 0}
    if len(counts_by_grade) == 1:
        empty_vocabulary = SortedHashIndex(np.zeros(0, np.uint64), np.arange(0))
        return SeverityModel(
            empty_vocabulary,
            np.zeros(0),
            np.zeros(0),
            np.array(list(counts_by_grade), np.int32),
        )
    hashes = _select_features(examples.drop("doc_id"), counts_by_grade)
    vocabulary = SortedHashIndex(hashes, np.arange(len(hashes)))

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        feature_lists = []
        for chunk in text_chunks(texts):
            text_indices, feature_indices = _known_features(chunk, vocabulary)
            offsets = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
            feature_lists.append(
                pa.ListArray.from_arrays(
                    offsets.astype(np.int32), feature_indices.astype(np.int32)
                )
            )
        return pa.concat_arrays(feature_lists)

    # Deduplicate to one row per label so duplicate documents cannot push the sample past max_examples.
    encoded = examples.select("doc_id", "grade", encode("text").alias("features"))
    training_data = write_scratch_table(
        encoded.groupBy("doc_id", "grade").agg(F.max("features").alias("features"))
    )
    schema = "used array<bigint>, weights array<double>, thresholds array<double>, grades array<int>"
    fitted = (
        training_data.coalesce(1)
        .sortWithinPartitions("doc_id")
        .mapInArrow(partial(_fit, len(hashes), penalty), schema)
    )
    nonzero_indices, *parameters = (
        column[0].values.to_numpy() for column in fitted.toArrow().columns
    )
    return SeverityModel(
        SortedHashIndex(hashes[nonzero_indices], np.arange(len(nonzero_indices))),
        *parameters,
    )


def _prediction(model: SeverityModel) -> Column:
    @arrow_udf("severity double, grade int")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict("text")


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity``, the expected grade of the full text, and ``grade``, the most likely one (the lower on ties).

    Null or empty text is scored as having no known features. Each input row produces one output row, with no shuffle.
    Very long texts are processed in windows and need little memory beyond the text itself.
    """
    return with_struct_fields(docs, _prediction(model))


def drop_toxic(
    docs: DataFrame, model: SeverityModel, max_severity: float = MAX_SEVERITY
) -> DataFrame:
    """Keep rows whose expected grade (see ``score_severity``) is at most ``max_severity``, without modifying them."""
    return docs.filter(_prediction(model)["severity"] <= max_severity)
