"""Paginate a listing in sort order without a full sort or copy.

Sampled sort keys give lower and upper bounds for each page. Rows before the lower bound are only counted,
and only rows within the bounds are sorted. Sampling affects how much is sorted, never a page's contents.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from scanlens.functions.literals import constant
from scanlens.operators.listings import View, filter_by_requests
from scanlens.operators.numbering import with_position

PAGE_SIZE = 100

# Listings with fewer rows always use a fixed page size.
_MIN_ROWS_FOR_SHARED_PAGES = 501
# Pages that end within this many rows need no bounds: each task keeps only its top N rows.
_EARLY_ROWS = 10_000
_SAMPLED_KEYS = 8192


@dataclass(frozen=True)
class Page:
    """A 1-based page of a listing; -1 is the last page. ``percent`` sizes it as a percentage of a long listing."""

    number: int = 1
    size: int = PAGE_SIZE
    percent: int | None = None

    def positions(self, total: int) -> tuple[int, int]:
        """Return the page's first and last positions (inclusive) in a listing of ``total`` rows."""
        use_percent = self.percent and total >= _MIN_ROWS_FOR_SHARED_PAGES
        size = math.ceil(total * self.percent / 100) if use_percent else self.size
        number = (
            self.number
            if self.number > 0
            else math.ceil(total / size) + 1 + self.number
        )
        return (number - 1) * size + 1, number * size


class _PageBounds(NamedTuple):
    """A predicate for the rows to sort, the number of rows before them, and the page's first and last positions."""

    holds: Column
    skipped: int
    positions: tuple[int, int]


def _sorts_before(view: View, key: Row) -> Column:
    is_before = lit(False)
    for index in reversed(range(len(view.order))):
        column = col(view.order[index])
        value = key[index]
        column_precedes = (
            column > value if view.descending and index == 0 else column < value
        )
        is_before = coalesce(column_precedes, column.isNotNull()) | (
            column.eqNullSafe(value) & is_before
        )
    return is_before


def _compute_page_bounds(
    rows: DataFrame, view: View, pages: dict[str, Page]
) -> dict[str, _PageBounds]:
    key_hash = xxhash64(*view.order)
    sampled_key = min_by(struct(*view.order), key_hash).alias("key")
    buckets = rows.groupBy(pmod(key_hash, _SAMPLED_KEYS)).agg(
        sampled_key, count("*").alias("n")
    )
    sample = (
        buckets.select("key.*", "n")
        .orderBy(*view.sort_key())
        .limit(_SAMPLED_KEYS)
        .collect()
    )
    total = sum(key.n for key in sample)

    def build_bound_predicate(position: int, direction: int) -> Column:
        """Match rows before the sampled key four standard deviations below or above the estimate for ``position``."""
        quantile = min(max(position / max(total, 1), 0), 1)
        index = round(
            quantile * len(sample)
            + direction * (4 * math.sqrt(quantile * (1 - quantile) * len(sample)) + 8)
        )
        return (
            _sorts_before(view, sample[index])
            if 0 <= index < len(sample)
            else lit(direction > 0)
        )

    positions = {name: page.positions(total) for name, page in pages.items()}
    bound_predicates = {
        name: (build_bound_predicate(first, -1), build_bound_predicate(last, 1))
        for name, (first, last) in positions.items()
    }
    counts = rows.select(
        *(struct(*map(count_if, pair)) for pair in bound_predicates.values())
    ).first()
    page_bounds = {}
    for (name, (before_start, before_end)), (start_offset, end_offset) in zip(
        bound_predicates.items(), counts
    ):
        first, last = positions[name]
        # Drop any bound that falls inside the page because of sampling error.
        if start_offset >= first:
            before_start, start_offset = lit(False), 0
        if end_offset < min(last, total):
            before_end = lit(True)
        page_bounds[name] = _PageBounds(
            ~before_start & before_end, start_offset, positions[name]
        )
    return page_bounds


def paginate(listing: DataFrame, view: View, pages: dict[str, Page]) -> DataFrame:
    """Return the rows of each requested page, formatted by ``view`` and tagged by ``request``."""
    rows = view.shown(listing)
    if all(
        not page.percent and 0 < page.number * page.size <= _EARLY_ROWS
        for page in pages.values()
    ):
        page_bounds = {
            name: _PageBounds(lit(True), 0, page.positions(0))
            for name, page in pages.items()
        }
        rows = rows.orderBy(*view.sort_key()).limit(
            max(page.number * page.size for page in pages.values())
        )
    else:
        page_bounds = _compute_page_bounds(rows, view, pages)
    candidates = filter_by_requests(
        rows, {name: bounds.holds for name, bounds in page_bounds.items()}
    )
    numbered = with_position(
        candidates.withColumn("request", explode("requests")),
        view.sort_key(),
        per="request",
    )
    bounds_by_request = {
        name: {"skipped": start_offset, "ends": positions}
        for name, (_, start_offset, positions) in page_bounds.items()
    }
    page = constant(
        bounds_by_request, "map<string, struct<skipped bigint, ends array<bigint>>>"
    )[col("request")]
    globally_numbered = numbered.withColumn("position", col("position") + page.skipped)
    is_on_page = col("position").between(page.ends[0], page.ends[1])
    return globally_numbered.filter(is_on_page).select(
        "request", "position", *view.columns
    )
