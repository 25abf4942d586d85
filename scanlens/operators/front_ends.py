"""Group saved web pages by title. Pages that share a title are usually one device type and need only one review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    count_distinct,
    expr,
    format_string,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
)

from scanlens.functions.network import DOTTED_QUAD, url_host, url_port, url_scheme
from scanlens.functions.text import ascii_lower, null_if_empty
from scanlens.operators.joins import join_aggregate

_ENDPOINT_KEY = ["scheme", "address", "port"]
_PAGE_NAME_PATTERN = rf"\A(https?)\.({DOTTED_QUAD})\.([0-9]{{1,5}})\."
# Match only the first title tag, so a page with many unclosed tags is still scanned in linear time.
_TITLE_PATTERN = r"(?is)\A(?>.*?<title(?=[\s>]))[^>]*+>(.*?)</title>"


def page_title(body: Column | str) -> Column:
    """Extract the first title, collapsing whitespace without decoding entities. Return null if blank or missing."""
    return null_if_empty(
        trim(regexp_replace(regexp_extract(body, _TITLE_PATTERN, 1), r"\s+", " "))
    )


def describe_pages(
    pages: DataFrame, captures: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Return each page's endpoint (parsed from its file name), ``title``, HTTP status and host OS label.

    The status comes from the endpoint's latest front-page capture, and the label from the address's lowest-id host.
    Titles are extracted before the joins to avoid shuffling page bodies.
    """
    basename = substring_index("file_name", "/", -1)
    scheme, address, port = (
        null_if_empty(regexp_extract(basename, _PAGE_NAME_PATTERN, group))
        for group in (1, 2, 3)
    )
    page_titles = pages.select(
        "file_name", scheme, address, port.cast("int"), page_title("body")
    )
    endpoint_columns = (
        extract("url").alias(name)
        for extract, name in zip((url_scheme, url_host, url_port), _ENDPOINT_KEY)
    )
    statuses = (
        captures.filter("capture_round = 1")
        .groupBy(*endpoint_columns)
        .agg(
            expr(
                "max(struct(captured_at, id, response_code)).response_code AS response_code"
            )
        )
        .dropna(subset=_ENDPOINT_KEY)
    )
    labels = (
        hosts.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(min_by("os_name", "id").alias("os_name"))
    )
    with_status = join_aggregate(
        page_titles.toDF("file_name", *_ENDPOINT_KEY, "title"),
        statuses,
        _ENDPOINT_KEY,
        "left",
    )
    return join_aggregate(with_status, labels, ["address"], "left")


def with_title_groups(page_metadata: DataFrame) -> DataFrame:
    """Add ``title_group`` (ASCII-lowercased title) and its ``group_pages`` and distinct ``group_addresses`` counts."""
    grouped_pages = page_metadata.withColumn("title_group", ascii_lower("title"))
    count_exprs = count("*").alias("group_pages"), count_distinct("address").alias(
        "group_addresses"
    )
    return join_aggregate(
        grouped_pages,
        grouped_pages.groupBy("title_group").agg(*count_exprs),
        ["title_group"],
    )


def review_lines(grouped_pages: DataFrame) -> DataFrame:
    """Format one ``line`` per page, plus a heading row with a null ``file_name`` for each group."""
    display_columns = (
        expr(f"nvl(string({name}), '-')")
        for name in ("file_name", *_ENDPOINT_KEY, "response_code", "os_name")
    )
    heading = format_string(
        "== %s: %d pages, %d addresses ==", "title", "group_pages", "group_addresses"
    )
    groups = grouped_pages.groupBy("title_group", "group_pages", "group_addresses")
    headings = groups.agg(
        coalesce(F.min("title"), lit("(no title)")).alias("title")
    ).withColumn("line", heading)
    return grouped_pages.withColumn(
        "line", concat_ws("\t", *display_columns)
    ).unionByName(headings, allowMissingColumns=True)
