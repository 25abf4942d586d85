"""Saved web pages. A page's source addresses are derived from its file name, never from its content."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from scanlens.functions.network import addresses_from_file_name


def page_addresses(pages: DataFrame) -> DataFrame:
    """Return one row per address in a page's file name, with its 1-based position and the page length."""
    page_lengths = pages.selectExpr(
        "file_name", "CAST(length(body) AS bigint) AS chars"
    )
    return page_lengths.select(
        "*", posexplode(addresses_from_file_name()).alias("place", "address")
    ).selectExpr("file_name", "place + 1 AS position", "address", "chars")
