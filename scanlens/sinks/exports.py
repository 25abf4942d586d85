"""Build well-formed scan exports from a subset of the host records in existing exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    contains,
    explode,
    lit,
    printf,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    stack,
    when,
)

from scanlens.sources.exports import per_format
from scanlens.sources.xml_records import FILE_KEY, ExportFormat, start_tags

_NAMESPACE_PATTERN = r"""\sxmlns(?::[^\s=]++)?+\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""


def _extract_namespaces(files: DataFrame) -> DataFrame:
    """Extract each file's namespace declarations from its root and wrapper elements, as records may rely on them."""
    tags = per_format(lambda export: start_tags(export.root_tag, *export.wrapper_tags))
    tag_text = when(contains("body", lit("xmlns")), array_join(tags, ""))
    return (
        files.select(
            "file_name",
            explode(regexp_extract_all(tag_text, lit(_NAMESPACE_PATTERN), 0)).alias(
                "text"
            ),
        )
        .groupBy("file_name", regexp_extract("text", r"xmlns[^\s=]*", 0))
        .agg(F.min("text").alias("text"))
        .groupBy("file_name")
        .agg(array_join(sort_array(collect_list("text")), "").alias("namespaces"))
    )


def _xml_header(export: ExportFormat) -> str:
    wrappers = "".join(f'<{tag} name="copy">\n' for tag in export.wrapper_tags)
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<{export.root_tag}%s>\n{wrappers}'


def _xml_footer(export: ExportFormat) -> str:
    return "".join(
        f"</{tag}>\n" for tag in (*reversed(export.wrapper_tags), export.root_tag)
    )


def wrap_records_as_exports(records: DataFrame, source_files: DataFrame) -> DataFrame:
    """Wrap records from ``source_files`` in an XML header and footer, returning fragments with the sort key ``place``.

    ``records`` must have ``text`` and ``record_no``. Records with null text are dropped, but their file is still
    generated.
    """
    header = printf(per_format(_xml_header), coalesce("namespaces", lit("")))
    headers_and_footers = (
        records.select(*FILE_KEY)
        .distinct()
        .join(_extract_namespaces(source_files), "file_name", "left")
        .select(
            *FILE_KEY,
            stack(lit(2), lit(0), header, lit(2**31 - 1), per_format(_xml_footer)),
        )
    )
    lines = records.filter("text IS NOT NULL").selectExpr(
        *FILE_KEY, "record_no AS place", r"text || '\n' AS text"
    )
    return lines.union(headers_and_footers)
