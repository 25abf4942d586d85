"""Split XML exports into host records and parse each record independently.

A file is either one row or several *parts* split on record boundaries. Each part has its ``offset`` in the
decoded file, a ``records_before`` count and an ``is_last`` flag. Results do not depend on where a file
is split.

Records are repartitioned before parsing, so one very large export does not cause a straggler task,
and a malformed record or truncated file loses only the affected fragment.

Parsed rows have ``problem`` and ``fragment`` columns. Both are null on valid rows; on invalid rows they
hold the error code and the offending text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    contains,
    endswith,
    exists,
    explode,
    expr,
    from_xml,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    substring_index,
    when,
)

from scanlens.operators.partitioning import core_count_if_underutilized

FILE_KEY = ["file_name", "modified_at"]

_CDATA = r"<!\[CDATA\[.*?(?:\]\]>|\z)"
_COMMENT = r"<!--.*?(?:-->|\z)"
_ATTRIBUTES = r"""(?:[^<>"'/]++|"[^"<]*+"|'[^'<]*+')*+"""
_PADDING = r"(?:\s++|<!--.*?-->|<\?(?!xml\s).*?\?>)*+"
_DOCTYPE = r"(?:<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*+)?>)?+"
_PARSER_OPTIONS = {"columnNameOfCorruptRecord": "_malformed"}
_RECORD_KEY = ("file_name", "record_no")


@dataclass(frozen=True)
class ExportFormat:
    """An XML export format: its file extension, root tag, host record tag and any wrapper tags between the two."""

    name: str
    ending: str
    root_tag: str
    record_tag: str
    wrapper_tags: tuple[str, ...] = ()

    @property
    def end_tag(self) -> str:
        return f"</{self.record_tag}>"

    def owns_file(self) -> Column:
        return endswith("file_name", lit(self.ending))


def as_parts(files: DataFrame) -> DataFrame:
    """Convert each whole file to a single part. Input that is already split into parts is returned unchanged."""
    if "is_last" in files.columns:
        return files
    return files.selectExpr(
        *FILE_KEY, "body", "0L AS offset", "0 AS records_before", "true AS is_last"
    )


def reassemble_files(parts: DataFrame) -> DataFrame:
    """Return one row per file, with its parts concatenated in offset order as binary ``content``."""
    content = expr(
        "binary(array_join(sort_array(collect_set(struct(offset, body))).body, ''))"
    )
    return (
        parts.filter("body IS NOT NULL")
        .groupBy(*FILE_KEY)
        .agg(content.alias("content"))
    )


def _element_content_pattern(tag: str) -> str:
    """Build a regex that matches everything up to the next start or end tag named ``tag``."""
    return rf"(?:[^<]++|{_CDATA}|{_COMMENT}|<(?!/?{tag}[\s/>]))*+"


def _extract_elements(tag: str) -> Column:
    """Extract the ``tag`` elements from ``body``. An unclosed element extends to the start of the next one.

    Ignores an element truncated by the end of the file, and matches inside CDATA sections or comments.
    """
    element_pattern = rf"<{tag}(?=[\s/>])(?:{_ATTRIBUTES}/>|{_element_content_pattern(tag)}(?:</{tag}\s*+>|(?!\z)))"
    return array_remove(
        regexp_extract_all(
            "body", lit(f"(?s){_CDATA}|{_COMMENT}|({element_pattern})"), 1
        ),
        "",
    )


def split_on_elements(xml: Column, tag: str) -> Column:
    """Split ``xml`` losslessly into its closed ``tag`` elements and the text between them, in document order."""
    element_pattern = rf"<{tag}(?=[\s/>])(?:{_ATTRIBUTES}/>|{_element_content_pattern(tag)}</{tag}\s*+>)"
    return regexp_extract_all(
        xml,
        lit(
            rf"(?s){element_pattern}|<(?=/?{tag}[\s/>])|{_element_content_pattern(tag)}"
        ),
        0,
    )


def start_tags(*tags: str) -> Column:
    """Extract the start tags with the given names from ``body``, including their attributes."""
    start_tag_pattern = rf"<(?:{'|'.join(tags)})\s{_ATTRIBUTES}>"
    return regexp_extract_all(
        "body", lit(f"(?s){_CDATA}|{_COMMENT}|({start_tag_pattern})"), 1
    )


def is_element(xml: Column, tag: str) -> Column:
    return xml.rlike(rf"\A<{tag}[\s/>]")


def ends_in_comment_or_cdata() -> Column:
    """Check whether ``body`` ends inside a comment or CDATA section, where a trailing tag is only text."""
    return contains("body", lit("<!")) & regexp_replace(
        "body", f"(?s){_CDATA}|{_COMMENT}", "!"
    ).endswith("!")


def _is_closed(element: Column | str, tag: str) -> Column:
    has_end_tag = rlike(substring_index(element, "<", -1), lit(rf"\A/{tag}\s*>\z"))
    return has_end_tag | rlike(element, lit(rf"\A<{tag}{_ATTRIBUTES}/>\z"))


def count_records(export: ExportFormat) -> Column:
    """Count the host elements in ``body``, including unclosed ones."""
    return size(_extract_elements(export.record_tag))


def closed_records(export: ExportFormat) -> Column:
    """Extract the closed host elements from ``body``."""
    return F.filter(
        _extract_elements(export.record_tag),
        lambda element: _is_closed(element, export.record_tag),
    )


def outline(export: ExportFormat) -> Column:
    """Return ``body`` with its closed host elements emptied and consecutive runs of them collapsed to at most two.

    A file is well-formed if both those elements and the concatenated outlines of its parts are well-formed.
    """
    tag = export.record_tag
    preserved_pattern = rf"{_CDATA}|{_COMMENT}|<{tag}(?=[\s/]){_ATTRIBUTES}/>"
    closed_pattern = (
        rf"(<{tag})(?=[\s/>]){_element_content_pattern(tag)}<(/){tag}\s*+(>)"
    )
    stripped_body = regexp_replace(
        "body", f"(?s)({preserved_pattern})|{closed_pattern}", "$1$2$3$4"
    )
    return regexp_replace(stripped_body, rf"(?:<{tag}/>\s*+){{3,}}+", f"<{tag}/>" * 2)


def is_well_formed(xml: Column) -> Column:
    """Check whether ``xml`` is a single well-formed XML document."""
    prolog_pattern = rf"(?s)\A\x{{FEFF}}?(?:<\?xml\s.*?\?>)?+{_PADDING}{_DOCTYPE}"
    # The parser stops at the end of the root element. A wrapper element makes it read trailing content too.
    wrapped = concat(
        regexp_replace(xml, prolog_pattern, "<whole-file>"), lit("</whole-file>")
    )
    options = {**_PARSER_OPTIONS, "wildcardColName": "roots", "valueTag": "stray_text"}
    parsed = from_xml(
        wrapped, "roots array<string>, stray_text string, _malformed string", options
    )
    return exists(
        array(parsed),
        lambda doc: doc["_malformed"].isNull()
        & doc["stray_text"].isNull()
        & (size(doc["roots"]) == 1),
    )


def read_records(files: DataFrame, export: ExportFormat, schema: str) -> DataFrame:
    """Return one row per host element in the export's files, parsed into ``record`` using ``schema``.

    A file that is unreadable or does not end with the root element's end tag yields an extra row with
    ``record_no`` 0.
    """
    tail = make_valid_utf8(
        substring_index(coalesce("body", lit("")), export.end_tag, -1)
    )
    invalid_tail = when(
        col("is_last") & ~tail.rlike(rf"(?s)</{export.root_tag}\s*>{_PADDING}\z"), tail
    )
    fragments = concat(
        array(invalid_tail), coalesce(_extract_elements(export.record_tag), array())
    )
    raw_records = (
        as_parts(files.filter(export.owns_file()))
        .withColumn("unread", isnull("body"))
        .select(
            *FILE_KEY,
            "unread",
            "records_before",
            posexplode(fragments).alias("place", "fragment"),
        )
        .filter("fragment IS NOT NULL")
        .selectExpr(
            *FILE_KEY,
            "unread",
            "IF(place = 0, 0, records_before + place) AS record_no",
            "fragment",
        )
    )
    num_cores = core_count_if_underutilized(files)
    raw_records = (
        raw_records.repartition(num_cores, *_RECORD_KEY)
        if num_cores
        else raw_records.repartition(*_RECORD_KEY)
    )
    # Strip comments first: the parser drops the text before a comment in an element that has attributes.
    without_comments = when(
        contains("fragment", lit("<!--")),
        regexp_replace("fragment", f"(?s)({_CDATA})|{_COMMENT}", "$1"),
    ).otherwise(col("fragment"))
    record = from_xml(without_comments, f"{schema}, _malformed string", _PARSER_OPTIONS)
    problem = expr(
        """CASE WHEN unread THEN 'unreadable' WHEN record_no = 0 THEN 'broken_end'
        WHEN record._malformed IS NOT NULL THEN 'malformed' END"""
    )
    # Use a generator so the parse runs once; with a plain projection, every downstream filter would repeat it.
    return raw_records.withColumn("record", explode(array(record))).withColumn(
        "problem", problem
    )


def explode_and_validate_entries(
    records: DataFrame, host_columns: list[str], is_valid: str, error_code: str
) -> DataFrame:
    """Explode each record's ``entries`` array and validate each entry with the SQL condition ``is_valid``.

    Every record with an address yields a valid row with ``entry_no`` 0, whose ``entry`` is null if no entry is valid.
    Each record without an address and each invalid entry yields a row with ``problem`` set.
    """
    passthrough_columns = [*_RECORD_KEY, *host_columns]
    return (
        records.withColumn(
            "problem",
            expr("coalesce(problem, IF(address IS NULL, 'no_address', NULL))"),
        )
        .withColumn(
            "entries", expr("IF(problem IS NULL, coalesce(entries, array()), array())")
        )
        .selectExpr(
            *passthrough_columns,
            "problem",
            "IF(problem IS NULL, NULL, fragment) AS fragment",
            f"filter(entries, entry -> {is_valid}) AS usable",
            f"filter(entries, entry -> NOT ({is_valid})) AS unusable",
        )
        .selectExpr(
            *passthrough_columns,
            "problem",
            "fragment",
            "greatest(size(usable), 1) AS first_unusable",
            "posexplode(concat(IF(size(usable) = 0, array(NULL), usable), unusable)) AS (entry_no, entry)",
        )
        .selectExpr(
            *passthrough_columns,
            "entry_no",
            "entry",
            f"IF(entry_no < first_unusable, problem, '{error_code}') AS problem",
            "IF(entry_no < first_unusable, fragment, to_json(entry)) AS fragment",
        )
    )


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("problem IS NULL").drop("problem", "fragment")


def get_quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("problem IS NOT NULL").select(
        "file_name", "record_no", "problem", "fragment"
    )
