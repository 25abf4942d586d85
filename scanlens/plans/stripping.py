"""Copy vulnerability exports without scanner-inferred properties, so importing them cannot overwrite trusted values."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, isnull, when

from scanlens.operators.numbering import renumber_within_groups
from scanlens.plans.workspace import Workspace
from scanlens.session import run_concurrently
from scanlens.sinks.exports import wrap_records_as_exports
from scanlens.sinks.files import stored_name, write_named_files
from scanlens.sinks.snapshots import Snapshot
from scanlens.sources import nessus
from scanlens.sources.estate import Estate
from scanlens.sources.xml_records import FILE_KEY, get_quarantined_rows
from scanlens.storage import write_scratch_table

GUESSED_TAGS = ("host-fqdn", "operating-system")


def _stripped_records(files: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return the stripped ``text`` of valid host records, and the ``problem`` and ``fragment`` of all other rows."""
    error_reason = coalesce("problem", when(isnull("address"), "no_address"))
    records = nessus.read_hosts(files).withColumn("problem", error_reason)
    stripped_record = when(
        isnull("problem"), nessus.without_properties(col("fragment"), tags)
    )
    invalid_fragment = expr("nvl2(problem, fragment, NULL) AS fragment")
    return records.select(
        *FILE_KEY,
        "record_no",
        "problem",
        invalid_fragment,
        inline(array(stripped_record))
    )


def strip_guesses(workspace: Workspace, tags: Sequence[str] = GUESSED_TAGS) -> Snapshot:
    """Publish an importable ``copies`` folder of stripped exports, plus the ``removals`` and ``quarantine`` tables.

    Each ``.nessus`` file with a valid host record gets a well-formed copy with the same timestamp, under its
    ``stored_name``. Valid records are copied verbatim and in order, except that host properties listed in
    ``tags`` are removed.
    """
    draft = workspace.latest("stripped").draft()
    files = workspace.estate.scan_files.filter(nessus.NESSUS.owns_file())
    records = write_scratch_table(_stripped_records(files, tags))
    valid_records = records.filter("problem IS NULL")
    removals = renumber_within_groups(
        valid_records.select("file_name", "record_no", "removed"),
        "file_name",
        "record_no",
    )
    tables = {
        "removals": removals.drop("record_no"),
        "quarantine": get_quarantined_rows(records),
    }
    write_copies = partial(
        write_named_files,
        wrap_records_as_exports(valid_records, files),
        "text",
        draft.folder("copies"),
        "place",
    )
    run_concurrently(workspace.spark, write_copies, partial(draft.write_all, tables))
    return draft.commit()


def describe_copies(snapshot: Snapshot) -> DataFrame:
    """Read the stripped copies and return one row per host record, with remaining and removed property counts."""
    copies = Estate(
        snapshot.spark, locations={"scan_files": snapshot.folder("copies")}
    ).scan_files
    host_columns = ["position", "address", "hostname", "mac", "os_name"]
    return (
        nessus.read_hosts(copies)
        .withColumns(
            {"position": col("record_no").cast("bigint"), "copy": col("file_name")}
        )
        .select("copy", *host_columns, *nessus.element_counts(col("fragment")))
        .join(
            snapshot.table("removals").withColumn("copy", stored_name()),
            ["copy", "position"],
        )
        .select("file_name", *host_columns, "tags", "removed", "items")
    )
