"""Input table schemas and sentinel values."""

SCHEMAS = {
    "hosts": (
        "id bigint, address string, name string, mac string, os_name string, os_flavor string, "
        "purpose string, info string, comments string, observed_at timestamp"
    ),
    "services": (
        "id bigint, host_id bigint, port int, proto string, name string, state string, info string, "
        "observed_at timestamp"
    ),
    "vulns": "id bigint, host_id bigint, service_id bigint, name string, info string, observed_at timestamp",
    "refs": "id bigint, name string",
    "vulns_refs": "vuln_id bigint, ref_id bigint",
    "scan_files": "file_name string, modified_at timestamp, body string",
    "rule_files": "file_name string, kind string, body string",
    "page_sources": "file_name string, body string",
    "web_results": "id bigint, url string, response_code int, capture_round int, captured_at timestamp",
    "scans": (
        "id bigint, name string, status string, folder_id bigint, report_time bigint, scan_start bigint, "
        "scan_end bigint"
    ),
    "folders": "id bigint, name string, type string",
    "scanner_docs": "scan_id bigint, kind string, saved_at timestamp, body string",
}

# Sentinel in hosts.os_name for an unclassified host. Distinct from a null label.
UNKNOWN_OS = "Unknown"
# SQL predicate for hosts whose operating system is known.
IS_LABELLED = "coalesce(os_name <> '' AND os_name NOT RLIKE '(?i)unknown', false)"

# Sentinels in services.info: banner not yet requested, and requested with no response. Null is neither.
BANNER_PENDING = ""
BANNER_UNANSWERED = " "

# For a scanner plugin, refs.name is this prefix followed by the plugin ID.
PLUGIN_REF_PREFIX = "NSS-"


def column_types(table: str) -> dict[str, str]:
    """Map a table's column names to their SQL types, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(", "))
