"""Parse port scan exports in Nmap's XML format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from scanlens.functions.text import parse_bounded_int
from scanlens.functions.times import from_epoch
from scanlens.sources.xml_records import (
    ExportFormat,
    explode_and_validate_entries,
    read_records,
)

NMAP = ExportFormat(name="nmap", ending=".xml", root_tag="nmaprun", record_tag="host")

# Every child element is declared as an array so that the first occurrence of a repeated element can be selected.
_ADDRESS_SCHEMA = "address array<struct<_addr string, _addrtype string>>"
_HOST_SCHEMA = f"""
    _endtime string,
    {_ADDRESS_SCHEMA},
    hostnames array<struct<hostname array<struct<_name string>>>>,
    ports array<struct<port array<struct<
        _protocol string,
        _portid string,
        state array<struct<_state string>>,
        service array<struct<_name string, _product string, _version string, _extrainfo string>>
    >>>>
"""


def _first_address(address_types: str) -> Column:
    return expr(
        f"get(filter(record.address, a -> a._addrtype IN ({address_types}) AND a._addr <> ''), 0)._addr"
    )


def parse_ports(files: DataFrame) -> DataFrame:
    """Parse ``.xml`` files into one row per host record and port, plus one row per invalid fragment."""
    end_time = from_epoch(expr(parse_bounded_int("record._endtime")))
    records = read_records(files, NMAP, _HOST_SCHEMA).withColumns(
        {
            "observed_at": coalesce(end_time, "modified_at"),
            "address": _first_address("'ipv4', 'ipv6'"),
            "mac": _first_address("'mac'"),
            "hostname": expr(
                "nullif(get(flatten(array_compact(record.hostnames.hostname)), 0)._name, '')"
            ),
            "entries": expr("flatten(array_compact(record.ports.port))"),
        }
    )
    has_valid_port = f"{parse_bounded_int('entry._portid', 1, 65535)} IS NOT NULL"
    ports = explode_and_validate_entries(
        records,
        ["observed_at", "address", "mac", "hostname"],
        has_valid_port,
        "bad_port",
    )
    service = "get(entry.service, 0)"
    banner_parts = ", ".join(
        f"nullif({service}.{part}, '')"
        for part in ("_product", "_version", "_extrainfo")
    )
    return ports.selectExpr(
        "* EXCEPT (entry)",
        "nullif(entry._protocol, '') AS proto",
        "try_cast(entry._portid AS int) AS port",
        "nullif(get(entry.state, 0)._state, '') AS state",
        f"nullif({service}._name, '') AS service",
        f"IF(entry IS NOT NULL, concat_ws(' ', {banner_parts}), NULL) AS info",
    )


def read_addresses(files: DataFrame) -> DataFrame:
    """Read host records from ``.xml`` files and add their IP ``address``."""
    return read_records(files, NMAP, _HOST_SCHEMA).withColumn(
        "address", _first_address("'ipv4', 'ipv6'")
    )


def scan_targets(files: DataFrame) -> DataFrame:
    """Return each host record's first address, of any type, as a target for a follow-up scan."""
    records = read_records(files, NMAP, _ADDRESS_SCHEMA).filter(
        "problem IS NULL AND size(record.address) > 0"
    )
    return records.selectExpr(
        "file_name", "record_no", "get(record.address, 0)._addr AS target"
    )
