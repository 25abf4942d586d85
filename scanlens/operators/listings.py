"""Filtered listings of hosts, services and findings, for browsing and for export.

Listings are unsorted and untruncated. ``show`` adds row numbers and formats values for display. Filters
that are ``None`` or empty are ignored. Searches are case-insensitive; ``%`` matches any text and ``_`` one character.

Multiple named requests, each a dict of filters, are evaluated in a single scan: the ``requests`` column
lists the names of the requests that each row matches.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    lit,
    when,
)

from scanlens.functions import patterns
from scanlens.functions.network import address_order
from scanlens.functions.text import format_for_display
from scanlens.inventory import Inventory
from scanlens.operators.joins import union_all
from scanlens.operators.numbering import with_position
from scanlens.schemas import UNKNOWN_OS
from scanlens.storage import write_scratch_table

Requests = dict[str, dict]

UNFILTERED_REQUESTS: Requests = {"all": {}}


@dataclass(frozen=True)
class View:
    """Display settings for a listing: sort order, columns and per-column ``format_for_display`` arguments.

    ``descending`` applies only to the first sort key. Nulls always sort last.
    """

    order: tuple[str, ...]
    columns: tuple[str, ...]
    display: dict[str, dict] = field(default_factory=dict)
    descending: bool = False

    def sort_key(self) -> list[Column]:
        first, *others = self.order
        return [
            (desc_nulls_last if self.descending else asc_nulls_last)(first),
            *map(asc_nulls_last, others),
        ]

    def sorted_by(self, column: str, descending: bool = False) -> "View":
        """Return a copy sorted by the displayed value of ``column``. The existing sort keys break ties."""
        if column not in self.columns:
            raise ValueError(
                f"Cannot sort by {column}; choose one of {', '.join(self.columns)}."
            )
        key = "address_order" if column == "address" else column
        return replace(
            self, order=tuple(dict.fromkeys([key, *self.order])), descending=descending
        )

    def shown(self, listing: DataFrame, *extra_columns: str) -> DataFrame:
        """Select ``extra_columns``, the sort keys and the view's columns, formatted for display."""
        formatted = listing.withColumns(
            {
                column: format_for_display(column, **options)
                for column, options in self.display.items()
            }
        )
        return formatted.select(
            *dict.fromkeys([*extra_columns, *self.order, *self.columns])
        )


HOST_VIEW = View(
    order=("address_order", "host_id"),
    columns=(
        "host_id",
        "address",
        "hostname",
        "os_name",
        "os_flavor",
        "purpose",
        "mac",
        "open_services",
    ),
    display={
        "hostname": {},
        "os_name": {"missing": UNKNOWN_OS},
        "os_flavor": {},
        "purpose": {},
        "mac": {},
    },
)
SERVICE_VIEW = View(
    order=("address_order", "port", "service_id"),
    columns=("service_id", "address", "port", "proto", "service", "state", "banner"),
    display={"service": {}, "banner": {"width": 100}},
)
FINDING_VIEW = View(
    order=("address_order", "vuln_name", "vuln_id"),
    columns=("vuln_id", "address", "hostname", "port", "vuln_name", "refs", "info"),
    display={"info": {"width": 80}},
)


def _equality_filter(**values: str | None) -> Column:
    return reduce(
        operator.and_,
        (col(column) == value for column, value in values.items() if value),
        lit(True),
    )


def _found(search: str | None, columns: Sequence[str]) -> Column:
    return expr(patterns.search(columns, search)) if search else lit(True)


def filter_by_requests(rows: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Keep rows that match any named predicate, listing the matching names in ``requests``."""
    matched_names = array_compact(
        array(*(when(predicate, name) for name, predicate in predicates.items()))
    )
    return rows.filter(reduce(operator.or_, predicates.values())).withColumn(
        "requests", matched_names
    )


def _sortable_hosts(hosts: DataFrame) -> DataFrame:
    renamed = hosts.withColumnsRenamed({"id": "host_id", "name": "hostname"})
    return renamed.withColumn("address_order", address_order("address"))


def _select_with_hosts(
    rows: DataFrame,
    hosts: DataFrame,
    requests: dict[str, tuple[Column, str | None]],
    search_columns: list[str],
) -> DataFrame:
    """Join rows to hosts and filter by request: a predicate plus a search over the address and ``search_columns``."""

    def build_prefilter(predicate: Column, search: str | None) -> Column:
        # Most searches match no address, in which case rows can be filtered before the join shuffles them.
        any_address_matches = hosts.select(
            count_if(_found(search, ["address"])) > 0
        ).scalar()
        return (
            predicate & (any_address_matches | _found(search, search_columns))
            if search
            else predicate
        )

    candidates = rows.filter(
        reduce(
            operator.or_, (build_prefilter(*request) for request in requests.values())
        )
    )
    host_lookup = _sortable_hosts(hosts).select(
        "host_id", "address", "hostname", "address_order"
    )
    joined = candidates.join(host_lookup, "host_id")
    predicates = {
        name: predicate & _found(search, ["address", *search_columns])
        for name, (predicate, search) in requests.items()
    }
    return filter_by_requests(joined, predicates)


def host_listing(
    hosts: DataFrame, services: DataFrame, requests: Requests = UNFILTERED_REQUESTS
) -> DataFrame:
    """List hosts with their open service counts.

    Supported filters are ``os_name``, ``purpose`` and a ``search`` over the address and name.
    """

    def build_predicate(
        os_name: str | None = None,
        purpose: str | None = None,
        search: str | None = None,
    ) -> Column:
        return _equality_filter(os_name=os_name, purpose=purpose) & _found(
            search, ["address", "name"]
        )

    counts = (
        services.filter("state = 'open'")
        .groupBy("host_id")
        .agg(count("*").alias("open_services"))
    )
    matched_hosts = filter_by_requests(
        hosts, {name: build_predicate(**filters) for name, filters in requests.items()}
    )
    return (
        _sortable_hosts(matched_hosts)
        .join(counts, "host_id", "left")
        .fillna(0, "open_services")
    )


def parse_port_list(ports: str | None) -> list[int]:
    """Parse a comma-separated list of ports, ignoring non-numeric entries."""
    tokens = [token.strip() for token in (ports or "").split(",")]
    return [int(token) for token in tokens if token.isascii() and token.isdigit()]


def service_listing(
    hosts: DataFrame, services: DataFrame, requests: Requests = UNFILTERED_REQUESTS
) -> DataFrame:
    """List services that have a matching host.

    Supported filters are ``state``, ``proto``, ``name``, comma-separated ``ports`` and a ``search`` over the
    address and banner.
    """

    def parse_request(
        state=None, proto=None, ports=None, name=None, search=None
    ) -> tuple[Column, str | None]:
        predicate = _equality_filter(state=state, proto=proto, name=name)
        port_numbers = parse_port_list(ports)
        return (
            predicate & expr(f"port IN ({', '.join(map(str, port_numbers))})")
            if port_numbers
            else predicate
        ), search

    parsed_requests = {
        name: parse_request(**filters) for name, filters in requests.items()
    }
    matched_services = _select_with_hosts(services, hosts, parsed_requests, ["info"])
    return matched_services.withColumnsRenamed(
        {"id": "service_id", "name": "service", "info": "banner"}
    )


def named_reference_links(refs: DataFrame, vulns_refs: DataFrame) -> DataFrame:
    """Return ``vuln_id`` and ``ref_name`` for every link to a reference with a non-null name."""
    ref_names = refs.filter("name IS NOT NULL").selectExpr(
        "id AS ref_id", "name AS ref_name"
    )
    return vulns_refs.join(ref_names, "ref_id").select("vuln_id", "ref_name")


def finding_references(refs: DataFrame, vulns_refs: DataFrame) -> DataFrame:
    """Aggregate reference names per ``vuln_id`` into a sorted, comma-separated ``refs`` string, one entry per link.

    The array collected for a finding is no larger than the resulting string.
    """
    refs_expr = expr("array_join(sort_array(collect_list(ref_name)), ', ') AS refs")
    return named_reference_links(refs, vulns_refs).groupBy("vuln_id").agg(refs_expr)


def _with_port_and_references(
    findings: DataFrame, inventory: Inventory, is_selection: bool
) -> DataFrame:
    """Add ``port`` and ``refs``. If ``is_selection`` is set, aggregate only the links of the given findings."""
    links = (
        inventory.vulns_refs.join(findings, "vuln_id", "left_semi")
        if is_selection
        else inventory.vulns_refs
    )
    ports = inventory.services.selectExpr("id AS service_id", "port")
    return findings.join(ports, "service_id", "left").join(
        finding_references(inventory.refs, links), "vuln_id", "left"
    )


def finding_listing(
    inventory: Inventory, requests: Requests = UNFILTERED_REQUESTS
) -> DataFrame:
    """List findings that have a matching host, with their port and all their references.

    Supported filters are a ``search`` over the finding's name, text and address, and ``ref``, a search over its
    reference names. Filtered results are materialized so the findings are scanned once for all requests.
    """
    findings = inventory.vulns.withColumnsRenamed(
        {"id": "vuln_id", "name": "vuln_name"}
    )
    if ref_predicates := {
        ref: _found(ref, ["name"])
        for filters in requests.values()
        if (ref := filters.get("ref"))
    }:
        matched_refs = filter_by_requests(inventory.refs, ref_predicates).selectExpr(
            "id AS ref_id", "explode(requests) AS ref"
        )
        matches_by_vuln = (
            inventory.vulns_refs.join(matched_refs, "ref_id")
            .groupBy("vuln_id")
            .agg(collect_set("ref").alias("cited"))
        )
        findings = findings.join(
            write_scratch_table(matches_by_vuln), "vuln_id", "left"
        )

    def parse_request(
        search: str | None = None, ref: str | None = None
    ) -> tuple[Column, str | None]:
        return array_contains("cited", ref) if ref else lit(True), search

    parsed_requests = {
        name: parse_request(**filters) for name, filters in requests.items()
    }
    findings = _select_with_hosts(
        findings, inventory.hosts, parsed_requests, ["vuln_name", "info"]
    )
    is_selection = all(any(filters.values()) for filters in requests.values())
    return _with_port_and_references(
        write_scratch_table(findings) if is_selection else findings,
        inventory,
        is_selection,
    )


def show(listing: DataFrame, view: View) -> DataFrame:
    """Format the view's columns for display and add each row's sorted ``position`` within its ``request``."""
    rows = view.shown(listing.withColumn("request", explode("requests")), "request")
    return with_position(rows, view.sort_key(), per="request").select(
        "request", "position", *view.columns
    )


def copy_values(listing: DataFrame) -> DataFrame:
    """Return a listing's distinct addresses and, if it has ports, its ports and ``address:port`` pairs."""
    values = ["'address', address"]
    if "port" in listing.columns:
        values += ["'port', CAST(port AS string)", "'endpoint', address || ':' || port"]
    unpivoted = listing.selectExpr(
        f"stack({len(values)}, {', '.join(values)}) AS (kind, value)"
    )
    return unpivoted.filter("value IS NOT NULL").distinct()


def facet_values(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Return the sorted filter menu values for operating system, purpose and service name."""
    values = hosts.selectExpr(
        "stack(2, 'os_name', os_name, 'purpose', purpose) AS (facet, value)"
    ).unionByName(services.selectExpr("'service' AS facet", "name AS value"))
    return with_position(
        values.filter("value <> ''").distinct(), ["value"], per="facet"
    )


def host_detail(inventory: Inventory, host_id: int | None) -> DataFrame:
    """Return a host, its services ordered by port and its findings ordered by name, tagged by ``kind``."""
    host = inventory.hosts.filter(col("id") == host_id)
    host_row = host.select("address").first()
    host_filter = col("host_id") == (host_id if host_row else None)
    findings = inventory.vulns.filter(host_filter).withColumnRenamed("id", "vuln_id")
    items = union_all(
        [
            host.selectExpr("'host' AS kind", "id AS item_id", "name", "info"),
            inventory.services.filter(host_filter).selectExpr(
                "'service' AS kind", "id AS item_id", "port", "name", "state", "info"
            ),
            _with_port_and_references(
                findings, inventory, is_selection=True
            ).selectExpr(
                "'vuln' AS kind", "vuln_id AS item_id", "port", "name", "info", "refs"
            ),
        ]
    )
    name_order = asc_nulls_last(expr("IF(kind = 'vuln', name, NULL)"))
    numbered = with_position(
        items,
        [expr("IF(kind = 'service', port, NULL)"), name_order, "item_id"],
        per="kind",
    )
    address = lit(host_row and host_row.address).cast("string").alias("address")
    return numbered.select(
        "kind", "item_id", "position", address, "port", "name", "state", "info", "refs"
    )
