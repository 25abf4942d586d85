"""Listings, detail views and CSV exports of the stored inventory.

The listing queries process a batch of named requests in one job. Each request is a dict of filters
accepted by the functions in ``scanlens.operators.listings``.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scanlens.operators import listings, paging, summaries
from scanlens.operators.joins import union_all
from scanlens.operators.paging import Page
from scanlens.plans import reports
from scanlens.plans.workspace import Workspace
from scanlens.queries.shared_sql import (
    ADDRESS_ORDER,
    FINDING_REFERENCES,
    FINDING_LISTING,
)
from scanlens.session import run_concurrently
from scanlens.sinks.csv_export import read_csv
from scanlens.sources.estate import Data, Estate

HOST_REQUESTS = {
    "all": {},
    "filtered": {"os_name": "Linux", "purpose": "server"},
    "search": {"search": "CAM-_"},
}
SERVICE_REQUESTS = {
    "web": {"state": "open", "proto": "tcp", "ports": "80, x,443"},
    "ssh": {"name": "ssh", "ports": "x"},
    "search": {"search": "RAW reply"},
}
FINDING_REQUESTS = {
    "text": {"search": "failed"},
    "ref": {"ref": "cve-2091"},
    "both": {"search": "console", "ref": "NSS-91"},
}
PAGE_REQUESTS = {"third": Page(3), "last": Page(-1), "tenth": Page(7, percent=10)}
SORT_REQUESTS = {
    "busiest": {"listing": "hosts", "column": "open_services", "descending": True},
    "addresses": {"listing": "hosts", "column": "address", "descending": True},
    "banners": {"listing": "services", "column": "banner"},
    "ports": {"listing": "findings", "column": "port", "descending": True},
    "references": {"listing": "findings", "column": "refs"},
}

_OPEN_SERVICES = (
    "(SELECT count(*) FROM services s WHERE s.host_id = h.id AND state = 'open')"
)
_SERVICE_LISTING = (
    "(SELECT h.address, s.* FROM services s JOIN hosts h ON h.id = s.host_id)"
)


def _display_text_sql(text: str, width: int) -> str:
    return f"IF(length({text}) > {width}, {text}[:{width}] || '...', coalesce(nullif({text}, ''), '-'))"


def list_hosts(
    spark: SparkSession, data: Data, requests: dict[str, dict] = HOST_REQUESTS
) -> DataFrame:
    """List the hosts for each request with their open service counts, ordered by address."""
    estate = Estate.of(spark, data)
    return listings.show(
        listings.host_listing(estate.hosts, estate.services, requests),
        listings.HOST_VIEW,
    )


LIST_HOSTS_SQL = f"""
SELECT request, row_number() OVER (PARTITION BY request ORDER BY {ADDRESS_ORDER}, id) AS position, id AS host_id,
    address, coalesce(nullif(name, ''), '-') AS hostname, coalesce(nullif(os_name, ''), 'Unknown') AS os_name,
    coalesce(nullif(os_flavor, ''), '-') AS os_flavor, coalesce(nullif(purpose, ''), '-') AS purpose,
    coalesce(nullif(mac, ''), '-') AS mac, {_OPEN_SERVICES} AS open_services
FROM (
    SELECT 'all' AS request, * FROM hosts
    UNION ALL SELECT 'filtered', * FROM hosts WHERE os_name = 'Linux' AND purpose = 'server'
    UNION ALL SELECT 'search', * FROM hosts WHERE address ILIKE '%CAM-_%' OR name ILIKE '%CAM-_%'
) h
"""


def list_services(
    spark: SparkSession, data: Data, requests: dict[str, dict] = SERVICE_REQUESTS
) -> DataFrame:
    """List the services for each request, ordered by address and port."""
    estate = Estate.of(spark, data)
    return listings.show(
        listings.service_listing(estate.hosts, estate.services, requests),
        listings.SERVICE_VIEW,
    )


LIST_SERVICES_SQL = f"""
WITH listing AS {_SERVICE_LISTING}
SELECT request, row_number() OVER (PARTITION BY request ORDER BY {ADDRESS_ORDER}, port, id) AS position,
    id AS service_id, address, port, proto, coalesce(nullif(name, ''), '-') AS service, state,
    {_display_text_sql("info", 100)} AS banner
FROM (
    SELECT 'web' AS request, * FROM listing WHERE state = 'open' AND proto = 'tcp' AND port IN (80, 443)
    UNION ALL SELECT 'ssh', * FROM listing WHERE name = 'ssh'
    UNION ALL SELECT 'search', * FROM listing WHERE address ILIKE '%RAW reply%' OR info ILIKE '%RAW reply%'
)
"""


def list_vulns(
    spark: SparkSession, data: Data, requests: dict[str, dict] = FINDING_REQUESTS
) -> DataFrame:
    """List the findings for each request with their host, port and references, ordered by address and name."""
    inventory = Estate.of(spark, data).inventory
    return listings.show(
        listings.finding_listing(inventory, requests), listings.FINDING_VIEW
    )


def _finding_filter_sql(search: str | None = None, ref: str | None = None) -> str:
    search_predicate = " OR ".join(
        f"{column} ILIKE '%{search}%'" for column in ("vuln_name", "info", "address")
    )
    predicates = [f"({search_predicate})"] if search else []
    predicates += (
        [
            f"vuln_id IN (SELECT vuln_id FROM {FINDING_REFERENCES} WHERE ref_name ILIKE '%{ref}%')"
        ]
        if ref
        else []
    )
    return " AND ".join(predicates)


LIST_VULNS_SQL = f"""
WITH listing AS MATERIALIZED {FINDING_LISTING}
SELECT request,
    row_number() OVER (PARTITION BY request ORDER BY {ADDRESS_ORDER}, vuln_name NULLS LAST, vuln_id) AS position,
    vuln_id, address, hostname, port, vuln_name, refs, {_display_text_sql("info", 80)} AS info
FROM (
    SELECT 'text' AS request, * FROM listing WHERE {_finding_filter_sql(search="failed")}
    UNION ALL SELECT 'ref', * FROM listing WHERE {_finding_filter_sql(ref="cve-2091")}
    UNION ALL SELECT 'both', * FROM listing WHERE {_finding_filter_sql(search="console", ref="NSS-91")}
)
"""


def paginate_services(
    spark: SparkSession, data: Data, pages: dict[str, Page] = PAGE_REQUESTS
) -> DataFrame:
    """Return the requested pages of the full service listing, sized by row count or percentage of all rows."""
    estate = Estate.of(spark, data)
    view = listings.View(
        listings.SERVICE_VIEW.order, ("service_id", "address", "port", "proto")
    )
    return paging.paginate(
        listings.service_listing(estate.hosts, estate.services), view, pages
    )


PAGINATE_SERVICES_SQL = f"""
WITH listing AS (
    SELECT row_number() OVER (ORDER BY {ADDRESS_ORDER}, port, id) AS position, id AS service_id, address, port, proto,
        count(*) OVER () AS total
    FROM {_SERVICE_LISTING}
)
SELECT * EXCLUDE (total) FROM (
    SELECT 'third' AS request, * FROM listing WHERE (position - 1) // 100 = 2
    UNION ALL SELECT 'last', * FROM listing WHERE (position - 1) // 100 = (total - 1) // 100
    UNION ALL SELECT 'tenth', * FROM listing WHERE (position - 1) // IF(total > 500, (total + 9) // 10, 100) = 6
)
"""


def sort_listings(
    spark: SparkSession, data: Data, requests: dict[str, dict] = SORT_REQUESTS
) -> DataFrame:
    """Return unpaginated listings, each sorted by a displayed ``column``. Requests may also include filters."""
    inventory = Estate.of(spark, data).inventory
    listing_specs = {
        "hosts": (
            partial(listings.host_listing, inventory.hosts, inventory.services),
            listings.HOST_VIEW,
        ),
        "services": (
            partial(listings.service_listing, inventory.hosts, inventory.services),
            listings.SERVICE_VIEW,
        ),
        "findings": (
            partial(listings.finding_listing, inventory),
            listings.FINDING_VIEW,
        ),
    }

    def build_sorted_listing(
        request: str,
        listing: str,
        column: str,
        descending: bool = False,
        **filters: str,
    ) -> DataFrame:
        build_listing, view = listing_specs[listing]
        projected_view = replace(
            view.sorted_by(column, descending),
            columns=tuple({view.columns[0], "address", column}),
        )
        return listings.show(
            build_listing({request: filters}), projected_view
        ).selectExpr(
            "request",
            "position",
            f"{view.columns[0]} AS item_id",
            "address",
            f"string({column}) AS sort_value",
        )

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(build_sorted_listing, name, **request)
                for name, request in requests.items()
            ),
        )
    )


def _sorted_sql(
    request: str, rows: str, item: str, value: str, order: str, tiebreakers: str = ""
) -> str:
    return f"""
SELECT '{request}' AS request,
    row_number() OVER (ORDER BY {order} NULLS LAST, address_rank, {tiebreakers} {item}) AS position,
    {item} AS item_id, address, ({value})::VARCHAR AS sort_value
FROM (SELECT *, dense_rank() OVER (ORDER BY {ADDRESS_ORDER}) AS address_rank FROM {rows})
"""


SORT_LISTINGS_SQL = "UNION ALL".join(
    [
        _sorted_sql(
            "busiest",
            f"(SELECT *, {_OPEN_SERVICES} AS n FROM hosts h)",
            "id",
            "n",
            "n DESC",
        ),
        _sorted_sql("addresses", "hosts", "id", "address", "address_rank DESC"),
        _sorted_sql(
            "banners",
            _SERVICE_LISTING,
            "id",
            _display_text_sql("info", 100),
            _display_text_sql("info", 100),
            "port,",
        ),
        _sorted_sql(
            "ports",
            FINDING_LISTING,
            "vuln_id",
            "port",
            "port DESC",
            "vuln_name NULLS LAST,",
        ),
        _sorted_sql(
            "references",
            FINDING_LISTING,
            "vuln_id",
            "refs",
            "refs",
            "vuln_name NULLS LAST,",
        ),
    ]
)


def listing_copy_values(
    spark: SparkSession, data: Data, state: str = "open"
) -> DataFrame:
    """Return the distinct addresses, ports and endpoints of services in ``state``, for use in other tools."""
    estate = Estate.of(spark, data)
    return listings.copy_values(
        listings.service_listing(
            estate.hosts, estate.services, {state: {"state": state}}
        )
    )


LISTING_COPY_VALUES_SQL = f"""
SELECT DISTINCT unnest(['address', 'port', 'endpoint']) AS kind,
    unnest([address, port::VARCHAR, address || ':' || port]) AS value
FROM {_SERVICE_LISTING} WHERE state = 'open'
"""


def facet_values(spark: SparkSession, data: Data) -> DataFrame:
    """Return the facet values for the operating system, purpose and service name filters."""
    estate = Estate.of(spark, data)
    return listings.facet_values(estate.hosts, estate.services)


FACET_VALUES_SQL = """
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value) AS position
FROM (
    SELECT 'os_name' AS facet, os_name AS value FROM hosts
    UNION SELECT 'purpose', purpose FROM hosts
    UNION SELECT 'service', name FROM services
)
WHERE value <> ''
"""


def host_detail(
    spark: SparkSession, data: Data, host_id: int | None = None
) -> DataFrame:
    """Return a host with its services and findings. Defaults to the host with the most findings."""
    inventory = Estate.of(spark, data).inventory
    if host_id is None:
        host_id = summaries.host_with_most_findings(inventory.hosts, inventory.vulns)
    return listings.host_detail(inventory, host_id)


HOST_DETAIL_SQL = f"""
WITH h AS (FROM hosts h ORDER BY (SELECT count(*) FROM vulns v WHERE v.host_id = h.id) DESC, id LIMIT 1)
SELECT 'host' AS kind, id AS item_id, 1::BIGINT AS position, address, NULL::INT AS port, name, NULL::VARCHAR AS state,
    info, NULL::VARCHAR AS refs
FROM h
UNION ALL
SELECT 'service', s.id, row_number() OVER (ORDER BY port, s.id), address, port, s.name, state, s.info, NULL
FROM services s JOIN h ON h.id = s.host_id
UNION ALL
SELECT 'vuln', vuln_id, row_number() OVER (ORDER BY vuln_name NULLS LAST, vuln_id), f.address, port, vuln_name, NULL,
    f.info, refs
FROM {FINDING_LISTING} f JOIN h ON h.id = f.host_id
"""


def _export_and_read_csv(spark: SparkSession, data: Data, table: str) -> DataFrame:
    export_path = reports.export_csv(Workspace.scratch(spark, data, "export"), table)
    return read_csv(spark, reports.CSV_LAYOUTS[table], export_path)


def export_hosts_csv(spark: SparkSession, data: Data) -> DataFrame:
    """Export all hosts to CSV, ordered by address, and read the export back."""
    return _export_and_read_csv(spark, data, "hosts")


EXPORT_HOSTS_CSV_SQL = f"""
SELECT row_number() OVER (ORDER BY {ADDRESS_ORDER}, id) AS position, address, nullif(name, '') AS hostname,
    nullif(os_name, '') AS os_name, nullif(os_flavor, '') AS os_flavor, nullif(purpose, '') AS purpose,
    nullif(mac, '') AS mac, nullif(info, '') AS info, nullif(comments, '') AS comments,
    {_OPEN_SERVICES} AS open_services
FROM hosts h
"""


def export_services_csv(spark: SparkSession, data: Data) -> DataFrame:
    """Export all services to CSV, ordered by address and port, and read the export back."""
    return _export_and_read_csv(spark, data, "services")


EXPORT_SERVICES_CSV_SQL = f"""
SELECT row_number() OVER (ORDER BY {ADDRESS_ORDER}, port, id) AS position, address, port, nullif(proto, '') AS proto,
    nullif(name, '') AS service, nullif(state, '') AS state, nullif(info, '') AS banner
FROM {_SERVICE_LISTING}
"""


def export_vulns_csv(spark: SparkSession, data: Data) -> DataFrame:
    """Export all findings to CSV, ordered by address and name, and read the export back."""
    return _export_and_read_csv(spark, data, "vulns")


EXPORT_VULNS_CSV_SQL = f"""
SELECT row_number() OVER (ORDER BY {ADDRESS_ORDER}, f.vuln_name NULLS LAST, vuln_id) AS position, address,
    nullif(hostname, '') AS hostname, port, nullif(vuln_name, '') AS vuln_name, nullif(refs, '') AS refs,
    nullif(info, '') AS info
FROM {FINDING_LISTING} f
"""
