"""Find gaps in the collected data and build worklists for the next collection phase."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr, lit

from scanlens.operators.joins import join_aggregate, union_all, with_addresses
from scanlens.schemas import BANNER_PENDING, BANNER_UNANSWERED, UNKNOWN_OS

# Ports used by discovery scans, Windows file sharing (SMB) and web captures.
DISCOVERY_PORTS = (22, 80, 443, 445)
SMB_PORTS = (137, 139, 445)
WEB_PORTS = (80, 443, 8000, 8080, 8443)

WORKLISTS = ("shallow", "smb_gap", "smb", "netbios", "banner", "web")

_IS_BANNER_PENDING = f"info = '{BANNER_PENDING}'"


def address_coverage(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Return the outstanding collection work for each address.

    ``shallow``: unclassified, with null ``info``, and never scanned beyond the discovery ports. ``smb`` and
    ``netbios``: a candidate for probing over that protocol. ``pending_ports``: TCP ports with a pending banner.
    """
    # Pre-aggregate per host. The port set is bounded by the port range, regardless of the input row count.
    per_host = services.groupBy(expr("host_id AS id")).agg(
        expr(f"bool_or(port > 1 AND port NOT IN {DISCOVERY_PORTS}) AS deep"),
        expr("bool_or(port = 445) AS smb"),
        expr("bool_or(port = 137 AND state = 'open') AS netbios"),
        expr(
            f"collect_set(port) FILTER (WHERE proto = 'tcp' AND {_IS_BANNER_PENDING}) AS pending_ports"
        ),
    )
    return (
        hosts.selectExpr(
            "id",
            "address",
            f"info IS NULL AND contains(os_name, '{UNKNOWN_OS}') AS unexplained",
        )
        .join(per_host, "id", "left")
        .withColumn("pending_port", explode_outer("pending_ports"))
        .groupBy("address")
        .agg(
            expr("count_if(unexplained) > 0 AND count_if(deep) = 0 AS shallow"),
            expr("count_if(smb) > 0 AS smb"),
            expr("count_if(netbios) > 0 AS netbios"),
            expr("sort_array(collect_set(pending_port)) AS pending_ports"),
        )
    )


def smb_banner_gaps(services: DataFrame) -> DataFrame:
    """Return the ``host_id`` of every host with a pending banner on an SMB port."""
    return (
        services.filter(f"port IN {SMB_PORTS} AND {_IS_BANNER_PENDING}")
        .select("host_id")
        .distinct()
    )


def web_endpoints(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Return the ``address`` and ``port`` of every open service on a web port."""
    return with_addresses(
        services.filter(f"state = 'open' AND port IN {WEB_PORTS}"), hosts
    ).select("address", "port")


def worklists(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Build all ``WORKLISTS`` as rows of ``worklist``, ``target`` and, for the banner list, ``ports``."""
    by_address = address_coverage(hosts, services).selectExpr(
        "address",
        "pending_ports",
        """explode(array_compact(array(
            IF(shallow, 'shallow', NULL), IF(smb, 'smb', NULL), IF(netbios, 'netbios', NULL),
            IF(size(pending_ports) > 0, 'banner', NULL)))) AS worklist""",
    )
    ports_sql = "IF(worklist = 'banner', array_join(CAST(pending_ports AS array<string>), ','), NULL) AS ports"
    return union_all(
        [
            by_address.selectExpr("worklist", "address AS target", ports_sql),
            smb_banner_gaps(services).selectExpr(
                "'smb_gap' AS worklist", "CAST(host_id AS string) AS target"
            ),
            web_endpoints(hosts, services).selectExpr(
                "'web' AS worklist", "address || ':' || port AS target"
            ),
        ]
    )


def banner_progress(services: DataFrame) -> DataFrame:
    """Count the TCP services without a banner, split into ``attempted`` and ``pending``."""
    return (
        services.filter(
            f"proto = 'tcp' AND info IN ('{BANNER_PENDING}', '{BANNER_UNANSWERED}')"
        )
        .selectExpr(
            f"count_if(NOT {_IS_BANNER_PENDING}) AS attempted",
            f"count_if({_IS_BANNER_PENDING}) AS pending",
        )
        .withColumn(
            "pct",
            expr(
                "CAST(bround(try_divide(CAST(100 * attempted AS decimal(18)), attempted + pending), 2) AS double)"
            ),
        )
    )


def apply_banner_results(
    hosts: DataFrame, services: DataFrame, scanned_ports: DataFrame
) -> DataFrame:
    """Merge banner scan results into the services and add an ``outcome`` column.

    Only pending banners are updated. A TCP service is ``filled`` with the latest non-empty response. Any other
    pending service on a scanned port, regardless of its protocol, is marked ``attempted`` so it is not retried.
    """
    scan_results = (
        scanned_ports.filter("proto = 'tcp'")
        .groupBy("address", "port")
        .agg(expr("max(struct(observed_at, info)) FILTER (WHERE info <> '') AS latest"))
        .selectExpr("address", "port", "true AS tried", "latest.info AS answer")
    )
    outcome_sql = "IF(proto = 'tcp' AND answer IS NOT NULL, 'filled', IF(tried, 'attempted', 'pending'))"
    info_sql = f"CASE outcome WHEN 'filled' THEN answer WHEN 'attempted' THEN '{BANNER_UNANSWERED}' ELSE info END"
    pending = with_addresses(
        services.filter(_IS_BANNER_PENDING).drop("address"), hosts, "left"
    )
    updated = (
        join_aggregate(pending, scan_results, ["address", "port"], "left")
        .withColumn("outcome", expr(outcome_sql))
        .withColumn("info", expr(info_sql))
    )
    unchanged = services.filter(f"NOT info <=> '{BANNER_PENDING}'").withColumn(
        "outcome", lit("unchanged")
    )
    return unchanged.unionByName(updated.select(*unchanged.columns))
