"""Inventory aggregations: per host, per network, per operating system and overall.

Services and findings are always pre-aggregated by host, so that only one row per host is joined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    regexp_extract,
    row_number,
    when,
)

from scanlens.checks import (
    AUTH_FAILURE_PLUGIN,
    DEFAULT_CATALOGUE,
    UNIX_AUDIT_NAME,
    Catalogue,
)
from scanlens.functions.network import ipv4_network, is_ipv4, subnet
from scanlens.functions.patterns import holds
from scanlens.inventory import Inventory
from scanlens.operators import findings
from scanlens.operators.joins import union_all
from scanlens.operators.listings import named_reference_links
from scanlens.schemas import UNKNOWN_OS
from scanlens.storage import write_scratch_table


def findings_per_host(vulns: DataFrame) -> DataFrame:
    return vulns.groupBy("host_id").agg(count("*").alias("findings"))


def services_per_host(services: DataFrame) -> DataFrame:
    return services.groupBy("host_id").agg(
        expr("count_if(state = 'open') AS open_services"), count("*").alias("services")
    )


def with_counts(hosts: DataFrame, *per_host_counts: DataFrame) -> DataFrame:
    """Left join per-host counts to ``hosts``, renaming ``id`` to ``host_id`` and filling missing counts with 0."""
    host_counts = hosts.withColumnRenamed("id", "host_id")
    for counts in per_host_counts:
        host_counts = host_counts.join(counts, "host_id", "left").fillna(
            0, counts.drop("host_id").columns
        )
    return host_counts


def host_summary(hosts: DataFrame, services: DataFrame, vulns: DataFrame) -> DataFrame:
    """Count open services, total services and findings for each host."""
    host_counts = with_counts(
        hosts, services_per_host(services), findings_per_host(vulns)
    )
    return host_counts.selectExpr(
        "host_id", "address", "open_services", "services", "findings AS vulns"
    )


def findings_since(inventory: Inventory, baseline_vulns: DataFrame) -> DataFrame:
    """Count services, findings, findings absent from ``baseline_vulns`` and distinct reference names per host."""
    vuln_hosts = inventory.vulns.selectExpr("id AS vuln_id", "host_id")
    finding_counts = (
        vuln_hosts.join(
            baseline_vulns.selectExpr("id AS vuln_id", "true AS earlier"),
            "vuln_id",
            "left",
        )
        .groupBy("host_id")
        .agg(
            count("*").alias("findings"),
            expr("count_if(earlier IS NULL) AS new_findings"),
        )
    )
    # Encode each reference name as its lowest id to reduce shuffle size.
    named_refs = inventory.refs.filter("name IS NOT NULL")
    encoded_refs = write_scratch_table(
        named_refs.selectExpr("id", "min(id) OVER (PARTITION BY name) AS name")
    )
    ref_counts = (
        named_reference_links(encoded_refs, inventory.vulns_refs)
        .join(vuln_hosts, "vuln_id")
        .groupBy("host_id")
        .agg(count_distinct("ref_name").alias("ref_names"))
    )
    host_counts = with_counts(
        inventory.hosts,
        services_per_host(inventory.services),
        finding_counts,
        ref_counts,
    )
    return host_counts.select(
        "address",
        "name",
        "os_name",
        "services",
        "findings",
        "new_findings",
        "ref_names",
    )


def host_with_most_findings(hosts: DataFrame, vulns: DataFrame) -> int | None:
    """Return the id of the host with the most findings, breaking ties by lowest id."""
    host_counts = with_counts(hosts.select("id"), findings_per_host(vulns))
    top_host = host_counts.orderBy(desc("findings"), "host_id").first()
    return top_host.host_id if top_host else None


def _rank_top_n(counts: DataFrame, top_n: int) -> DataFrame:
    """Rank the ``top_n`` largest totals, breaking ties by port and then by label, with null labels last."""
    sortable_counts = counts.selectExpr(
        "struct(-total AS lead, port, label IS NULL AS unnamed, label, total) AS entry"
    )
    return (
        sortable_counts.orderBy("entry")
        .limit(top_n)
        .selectExpr("posexplode(sort_array(collect_list(entry))) AS (place, entry)")
        .selectExpr("place + 1 AS rank", "entry.label", "entry.port", "entry.total")
    )


def os_distribution(hosts: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the most common operating systems. A null ``os_name`` is ranked separately and shown as unknown."""
    counts = hosts.groupBy("os_name").count()
    ranked = _rank_top_n(
        counts.selectExpr(
            "os_name AS label", "CAST(NULL AS int) AS port", "count AS total"
        ),
        top_n,
    )
    return ranked.fillna(UNKNOWN_OS, "label")


def top_ports(services: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the most common (port, service name) pairs among open services."""
    counts = services.filter("state = 'open'").groupBy("port", "name").count()
    return _rank_top_n(
        counts.selectExpr("name AS label", "port", "count AS total"), top_n
    )


def inventory_totals(
    hosts: DataFrame, services: DataFrame, vulns: DataFrame
) -> DataFrame:
    """Count hosts, open services and findings, including orphaned rows with no matching host."""
    tables = {
        "hosts": hosts,
        "services_open": services.filter("state = 'open'"),
        "vulns": vulns,
    }
    return union_all(
        [
            df.selectExpr(f"{rank} AS rank", f"'{label}' AS label", "count(*) AS total")
            for rank, (label, df) in enumerate(tables.items(), start=1)
        ]
    )


def dashboard(hosts: DataFrame, services: DataFrame, vulns: DataFrame) -> DataFrame:
    panels = {
        "totals": inventory_totals(hosts, services, vulns),
        "os": os_distribution(hosts),
        "ports": top_ports(services),
    }
    combined_panels = union_all(
        [df.withColumn("panel", lit(name)) for name, df in panels.items()]
    )
    return combined_panels.select("panel", "rank", "label", "port", "total")


def _enclosing_networks() -> Column:
    ipv4_levels = array(
        "subnet", ipv4_network("subnet", 16), ipv4_network("subnet", 8), lit("all")
    )
    return explode(
        when(expr("subnet = 'ipv6'"), array("subnet", lit("all"))).otherwise(
            ipv4_levels
        )
    )


def subnet_rollup(hosts: DataFrame, services: DataFrame, vulns: DataFrame) -> DataFrame:
    """Aggregate exposure by /24, /16, /8, ``ipv6`` and ``all``. Larger networks are rolled up from the /24 rows."""
    hosts_with_subnet = hosts.withColumn("subnet", subnet("address"))
    host_counts = (
        with_counts(hosts_with_subnet, findings_per_host(vulns))
        .groupBy("subnet")
        .agg(
            count("*").alias("hosts"),
            count_distinct("address").alias("addresses"),
            expr(f"count_if(os_name = '{UNKNOWN_OS}') AS unknown_hosts"),
            F.sum("findings").alias("findings"),
        )
        .withColumn("network", _enclosing_networks())
        .groupBy("network")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("hosts", "addresses", "unknown_hosts", "findings")
            )
        )
    )
    port_counts = (
        services.filter("state = 'open'")
        .join(hosts_with_subnet.selectExpr("id AS host_id", "subnet"), "host_id")
        .groupBy("subnet", "port")
        .count()
        .withColumn("network", _enclosing_networks())
        .groupBy("network")
        .agg(
            F.sum("count").alias("open_services"),
            count_distinct("port").alias("open_ports"),
        )
    )
    return (
        host_counts.join(port_counts, "network", "left")
        .fillna(0)
        .select(
            "network",
            "hosts",
            "addresses",
            "unknown_hosts",
            "open_services",
            "open_ports",
            "findings",
        )
    )


def address_risk(
    inventory: Inventory, catalogue: Catalogue = DEFAULT_CATALOGUE
) -> DataFrame:
    """Count distinct ``critical``, ``standard`` and ``exposed`` issues for each address that fails a check."""
    hosts = inventory.hosts
    filtered = findings.filter_inventory_by_plugins(inventory, catalogue.plugin_ids())
    sources = [
        (
            findings.plugin_findings(filtered, catalogue.plugins),
            "tier",
            "CAST(plugin_id AS string)",
        ),
        (
            findings.plugin_group_findings(filtered, catalogue.plugin_groups),
            "'critical'",
            "label || '/' || qualifier",
        ),
        (
            findings.compliance_failures(hosts, inventory.vulns, catalogue.compliance),
            "'standard'",
            "check_id",
        ),
        (
            findings.insecure_protocols(filtered, catalogue.insecure_protocols),
            "'exposed'",
            "check_id",
        ),
        (
            findings.outdated_services(
                hosts, inventory.services, catalogue.outdated_services
            ),
            "'exposed'",
            "check_id",
        ),
    ]
    issues = union_all(
        [
            df.selectExpr(
                "address",
                f"{level} AS level",
                f"{source_index} AS source",
                f"{issue} AS issue",
            )
            for source_index, (df, level, issue) in enumerate(sources)
        ]
    )
    counts = (
        expr(f"count_if(level = '{level}') AS {level}")
        for level in ("critical", "standard", "exposed")
    )
    return issues.distinct().groupBy("address").agg(*counts)


def riskiest_per_subnet(
    inventory: Inventory, top_n: int = 3, catalogue: Catalogue = DEFAULT_CATALOGUE
) -> DataFrame:
    """Return the ``top_n`` highest-risk IPv4 addresses per /24. Each window partition has at most 256 rows."""
    last_octet = expr("try_cast(substring_index(address, '.', -1) AS int)")
    risk_window = Window.partitionBy("subnet").orderBy(
        *map(desc, ("critical", "standard", "exposed")), last_octet
    )
    return (
        address_risk(inventory, catalogue)
        .filter(is_ipv4("address"))
        .withColumn("subnet", ipv4_network("address", 24))
        .select(
            "subnet",
            row_number().over(risk_window).alias("rank"),
            "address",
            "critical",
            "standard",
            "exposed",
        )
        .filter(col("rank") <= top_n)
    )


def credentialed_coverage(inventory: Inventory) -> DataFrame:
    """Count hosts per operating system by scan status: not assessed, login failed, unprivileged or assessed."""
    finding_counts = inventory.vulns.groupBy("host_id").agg(
        count("*").alias("findings"),
        expr(f"count_if({findings.IS_UNPRIVILEGED_AUDIT}) AS without_rights"),
    )
    auth_failures_by_host = findings.findings_of_plugins(
        inventory, [AUTH_FAILURE_PLUGIN]
    ).groupBy("host_id")
    status_expr = f"""CASE
        WHEN findings = 0 THEN 'not_assessed'
        WHEN refusals > 0 THEN 'login_failed'
        WHEN without_rights > 0 AND {findings.IS_UNIX_LIKE} THEN 'unprivileged'
        ELSE 'assessed' END"""
    statuses = ("not_assessed", "login_failed", "unprivileged", "assessed")
    return (
        with_counts(
            inventory.hosts,
            finding_counts,
            auth_failures_by_host.agg(count("*").alias("refusals")),
        )
        .withColumn("status", expr(status_expr))
        .groupBy("os_name")
        .agg(
            count("*").alias("hosts"),
            *(expr(f"count_if(status = '{name}') AS {name}") for name in statuses),
        )
    )


def compliance_pass_rates(hosts: DataFrame, vulns: DataFrame) -> DataFrame:
    """Compute result counts and the pass rate per compliance item, using each host's latest result."""
    pattern = r'\A"([^"]+)" : \[([^\]]*)\]'
    results = (
        vulns.filter(f"{holds('name', UNIX_AUDIT_NAME)} AND startswith(info, '\"')")
        .withColumns(
            {
                "item": regexp_extract("info", pattern, 1),
                "result": regexp_extract("info", pattern, 2),
            }
        )
        .filter("item <> ''")
    )
    return (
        results.groupBy("host_id", "item")
        .agg(expr("max(struct(observed_at, id, result)).result AS result"))
        .join(hosts.selectExpr("id AS host_id"), "host_id")
        .groupBy("item")
        .agg(
            expr("count_if(result = 'PASSED') AS passed"),
            expr("count_if(result = 'FAILED') AS failed"),
            expr("count_if(result NOT IN ('PASSED', 'FAILED')) AS other"),
        )
        .withColumn("pass_rate", expr("try_divide(passed, passed + failed)"))
    )
