"""Discovery and remediation plans based on greedy set cover."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    coalesce,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    get,
    lit,
    sort_array,
    when,
)

from scanlens.inventory import Inventory
from scanlens.operators.coverage import DISCOVERY_PORTS
from scanlens.operators.joins import with_addresses
from scanlens.operators.listings import named_reference_links
from scanlens.storage import materialize


def greedy_set_cover(items: DataFrame, max_steps: int) -> list:
    """Select up to ``max_steps`` options, each covering the most uncovered items; ties go to the smallest option.

    ``items`` has a sorted array of the ``options`` that cover each item. Items with identical arrays are
    pre-aggregated, so each step scans a table far smaller than the input and collects one row.
    """
    uncovered = materialize(items.groupBy("options").count())
    selected_options = []
    for _ in range(max_steps):
        gains = (
            uncovered.selectExpr("explode(options) AS option", "count")
            .groupBy("option")
            .sum("count")
        )
        best = gains.orderBy(desc("sum(count)"), "option").first()
        if best is None:
            break
        selected_options.append(best.option)
        uncovered = uncovered.filter(~array_contains("options", best.option))
    return selected_options


def _covering_step(selected_options: list) -> Column:
    """Return the first step (1-based) whose option covers an item, or null if none does."""
    steps = [
        when(array_contains("options", option), step)
        for step, option in enumerate(selected_options, start=1)
    ]
    return coalesce(*steps, lit(None).cast("int"))


def _option_of_step(selected_options: list, data_type: str) -> Column:
    return get(lit(selected_options).cast(f"array<{data_type}>"), expr("step - 1"))


def _with_running_total(
    step_stats: DataFrame, value_column: str, total_column: str
) -> DataFrame:
    """Add a running total of ``value_column``. ``step_stats`` has one row per step, so it fits in a single array."""
    plan = step_stats.selectExpr("collect_list(struct(*)) AS plan").selectExpr(
        "plan", "inline(plan)"
    )
    running_total = f"aggregate(plan, 0L, (sum, other) -> sum + IF(other.step <= step, other.{value_column}, 0))"
    return plan.withColumn(total_column, expr(running_total)).drop("plan")


def discovery_port_plan(
    hosts: DataFrame,
    services: DataFrame,
    known_ports: Sequence[int] = DISCOVERY_PORTS,
    max_steps: int = 10,
) -> DataFrame:
    """Return the address coverage of ``known_ports`` (step 0) and the additional TCP ports that increase it most."""
    open_ports = with_addresses(
        services.filter("state = 'open' AND proto = 'tcp'"), hosts
    )
    port_sets = materialize(
        open_ports.groupBy("address")
        .agg(sort_array(collect_set("port")).alias("options"))
        .drop("address")
    )
    is_discovered = arrays_overlap("options", lit(list(known_ports)))
    selected_ports = greedy_set_cover(port_sets.filter(~is_discovered), max_steps)
    step_structs = ", ".join(
        f"struct({step} AS step, count_if(found_at = {step}) AS gained, count_if(found_at <= {step}) AS covered)"
        for step in range(len(selected_ports) + 1)
    )
    return (
        port_sets.withColumn(
            "found_at", when(is_discovered, 0).otherwise(_covering_step(selected_ports))
        )
        .selectExpr(f"array({step_structs}) AS plan", "count(*) AS addresses")
        .selectExpr("inline(plan)", "addresses")
        .withColumn("port", _option_of_step(selected_ports, "int"))
        .selectExpr(
            "step",
            "port",
            "gained",
            "covered",
            "try_divide(covered, addresses) AS share",
        )
    )


def remediation_plan(inventory: Inventory, max_steps: int = 10) -> DataFrame:
    """Greedily select the CVE fixes that close the most findings on existing hosts."""
    cve_links = named_reference_links(
        inventory.refs.filter("startswith(name, 'CVE-')"), inventory.vulns_refs
    )
    finding_hosts = inventory.vulns.selectExpr("id AS vuln_id", "host_id")
    # A finding's set of fixes is bounded by the size of the reference catalogue, not by its number of links.
    fixable_findings = materialize(
        cve_links.groupBy("vuln_id")
        .agg(sort_array(collect_set("ref_name")).alias("options"))
        .join(
            finding_hosts.join(inventory.hosts.selectExpr("id AS host_id"), "host_id"),
            "vuln_id",
        )
        .drop("vuln_id")
    )
    selected_cves = greedy_set_cover(fixable_findings, max_steps)
    step_stats = (
        fixable_findings.withColumn("step", _covering_step(selected_cves))
        .filter("step IS NOT NULL")
        .groupBy("step")
        .agg(count("*").alias("closed"), count_distinct("host_id").alias("hosts"))
    )
    return _with_running_total(step_stats, "closed", "closed_total").select(
        "step",
        _option_of_step(selected_cves, "string").alias("ref_name"),
        "closed",
        "hosts",
        "closed_total",
    )
