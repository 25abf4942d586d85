"""Diff two inventories, such as before and after a retest. Matching uses natural keys, so ids need not line up."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode_outer, expr, lit

from scanlens.functions.text import fingerprint
from scanlens.inventory import Inventory
from scanlens.operators.joins import (
    KeyBloomFilter,
    join_aggregate,
    union_all,
    with_addresses,
)
from scanlens.storage import write_scratch_table

_IDENTITY = ["address", "proto", "port", "finding_name", "finding_info"]
_HOST_FIELDS = ["name", "mac", "os_name", "os_flavor", "purpose", "info"]
_SERVICE_FIELDS = ["name", "state", "info"]
_SIDES = ("old", "new")


def _services_with_addresses(inventory: Inventory) -> DataFrame:
    return with_addresses(inventory.services, inventory.hosts)


def _finding_reference_rows(inventory: Inventory) -> DataFrame:
    """Return one row per finding and reference, with the name and description replaced by a ``text`` fingerprint."""
    links = inventory.vulns_refs.join(
        inventory.refs.selectExpr("id AS ref_id", "name"), "ref_id"
    )
    ref_names = links.groupBy("vuln_id").agg(collect_set("name").alias("cited"))
    findings = inventory.vulns.withColumnRenamed("id", "vuln_id")
    addresses = with_addresses(findings.select("vuln_id", "host_id"), inventory.hosts)
    fingerprints = findings.select("vuln_id", fingerprint("name", "info").alias("text"))
    return (
        addresses.join(fingerprints, "vuln_id")
        .join(ref_names, "vuln_id", "left")
        .withColumn("ref", explode_outer("cited"))
    )


def _restore_finding_texts(changes: DataFrame, findings: DataFrame) -> DataFrame:
    """Join names and descriptions back by fingerprint, using a Bloom filter to avoid shuffling unchanged findings."""
    changes = write_scratch_table(changes)
    texts = findings.select(fingerprint("name", "info"), "name", "info").toDF(
        "text", "finding_name", "finding_info"
    )
    candidate_texts, _ = KeyBloomFilter(changes, ["text"]).split(texts)
    return join_aggregate(changes, candidate_texts.distinct(), ["text"])


def _changes(
    entity: str, rows: DataFrame, identity: list[str], fields: list[str], value: str
) -> DataFrame:
    """Diff both sides in one aggregation. ``value`` is a SQL template for the struct of ``fields`` of a ``{side}``."""
    agg_exprs = (
        f"IF(any(side = '{side}'), {value.format(side=side)}, NULL) AS {side}"
        for side in _SIDES
    )
    stack_args = ", ".join(f"'{field}', old.{field}, new.{field}" for field in fields)
    return (
        rows.groupBy(*identity)
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            f"'{entity}' AS entity",
            *identity,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"stack({len(fields) + 1}, {stack_args}, NULL, NULL, NULL) AS (field, old_value, new_value)",
        )
        .filter("IF(change = 'changed', NOT old_value <=> new_value, field IS NULL)")
    )


def differences(old: Inventory, new: Inventory) -> DataFrame:
    """Return one row per ``added`` or ``removed`` host, service or finding, and one per ``changed`` field.

    Hosts are keyed by address, and services by address, protocol and port; the latest row per key is used.
    Findings are keyed by address, name and description, regardless of service, and compared only on their sorted
    list of references. Services and findings without a host are excluded. Comparisons are null-safe.
    """

    def union_sides(get_rows: Callable[[Inventory], DataFrame]) -> DataFrame:
        return union_all(
            [
                get_rows(inventory).withColumn("side", lit(side))
                for side, inventory in zip(_SIDES, (old, new))
            ]
        )

    def build_latest_sql(fields: list[str]) -> str:
        return f"max(struct(observed_at, {', '.join(fields)})) FILTER (WHERE side = '{{side}}')"

    ref_set_sql = "collect_set(ref) FILTER (WHERE side = '{side}')"
    refs_sql = f"struct(IF(size({ref_set_sql}) > 0, array_join(sort_array({ref_set_sql}), ', '), NULL) AS refs)"
    finding_changes = _changes(
        "finding",
        union_sides(_finding_reference_rows),
        ["address", "text"],
        ["refs"],
        refs_sql,
    )
    changes = [
        _changes(
            "host",
            union_sides(lambda inventory: inventory.hosts),
            ["address"],
            _HOST_FIELDS,
            build_latest_sql(_HOST_FIELDS),
        ),
        _changes(
            "service",
            union_sides(_services_with_addresses),
            ["address", "proto", "port"],
            _SERVICE_FIELDS,
            build_latest_sql(_SERVICE_FIELDS),
        ),
        _restore_finding_texts(
            finding_changes, union_sides(lambda inventory: inventory.vulns)
        ),
    ]
    return union_all(changes).select(
        "entity", *_IDENTITY, "change", "field", "old_value", "new_value"
    )
