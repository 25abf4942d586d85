"""Test that long text columns are excluded from full shuffles of findings or their reference links."""

import re

import pytest

from scanlens.inventory import Inventory
from scanlens.operators import comparison, summaries
from scanlens.session import settings
from tests.support import assert_rows_equal


@pytest.fixture
def inventory_of(frame):
    """Build a single-host inventory with one finding per text, each linked to the same reference name under two IDs."""

    def build_inventory(texts: list[str | None], first_id: int = 0) -> Inventory:
        vulns = [
            {"id": n, "host_id": 1, "name": "weak", "info": text}
            for n, text in enumerate(texts, first_id)
        ]
        tables = {
            "hosts": [{"id": 1, "address": "10.0.0.1"}],
            "vulns": vulns,
            "refs": [{"id": 1, "name": "ADV-1"}, {"id": 2, "name": "ADV-1"}, {"id": 3}],
            "vulns_refs": [
                {"vuln_id": vuln["id"], "ref_id": ref_id}
                for vuln in vulns
                for ref_id in (1, 2, 3)
            ],
        }
        return Inventory.load(lambda name: frame(name, tables.get(name, [])))

    return build_inventory


def test_findings_are_compared_without_text_columns(inventory_of, monkeypatch):
    original_changes = comparison._changes
    compared_cols = set()
    monkeypatch.setattr(
        comparison,
        "_changes",
        lambda *args: compared_cols.update(args[1].columns) or original_changes(*args),
    )
    diff_df = comparison.differences(
        inventory_of(["same", "gone", None]),
        inventory_of(["", "same", "same"], first_id=2),
    )
    assert not compared_cols & {"finding_name", "finding_info"}
    expected = [
        ("weak", "gone", "removed"),
        ("weak", None, "removed"),
        ("weak", "", "added"),
    ]
    assert_rows_equal(
        diff_df.select("finding_name", "finding_info", "change"), expected
    )


def test_reference_names_are_counted_without_shuffling_strings(
    spark, inventory_of, capsys
):
    inventory = inventory_of(["a", "b"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts_df = summaries.findings_since(
            inventory, inventory.vulns.filter("id = 0")
        )
        counts_df.explain()
        assert_rows_equal(
            counts_df.select("findings", "new_findings", "ref_names"), [(2, 1, 1)]
        )
    # Spark marks bigint columns with an L suffix in query plans.
    assert set(re.findall(r"ref_name#\d+(L?)", capsys.readouterr().out)) == {"L"}
