"""End-to-end assessment pipeline: import, worklists, web captures and the findings report.

Each stage commits its outputs under ``runs/<run id>/<stage>``. Runs are idempotent: rerunning with the
same id skips committed stages and returns the same summary.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from scanlens.checks import DEFAULT_CATALOGUE, Catalogue
from scanlens.functions.literals import constant_table
from scanlens.inventory import Inventory
from scanlens.operators.coverage import WORKLISTS
from scanlens.operators.joins import union_all
from scanlens.operators.report import SECTIONS
from scanlens.operators.summaries import host_summary
from scanlens.plans import reports
from scanlens.plans.imports import IMPORTED_FILES, import_exports
from scanlens.plans.refresh import Refresher, refresh_inventory
from scanlens.plans.workspace import Workspace
from scanlens.session import run_concurrently
from scanlens.sinks.snapshots import Snapshot
from scanlens.task_sizes import bounded_tasks

STAGES = ("inventory", "worklist", "web", "report")


@dataclass(frozen=True)
class Assessment:
    """A pipeline run over a workspace. ``stages`` selects the stages to run and ``sections`` the report sections."""

    workspace: Workspace
    run_id: str
    stages: Sequence[str] = STAGES
    sections: Sequence[str] = tuple(SECTIONS)
    catalogue: Catalogue = DEFAULT_CATALOGUE

    def run(self) -> DataFrame:
        """Run the pending stages and return ``row_count`` per ``stage`` and ``item``."""
        spark = self.workspace.spark
        refresher = Refresher(self.workspace.estate)

        def run_inventory_stages() -> None:
            self._once("inventory", self._import, refresher)
            inventory = self._imported_inventory()
            with bounded_tasks(*inventory.tables().values()):
                run_concurrently(
                    spark,
                    lambda: self._once("worklist", self._write_worklists, inventory),
                    lambda: self._once("report", self._write_report, refresher),
                )

        run_concurrently(
            spark, run_inventory_stages, lambda: self._once("web", self._curate_web)
        )
        return union_all(
            [
                self._counts(stage).select(lit(stage).alias("stage"), "*")
                for stage in self.stages
            ]
        )

    def outputs(self, stage: str) -> Snapshot:
        """Return the stage's published snapshot, or version 0 if the stage has not finished."""
        return self.workspace.latest(f"runs/{self.run_id}/{stage}")

    def _once(self, stage: str, stage_fn: Callable[..., None], *args) -> None:
        if stage in self.stages and not (target := self.outputs(stage)).version:
            stage_fn(target, *args)

    def _import(self, target: Snapshot, refresher: Refresher) -> None:
        is_first_import = IMPORTED_FILES not in self.workspace.latest()
        snapshot = import_exports(
            self.workspace, refresher=refresher, even_without_files=is_first_import
        )
        target.draft().commit(inventory_version=snapshot.version)

    def _imported_inventory(self) -> Inventory:
        """Return the inventory as of this run's import, ignoring later versions."""
        snapshot = self.workspace.latest()
        version = self.outputs("inventory").notes.get("inventory_version")
        return self.workspace.inventory(
            Snapshot.at(snapshot.spark, snapshot.root, version) if version else snapshot
        )

    def _write_worklists(self, target: Snapshot, inventory: Inventory) -> None:
        reports.write_worklists(target, inventory.hosts, inventory.services)

    def _curate_web(self, target: Snapshot) -> None:
        reports.curate_web_captures(
            target, self.workspace.current_estate().table("web_results")
        )

    def _write_report(self, target: Snapshot, refresher: Refresher) -> None:
        # A refresh is not idempotent (labels can change again), so a restarted run must not repeat it.
        snapshot = self.workspace.latest()
        if snapshot.notes.get("refreshed_for_run") != self.run_id:
            snapshot = refresh_inventory(
                self.workspace, refresher, refreshed_for_run=self.run_id
            )
        reports.write_findings_report(
            target, self.workspace.inventory(snapshot), self.sections, self.catalogue
        )

    def _counts(self, stage: str) -> DataFrame:
        if stage == "inventory":
            return _count_inventory(self._imported_inventory())
        if stage == "worklist":
            return _count_items(
                self.outputs(stage).table("entries"), "worklist", WORKLISTS
            )
        if stage == "web":
            return (
                self.outputs(stage)
                .table("kept")
                .selectExpr("'kept' AS item", "count(*) AS row_count")
            )
        return _count_items(
            self.outputs(stage).table("lines"), "section", self.sections
        )


def _count_inventory(inventory: Inventory) -> DataFrame:
    """Count hosts, services and findings, excluding orphaned rows with no matching host."""
    return (
        host_summary(inventory.hosts, inventory.services, inventory.vulns)
        .selectExpr(
            "count(*) AS hosts", "sum(services) AS services", "sum(vulns) AS findings"
        )
        .unpivot([], None, "item", "row_count")
        .fillna(0)
    )


def _count_items(df: DataFrame, column: str, items: Sequence[str]) -> DataFrame:
    expected_items = constant_table(
        df.sparkSession, [{"item": item} for item in items], "item string"
    )
    counts = df.groupBy(col(column).alias("item")).agg(count("*").alias("row_count"))
    return expected_items.join(counts, "item", "left").fillna(0)
