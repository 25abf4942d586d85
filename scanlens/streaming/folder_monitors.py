"""Monitors for new open ports and page labels that read folders of raw files.

They publish the same tables as their counterparts in ``monitors``, which accept any streaming DataFrame. As ``Watch``
subclasses, they also detect overwritten files and names starting with ``_``, and driver memory does not grow over time.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json, xxhash64

from scanlens.operators.classify import get_page_label_updates
from scanlens.plans.page_search import PAGE_MATCHES, PageSearch
from scanlens.plans.workspace import Workspace
from scanlens.rules import Rules
from scanlens.sinks.snapshots import Buckets, Draft
from scanlens.sources.exports import format_name
from scanlens.sources.files import FILE_VERSION_COLUMNS
from scanlens.sources.nmap import NMAP
from scanlens.sources.rule_files import PAGE_RULES
from scanlens.storage import scratch_scope, write_scratch_table
from scanlens.streaming.monitors import (
    NEW_OPEN_PORTS,
    PAGE_LABELS,
    make_sighting_recorder,
)
from scanlens.streaming.watches import Watch, in_batches

_READ_FILES = "read_files"


class NewPortMonitor(Watch):
    """Track ports that are open in incoming exports but were not open in the inventory when the monitor was created.

    Each version of an export is read once. Once processed, a subfolder with a ``_SUCCESS`` marker is not listed again.
    The drop folder is never modified, and no other process may move exports out before this monitor has seen them.
    """

    def __init__(self, workspace: Workspace, files_per_batch: int | None = None):
        if not workspace.estate.is_loose("scan_files"):
            raise ValueError("The exports to watch must be a folder of loose files.")
        super().__init__(workspace, f"{NEW_OPEN_PORTS}/watch")
        self._files_per_batch = files_per_batch
        self._record = make_sighting_recorder(workspace)

    @scratch_scope()
    def _publish(self, batch_df: DataFrame) -> None:
        draft = self._workspace.latest(NEW_OPEN_PORTS).draft()
        self._record(batch_df, draft)
        draft.append(_READ_FILES, batch_df.select(*FILE_VERSION_COLUMNS))
        draft.commit()

    @scratch_scope()
    def catch_up(self) -> bool:
        snapshot = self._workspace.latest(NEW_OPEN_PORTS)
        listed_at = datetime.now(UTC)
        listing_df = self._list_unfinished(
            self._workspace.estate.location("scan_files")
        )
        pending_df = listing_df.filter(format_name([NMAP]).isNotNull())
        if _READ_FILES in snapshot:
            pending_df = write_scratch_table(
                pending_df.join(
                    snapshot.table(_READ_FILES), FILE_VERSION_COLUMNS, "left_anti"
                )
            )
        for batch_df in in_batches(pending_df, self._files_per_batch):
            self._publish(batch_df)
        if NEW_OPEN_PORTS not in self._workspace.latest(NEW_OPEN_PORTS):
            self._publish(pending_df)
        self._finish_folders(listing_df, listed_at)
        return True


class PageLabelMonitor(Watch):
    """Track label updates for hosts in the latest inventory, based on the current page rules and pages.

    Deleting a rule or page also removes its effect. If the rules are unchanged, only changed pages are read and only
    address buckets with changed matches are rewritten. While the rules are invalid, the previous result is kept.
    """

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, f"{PAGE_LABELS}/watch")

    def _rules(self) -> Rules:
        return self._workspace.estate.rules(PAGE_RULES)

    def _relabel(
        self,
        draft: Draft,
        hosts_df: DataFrame,
        matches_df: DataFrame,
        hosts_unchanged: bool,
    ) -> None:
        snapshot = draft.base
        digest_col = xxhash64(to_json("matched")).alias("digest")
        changed_df = digests_df = draft.write(
            "digests", matches_df.select("address", digest_col)
        )
        if hosts_unchanged:
            changed_df = (
                digests_df.unionByName(snapshot.table("digests"))
                .groupBy(*digests_df.columns)
                .count()
                .filter("count = 1")
            )
        buckets = self._workspace.buckets(snapshot, [PAGE_LABELS], changed_df)
        if not hosts_unchanged:
            buckets = Buckets(buckets.count)
        if buckets.changed is not None:
            hosts_df, matches_df = (
                df.filter(buckets.number().isin(*buckets.changed))
                for df in (hosts_df, matches_df)
            )
        draft.write(PAGE_LABELS, get_page_label_updates(hosts_df, matches_df), buckets)

    @scratch_scope()
    def catch_up(self) -> bool:
        workspace = self._workspace
        if (rules := self._if_valid(self._rules)) is None:
            return False
        search = PageSearch(workspace, rules, f"{PAGE_LABELS}/{PAGE_MATCHES}")
        inventory = workspace.latest()
        snapshot = workspace.latest(PAGE_LABELS)
        hosts_unchanged = snapshot.notes.get("inventory") == inventory.version
        if not hosts_unchanged or snapshot.notes["watched"] != search.stamp:
            draft = snapshot.draft()
            self._relabel(
                draft,
                workspace.table("hosts", inventory),
                search.matched(),
                hosts_unchanged,
            )
            draft.commit(inventory=inventory.version, watched=search.stamp)
        return True
