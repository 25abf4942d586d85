"""Update the inventory incrementally as scan exports arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scanlens.plans.imports import import_files
from scanlens.plans.refresh import BatchRefresher
from scanlens.plans.workspace import Workspace
from scanlens.storage import scratch_scope
from scanlens.streaming.runner import start


def follow_exports(
    workspace: Workspace, dropped_files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Import each micro-batch of exports and publish all five refreshed tables as one snapshot.

    Each micro-batch is a regular import, so streaming and batch imports can alternate on a workspace. Labels use the
    rules and pages current at processing time. Invalid rules fail the query with ``InvalidRules``, and a restart
    retries that batch. For a folder of raw exports, ``DropFolderWatch`` has fewer requirements and more features.
    """
    with scratch_scope():
        workspace.estate.rule_book()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        import_files(workspace, batch_df, BatchRefresher(workspace))

    return start(
        dropped_files,
        process_batch,
        f"{workspace.folder}/inventory/checkpoint",
        interval,
    )
