"""Command-line entry point: ``python -m scanlens --data FOLDER --work FOLDER COMMAND``."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from scanlens.checks import DEFAULT_CATALOGUE, Catalogue
from scanlens.operators import (
    classify,
    findings,
    listings,
    paging,
    scanner,
    summaries,
    vetting,
)
from scanlens.operators.report import SECTIONS
from scanlens.operators.scope import InvalidScope
from scanlens.plans import (
    imports,
    maintenance,
    purging,
    refresh,
    reports,
    rule_library,
    stripping,
    training,
)
from scanlens.plans.assessment import STAGES, Assessment
from scanlens.plans.workspace import Workspace
from scanlens.queries import all_queries
from scanlens.rules import InvalidRules
from scanlens.session import build_session
from scanlens.sinks.snapshots import Snapshot
from scanlens.sources.estate import FILE_COLLECTIONS, RULE_TABLE, Estate
from scanlens.sources.exports import EXPORT_FORMATS, audit_files
from scanlens.sources.stores import Store
from scanlens.sources.tables import SchemaMismatch
from scanlens.streaming import monitors
from scanlens.streaming.drop_watch import DropFolderWatch
from scanlens.streaming.feeds import watch
from scanlens.streaming.folder_monitors import NewPortMonitor, PageLabelMonitor
from scanlens.streaming.inventory import follow_exports
from scanlens.streaming.watches import Watch

Outcome = DataFrame | Snapshot | str

_COMMANDS: dict[
    str, tuple[Callable[[Workspace, argparse.Namespace], Outcome], dict[str, dict]]
] = {}

_FORMATS = {export.name: export for export in EXPORT_FORMATS}
_MODELS = {"os": training.train_os_model, "exposure": training.train_exposure_model}

# Streaming jobs keyed by the series they publish: (job function, input tables).
_STREAMS = {
    "inventory": (follow_exports, ["scan_files"]),
    monitors.NEW_OPEN_PORTS: (monitors.track_new_open_ports, ["scan_files"]),
    monitors.PAGE_LABELS: (monitors.track_page_labels, ["page_sources"]),
    monitors.FINDING_ACTIVITY: (monitors.track_finding_activity, ["vulns"]),
    monitors.CRITICAL_ALERTS: (monitors.track_critical_alerts, ["vulns", "vulns_refs"]),
}


def _multi_choice_option(choices: Sequence[str]) -> dict:
    return {"nargs": "+", "choices": list(choices), "default": list(choices)}


def _load_catalogue(path: str) -> Catalogue:
    return Catalogue.from_json(Path(path).read_text(encoding="utf-8"))


_REPORT_OPTIONS = {
    "--sections": _multi_choice_option(SECTIONS),
    "--checks": {
        "type": _load_catalogue,
        "default": DEFAULT_CATALOGUE,
        "help": "JSON file with your own checks",
    },
}
_SCOPE = {
    "scope": {
        "nargs": "+",
        "help": "networks and ranges, such as 10.0.0.0/8 192.168.1.1-200",
    }
}


def _listing_options(view: listings.View) -> dict:
    return {
        "--search": {},
        "--sort": {"choices": view.columns, "default": "address"},
        "--descending": {"action": "store_true"},
        "--page": {"type": int, "default": 1, "help": "counted from 1; -1 is the last"},
        "--page-size": {"type": int, "default": paging.PAGE_SIZE},
        "--page-percent": {
            "type": int,
            "help": "page size as a share of a long listing",
        },
        "--values": {
            "action": "store_true",
            "help": "give the distinct addresses, ports and endpoints instead",
        },
    }


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _key_value_option(metavar: str, purpose: str) -> dict:
    return {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": metavar,
        "help": purpose,
    }


def _command(name: str, options: dict[str, dict] | None = None) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = (handler, options or {})
        return handler

    return register


@_command(
    "assess",
    {
        "--run-id": {"help": "repeat an id to resume that run"},
        "--stages": _multi_choice_option(STAGES),
        **_REPORT_OPTIONS,
    },
)
def _assess(workspace, args):
    """Run the full assessment pipeline."""
    run_id = args.run_id or f"{datetime.now(UTC):%Y%m%d-%H%M%S}"
    print(f"Run id: {run_id}")
    return Assessment(workspace, run_id, args.stages, args.sections, args.checks).run()


@_command("import", {"--formats": _multi_choice_option(_FORMATS)})
def _import(workspace, args):
    """Import and archive new exports from the drop folder, and save the refreshed inventory."""
    return imports.import_exports(workspace, [_FORMATS[name] for name in args.formats])


@_command("audit-files")
def _audit_files(workspace, _):
    """Show which files in the drop folder are ignored, empty, malformed or duplicates."""
    return audit_files(workspace.estate.scan_files)


@_command("check-rules")
def _check_rules(workspace, _):
    """Validate the format of the active rules and check that every pattern is safe on pages of any size."""
    rules = workspace.estate.rule_book()
    return (
        f"{len(rules.banner)} banner rules and {len(rules.page)} page rules are valid."
    )


@_command("save-rules")
def _save_rules(workspace, _):
    """Save the rules in use as a rule table, for --rule-table."""
    return rule_library.save_rule_table(workspace)


@_command(
    "vet-rules",
    {
        "--min-agreeing": {"type": int, "default": vetting.MIN_AGREEING},
        "--min-ratio": {
            "type": float,
            "default": vetting.MIN_RATIO,
            "help": "agreeing hosts per disagreeing one",
        },
    },
)
def _validate_and_save_rules(workspace, args):
    """Validate the active rules against labelled hosts and save those that pass as a rule table."""
    return rule_library.vet_library(workspace, args.min_agreeing, args.min_ratio)


@_command("try-patterns", {"patterns": {"nargs": "+", "metavar": "PATTERN"}})
def _try_patterns(workspace, args):
    """Show the saved pages and lines that match draft page-rule patterns."""
    return classify.try_patterns(workspace.estate.page_sources, args.patterns)


@_command(
    "strip-guesses", {"--tags": {"nargs": "+", "default": stripping.GUESSED_TAGS}}
)
def _strip_guesses(workspace, args):
    """Copy the vulnerability exports without scanner-inferred hostnames and operating systems."""
    return stripping.strip_guesses(workspace, args.tags)


@_command(
    "adopt",
    {
        "--folder": {"help": "the store's inventory tables, <name>.parquet each"},
        "--database": _key_value_option(
            "OPTION=VALUE", "JDBC options of the store's inventory, instead"
        ),
        "--web-folder": {"help": "the store's web captures"},
        "--web-database": _key_value_option(
            "OPTION=VALUE", "JDBC options of the web captures, instead"
        ),
        "--name": _key_value_option(
            "OURS=THEIRS", "such as web_results=results or hosts.name=hostname"
        ),
    },
)
def _import_inventory(workspace, args):
    """Reinitialise the saved inventory from an external store with its own table names and schema."""
    inventory_store = Store(args.folder, dict(args.database), dict(args.name))
    has_captures = args.web_folder or args.web_database
    capture_store = (
        Store(args.web_folder, dict(args.web_database), dict(args.name))
        if has_captures
        else None
    )
    return maintenance.profile_migrated_columns(
        maintenance.migrate_stores(workspace, inventory_store, capture_store)
    )


@_command("purge", _SCOPE)
def _purge(workspace, args):
    """Save the inventory, captures, pages and exports without the given networks, which future imports also skip."""
    return purging.purge_scope(workspace, args.scope)


@_command(
    "compare",
    {
        "--old-work": {
            "help": "the work folder of the old inventory, if it is another"
        },
        "--old-version": {
            "type": int,
            "help": "by default the latest there, or the one before the new one here",
        },
        "--new-version": {"type": int, "help": "by default the latest"},
    },
)
def _compare(workspace, args):
    """Save the hosts, services and findings that differ between two inventory snapshots."""
    new_snapshot = workspace.version(args.new_version)
    old_workspace = replace(workspace, folder=args.old_work or workspace.folder)
    has_explicit_baseline = args.old_work or args.old_version is not None
    old_snapshot = old_workspace.version(
        args.old_version if has_explicit_baseline else max(new_snapshot.version - 1, 0)
    )
    return reports.write_comparison(
        workspace.latest("comparison"),
        old_workspace.inventory(old_snapshot),
        workspace.inventory(new_snapshot),
    )


@_command("front-ends")
def _review_web_pages(workspace, _):
    """Write a review of the saved web pages, grouped by title."""
    return reports.write_front_end_review(workspace)


@_command("remainder", _SCOPE)
def _uncovered_ranges(workspace, args):
    """Write the in-scope address blocks that contain no known hosts."""
    return reports.write_remaining_blocks(workspace, args.scope)


@_command("snapshot")
def _snapshot(workspace, _):
    """Copy the five inventory tables from their source files or database into the workspace."""
    return maintenance.take_snapshot(workspace)


@_command("refresh")
def _refresh(workspace, _):
    """Prune dead hosts and inactive services, and relabel the rest."""
    return refresh.refresh_inventory(workspace)


@_command("report", _REPORT_OPTIONS)
def _report(workspace, args):
    """Refresh the inventory and write the findings report."""
    inventory = workspace.inventory(refresh.refresh_inventory(workspace))
    return reports.write_findings_report(
        workspace.latest("report"), inventory, args.sections, args.checks
    )


@_command("worklists")
def _worklists(workspace, _):
    """Write the target list for each upcoming collection phase."""
    inventory = workspace.inventory()
    return reports.write_worklists(
        workspace.latest("worklists"), inventory.hosts, inventory.services
    )


@_command(
    "close-banners", {"--file-prefix": {"default": maintenance.BANNER_SCAN_PREFIX}}
)
def _merge_banners(workspace, args):
    """Merge banner scans into the services table and flag unresponsive ports."""
    return maintenance.merge_banner_scans(workspace, args.file_prefix)


@_command("curate-web")
def _curate_web(workspace, _):
    """Remove protocol mismatches and uninformative not-found pages from the web captures."""
    return reports.curate_web_captures(
        workspace.latest("web"), workspace.current_estate().table("web_results")
    )


@_command("clear-auth-failures", {"--list-only": {"action": "store_true"}})
def _clear_auth_failures(workspace, args):
    """List hosts where scanner authentication failed, and clear those findings."""
    return maintenance.clear_auth_failures(workspace, args.list_only)


@_command("export", {"exported": {"choices": list(reports.CSV_LAYOUTS)}})
def _export(workspace, args):
    """Export hosts, services or findings as sorted CSV."""
    return reports.export_csv(workspace, args.exported)


@_command("dashboard")
def _dashboard(workspace, _):
    """Show totals and the most common operating systems and ports."""
    inventory = workspace.inventory()
    return summaries.dashboard(inventory.hosts, inventory.services, inventory.vulns)


@_command("plugin", {"plugin_id": {"type": int}})
def _plugin(workspace, args):
    """List hosts with findings from the given scanner plugin."""
    return findings.hosts_by_plugin(workspace.inventory(), args.plugin_id)


@_command("host", {"host_id": {"type": int}})
def _host(workspace, args):
    """Show all stored details for a host."""
    return listings.host_detail(workspace.inventory(), args.host_id).orderBy(
        "kind", "position"
    )


def _paginate(
    listing: DataFrame, view: listings.View, args: argparse.Namespace
) -> DataFrame:
    if args.values:
        return listings.copy_values(listing).orderBy("kind", "value")
    page_request = {"page": paging.Page(args.page, args.page_size, args.page_percent)}
    page_df = paging.paginate(
        listing, view.sorted_by(args.sort, args.descending), page_request
    )
    return page_df.drop("request").orderBy("position")


def _build_listing_request(
    args: argparse.Namespace, *filter_names: str
) -> listings.Requests:
    return {"page": {name: getattr(args, name) for name in ("search", *filter_names)}}


@_command(
    "hosts", {"--os-name": {}, "--purpose": {}, **_listing_options(listings.HOST_VIEW)}
)
def _hosts(workspace, args):
    """Browse hosts."""
    inventory = workspace.inventory()
    listing = listings.host_listing(
        inventory.hosts,
        inventory.services,
        _build_listing_request(args, "os_name", "purpose"),
    )
    return _paginate(listing, listings.HOST_VIEW, args)


@_command(
    "services",
    {
        "--state": {},
        "--proto": {},
        "--ports": {},
        "--name": {},
        **_listing_options(listings.SERVICE_VIEW),
    },
)
def _services(workspace, args):
    """Browse services."""
    inventory = workspace.inventory()
    request = _build_listing_request(args, "state", "proto", "ports", "name")
    return _paginate(
        listings.service_listing(inventory.hosts, inventory.services, request),
        listings.SERVICE_VIEW,
        args,
    )


@_command("findings", {"--ref": {}, **_listing_options(listings.FINDING_VIEW)})
def _findings(workspace, args):
    """Browse findings."""
    return _paginate(
        listings.finding_listing(
            workspace.inventory(), _build_listing_request(args, "ref")
        ),
        listings.FINDING_VIEW,
        args,
    )


@_command("targets")
def _targets(workspace, _):
    """Write the addresses that each port-scan export covers."""
    return reports.write_target_lists(workspace)


@_command("scans", {"--folder-id": {"type": int}})
def _scans(workspace, args):
    """List the vulnerability scanner's runs."""
    return scanner.scan_listing(
        workspace.estate.table("scans"), args.folder_id
    ).orderBy("scan_id")


@_command(
    "scan-manifest",
    {"--format": {"default": "nessus"}, "--include-trash": {"action": "store_true"}},
)
def _scan_manifest(workspace, args):
    """Write a manifest for archiving completed scans."""
    return reports.write_scan_manifest(workspace, args.format, args.include_trash)


@_command("scan-results")
def _scan_results(workspace, _):
    """Report plugin outputs, audit trails and compliance results from saved scanner responses."""
    return reports.write_scan_results(workspace)


@_command("train", {"model": {"choices": list(_MODELS)}})
def _train(workspace, args):
    """Train and save a model, and score all hosts with it."""
    return _MODELS[args.model](workspace)


def _folder_watch(workspace: Workspace, args: argparse.Namespace) -> Watch | None:
    """Return a watcher if the series reads from a folder of raw files, otherwise None."""
    is_raw_folder = workspace.estate.is_loose
    if args.series == "inventory" and (args.move_to or is_raw_folder("scan_files")):
        return DropFolderWatch(workspace, args.files_per_batch, args.move_to)
    if args.series == monitors.NEW_OPEN_PORTS and is_raw_folder("scan_files"):
        return NewPortMonitor(workspace, args.files_per_batch)
    return (
        PageLabelMonitor(workspace)
        if args.series == monitors.PAGE_LABELS and is_raw_folder("page_sources")
        else None
    )


@_command(
    "watch",
    {
        "series": {"choices": list(_STREAMS)},
        "--interval": {
            "help": "such as '5 minutes'; without it the job stops once it has caught up"
        },
        "--files-per-batch": {
            "type": int,
            "help": "by default all waiting loose files, or 10,000 files of a stream",
        },
        "--move-to": {
            "help": "for the inventory: move imported exports from the drop folder to this one"
        },
    },
)
def _watch(workspace, args):
    """Keep an output series up to date as input files arrive."""
    if (watcher := _folder_watch(workspace, args)) is None:
        job, tables = _STREAMS[args.series]
        streams = [
            watch(workspace.estate, table, args.files_per_batch) for table in tables
        ]
        job(workspace, *streams, interval=args.interval).awaitTermination()
    elif args.interval:
        watcher.start(args.interval).awaitTermination()
    elif not watcher.catch_up():
        raise InvalidRules(watcher.status().notes["rule_errors"])
    return workspace.latest(args.series)


@_command(
    "query",
    {
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "--arguments": {
            "type": json.loads,
            "default": {},
            "help": 'further arguments, such as {"plugin_id": 10079}',
        },
    },
)
def _query(workspace, args):
    """Run a predefined read-only query against the latest saved inventory."""
    return all_queries()[args.name](
        workspace.spark, workspace.current_estate(), **args.arguments
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scanlens", description="Spark jobs over network scan results."
    )
    parser.add_argument(
        "--data",
        help="folder with the input tables, <name>.parquet each; without it they are empty",
    )
    parser.add_argument(
        "--work", required=True, help="folder for the saved inventory and all outputs"
    )
    parser.add_argument(
        "--drop-folder", dest="scan_files", help="folder of .xml and .nessus exports"
    )
    parser.add_argument(
        "--pages", dest="page_sources", help="folder of saved web pages"
    )
    parser.add_argument(
        "--rules",
        dest="rule_files",
        help="folder with banner_rules.csv and page_rules.csv",
    )
    parser.add_argument(
        "--rule-table", help="a saved rule table to use instead of the rule files"
    )
    parser.add_argument(
        "--input", **_key_value_option("TABLE=PATH", "read one table from another path")
    )
    parser.add_argument(
        "--jdbc",
        **_key_value_option("OPTION=VALUE", "read the inventory from a database"),
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet, instead of printing it",
    )
    parser.add_argument(
        "--rows", type=int, default=paging.PAGE_SIZE, help="how many rows to print"
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    return parser


def _print_outcome(outcome: Outcome, args: argparse.Namespace) -> None:
    if isinstance(outcome, Snapshot):
        print(f"{outcome.root} is at version {outcome.version}")
        for name, value in {
            **{name: outcome.folder(name) for name in outcome.outputs},
            **outcome.notes,
        }.items():
            print(f"  {name}: {value}")
    elif not isinstance(outcome, DataFrame):
        print(outcome)
    elif args.output:
        outcome.write.parquet(args.output)
    else:
        outcome.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("scanlens").setLevel(logging.INFO)
    folders = {
        name: getattr(args, name)
        for name in (*FILE_COLLECTIONS, RULE_TABLE)
        if getattr(args, name)
    }
    estate = Estate(
        build_session(args.master),
        args.data,
        dict(args.input) | folders,
        dict(args.jdbc),
    )
    try:
        _print_outcome(args.run(Workspace(estate, args.work), args), args)
    except (InvalidRules, InvalidScope, SchemaMismatch) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
