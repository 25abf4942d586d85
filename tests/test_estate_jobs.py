"""Tests for the purge, comparison and review jobs. All exports and pages are synthetic."""

from dataclasses import replace

import pytest

from scanlens.inventory import Inventory
from scanlens.operators.comparison import differences
from scanlens.plans import reports
from tests.support import at, write_file_with_mtime, read_text_output


def test_inventory_diff_ignores_surrogate_ids_and_handles_duplicate_keys(frame, tables):
    def load_with_negated_ids(name: str):
        rows = [
            {k: -v if k.endswith("id") and v else v for k, v in row.items()}
            for row in reversed(tables[name])
        ]
        return frame(name, rows)

    assert differences(
        Inventory.load(lambda name: frame(name, tables[name])),
        Inventory.load(load_with_negated_ids),
    ).isEmpty()


def test_front_end_review_groups_page_files_by_title(workspace_of, tmp_path):
    bodies = {
        "a/http.10.0.0.1.80.txt": "<titles><TITLE lang=en> Sign\r\n in </Title><title>Second</title>",
        "https.10.0.0.1.443.txt": "<title>SIGN IN</title>",
        "10.0.0.2.txt": "<title>" * 50_000,
    }
    for name, body in bodies.items():
        write_file_with_mtime(tmp_path / "pages", name, body)
    captures = [(1, at(9), 200), (1, at(9), 401), (1, None, 500), (2, at(10), 404)]
    workspace = workspace_of(
        {"page_sources": str(tmp_path / "pages")},
        hosts=[
            {"id": host_id, "address": "10.0.0.1", "os_name": os_name}
            for host_id, os_name in ((2, "Second"), (1, "First"))
        ],
        web_results=[
            {
                "id": result_id,
                "url": "HTTP://10.0.0.1/",
                "capture_round": capture_round,
                "captured_at": captured_at,
                "response_code": status,
            }
            for result_id, (capture_round, captured_at, status) in enumerate(captures)
        ],
    )
    assert read_text_output(
        reports.write_front_end_review(workspace).folder("report")
    ).splitlines() == [
        "== SIGN IN: 2 pages, 1 addresses ==",
        "a/http.10.0.0.1.80.txt\thttp\t10.0.0.1\t80\t401\tFirst",
        "https.10.0.0.1.443.txt\thttps\t10.0.0.1\t443\t-\tFirst",
        "== (no title): 1 pages, 0 addresses ==",
        "10.0.0.2.txt\t-\t-\t-\t-\t-",
    ]
