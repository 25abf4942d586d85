import csv
from pathlib import Path

import pytest

from scanlens.operators.listings import service_listing
from scanlens.session import settings
from scanlens.sinks import snapshots
from scanlens.sinks.csv_export import SERVICES_CSV, read_csv, write_csv
from scanlens.sinks.snapshots import Snapshot
from tests.support import MANY_PARTITIONS_CONF, assert_rows_equal, read_text_output

HEADER = ["Host", "Port", "Protocol", "Service", "State", "Banner"]


def test_csv_round_trip_preserves_special_characters_and_order_across_part_files(
    spark, frame, tmp_path
):
    banners = [
        " ",
        "a\nb",
        "a\r\nb",
        "a\r",
        '"',
        '""',
        "a\\",
        '\\"',
        "#a",
        "é, 計",
        " x ",
        "Banner",
        "",
        None,
    ] * 3
    hosts_df = frame("hosts", [{"id": 1, "address": "10.0.0.1"}])
    services_df = frame(
        "services",
        [
            {"id": -n, "host_id": 1, "port": n, "info": text}
            for n, text in enumerate(banners)
        ],
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        write_csv(
            service_listing(hosts_df, services_df), SERVICES_CSV, str(tmp_path / "out")
        )
    part_files = sorted((tmp_path / "out").glob("part-*"))
    written_banners = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == HEADER and part_file.read_bytes().endswith(b"\r\n")
        written_banners += [row[-1] for row in rows]
    assert len(part_files) > 1 and written_banners == [text or "" for text in banners]
    round_trip_df = read_csv(spark, SERVICES_CSV, str(tmp_path / "out")).select(
        "position", "banner"
    )
    assert_rows_equal(
        round_trip_df, enumerate((text or None for text in banners), start=1)
    )


def test_empty_csv_export_includes_header(spark, frame, tmp_path):
    write_csv(
        service_listing(frame("hosts", []), frame("services", [])),
        SERVICES_CSV,
        str(tmp_path / "out"),
    )
    assert read_text_output(tmp_path / "out") == ",".join(HEADER) + "\r\n"
    assert read_csv(spark, SERVICES_CSV, str(tmp_path / "out")).isEmpty()


def test_draft_is_invisible_until_committed_and_old_versions_remain_readable(
    spark, tmp_path
):
    snapshot_v1 = Snapshot.latest(spark, str(tmp_path)).publish(
        {"a": spark.range(1), "b": spark.range(2)}, source="first"
    )
    draft = snapshot_v1.draft()
    draft.write("a", spark.range(3))
    assert Snapshot.latest(spark, str(tmp_path)) == snapshot_v1
    draft.commit()
    snapshot_v2 = Snapshot.latest(spark, str(tmp_path))
    assert (snapshot_v2.version, snapshot_v2.notes, snapshot_v2.folder("b")) == (
        2,
        {"source": "first"},
        snapshot_v1.folder("b"),
    )
    assert (snapshot_v1.table("a").count(), snapshot_v2.table("a").count()) == (1, 3)


def test_second_writer_fails_on_commit_conflict(spark, tmp_path):
    base_snapshot = Snapshot.latest(spark, str(tmp_path))
    committed_snapshot = base_snapshot.draft().commit(writer=1)
    with pytest.raises(FileExistsError):
        base_snapshot.draft().commit(writer=2)
    assert Snapshot.latest(spark, str(tmp_path)) == committed_snapshot


def test_appends_are_compacted_without_deleting_old_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "_MAX_FOLDERS_PER_TABLE", 2)
    versions = [Snapshot.latest(spark, str(tmp_path))]
    for i in range(3):
        draft = versions[-1].draft()
        draft.append("log", spark.range(i, i + 1))
        versions.append(draft.commit())
    assert [len(version.outputs["log"]["folders"]) for version in versions[1:]] == [
        1,
        2,
        1,
    ]
    assert_rows_equal(versions[-1].table("log"), zip(range(3)))
    assert Path(versions[1].folder("log")).exists()
