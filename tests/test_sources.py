"""Tests for source readers. All malformed exports and documents here are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scanlens.schemas import column_types
from scanlens.sources import drop_folder
from scanlens.sources.estate import Estate
from scanlens.sources.exports import audit_files, parse_observations
from scanlens.sources.nessus import parse_items
from scanlens.sources.nmap import parse_ports, scan_targets
from scanlens.sources.pages import page_addresses
from scanlens.sources.scanner_docs import current_documents, invalid_documents
from scanlens.sources.tables import SchemaMismatch, read_table
from scanlens.sources.xml_records import (
    get_quarantined_rows,
    get_valid_rows,
    reassemble_files,
)
from tests.messy import (
    nessus_export,
    nessus_host,
    nessus_item,
    nmap_export,
    nmap_host,
    nmap_port,
)
from tests.support import assert_rows_equal, at, write_file_with_mtime


@pytest.fixture
def files(frame):
    return lambda bodies: frame(
        "scan_files",
        [
            {"file_name": name, "modified_at": at(9), "body": body}
            for name, body in bodies.items()
        ],
    )


def test_malformed_records_are_quarantined_without_affecting_valid_records(files):
    body = nmap_export(
        nmap_host("10.0.0.1", nmap_port(22), nmap_port("n/a")),
        nmap_host("10.0.0.2", "<port portid='80'>"),
        nmap_host("10.0.0.3").replace("</host>", ""),
        nmap_host(None, nmap_port(22), mac="02:aa"),
        "<host/>",
        f"<!-- {nmap_host('10.0.0.4')} -->",
        nmap_host("10.0.0.5", nmap_port(70000)),
        nmap_host("10.0.0.6", nmap_port(22)),
    )
    parsed_df = parse_ports(files({"a.xml": body[:-25]}))
    assert_rows_equal(
        get_valid_rows(parsed_df).select("address", "port", "info"),
        [("10.0.0.1", 22, ""), ("10.0.0.5", None, None)],
    )
    expected_problems = [
        "broken_end",
        "bad_port",
        "malformed",
        "malformed",
        "no_address",
        "no_address",
        "bad_port",
    ]
    assert_rows_equal(
        get_quarantined_rows(parsed_df)
        .filter("fragment <> ''")
        .select("record_no", "problem"),
        enumerate(expected_problems),
    )


def test_markup_in_cdata_and_comments_is_not_parsed_as_elements(files):
    item = nessus_item(0, 7, text="TEXT").replace(
        "TEXT", "a &lt; <![CDATA[</ReportHost><!-- & --><ReportHost>]]>"
    )
    host = nessus_host("fallback", item, tags=[("host-ip", "10.0.HALF0.1")]).replace(
        "HALF", "<!-- </ReportHost> -->"
    )
    parsed_df = parse_items(files({"a.nessus": nessus_export(host)}))
    expected = (
        "10.0.0.1",
        None,
        "a < </ReportHost><!-- & --><ReportHost>",
        ["NSS-7"],
        None,
    )
    assert_rows_equal(
        parsed_df.select("address", "port", "info", "refs", "problem"), [expected]
    )


def test_large_record_is_not_truncated(files):
    body = nmap_export(
        nmap_host("10.0.0.1", *(nmap_port(port) for port in range(1, 20_001)))
    )
    assert (
        get_valid_rows(parse_ports(files({"a.xml": body})))
        .select("port")
        .distinct()
        .count()
        == 20_000
    )
    assert_rows_equal(
        audit_files(files({"a.xml": body})).select("status", "host_elements"),
        [("ok", 1)],
    )


def test_quarantines_unparseable_files_and_ignores_unsupported_extensions(files):
    parsed_df = parse_observations(
        files(
            {
                "a.xml": "",
                "b.nessus": "export failed",
                "c.xml.bak": "x",
                "d.xml": nmap_export(),
            }
        )
    )
    assert_rows_equal(
        get_quarantined_rows(parsed_df),
        [
            ("a.xml", 0, "broken_end", ""),
            ("b.nessus", 0, "broken_end", "export failed"),
        ],
    )


def test_split_reads_of_drop_folder_match_whole_file_reads(
    spark, tables, frame, tmp_path, monkeypatch
):
    hosts = [nmap_host(f"10.0.0.{n}", nmap_port(22)) for n in range(12)]
    minimal_hosts = ['<host><address addr="10.1.0.1" addrtype="ipv4"/></host>'] * 50
    cdata_item = nessus_item(0, 7, text="TEXT").replace(
        "TEXT", "<![CDATA[<ReportHost name='x'></ReportHost>]]>"
    )
    bodies = {file["file_name"]: file["body"] for file in tables["scan_files"]} | {
        "sub/commented.xml": nmap_export(
            hosts[0], "<!--", *hosts[1:10], "-->", "<host/>", *hosts[10:]
        ),
        "cdata.nessus": "\N{BYTE ORDER MARK}"
        + nessus_export(*[nessus_host("10.2.0.1", cdata_item)] * 5),
        "bare.xml": nmap_export(*minimal_hosts),
        "bare.txt": nmap_export(*minimal_hosts),
        "rootless.xml": "".join(minimal_hosts),
        "damaged.xml": nmap_export(*hosts[:7], "<host>&</host>", *hosts[7:]),
        "nothing.xml": "",
    }
    for name, body in bodies.items():
        write_file_with_mtime(tmp_path / "drop", name, body, modified=9)
    monkeypatch.setattr(drop_folder, "PIECES_PER_PART", 3)
    monkeypatch.setattr(drop_folder, "RANGE_BYTES", 120)
    parts_df = Estate(
        spark, locations={"scan_files": str(tmp_path / "drop")}
    ).scan_files
    parts_df = spark.createDataFrame(parts_df.toArrow())
    whole_files_df = frame(
        "scan_files",
        [
            {"file_name": name, "modified_at": at(9), "body": body}
            for name, body in bodies.items()
        ],
    )
    assert parts_df.filter("file_name = 'bare.xml'").count() > 15
    assert_rows_equal(
        reassemble_files(parts_df).drop("modified_at"),
        [(name, body.encode()) for name, body in bodies.items()],
    )
    for reader in (parse_observations, scan_targets, audit_files):
        assert_rows_equal(reader(parts_df), reader(whole_files_df))


def test_audit_covers_all_drop_folder_files_including_unreadable(spark, tmp_path):
    for name in ("_dmz.xml", ".part/a.nessus", "junk.gz"):
        write_file_with_mtime(tmp_path, name, nmap_export())
    (tmp_path / "latin.xml").write_bytes(b"<nmaprun>\xe9</nmaprun>")
    parts_df = Estate(spark, locations={"scan_files": str(tmp_path)}).scan_files
    expected = {
        "_dmz.xml": "ok",
        ".part/a.nessus": "unreadable",
        "junk.gz": "ignored",
        "latin.xml": "ok",
    }
    assert_rows_equal(
        audit_files(parts_df).select("file_name", "status"), expected.items()
    )
    assert_rows_equal(
        reassemble_files(parts_df).select("content"),
        zip([b"<nmaprun>\xe9</nmaprun>", nmap_export().encode()]),
    )


def test_audit_checks_xml_well_formedness(files):
    expected_statuses = {
        "<a/>": "ok",
        "\N{BYTE ORDER MARK}<?xml version='1.0'?><!-- x --><!DOCTYPE a><?style x?><a b='>'/> <!-- y -->\n": "ok",
        "<a><![CDATA[</a>]]></a>": "ok",
        "<a><a><a/></a></a>": "ok",
        "<a></a><a></a>": "broken",
        "<a></a><b/>": "broken",
        "<a></a>x": "broken",
        "x<a></a>": "broken",
        "<a><b></a>": "broken",
        "<a>&nope;</a>": "broken",
        "<a>": "broken",
        "<!-- only -->": "broken",
        "\t\r\n": "empty",
    }
    bodies = {f"{index}.xml": body for index, body in enumerate(expected_statuses)}
    assert_rows_equal(
        audit_files(files(bodies)).select("file_name", "status"),
        zip(bodies, expected_statuses.values()),
    )


def test_reads_pages_from_folder_as_whole_files(spark, tmp_path):
    write_file_with_mtime(tmp_path / "pages", "http.10.0.0.1.80.txt", "é\r\n10.0.0.9\n")
    write_file_with_mtime(tmp_path / "pages", "a+b %20 10.0.0.2.txt", "x")
    write_file_with_mtime(tmp_path / "pages", "empty + 10.0.0.3.txt", "")
    (tmp_path / "none").mkdir()

    def read_page_addresses(folder_name):
        return page_addresses(
            Estate(
                spark, tmp_path, {"page_sources": str(tmp_path / folder_name)}
            ).page_sources
        )

    expected = [
        ("http.10.0.0.1.80.txt", 1, "10.0.0.1", 12),
        ("a+b %20 10.0.0.2.txt", 1, "10.0.0.2", 1),
        ("empty + 10.0.0.3.txt", 1, "10.0.0.3", 0),
    ]
    assert_rows_equal(read_page_addresses("pages"), expected)
    assert (
        read_page_addresses("none").isEmpty()
        and read_page_addresses("missing").isEmpty()
    )


def test_nested_pages_are_keyed_by_relative_path_and_ignore_addresses_in_folder_names(
    spark, tmp_path
):
    bodies = {
        "a/10.0.0.1.html": "x",
        "9.9.9.9/b/10.0.0.1.html": "",
        "_b:c/[1]10.0.0.2*.gz": "yz",
        "a/.10.0.0.3": "x",
    }
    for name, body in bodies.items():
        write_file_with_mtime(tmp_path / "pages", name, body)
    pages_df = Estate(
        spark, locations={"page_sources": str(tmp_path / "pages")}
    ).page_sources
    expected = zip(bodies, [1] * 3, ["10.0.0.1", "10.0.0.1", "10.0.0.2"], [1, 0, 2])
    assert_rows_equal(page_addresses(pages_df), expected)
    assert not [path for path in pages_df.inputFiles() if "10.0.0" in path]


def test_current_documents_only_considers_valid_json_objects(frame):
    invalid_bodies = [
        '{"plugin_id": 1, "name": "cu',
        '{"plugin_id": 1} x',
        '{"plugin_id": 1}{}',
        '{"plugin_id": 1},{}',
        "null",
    ]
    invalid_bodies += [
        '{"plugin_id": 1}]',
        "{\"plugin_id\": 1, 'name': 'x'}",
        '[{"plugin_id": 1}]',
        '{"plugin_id": 1,}',
        "",
    ]
    valid_versions = [
        (1, '{"plugin_id": 1, "name": "old"}'),
        (2, '{"plugin_id": 1, "name": "a"}'),
        (2, '{"plugin_id": 1, "name": "b"} '),
    ]
    all_versions = valid_versions + [(3, body) for body in invalid_bodies]
    documents_df = frame(
        "scanner_docs",
        [
            {"scan_id": 1, "kind": "plugin", "saved_at": at(ts), "body": body}
            for ts, body in all_versions
        ],
    )
    assert_rows_equal(
        current_documents(documents_df, "plugin").select("plugin_id", "name"),
        [(1, "b")],
    )
    assert_rows_equal(
        invalid_documents(documents_df).select("body"), zip(invalid_bodies)
    )


@pytest.mark.parametrize(
    ("name", "body"),
    [
        (
            "captures.csv",
            'id,url,response_code,capture_round,captured_at\n1,"http://a/,",404,,1970-01-01T00:00:09Z\n',
        ),
        (
            "captures.json",
            '{"id": 1, "url": "http://a/,", "response_code": 404, "captured_at": "1970-01-01T00:00:09Z"}',
        ),
    ],
)
def test_reads_web_captures_from_csv_and_json(spark, tmp_path, name, body):
    write_file_with_mtime(tmp_path, name, body)
    assert_rows_equal(
        read_table(spark, str(tmp_path / name), "web_results"),
        [(1, "http://a/,", 404, None, at(9))],
    )


def test_missing_column_or_wrong_type_raises_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"id": ["1"]}), tmp_path / "refs.parquet")
    with pytest.raises(
        SchemaMismatch, match="id is string, expected bigint; name is missing"
    ):
        Estate(spark, tmp_path).table("refs", verify=True)


def test_reads_inventory_tables_over_jdbc(spark, frame, tmp_path):
    """Use an in-memory Derby database embedded in the test JVM."""
    jdbc_options = {"url": "jdbc:derby:memory:inventory;create=true"}
    links_df = frame(
        "vulns_refs",
        [{"vuln_id": vuln_id, "ref_id": vuln_id % 3} for vuln_id in range(20)],
    )
    downcast_df = links_df.selectExpr(
        *(
            f"CAST({name} AS int) AS {name.upper()}"
            for name in column_types("vulns_refs")
        )
    )
    downcast_df.coalesce(1).write.save(
        format="jdbc", dbtable="vulns_refs", **jdbc_options
    )
    loaded_df = Estate(spark, tmp_path, database=jdbc_options).table("vulns_refs")
    assert loaded_df.dtypes == links_df.dtypes and loaded_df.rdd.getNumPartitions() > 1
    assert_rows_equal(loaded_df, links_df)
