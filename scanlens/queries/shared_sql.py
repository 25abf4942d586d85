"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

# Sorts IPv4 before IPv6, each by numeric value, and other text last.
ADDRESS_ORDER = r"""
CASE
    WHEN regexp_full_match(address, '\d{1,3}(\.\d{1,3}){3}')
        THEN '4' || array_to_string([lpad(part, 3, '0') FOR part IN string_split(address, '.')], '')
    WHEN regexp_full_match(address, '[0-9a-fA-F]*(:[0-9a-fA-F]*){2,7}')
        THEN '6' || array_to_string([
            lpad(lower(part), 4, '0')
            FOR part IN regexp_extract_all(
                replace(address, '::', repeat(':0', 8 - len(regexp_extract_all(address, '[^:]+'))) || ':'), '[^:]+')
        ], '')
    ELSE '9' || address
END"""

# One row per link from a finding to a named reference.
FINDING_REFERENCES = """(
    SELECT l.vuln_id, r.name AS ref_name FROM vulns_refs l JOIN refs r ON r.id = l.ref_id WHERE r.name IS NOT NULL
)"""

# Findings that have a matching host, with their port and references.
FINDING_LISTING = f"""(
    SELECT v.id AS vuln_id, v.host_id, h.address, h.name AS hostname, s.port, v.name AS vuln_name, v.info,
        (SELECT string_agg(ref_name, ', ' ORDER BY ref_name) FROM {FINDING_REFERENCES} c WHERE c.vuln_id = v.id) AS refs
    FROM vulns v JOIN hosts h ON h.id = v.host_id LEFT JOIN services s ON s.id = v.service_id
)"""

IS_LABELLED = "os_name <> '' AND NOT contains(lower(os_name), 'unknown')"


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def stripped(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def cites(vuln_id: str, ref_name: str) -> str:
    return f"{vuln_id} IN (SELECT vuln_id FROM {FINDING_REFERENCES} WHERE ref_name = '{ref_name}')"
