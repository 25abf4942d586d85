"""Check definitions for the findings report. The defaults can be overridden from Python or a JSON file.

Patterns are unanchored and case-sensitive. ``%`` is a wildcard that matches any text, including line
breaks; all other characters are literal.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from scanlens.functions.patterns import holds

# The scanner plugin that reports authentication failures.
AUTH_FAILURE_PLUGIN = 21745

# Patterns for the name of a Unix compliance finding, and for an audit that ran without root privileges.
UNIX_AUDIT_NAME = "nix%ompliance"
UNPRIVILEGED_AUDIT_TEXT = "audit check is not running as root"


@dataclass(frozen=True)
class ServiceCheck:
    """A check that flags services by port, name and banner. Unset criteria are ignored.

    If ``confirmed_by`` is set, that scanner plugin must have reported a finding for the service's address, and the
    service matches in any state; otherwise it must be open. ``label`` overrides the service name in the result.
    """

    check_id: str
    port: int | None = None
    except_port: int | None = None
    name: str | None = None
    banner: str | None = None
    label: str | None = None
    confirmed_by: int | None = None

    def condition(self) -> str:
        """Return this check as a SQL predicate on ``services``."""
        predicates = [] if self.confirmed_by is not None else ["state = 'open'"]
        if self.port is not None:
            predicates.append(f"port = {self.port:d}")
        if self.except_port is not None:
            predicates.append(f"port <> {self.except_port:d}")
        predicates += [
            holds(column, pattern)
            for column, pattern in (("name", self.name), ("info", self.banner))
            if pattern
        ]
        return " AND ".join(predicates) or "true"


@dataclass(frozen=True)
class Plugin:
    """A scanner plugin whose findings are reported under ``title``."""

    plugin_id: int
    title: str
    tier: str = "standard"


@dataclass(frozen=True)
class PluginGroup:
    """A high-severity vulnerability that any of several plugins can report."""

    label: str
    qualifier: str
    plugin_ids: Sequence[int]


@dataclass(frozen=True)
class ComplianceCheck:
    """A check that fails a host when a single finding matches ``finding_name`` and all ``patterns``."""

    check_id: str
    patterns: Sequence[str]
    finding_name: str = UNIX_AUDIT_NAME

    def condition(self) -> str:
        """Return this check as a SQL predicate on ``vulns``."""
        return " AND ".join(
            [
                holds("name", self.finding_name),
                *(holds("info", pattern) for pattern in self.patterns),
            ]
        )


# Clear-text and obsolete protocols.
INSECURE_PROTOCOLS = (
    ServiceCheck("telnet", name="elnet", port=23),
    ServiceCheck("telnet_other_port", name="elnet", banner="elnet", except_port=23),
    ServiceCheck("ftp", name="ftp", port=21),
    ServiceCheck("tftp", name="tftp", port=69),
    ServiceCheck("finger", name="finger", port=79),
    ServiceCheck("chargen", name="chargen", port=19),
    ServiceCheck("rlogin", name="rlogin", port=513),
    ServiceCheck("pop", name="pop"),
    ServiceCheck("imap", name="imap"),
    ServiceCheck("vnc", banner="VNC%rotocol"),
    ServiceCheck("ssh_v1", banner="SSH%rotocol%1.", label="SSHv1"),
    ServiceCheck("snmp", name="snmp", label="SNMPv1/2", confirmed_by=41028),
)

# Banners that identify end-of-life releases.
OUTDATED_SERVICES = (
    ServiceCheck("sql_server_2016", port=1433, banner="SQL%Server%2016"),
    ServiceCheck("sql_server_2008", port=1433, banner="SQL%Server%2008"),
)

# Scanner plugins that get their own heading in the report.
PLUGINS = (
    Plugin(10079, "FTP accepts anonymous users"),
    Plugin(41028, "SNMP answers to the default community"),
    Plugin(12107, "Antivirus signatures are stale"),
    Plugin(35372, "DNS accepts unauthenticated record updates"),
    Plugin(10595, "DNS hands out whole zones"),
    Plugin(12217, "DNS reveals what is in its cache"),
    Plugin(10539, "DNS recursion exposes the cache to poisoning"),
    Plugin(20007, "Obsolete SSL version is offered"),
    Plugin(26925, "VNC asks for no password"),
    Plugin(11459, "Name of the last user is shown"),
    Plugin(11422, "Web server still serves its sample files"),
    Plugin(34460, "Web server is past its end of life"),
    Plugin(47709, "Windows 2000 is past its end of life"),
    Plugin(54581, "SMTP accepts anonymous sign-in"),
    Plugin(57582, "Certificate is self-signed"),
    Plugin(42256, "NFS share is readable by anyone"),
    Plugin(10249, "SMTP confirms account names"),
    Plugin(10172, "Printer is open without sign-in"),
    Plugin(11040, "Reverse proxy is unrestricted"),
    Plugin(11026, "Unapproved wireless access point"),
    Plugin(40477, "Unapproved modem"),
    Plugin(35029, "Management console keeps its default sign-in"),
    Plugin(19552, "Web console discloses internal details"),
    Plugin(63522, "Browser lacks the MS13-008 update", "critical"),
    Plugin(44110, "Browser lacks the MS10-002 update", "critical"),
    Plugin(26187, "Tivoli Storage Manager client is unpatched", "critical"),
    Plugin(77823, "Shell is open to Shellshock", "critical"),
)

CRITICAL_PLUGIN_IDS = tuple(
    plugin.plugin_id for plugin in PLUGINS if plugin.tier == "critical"
)

# High-severity vulnerabilities and the scanner plugin ids that report them.
PLUGIN_GROUPS = (
    PluginGroup("MS08-067", "?", (34476, 34821, 34477)),
    PluginGroup("MS06-040", "?", (22182, 22194)),
    PluginGroup("MS03-026", "?", (11790, 11808)),
    PluginGroup("MS05-039", "?", (19402, 19408)),
    PluginGroup("Adobe-", "PDF", (47164, 47165, 48374, 48375)),
    PluginGroup("Java-Atomic", "Windows", (57959, 64847, 66806)),
    PluginGroup(
        "Java-Atomic",
        "UNIX",
        (
            57956,
            57961,
            57991,
            58084,
            58130,
            58148,
            58179,
            58605,
            58606,
            58840,
            58866,
            64164,
            68459,
            68487,
        ),
    ),
)

# Patterns in the scanner's Unix compliance audit output that indicate a failed control.
COMPLIANCE_CHECKS = (
    ComplianceCheck(
        "password_length",
        (
            "8.3%Account%Expiration",
            "Remote",
            'Password length%than equal %." : [FAILED]',
        ),
    ),
    ComplianceCheck(
        "password_age",
        (
            "8.3%Account%Expiration",
            "Remote",
            'Maximum Password Age less than equal 90." : [FAILED]',
        ),
    ),
    ComplianceCheck(
        "remote_root_login", ("GEN001020", "3.2.1.38", "FAIL & root <> console")
    ),
    ComplianceCheck("hosts_equiv", ("3.2.1.85", "hosts.equiv%[FAILED]")),
)

_ENTRY_TYPES = {
    "insecure_protocols": ServiceCheck,
    "outdated_services": ServiceCheck,
    "plugins": Plugin,
    "plugin_groups": PluginGroup,
    "compliance": ComplianceCheck,
}


@dataclass(frozen=True)
class Catalogue:
    """The checks used in a report. ``follow_up_os`` is the device type listed for follow-up with its owners."""

    insecure_protocols: Sequence[ServiceCheck] = INSECURE_PROTOCOLS
    outdated_services: Sequence[ServiceCheck] = OUTDATED_SERVICES
    plugins: Sequence[Plugin] = PLUGINS
    plugin_groups: Sequence[PluginGroup] = PLUGIN_GROUPS
    compliance: Sequence[ComplianceCheck] = COMPLIANCE_CHECKS
    follow_up_os: str = "Zebra Printer"

    def plugin_ids(self) -> list[int]:
        """Return the sorted, distinct ids of all scanner plugins used in a report."""
        return sorted(
            {AUTH_FAILURE_PLUGIN}
            | {
                check.confirmed_by
                for check in self.insecure_protocols
                if check.confirmed_by is not None
            }
            | {plugin.plugin_id for plugin in self.plugins}
            | {
                plugin_id
                for group in self.plugin_groups
                for plugin_id in group.plugin_ids
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Catalogue":
        """Parse a JSON object keyed by this class's field names. Omitted fields keep their defaults."""
        return cls(
            **{
                name: (
                    tuple(_ENTRY_TYPES[name](**entry) for entry in value)
                    if name in _ENTRY_TYPES
                    else value
                )
                for name, value in json.loads(text).items()
            }
        )


DEFAULT_CATALOGUE = Catalogue()
