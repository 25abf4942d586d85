"""Column functions for IP addresses and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    rlike,
    substring_index,
    when,
)

from scanlens.functions.literals import quote
from scanlens.functions.text import ascii_lower, null_if_empty

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_WHOLE_IPV4 = rf"\A{_IPV4}\z"
_GROUP = "[0-9a-fA-F]{1,4}"
_EXPANDED_IPV6 = rf"\A(?:{_GROUP}:){{6}}(?:{_GROUP}:{_GROUP}|{_IPV4})\z"
DOTTED_QUAD = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
_WEB_URL = r"(?i)\Ahttp(s?)://(?:[^/?#]*@)?(\[[^\]/?#]+\]|[^:/?#\[\]]+)(?::([0-9]*))?(?:[/?#]|\z)"


def is_ipv4(address: Column | str) -> Column:
    return rlike(address, lit(_WHOLE_IPV4))


def address_order(address: str) -> Column:
    """Build a binary sort key: IPv4 before IPv6, each by numeric value, then other strings by code point."""

    def ipv4_to_hex(ipv4: str) -> str:
        return f"array_join(transform(split({ipv4}, '[.]'), octet -> lpad(conv(octet, 10, 16), 2, '0')), '')"

    omitted_groups = (
        f"8 - regexp_count({address}, '[^:]+') - IF(contains({address}, '.'), 1, 0)"
    )
    expanded = (
        f"btrim(replace({address}, '::', repeat(':0', {omitted_groups}) || ':'), ':')"
    )
    group_hex = f"IF(contains(part, '.'), {ipv4_to_hex('part')}, lpad(part, 4, '0'))"
    return expr(f"""unhex(CASE
            WHEN {address} RLIKE {quote(_WHOLE_IPV4)} THEN '04' || {ipv4_to_hex(address)}
            WHEN {expanded} RLIKE {quote(_EXPANDED_IPV6)}
                THEN '06' || array_join(transform(split({expanded}, ':'), part -> {group_hex}), '')
            ELSE 'FF' || hex({address})
        END)""")


def ipv4_network(address: Column | str, prefix_length: int) -> Column:
    """Return the /8, /16 or /24 CIDR block containing an IPv4 address or smaller network, like ``10.4.7.0/24``."""
    octets = prefix_length // 8
    return concat(
        substring_index(address, ".", octets),
        lit(".0" * (4 - octets) + f"/{prefix_length}"),
    )


def subnet(address: Column | str) -> Column:
    """Return the /24 subnet of an IPv4 address, or ``ipv6`` for any other address."""
    return when(is_ipv4(address), ipv4_network(address, 24)).otherwise("ipv6")


def extract_dotted_quads(text: Column | str) -> Column:
    """Extract all IPv4-like substrings of ``text``, from left to right."""
    return regexp_extract_all(text, lit(DOTTED_QUAD), 0)


def addresses_from_file_name(file_name: Column | str = "file_name") -> Column:
    """Extract a saved page's source addresses from its basename, ignoring directory names."""
    return extract_dotted_quads(substring_index(file_name, "/", -1))


def url_scheme(url: Column | str) -> Column:
    """Return the URL scheme, ``http`` or ``https``, or null for any other input."""
    return lower(null_if_empty(regexp_extract(url, r"(?i)\A(https?)://", 1)))


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of an HTTP(S) URL without IPv6 brackets, or null for any other input."""
    return ascii_lower(
        null_if_empty(btrim(regexp_extract(url, _WEB_URL, 2), lit("[]")))
    )


def url_port(url: Column | str) -> Column:
    """Return the port of an HTTP(S) URL, falling back to the scheme's default port."""
    default_port = when(regexp_extract(url, _WEB_URL, 1) == "", "80").otherwise("443")
    return coalesce(
        null_if_empty(regexp_extract(url, _WEB_URL, 3)), default_port
    ).try_cast("int")
