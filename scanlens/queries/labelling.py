"""Rule files, and the operating-system labels that they give to hosts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scanlens.operators import classify, cleaning, summaries
from scanlens.plans import refresh, reports
from scanlens.plans.workspace import Workspace
from scanlens.queries.shared_sql import ascii_lower, stripped
from scanlens.sources.estate import Data, Estate
from scanlens.sources.pages import page_addresses
from scanlens.sources.rule_files import BANNER_RULES, PAGE_RULES, load_rules, validate

DRAFT_PATTERNS = (
    r"IW-[[:digit:]]\{3\}\>",
    r"\(help\|support\)\.\(routavia\|hoardex\)\.example",
    r"^<h1>[[:alpha:]]\+[[:space:]]\w\+</h1>$",
    r"<title>\([^<]*\)</title>.*<h1>\1</h1>",
    r"\<[[:alnum:]]\++\? (handset)",
)

_RULE_LINES = rf"""(
    SELECT file_name, kind, line_no, line, string_split(line, ',') AS raw,
        [{stripped("part")} FOR part IN string_split(line, ',')] AS field
    FROM (
        SELECT file_name, kind, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
        FROM (SELECT *, regexp_split_to_array(body, '\r\n|\r|\n') AS lines FROM rule_files)
    )
    WHERE {stripped("line")} <> ''
)"""

_QUADS = r"regexp_extract_all(file_name, '\d{1,3}(\.\d{1,3}){3}')"


def validate_banner_rules(spark: SparkSession, data: Data) -> DataFrame:
    """Return all format errors in the banner rule files. The active rule file must exist."""
    return validate(
        Estate.of(spark, data).rule_files, BANNER_RULES, [BANNER_RULES.active_file]
    )


VALIDATE_BANNER_RULES_SQL = f"""
WITH lines AS (FROM {_RULE_LINES} WHERE kind = 'banner'), split AS (FROM lines WHERE len(raw) = 7 AND line_no > 1)
SELECT file_name, line_no, 'comma_count' AS error FROM lines WHERE len(raw) <> 7
UNION ALL SELECT file_name, line_no, 'os_name_required' FROM split WHERE field[1] = ''
UNION ALL SELECT file_name, line_no, 'bad_port' FROM split WHERE NOT regexp_full_match(field[3], '[0-9]*')
UNION ALL SELECT file_name, line_no, 'unmatched_quote' FROM split WHERE len(string_split(line, '''')) % 2 = 0
UNION ALL SELECT file_name, 0, 'empty_file' FROM rule_files WHERE kind = 'banner' AND body = ''
"""


def validate_page_rules(spark: SparkSession, data: Data) -> DataFrame:
    """Return all format errors in the page rule files. The active rule file must exist."""
    return validate(
        Estate.of(spark, data).rule_files, PAGE_RULES, [PAGE_RULES.active_file]
    )


VALIDATE_PAGE_RULES_SQL = f"""
WITH lines AS (FROM {_RULE_LINES} WHERE kind = 'page'), split AS (FROM lines WHERE len(raw) = 6 AND line_no > 1)
SELECT file_name, line_no, 'comma_count' AS error FROM lines WHERE len(raw) <> 6
UNION ALL SELECT file_name, line_no, 'os_name_required' FROM split WHERE field[1] = ''
UNION ALL SELECT file_name, line_no, 'pattern_required' FROM split WHERE field[3] = ''
UNION ALL SELECT file_name, line_no, 'bad_only_unknown' FROM split WHERE lower(field[6]) NOT IN ('true', 'false', '')
"""


def load_banner_rules(spark: SparkSession, data: Data) -> DataFrame:
    """Load typed rules from all valid banner rule files, saving the errors of rejected files alongside them."""
    return reports.register_rules(
        Workspace.scratch(spark, data, "banner-rules"), BANNER_RULES
    ).table("rules")


LOAD_BANNER_RULES_SQL = f"""
SELECT file_name, line_no AS rule_no, raw[1] AS os_name, nullif(raw[2], '') AS os_flavor,
    try_cast(field[3] AS INT) AS port, nullif(raw[4], '') AS service_name, nullif(raw[5], '') AS info_pattern,
    nullif(raw[6], '') AS purpose, nullif(raw[7], '') AS prev_os_name
FROM {_RULE_LINES}
WHERE kind = 'banner' AND line_no > 1 AND file_name NOT IN (SELECT file_name FROM ({VALIDATE_BANNER_RULES_SQL}))
"""


def load_page_rules(spark: SparkSession, data: Data) -> DataFrame:
    """Load typed rules from all valid page rule files, saving the errors of rejected files alongside them."""
    return reports.register_rules(
        Workspace.scratch(spark, data, "page-rules"), PAGE_RULES
    ).table("rules")


LOAD_PAGE_RULES_SQL = f"""
SELECT file_name, line_no AS rule_no, raw[1] AS os_name, nullif(raw[2], '') AS os_flavor, raw[3] AS grep_pattern,
    nullif(raw[4], '') AS info, nullif(raw[5], '') AS purpose, lower(field[6]) = 'true' AS only_unknown
FROM {_RULE_LINES}
WHERE kind = 'page' AND line_no > 1 AND file_name NOT IN (SELECT file_name FROM ({VALIDATE_PAGE_RULES_SQL}))
"""


def _load_banner_rules_sql(file_name: str = "banner_rules.csv") -> str:
    return f"""(
        SELECT *, prev_os_name AS guard, NULL::VARCHAR AS info
        FROM ({LOAD_BANNER_RULES_SQL}) WHERE file_name = '{file_name}')"""


_PAGE_RULES_SQL = f"""(
    SELECT *, CASE WHEN only_unknown THEN 'Unknown' END AS guard
    FROM ({LOAD_PAGE_RULES_SQL}) WHERE file_name = 'page_rules.csv')"""


def _banner_matches_sql(rules: str, services: str = "services") -> str:
    return rf"""
        SELECT DISTINCT s.host_id, r.rule_no
        FROM {services} s JOIN {rules} r
            ON (r.port IS NULL OR r.port = s.port)
            AND (coalesce(r.service_name, '%') = '%' OR r.service_name = s.name)
            AND (coalesce(r.info_pattern, '%') = '%' OR s.info LIKE r.info_pattern ESCAPE '\')"""


def _labelled_hosts_sql(hosts: str, matches: str, rules: str, label_source: str) -> str:
    """Build SQL that applies matching rules to ``hosts`` in order and records which rules fired."""
    update_exprs = ", ".join(
        f"CASE WHEN fires THEN coalesce(rule.{field}, {field}) ELSE {field} END"
        for field in ("os_name", "os_flavor", "purpose", "info")
    )
    return f"""(
        WITH RECURSIVE queue AS MATERIALIZED (
            SELECT host_id, rule, row_number() OVER (PARTITION BY host_id ORDER BY rule.rule_no) AS turn
            FROM ({matches}) m JOIN {rules} rule ON rule.rule_no = m.rule_no
        ), states AS (
            SELECT id, address, os_name, os_flavor, purpose, info, comments, []::INT[] AS fired, 0::BIGINT AS done
            FROM {hosts}
            UNION ALL
            SELECT id, address, {update_exprs}, CASE WHEN fires THEN '{label_source}' ELSE comments END,
                CASE WHEN fires THEN list_append(fired, rule.rule_no) ELSE fired END, turn
            FROM (
                SELECT *, rule.guard IS NULL OR rule.guard = os_name AS fires
                FROM states JOIN queue ON host_id = id AND turn = done + 1
            )
        )
        FROM states QUALIFY done = max(done) OVER (PARTITION BY id)
    )"""


def labelled_by_banner_sql(
    hosts: str = "hosts",
    services: str = "services",
    file_name: str = "banner_rules.csv",
) -> str:
    rules = _load_banner_rules_sql(file_name)
    return _labelled_hosts_sql(
        hosts, _banner_matches_sql(rules, services), rules, "banner-rule"
    )


def _rule_usage_sql(labelled_hosts: str, matches: str, rules: str) -> str:
    return f"""
        SELECT r.rule_no, r.os_name, count(h.id) AS matched,
            count(*) FILTER (list_contains(h.fired, r.rule_no)) AS fired,
            count(*) FILTER (h.fired[-1] = r.rule_no) AS decided
        FROM {rules} r LEFT JOIN ({matches}) m USING (rule_no) LEFT JOIN {labelled_hosts} h ON h.id = m.host_id
        GROUP BY r.rule_no, r.os_name"""


def match_banner_rules(spark: SparkSession, data: Data) -> DataFrame:
    """Return the banner rules that match each host's services."""
    estate = Estate.of(spark, data)
    matches = classify.banner_matches(estate.services, estate.rules(BANNER_RULES))
    return matches.select("host_id", "rule.rule_no").distinct()


MATCH_BANNER_RULES_SQL = _banner_matches_sql(_load_banner_rules_sql())


def classify_by_banner(spark: SparkSession, data: Data) -> DataFrame:
    """Apply the banner rules in file order and return each host's labels."""
    estate = Estate.of(spark, data)
    labelled_hosts = classify.classify_by_banner(
        estate.hosts, estate.services, estate.rules(BANNER_RULES)
    )
    return labelled_hosts.selectExpr(
        "id AS host_id", "os_name", "os_flavor", "purpose", "comments"
    )


CLASSIFY_BY_BANNER_SQL = f"SELECT id AS host_id, os_name, os_flavor, purpose, comments FROM {labelled_by_banner_sql()}"


def banner_rule_usage(spark: SparkSession, data: Data) -> DataFrame:
    """Return usage counts showing which banner rules never match, are blocked by their guard or are overridden."""
    estate = Estate.of(spark, data)
    return classify.banner_rule_usage(
        estate.hosts, estate.services, estate.rules(BANNER_RULES)
    )


BANNER_RULE_USAGE_SQL = _rule_usage_sql(
    labelled_by_banner_sql(), MATCH_BANNER_RULES_SQL, _load_banner_rules_sql()
)


def banner_rule_change_impact(
    spark: SparkSession, data: Data, proposed_file: str = "banner_rules_next.csv"
) -> DataFrame:
    """Return the hosts whose labels differ between the active and proposed banner rule files."""
    estate = Estate.of(spark, data)
    active = estate.rules(BANNER_RULES)
    proposed = load_rules(estate.rule_files, BANNER_RULES, proposed_file)
    return classify.rule_change_impact(estate.hosts, estate.services, active, proposed)


BANNER_RULE_CHANGE_IMPACT_SQL = f"""
SELECT id AS host_id, a.address, a.os_name AS old_os_name, b.os_name AS new_os_name, a.os_flavor AS old_os_flavor,
    b.os_flavor AS new_os_flavor, a.purpose AS old_purpose, b.purpose AS new_purpose
FROM {labelled_by_banner_sql()} a JOIN {labelled_by_banner_sql(file_name="banner_rules_next.csv")} b USING (id)
WHERE (a.os_name, a.os_flavor, a.purpose) IS DISTINCT FROM (b.os_name, b.os_flavor, b.purpose)
"""


def reclassify_until_stable(spark: SparkSession, data: Data) -> DataFrame:
    """Reapply the banner rules until convergence and return each host's labels."""
    estate = Estate.of(spark, data)
    return classify.classify_until_stable(
        estate.hosts, estate.services, estate.rules(BANNER_RULES)
    )


def read_page_sources(spark: SparkSession, data: Data) -> DataFrame:
    """Return each saved web page with the addresses extracted from its file name."""
    return page_addresses(Estate.of(spark, data).page_sources)


READ_PAGE_SOURCES_SQL = f"""
SELECT file_name, generate_subscripts(quads, 1)::INT AS position, unnest(quads) AS address, length(body) AS chars
FROM (SELECT *, {_QUADS} AS quads FROM page_sources)
"""


def try_page_patterns(
    spark: SparkSession, data: Data, patterns: Sequence[str] = DRAFT_PATTERNS
) -> DataFrame:
    """Return the saved pages and lines that match the given draft page rule patterns."""
    return classify.try_patterns(Estate.of(spark, data).page_sources, patterns)


def match_page_rules(spark: SparkSession, data: Data) -> DataFrame:
    """Return the page rules that match the pages saved from each address."""
    estate = Estate.of(spark, data)
    matches = classify.page_matches(estate.page_sources, estate.rules(PAGE_RULES))
    return matches.select("address", "rule.rule_no").distinct()


MATCH_PAGE_RULES_SQL = rf"""
SELECT DISTINCT unnest(quads) AS address, rule_no
FROM (SELECT {_QUADS} AS quads, {ascii_lower("body")} AS page FROM page_sources)
JOIN {_PAGE_RULES_SQL}
    ON regexp_matches(page, '(?m)' || regexp_replace({ascii_lower("grep_pattern")}, '[+?|(){{}}]', '\\\0', 'g'))
"""

_PAGE_MATCHES_BY_HOST = f"SELECT id AS host_id, rule_no FROM hosts JOIN ({MATCH_PAGE_RULES_SQL}) USING (address)"


def labelled_by_page_sql(hosts: str = "hosts") -> str:
    return _labelled_hosts_sql(
        hosts, _PAGE_MATCHES_BY_HOST, _PAGE_RULES_SQL, "page-rule"
    )


def classify_by_page(spark: SparkSession, data: Data) -> DataFrame:
    """Apply the page rules in file order and return each host's labels."""
    estate = Estate.of(spark, data)
    rules = estate.rules(PAGE_RULES)
    matched_rules = classify.collect_matched_rules(
        classify.page_matches(estate.page_sources, rules), "address"
    )
    labelled_hosts = classify.classify_by_page(estate.hosts, matched_rules)
    return labelled_hosts.selectExpr(
        "id AS host_id",
        "address",
        "os_name",
        "os_flavor",
        "purpose",
        "info",
        "comments",
    )


CLASSIFY_BY_PAGE_SQL = f"""
SELECT id AS host_id, address, os_name, os_flavor, purpose, info, comments FROM {labelled_by_page_sql()}
"""


def page_rule_usage(spark: SparkSession, data: Data) -> DataFrame:
    """Return usage counts showing which page rules never match, skip already labelled hosts or are overridden."""
    estate = Estate.of(spark, data)
    return classify.page_rule_usage(
        estate.hosts, estate.page_sources, estate.rules(PAGE_RULES)
    )


PAGE_RULE_USAGE_SQL = _rule_usage_sql(
    labelled_by_page_sql(), _PAGE_MATCHES_BY_HOST, _PAGE_RULES_SQL
)


def dead_hosts(spark: SparkSession, data: Data) -> DataFrame:
    """Return the addresses that a refresh would delete."""
    estate = Estate.of(spark, data)
    return cleaning.dead_addresses(estate.hosts, estate.services)


DEAD_HOSTS_SQL = """
SELECT address, count(*) AS host_rows
FROM hosts
WHERE address NOT IN (
    SELECT address FROM hosts
    WHERE length(comments) > 0 OR id IN (SELECT host_id FROM services WHERE state IN ('open', 'closed'))
)
GROUP BY address
"""


def refresh_inventory(spark: SparkSession, data: Data) -> DataFrame:
    """Prune and relabel the inventory, save it, and return the remaining hosts with their service counts."""
    saved = refresh.refresh_inventory(Workspace.scratch(spark, data, "refresh"))
    host_stats = summaries.with_counts(
        saved.table("hosts"), summaries.services_per_host(saved.table("services"))
    )
    return host_stats.select(
        "host_id",
        "address",
        "os_name",
        "os_flavor",
        "purpose",
        "info",
        "comments",
        "services",
    )


ACTIVE_SERVICES = (
    "(FROM services WHERE coalesce(state, '') NOT IN ('closed', 'filtered'))"
)
_LIVE_HOSTS = f"(SELECT * REPLACE ('discovery' AS comments) FROM hosts ANTI JOIN ({DEAD_HOSTS_SQL}) USING (address))"

REFRESH_INVENTORY_SQL = f"""
SELECT id AS host_id, address, os_name, os_flavor, purpose, info, comments,
    (SELECT count(*) FROM {ACTIVE_SERVICES} s WHERE s.host_id = h.id) AS services
FROM {labelled_by_page_sql(labelled_by_banner_sql(_LIVE_HOSTS, ACTIVE_SERVICES))} h
"""


def refresh_preview(spark: SparkSession, data: Data) -> DataFrame:
    """Return the hosts that a refresh would prune and the labels and notes that it would change."""
    estate = Estate.of(spark, data)
    refreshed = refresh.Refresher(estate).refresh(estate.hosts, estate.services)
    return cleaning.host_changes(estate.hosts, refreshed["hosts"])


REFRESH_PREVIEW_SQL = f"""
WITH refreshed AS MATERIALIZED ({REFRESH_INVENTORY_SQL})
FROM (
    SELECT host_id, h.address, unnest(['os_name', 'os_flavor', 'purpose', 'info']) AS change,
        unnest([h.os_name, h.os_flavor, h.purpose, h.info]) AS old_value,
        unnest([r.os_name, r.os_flavor, r.purpose, r.info]) AS new_value
    FROM hosts h JOIN refreshed r ON r.host_id = h.id
)
WHERE old_value IS DISTINCT FROM new_value
UNION ALL SELECT id, address, 'pruned', NULL, NULL FROM hosts WHERE id NOT IN (SELECT host_id FROM refreshed)
"""
