"""Planning, rule mining and model queries that help analysts prioritize follow-up work."""

from pyspark.sql import DataFrame, SparkSession

from scanlens.models import families, outliers, rule_mining, similarity
from scanlens.operators import identity, planning
from scanlens.plans import training
from scanlens.plans.workspace import Workspace
from scanlens.queries.shared_sql import IS_LABELLED
from scanlens.sources.estate import Data, Estate


def asset_identity_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group host records that likely represent the same machine, linked by shared addresses, MACs or names."""
    return identity.asset_groups(Estate.of(spark, data).hosts)


def discovery_port_plan(spark: SparkSession, data: Data) -> DataFrame:
    """Count the addresses missed by the discovery ports and suggest additional ports to cover them."""
    estate = Estate.of(spark, data)
    return planning.discovery_port_plan(estate.hosts, estate.services)


def remediation_plan(spark: SparkSession, data: Data) -> DataFrame:
    """Greedily select the ten CVE fixes that resolve the most findings."""
    return planning.remediation_plan(Estate.of(spark, data).inventory)


def suggest_banner_rules(spark: SparkSession, data: Data) -> DataFrame:
    """Suggest banner rules from OS-specific signatures that also occur on unclassified hosts."""
    estate = Estate.of(spark, data)
    return rule_mining.suggest_banner_rules(estate.hosts, estate.services)


SUGGEST_BANNER_RULES_SQL = f"""
WITH signatures AS (
    SELECT DISTINCT port, split_part(s.info, ' ', 1) AS word, h.id, os_name
    FROM services s JOIN hosts h ON h.id = s.host_id WHERE state = 'open' AND word <> ''
), votes AS (
    SELECT port, word, os_name, count(*) AS agreeing,
        (sum(count(*)) OVER (PARTITION BY port, word))::BIGINT AS labelled_hosts
    FROM signatures WHERE {IS_LABELLED} GROUP BY port, word, os_name
)
SELECT port, word, os_name, labelled_hosts, unknown_hosts, agreeing / labelled_hosts AS share
FROM votes
JOIN (SELECT port, word, count(*) AS unknown_hosts FROM signatures WHERE os_name = 'Unknown' GROUP BY ALL)
    USING (port, word)
WHERE labelled_hosts >= 5 AND agreeing * 10 >= labelled_hosts * 9
"""


def port_association_rules(spark: SparkSession, data: Data) -> DataFrame:
    """Mine association rules between ports to identify services that shallow scans likely missed."""
    estate = Estate.of(spark, data)
    return rule_mining.port_association_rules(estate.hosts, estate.services)


def similar_labelled_hosts(spark: SparkSession, data: Data) -> DataFrame:
    """Match each unclassified host to the labelled host with the most similar open ports."""
    estate = Estate.of(spark, data)
    return similarity.similar_labelled_hosts(estate.hosts, estate.services)


def cluster_unknown_hosts(spark: SparkSession, data: Data) -> DataFrame:
    """Cluster unclassified hosts by open ports so that one rule can cover a device family."""
    estate = Estate.of(spark, data)
    return families.cluster_unclassified_hosts(estate.hosts, estate.services)


def unusual_host_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Compute anomaly scores for each host's ports, banners and pages relative to its subnet and label."""
    estate = Estate.of(spark, data)
    return outliers.score_host_anomalies(
        estate.hosts, estate.services, estate.page_sources
    )


def predict_host_os(spark: SparkSession, data: Data) -> DataFrame:
    """Train an OS classifier on labelled hosts, save it, and return predictions for all hosts."""
    return training.train_os_model(Workspace.scratch(spark, data, "os-model")).table(
        "predictions"
    )


def predict_critical_exposure(spark: SparkSession, data: Data) -> DataFrame:
    """Train and save a critical-finding classifier, then score all hosts, including unassessed ones."""
    return training.train_exposure_model(
        Workspace.scratch(spark, data, "exposure-model")
    ).table("predictions")
