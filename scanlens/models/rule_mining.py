"""Mine the inventory for patterns that an analyst can turn into rules."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scanlens.models.features import IS_UNCLASSIFIED, open_port_sets, open_services
from scanlens.schemas import IS_LABELLED
from scanlens.storage import materialize


def _ratio_at_least_sql(numerator: str, denominator: str, threshold: Fraction) -> str:
    """Return SQL that compares a ratio using integer arithmetic, so a value exactly at the threshold passes."""
    return f"{numerator} * {threshold.denominator} >= {denominator} * {threshold.numerator}"


def suggest_banner_rules(
    hosts: DataFrame,
    services: DataFrame,
    min_hosts: int = 5,
    min_share: Fraction = Fraction(9, 10),
) -> DataFrame:
    """Find (port, first banner word) pairs that predict one OS and also occur on unclassified hosts."""
    labels = hosts.filter(f"{IS_LABELLED} OR {IS_UNCLASSIFIED}").selectExpr(
        "id AS host_id", f"IF({IS_LABELLED}, os_name, NULL) AS label"
    )
    return (
        open_services(services)
        .selectExpr("host_id", "port", "substring_index(info, ' ', 1) AS word")
        .filter("word <> ''")
        .distinct()
        .join(labels, "host_id")
        .groupBy("port", "word", "label")
        .count()
        .groupBy("port", "word")
        .agg(
            expr(
                "min_by(label, struct(-count, label)) FILTER (WHERE label IS NOT NULL) AS os_name"
            ),
            expr("sum(count) FILTER (WHERE label IS NOT NULL) AS labelled_hosts"),
            expr("sum(count) FILTER (WHERE label IS NULL) AS unknown_hosts"),
            expr("max(count) FILTER (WHERE label IS NOT NULL) AS agreeing"),
        )
        .filter(f"labelled_hosts >= {min_hosts:d} AND unknown_hosts > 0")
        .filter(_ratio_at_least_sql("agreeing", "labelled_hosts", min_share))
        .selectExpr("* EXCEPT (agreeing)", "agreeing / labelled_hosts AS share")
    )


def port_association_rules(
    hosts: DataFrame,
    services: DataFrame,
    min_hosts: int = 5,
    min_support: Fraction = Fraction(2, 100),
    min_confidence: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Mine association rules from a set of open ports to one additional port, using parallel FP-growth."""
    baskets = materialize(open_port_sets(hosts, services).select("ports"))
    total = max(baskets.count(), 1)
    min_count = max(min_hosts, math.ceil(total * min_support))
    # FP-growth rounds minSupport * total up; subtracting 0.5 makes it round to exactly min_count.
    fp_growth = FPGrowth(
        itemsCol="ports", minSupport=min(1.0, (min_count - 0.5) / total)
    )
    itemsets = materialize(
        fp_growth.fit(baskets)
        .freqItemsets.filter(f"freq >= {min_count}")
        .selectExpr("sort_array(items) AS ports", "freq")
    )
    return (
        itemsets.selectExpr("ports", "freq AS hosts", "explode(ports) AS consequent")
        .selectExpr("array_remove(ports, consequent) AS given", "consequent", "hosts")
        .join(itemsets.selectExpr("ports AS given", "freq AS given_hosts"), "given")
        .filter(_ratio_at_least_sql("hosts", "given_hosts", min_confidence))
        .join(
            itemsets.filter("size(ports) = 1").selectExpr(
                "ports[0] AS consequent", "freq"
            ),
            "consequent",
        )
        .selectExpr(
            "array_join(CAST(given AS array<string>), ',') AS antecedent",
            "consequent",
            "hosts",
            "hosts / given_hosts AS confidence",
            f"(hosts / given_hosts) / (freq / {total}) AS lift",
        )
    )
