"""Score how anomalous each host is relative to hosts in the same subnet or with the same label.

A trait is an open port, or a word anywhere in a banner or a saved page. Its surprisal is the negative
log2 of its leave-one-out frequency among a host's peers. In small peer groups, that frequency is
smoothed towards the global frequency. Ports, banners and pages are weighted equally in a score,
regardless of how many traits each contributes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from scanlens.functions.network import addresses_from_file_name, subnet
from scanlens.models.features import open_services
from scanlens.operators.joins import join_aggregate
from scanlens.operators.partitioning import repartition_if_small
from scanlens.schemas import IS_LABELLED
from scanlens.storage import materialize_and_clean_up, write_scratch_table
from scanlens.task_sizes import bounded_tasks

# Weight of the global prior in each peer group, as a pseudocount of peers.
_PRIOR_PEERS = 5


def _words(text_col: str) -> Column:
    """Extract the distinct lowercase words of the full text, splitting words longer than 64 characters."""
    return array_distinct(
        regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]{1,64}"), 0)
    )


def _service_traits(host_groups: DataFrame, services: DataFrame) -> DataFrame:
    open_df = open_services(services)
    ports = open_df.selectExpr(
        "host_id", "'port' AS source", "concat_ws('/', string(port), proto) AS value"
    )
    words = open_df.select(
        "host_id", lit("banner").alias("source"), explode(_words("info")).alias("value")
    )
    traits = ports.unionByName(words).distinct().join(host_groups, "host_id")
    return traits.selectExpr(
        "source",
        "host_id AS member",
        "subnet",
        "label",
        "source || ' ' || value AS trait",
    )


def _page_traits(sites: DataFrame, pages: DataFrame) -> DataFrame:
    return (
        repartition_if_small(pages)
        .select(explode(addresses_from_file_name()).alias("address"), "body")
        .select("address", explode(_words("body")).alias("word"))
        .distinct()
        .join(sites, "address")
        .selectExpr(
            "'page' AS source",
            "site AS member",
            "subnet",
            "label",
            "'page ' || word AS trait",
        )
    )


def _with_surprisal(traits: DataFrame) -> DataFrame:
    """Add each trait's surprisal as ``in_subnet`` and ``in_label``. Peers are counted separately per source."""
    members = traits.drop("trait").distinct()

    def count_traits(*group_cols: str) -> DataFrame:
        trait_counts = traits.groupBy("source", *group_cols, "trait").agg(
            count("*").alias("sharing")
        )
        peer_counts = members.groupBy("source", *group_cols).agg(
            count("*").alias("peers")
        )
        return join_aggregate(trait_counts, peer_counts, ["source", *group_cols]).drop(
            "source"
        )

    global_priors = count_traits().selectExpr("trait", "sharing / peers AS prior")
    surprisal_expr = (
        f"log2((peers - 1 + {_PRIOR_PEERS}) / (sharing - 1 + {_PRIOR_PEERS} * prior))"
    )
    scored_traits = traits
    for group_col in ("subnet", "label"):
        surprisals = join_aggregate(
            count_traits(group_col), global_priors, ["trait"]
        ).selectExpr(
            group_col,
            "trait",
            f"IF({group_col} IS NULL, NULL, {surprisal_expr}) AS in_{group_col}",
        )
        scored_traits = join_aggregate(scored_traits, surprisals, [group_col, "trait"])
    return scored_traits


def _scores(hosts: DataFrame, services: DataFrame, pages: DataFrame) -> DataFrame:
    host_groups = hosts.select(
        expr("id AS host_id"),
        "address",
        "os_name",
        subnet("address").alias("subnet"),
        expr(f"IF({IS_LABELLED}, os_name, NULL) AS label"),
    )
    # Pages are keyed by address. Score them once per site (an address and label pair), regardless of how many
    # host rows share it.
    sites = host_groups.groupBy("address", "subnet", "label").agg(
        F.min("host_id").alias("site")
    )
    traits = write_scratch_table(
        _service_traits(host_groups, services).unionByName(_page_traits(sites, pages))
    )
    means = [
        avg(column).alias(column) for column in ("in_subnet", "in_label", "overall")
    ]
    member_scores = (
        _with_surprisal(traits)
        .selectExpr("*", "coalesce((in_subnet + in_label) / 2, in_subnet) AS overall")
        .groupBy("source", "member")
        .agg(*means, expr("min(struct(-overall AS lead, trait)) AS oddest"))
    )
    host_cols = ["host_id", "address", "os_name", "subnet"]
    memberships = join_aggregate(
        host_groups, sites.drop("subnet"), ["address", "label"]
    ).selectExpr(
        *host_cols,
        "stack(3, 'port', host_id, 'banner', host_id, 'page', site) AS (source, member)",
    )
    return (
        join_aggregate(memberships, member_scores, ["source", "member"])
        .groupBy(*host_cols)
        .agg(*means, F.min("oddest").alias("oddest"))
        .selectExpr(
            *host_cols,
            "round(in_subnet, 6) AS subnet_score",
            "round(in_label, 6) AS label_score",
            "round(overall, 6) AS score",
            "oddest.trait AS oddest_trait",
        )
    )


def score_host_anomalies(
    hosts: DataFrame, services: DataFrame, pages: DataFrame
) -> DataFrame:
    """Compute the mean surprisal in bits, within its subnet and within its label, for each host with any trait.

    ``score`` is the mean of the two, or just the subnet score for an unlabelled host. ``oddest_trait`` is the
    trait with the highest surprisal.
    """
    with bounded_tasks(hosts, services, pages):
        return materialize_and_clean_up(lambda: _scores(hosts, services, pages))
