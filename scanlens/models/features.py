"""Extract model features from a host's open services."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scanlens.schemas import UNKNOWN_OS

# SQL predicate on the hosts table.
IS_UNCLASSIFIED = f"os_name = '{UNKNOWN_OS}'"

# Hold out every fifth host for model evaluation.
TRAIN_TEST_SPLIT = "IF(host_id % 5 = 0, 'test', 'train')"

FEATURE_COUNT = 2**14
TOKEN_HASH_BUCKETS = 16 * FEATURE_COUNT


def open_services(services: DataFrame) -> DataFrame:
    return services.filter("state = 'open'")


def open_port_sets(
    hosts: DataFrame, services: DataFrame, port_expr: str = "port"
) -> DataFrame:
    """Return hosts that have an open service, with the sorted set of the SQL expression ``port_expr`` as ``ports``.

    The set size is bounded by the port range, regardless of how many rows a host has.
    """
    per_host = (
        open_services(services)
        .groupBy("host_id")
        .agg(expr(f"sort_array(collect_set({port_expr})) AS ports"))
    )
    return hosts.withColumnRenamed("id", "host_id").join(per_host, "host_id")


def hash_token_sql(token: str) -> str:
    """Return SQL that hashes a token into a fixed number of buckets, which bounds the size of a host's token set."""
    return f"pmod(hash({token}), {TOKEN_HASH_BUCKETS})"


def with_service_tokens(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Return hosts that have an open service, with hashed ``tokens`` for their ports, service names and banners.

    A banner is tokenized into words, plus its prefix through the first number to capture the product's major version.
    """
    tokens = r"""concat(
        array('port:' || proto || '/' || port, 'service:' || port || '/' || coalesce(name, '')),
        regexp_extract_all(coalesce(info, ''), '^[^0-9]++[0-9]+', 0),
        regexp_extract_all(coalesce(info, ''), '[\\p{L}\\p{N}][\\p{L}\\p{N}.-]*', 0))"""
    per_host = (
        open_services(services)
        .selectExpr("host_id", f"explode({tokens}) AS token")
        .groupBy("host_id")
        .agg(expr(f"collect_set({hash_token_sql('token')}) AS tokens"))
    )
    return hosts.withColumnRenamed("id", "host_id").join(per_host, "host_id")


def token_vectorizer() -> HashingTF:
    """Create a pipeline stage that hashes ``tokens`` into sparse binary ``features``; it needs no vocabulary."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
