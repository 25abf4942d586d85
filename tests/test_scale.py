"""Test query plan and storage properties that matter when running on a cluster."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from scanlens import storage
from scanlens.operators import findings, listings
from scanlens.operators.joins import find_hot_keys, join_aggregate, salted_join
from scanlens.operators.partitioning import repartition_if_small
from scanlens.queries import all_queries
from scanlens.session import settings, run_concurrently

# Make Spark plan a few thousand rows as it would a large table.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}

QUERIES_WITH_JOINS = """
    insecure_protocols plugin_findings plugin_group_findings riskiest_hosts_per_subnet classify_by_banner
    classify_by_page inventory_dashboard subnet_exposure_rollup audit_inventory_integrity scan_listing plugin_outputs
    port_state_history import_overwrite_preview audit_scan_files uncaptured_web_endpoints approx_hosts_per_reference
    list_vulns similar_labelled_hosts
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, folder, plan_of, monkeypatch):
    """Return a function that captures the plans of a query's result and its intermediate checkpoints and writes."""

    def capture_plans(query_name: str) -> str:
        plans, df_class = [], type(spark.range(0))
        original_checkpoint = df_class.checkpoint
        monkeypatch.setattr(
            df_class,
            "checkpoint",
            lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
        )
        monkeypatch.setattr(
            df_class,
            "write",
            property(lambda df: plans.append(plan_of(df)) or DataFrameWriter(df)),
        )
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plans.append(plan_of(all_queries()[query_name](spark, folder)))
        return "".join(plans)

    return capture_plans


@pytest.mark.parametrize("name", QUERIES_WITH_JOINS)
def test_plans_have_no_cartesian_product_nested_loop_join_or_python_udf(
    all_plans_of, name
):
    plans = all_plans_of(name)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "Python")
        if node in plans
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [("list_vulns", "vulns"), ("list_services", "services"), ("list_hosts", "hosts")],
)
def test_listing_requests_share_one_table_scan(all_plans_of, name, table):
    assert all_plans_of(name).count(f"/{table}.parquet") == 1


def test_rule_file_body_is_pruned_from_exploded_rows(all_plans_of):
    generate_nodes = [
        line
        for line in all_plans_of("validate_banner_rules").splitlines()
        if "Generate posexplode" in line
    ]
    assert generate_nodes and not [line for line in generate_nodes if "body#" in line]


def test_salted_join_distributes_hot_key_without_aqe(spark):
    skewed_df = spark.range(0, 9000, 1, 2).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            skewed_df, key_counts_df, "key", find_hot_keys(key_counts_df)
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1500


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, folder, plan_of):
    plan = plan_of(all_queries()["outdated_services"](spark, folder), "formatted")
    assert "EqualTo(state,open)" in plan and "EqualTo(port,1433)" in plan
    assert (
        "ReadSchema: struct<id:bigint,address:string,name:string,os_name:string>"
        in plan
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda hosts_df, services_df: join_aggregate(
            services_df, services_df.groupBy("host_id").count(), ["host_id"], "left"
        ),
        lambda hosts_df, services_df: listings.service_listing(hosts_df, services_df),
        lambda hosts_df, _: findings.duplicate_macs(hosts_df),
    ],
)
def test_aqe_splits_skewed_join_partition(spark, plan_of, join):
    ids_df = spark.range(0, 9000, 1, 8)
    hosts_df = ids_df.selectExpr(
        "id",
        "md5(string(id)) address",
        "sha(string(id)) name",
        "string(IF(id % 3 = 0, 0, id)) mac",
    )
    services_df = ids_df.selectExpr(
        "id", "IF(id % 3 = 0, 0, id) host_id", "sha(string(id)) info"
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join(hosts_df, services_df)
        assert len(joined_df.collect()) >= 3000
        assert "skew=true" in plan_of(joined_df)


def test_only_small_inputs_are_repartitioned_to_default_parallelism(spark):
    large_df = spark.range(10**10)
    assert repartition_if_small(large_df) is large_df
    assert (
        repartition_if_small(spark.range(0, 10, 1, 1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert storage.new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_deletes_only_tables_written_within_it(spark):
    def list_scratch_tables() -> set[Path]:
        return set(Path(storage.get_shared_dir(spark)).glob("scanlens/table-*"))

    unscoped_df = storage.write_scratch_table(spark.range(3))
    tables_before = list_scratch_tables()
    with storage.scratch_scope():
        run_concurrently(spark, lambda: storage.write_scratch_table(unscoped_df))
        assert len(list_scratch_tables() - tables_before) == 1
    assert list_scratch_tables() == tables_before and unscoped_df.count() == 3


def test_local_mode_without_shared_dir_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        storage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    ] == checkpoint_dirs


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises_error(master):
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(stub_spark)
