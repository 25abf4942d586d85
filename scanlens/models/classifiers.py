"""Supervised models that predict a host's operating system and its probability of having a critical finding."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, exp, lit

from scanlens.checks import CRITICAL_PLUGIN_IDS
from scanlens.inventory import Inventory
from scanlens.models.features import (
    TRAIN_TEST_SPLIT,
    TOKEN_HASH_BUCKETS,
    hash_token_sql,
    token_vectorizer,
    with_service_tokens,
)
from scanlens.operators.findings import findings_of_plugins
from scanlens.operators.joins import find_hot_keys, join_aggregate, salted_join
from scanlens.operators.summaries import findings_per_host
from scanlens.schemas import IS_LABELLED
from scanlens.storage import write_scratch_table

# Additive smoothing for per-label token counts. Kept small so that rare labels can still be predicted.
_SMOOTHING = 0.001
# Log values are stored as fixed-point multiples of this unit, so that sums do not depend on row order.
_LOG_UNIT = 1e-9
# Sentinel token added to every host, so the most common label is a candidate even if no other token matches.
_ANY_HOST = -1

# L2 penalty on the summed loss, so regularization weakens as the training set grows.
_PENALTY = 10.0


def os_examples(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Return each host that has an open service, with its ``tokens`` and ``split`` (train, test or unlabelled)."""
    split = f"IF({IS_LABELLED}, {TRAIN_TEST_SPLIT}, 'unlabelled') AS split"
    return with_service_tokens(hosts, services).selectExpr(
        "host_id", split, "os_name", "tokens"
    )


def fit_os_model(examples: DataFrame) -> DataFrame:
    """Fit a naive Bayes model as a table with one row per ``token`` and ``os_name`` pair seen in training.

    It trains in one pass, tolerates some label noise and supports any number of labels. A label's score for a host
    is its ``prior``, plus ``unseen`` for each host token, plus the ``weight`` of each one seen with that label.
    """
    train = examples.filter("split = 'train'")
    count_aggs = count("*").alias("hosts"), F.expr("sum(size(tokens)) AS tokens")
    label_stats = write_scratch_table(train.groupBy("os_name").agg(*count_aggs))
    counts = (
        train.selectExpr("os_name", "explode(tokens) AS token")
        .groupBy("token", "os_name")
        .count()
    )
    weights = counts.selectExpr(
        "token", "os_name", f"log1p(count / {_SMOOTHING}D) AS weight"
    )
    most_common_label = label_stats.orderBy(desc("hosts"), "os_name").limit(1)
    fallback = most_common_label.selectExpr(
        f"{_ANY_HOST} AS token", "os_name", "0D AS weight"
    )
    log_exprs = {
        "weight": "weight",
        "prior": "ln(hosts)",
        "unseen": f"-log1p(tokens / {_SMOOTHING * TOKEN_HASH_BUCKETS}D)",
    }
    fixed_point_exprs = (
        f"bigint({expr} / {_LOG_UNIT}D) AS {name}" for name, expr in log_exprs.items()
    )
    return (
        weights.unionByName(fallback)
        .join(label_stats, "os_name")
        .selectExpr("token", "os_name", *fixed_point_exprs)
    )


def predict_os(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Return ``predicted_os`` and its ``confidence`` for each example; both are null if the model is empty.

    Each distinct token set is scored once, against the labels seen with any of its tokens in training.
    """
    profiled = examples.withColumn(
        "profile", F.expr("unhex(md5(string(sort_array(tokens))))")
    )
    profiles = write_scratch_table(
        profiled.selectExpr("profile", "sort_array(tokens) AS tokens").distinct()
    )
    token_expr = f"explode(array_append(tokens, {_ANY_HOST})) AS token"
    profile_tokens = profiles.selectExpr("profile", "size(tokens) AS size", token_expr)
    scores = (
        salted_join(
            profile_tokens,
            model,
            "token",
            find_hot_keys(profile_tokens.groupBy("token").count()),
        )
        .groupBy("profile", "os_name")
        .agg(F.expr("max(prior + size * unseen) + sum(weight) AS score"))
        .withColumn(
            "odds",
            exp(
                (col("score") - F.max("score").over(Window.partitionBy("profile")))
                * _LOG_UNIT
            ),
        )
    )
    best_labels = scores.groupBy("profile").agg(
        F.expr("min_by(os_name, struct(-score, os_name)) AS predicted_os"),
        F.expr("1 / double(sum(CAST(odds AS decimal(18, 12)))) AS confidence"),
    )
    predictions = join_aggregate(profiled, best_labels, ["profile"], "left")
    return predictions.select(
        "host_id", "split", "os_name", "predicted_os", "confidence"
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    return (
        predictions.filter("split = 'test'")
        .selectExpr("avg(CAST(predicted_os = os_name AS int))")
        .first()[0]
    )


def exposure_examples(
    inventory: Inventory, plugin_ids: Sequence[int] = CRITICAL_PLUGIN_IDS
) -> DataFrame:
    """Return each host with an open service. For assessed hosts, ``label`` is whether any of the plugins fired."""
    critical = findings_per_host(
        findings_of_plugins(inventory, plugin_ids)
    ).withColumnRenamed("findings", "critical")
    host_tokens = [
        hash_token_sql(f"'{field}:' || coalesce({field}, '')")
        for field in ("os_name", "os_flavor", "purpose")
    ]
    return (
        with_service_tokens(inventory.hosts, inventory.services)
        .join(findings_per_host(inventory.vulns), "host_id", "left")
        .join(critical, "host_id", "left")
        .selectExpr(
            "host_id",
            f"IF(findings IS NULL, 'unassessed', {TRAIN_TEST_SPLIT}) AS split",
            "IF(findings IS NULL, NULL, critical IS NOT NULL) AS label",
            f"concat(tokens, array({', '.join(host_tokens)})) AS tokens",
        )
    )


def fit_exposure_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression whose scores are probabilities. Return ``None`` if the training set is empty."""
    train = examples.filter("split = 'train'").withColumn(
        "outcome", col("label").cast("double")
    )
    train_size = train.count()
    if not train_size:
        return None
    regression = LogisticRegression(
        labelCol="outcome",
        family="binomial",
        regParam=_PENALTY / train_size,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[token_vectorizer(), regression]).fit(train)


def score_exposure(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Return each example's predicted probability as ``score``, defaulting to 0.5 if there is no model."""
    passthrough_cols = ["host_id", "split", "label"]
    if model is None:
        return examples.select(*passthrough_cols, lit(0.5).alias("score"))
    return model.transform(examples).select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias("score")
    )


def held_out_area_under_curve(scores: DataFrame) -> float | None:
    """Return the ROC AUC on the test split, or ``None`` unless it contains both classes."""
    test = scores.filter("split = 'test'").selectExpr(
        "score", "CAST(label AS double) AS label"
    )
    if not test.selectExpr("min(label) < max(label)").first()[0]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test)
