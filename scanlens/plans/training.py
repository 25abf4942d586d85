"""Train and save a model, score all hosts with the reloaded model, and evaluate it on held-out hosts."""

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from scanlens.models import classifiers
from scanlens.plans.workspace import Workspace
from scanlens.sinks.snapshots import Snapshot
from scanlens.storage import materialize

logger = logging.getLogger(__name__)


def _train_and_publish(
    target: Snapshot,
    examples: DataFrame,
    fit: Callable,
    predict: Callable,
    **evaluators: Callable
) -> Snapshot:
    draft = target.draft()
    examples = materialize(examples)
    model = fit(examples)
    if isinstance(model, DataFrame):
        model = draft.write("model", model)
    elif model is not None:
        model_path = draft.folder("model")
        model.save(model_path)
        model = PipelineModel.load(model_path)
    predictions = draft.write("predictions", predict(model, examples))
    metrics = {name: evaluate(predictions) for name, evaluate in evaluators.items()}
    logger.info("Model in %s: %s", target.root, metrics)
    return draft.commit(**metrics)


def train_os_model(workspace: Workspace) -> Snapshot:
    """Train the OS classifier and publish its ``model``, ``predictions`` and ``test_accuracy`` metric."""
    snapshot = workspace.latest()
    return _train_and_publish(
        workspace.latest("os_model"),
        classifiers.os_examples(
            workspace.table("hosts", snapshot), workspace.table("services", snapshot)
        ),
        classifiers.fit_os_model,
        classifiers.predict_os,
        test_accuracy=classifiers.held_out_accuracy,
    )


def train_exposure_model(workspace: Workspace) -> Snapshot:
    """Train the critical-finding classifier and publish its ``model``, ``predictions`` and ``test_area_under_curve`` metric."""
    return _train_and_publish(
        workspace.latest("exposure_model"),
        classifiers.exposure_examples(workspace.inventory()),
        classifiers.fit_exposure_model,
        classifiers.score_exposure,
        test_area_under_curve=classifiers.held_out_area_under_curve,
    )
