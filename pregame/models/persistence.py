"""Save and load fitted models, including their scaling, feature order and label order."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import SparkSession

from pregame.models.base import Model
from pregame.models.baselines import ConstantModel
from pregame.models.logistic import LinearModel, TwoStageModel
from pregame.models.mllib import MllibModel
from pregame.models.trees import BoostedModel
from pregame.storage import read_text, write_text

_BUILT_IN_MODELS = (ConstantModel, LinearModel, TwoStageModel, BoostedModel, MllibModel)


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Serialize `model` to `model_dir` as plain data, without pickling."""
    document = {"kind": type(model).__name__, "fields": model.export(model_dir)}
    write_text(
        spark,
        f"{model_dir}/model.json",
        json.dumps(document, default=np.ndarray.tolist),
    )


def load_model(
    spark: SparkSession, model_dir: str, *custom_classes: type[Model]
) -> Model:
    """Load a model written by `save_model`. Custom model classes must be passed in `custom_classes`."""
    document = json.loads(read_text(spark, f"{model_dir}/model.json"))
    registry = {
        model_class.__name__: model_class
        for model_class in (*_BUILT_IN_MODELS, *custom_classes)
    }
    if document["kind"] not in registry:
        raise ValueError(
            f"{model_dir} holds a {document['kind']}, which is not a known kind of model."
        )
    return registry[document["kind"]].restore(document["fields"], model_dir)
