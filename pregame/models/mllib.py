"""Adapter for predicting game outcomes with any MLlib classifier. Those without probabilities get no log loss."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.models.base import FitJob, Learner, Model
from pregame.models.training_set import standardized

_COLUMN_PARAMS = {
    "featuresCol": "_inputs",
    "labelCol": "_code",
    "rawPredictionCol": "_raw",
    "probabilityCol": "_probability",
    "predictionCol": "_prediction",
}


@dataclass(eq=False)
class MllibModel(Model):
    """A fitted MLlib pipeline that scales and assembles the features, then applies a classifier."""

    pipeline: PipelineModel

    @property
    def gives_probabilities(self) -> bool:
        return self.pipeline.stages[-1].hasParam("probabilityCol")

    def with_probabilities(self, df: DataFrame, output_col: str) -> DataFrame:
        if self.gives_probabilities:
            scores = vector_to_array(_COLUMN_PARAMS["probabilityCol"])
        else:
            scores = F.array(
                *(
                    F.col(_COLUMN_PARAMS["predictionCol"]) == code
                    for code in range(len(self.labels))
                )
            )
        scored_df = self.pipeline.transform(df)
        temp_columns = [name for name in scored_df.columns if name not in df.columns]
        return scored_df.withColumn(output_col, scores).drop(*temp_columns)

    def export(self, model_dir: str) -> dict[str, Any]:
        self.pipeline.save(f"{model_dir}/stages")
        return {"labels": self.labels, "features": self.features}

    @classmethod
    def restore(cls, fields: dict[str, Any], model_dir: str) -> Self:
        return cls(**fields, pipeline=PipelineModel.load(f"{model_dir}/stages"))


@dataclass(frozen=True)
class Mllib(Learner):
    """Fit `classifier`, such as a `RandomForestClassifier`, on the standardized features."""

    classifier: Estimator

    standardizes = True

    @property
    def params(self) -> dict[str, Any]:
        explicit_params = filter(self.classifier.isSet, self.classifier.params)
        settings = {
            param.name: self.classifier.getOrDefault(param) for param in explicit_params
        }
        return {"classifier": type(self.classifier).__name__, **settings}

    @classmethod
    def fit_all(cls, df: DataFrame, jobs: Sequence[FitJob]) -> list[Model]:
        return [job.learner._fit(df, job) for job in jobs]

    def _fit(self, df: DataFrame, job: FitJob) -> MllibModel:
        training = job.training
        scaled_exprs = {
            f"_input_{i}": standardized(name, training.mean[name], training.scale[name])
            for i, name in enumerate(job.features)
        }
        select_list = ", ".join(
            f"{expr} AS {name}" for name, expr in scaled_exprs.items()
        )
        param_map = {
            param: _COLUMN_PARAMS[param.name]
            for param in self.classifier.params
            if param.name in _COLUMN_PARAMS
        }
        stages = [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(
                inputCols=list(scaled_exprs), outputCol=_COLUMN_PARAMS["featuresCol"]
            ),
            self.classifier.copy(param_map),
        ]
        label_code = F.array_position(F.lit(training.labels), F.col("label")) - 1
        train_df = df.filter(training.condition).withColumn(
            _COLUMN_PARAMS["labelCol"], label_code
        )
        return MllibModel(
            training.labels, job.features, Pipeline(stages=stages).fit(train_df)
        )
