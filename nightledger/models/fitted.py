"""Shared model utilities: fitting on rows aggregated by feature combination, scoring, saving and loading."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import quote_name
from nightledger.models.encoding import FEATURES_COLUMN, fit_encoder
from nightledger.sources.scratch import cached, materialized


@dataclass(frozen=True)
class FittedModel:
    """A fitted encoder and predictor. A model fitted on empty data has no stages, and scoring returns no rows."""

    pipeline: PipelineModel

    @classmethod
    def of(cls, *stages: Transformer) -> "FittedModel":
        """Create a model that applies the given stages in order."""
        return cls(PipelineModel(list(stages)))

    @classmethod
    def load(cls, path: str) -> "FittedModel":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    @property
    def is_trained(self) -> bool:
        """Whether the model was fitted on non-empty training data."""
        return bool(self.pipeline.stages)

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.pipeline.save(path)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction, or positive-class probability, to a batch or streaming DataFrame as ``output_col``."""
        if not self.is_trained:
            return df.filter(F.lit(False)).withColumn(
                output_col, F.lit(None).cast("double")
            )
        is_classifier = isinstance(self.pipeline.stages[-1], LogisticRegressionModel)
        prediction = (
            vector_to_array(F.col("probability"))[1]
            if is_classifier
            else F.col("prediction")
        )
        return self.pipeline.transform(df).select(
            *map(quote_name, df.columns), prediction.alias(output_col)
        )


def fit_linear(
    agg_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    estimator: LinearRegression | LogisticRegression,
    prior_rows: float,
) -> list[Transformer]:
    """Fit a linear model with one coefficient per category and return its stages, or an empty list for empty input.

    Each aggregate represents ``weight`` rows with identical features and holds their ``label`` (or its mean), which is
    equivalent to fitting on the original rows. ``prior_rows`` is the regularization strength, as a pseudo-count.
    """
    with materialized(agg_df, "cells") as materialized_df:
        row_count = materialized_df.agg(F.sum("weight")).first()[0]
        if not row_count:
            return []
        encoder = fit_encoder(materialized_df, numeric_cols, categorical_cols)
        params = {
            estimator.weightCol: "weight",
            estimator.regParam: prior_rows / row_count,
        }
        with cached(
            encoder.transform(materialized_df).select(
                FEATURES_COLUMN, "label", "weight"
            )
        ) as encoded_df:
            return [*encoder.stages, estimator.fit(encoded_df, params)]
