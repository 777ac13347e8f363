"""Scorecards: linear models over one-hot encoded categorical features and numeric features.

Rows with identical features are aggregated before fitting, so the data is read once and the solver iterates over
groups. Sparse vectors and an iterative solver allow any cardinality. A null categorical value is its own category;
unseen categories and null numeric values contribute nothing to the score.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.session import materialize

_UNLIMITED_CATEGORIES = 2**31 - 1
_SOLVER_PARAMS = {"weightCol": "weight", "regParam": 1e-3, "tol": 1e-4}


@dataclass(frozen=True)
class Scorecard:
    """A model specification with categorical features (``traits``) and numeric features (``numbers``).

    If ``is_logistic`` is set, the label must be 0 or 1 and the score is the probability of 1.
    """

    traits: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)
    is_logistic: bool = False

    def train(
        self, df: DataFrame, label: Column, weight: Column, path: str
    ) -> str | None:
        """Fit the mean of ``label`` and save the model to a new directory. Return ``path``, or None for empty input."""
        outcome = label if self.is_logistic else F.lit(0)
        aggregated = df.groupBy(
            *alias_columns(**self.traits, **self._filled_numbers(), outcome=outcome)
        ).agg(
            *alias_columns(
                label=F.sum(label * weight) / F.sum(weight), weight=F.sum(weight)
            )
        )
        terms = _build_feature_terms({name: F.col(name) for name in self.traits})
        aggregated = materialize(
            aggregated.select(terms, *self.numbers, "label", "weight"), "cells"
        )
        if aggregated.isEmpty():
            return None
        stages = [
            CountVectorizer(
                inputCol="terms",
                outputCol="values",
                vocabSize=_UNLIMITED_CATEGORIES,
                binary=True,
            ),
            VectorAssembler(inputCols=["values", *self.numbers], outputCol="features"),
            (
                LogisticRegression(**_SOLVER_PARAMS)
                if self.is_logistic
                else LinearRegression(solver="l-bfgs", **_SOLVER_PARAMS)
            ),
        ]
        Pipeline(stages=stages).fit(aggregated).save(path)
        return path

    def score(self, df: DataFrame, path: str | None) -> DataFrame:
        """Add a ``score`` column using the model saved at ``path``. Scores are null if ``path`` is None."""
        if path is None:
            return df.withColumn("score", F.lit(None).cast("double"))
        inputs = df.select(
            "*",
            _build_feature_terms(self.traits),
            *alias_columns(**self._filled_numbers())
        )
        score = (
            vector_to_array(F.col("probability"))[1]
            if self.is_logistic
            else F.col("prediction")
        )
        return (
            PipelineModel.load(path)
            .transform(inputs)
            .select(*df.columns, score.alias("score"))
        )

    def _filled_numbers(self) -> dict[str, Column]:
        return {
            name: F.coalesce(column, F.lit(0.0))
            for name, column in self.numbers.items()
        }


def _build_feature_terms(categorical_features: Mapping[str, Column]) -> Column:
    terms = [
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in categorical_features.items()
    ]
    return F.array(*terms).alias("terms")
