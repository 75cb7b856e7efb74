"""Linear models over a few one-hot encoded categorical features (factors).

Examples with identical factor values are aggregated into one weighted row in a single pass. The solver then
iterates over the aggregated rows, so the cost of an iteration doesn't grow with the number of examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.operators.columns import create_literal_df
from duebook.sinks.scratch import stage

SOLVER_PARAMS = {
    "labelCol": "label",
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 50,
    "tol": 1e-3,
}


@dataclass(frozen=True)
class Levels:
    """A lookup table from each observed ``factor`` and ``value`` to an ``index``, with each factor's cardinality."""

    table: DataFrame
    counts: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame, factors: Sequence[str]) -> "Levels":
        values = df.select(*(F.col(name).cast("string") for name in factors)).unpivot(
            [], None, "factor", "value"
        )
        index = F.row_number().over(Window.partitionBy("factor").orderBy("value")) - 1
        table = stage(values.dropna().distinct().withColumn("index", index))
        return cls(
            table,
            dict.fromkeys(factors, 1) | dict(table.groupBy("factor").count().collect()),
        )

    @property
    def columns(self) -> list[str]:
        return [f"_{factor}_index" for factor in self.counts]

    def indexed(self, df: DataFrame) -> DataFrame:
        """Add the index :attr:`columns`. Unseen values get an extra last index, which the encoder drops."""
        for (factor, count), column in zip(self.counts.items(), self.columns):
            lookup = (
                self.table.filter(F.col("factor") == factor)
                .select("value", "index")
                .toDF("_value", "_index")
            )
            metadata = {"ml_attr": {"type": "nominal", "num_vals": count + 1}}
            index = F.coalesce("_index", F.lit(count)).alias(column, metadata=metadata)
            join_condition = F.col(factor).cast("string") == F.col("_value")
            df = df.join(lookup, join_condition, "left").select(*df.columns, index)
        return df


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. Null and unseen factor values have no effect on the prediction."""

    levels: Levels
    fitted: PipelineModel
    estimate: Column

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's prediction as the column ``output_col``."""
        return self.fitted.transform(self.levels.indexed(df)).select(
            *df.columns, self.estimate.alias(output_col)
        )


def fit_logistic_model(
    examples: DataFrame, factors: Sequence[str], label: Column, weight: Column
) -> FactorModel:
    """Fit a logistic regression for the probability that ``label`` is true."""
    aggregated = examples.groupBy(*factors, label.cast("double").alias("label")).agg(
        F.sum(weight).alias("weight")
    )
    # A pseudo-count of 0.5 per class keeps the model defined when one or both classes are absent.
    prior = create_literal_df(
        examples.sparkSession,
        [{"label": 0.0, "weight": 0.5}, {"label": 1.0, "weight": 0.5}],
    )
    fitted = _fit_pipeline(
        LogisticRegression(**SOLVER_PARAMS),
        aggregated.unionByName(prior, allowMissingColumns=True),
        factors,
    )
    return FactorModel(*fitted, vector_to_array(F.col("probability"))[1])


def fit_linear_model(
    examples: DataFrame, factors: Sequence[str], label: Column, weight: Column
) -> FactorModel:
    """Fit a least-squares regression for the mean of ``label``. The model predicts 0 if there are no examples."""
    weighted_mean = F.sum(label * weight) / F.sum(weight)
    aggregated = examples.groupBy(*factors).agg(
        weighted_mean.alias("label"), F.sum(weight).alias("weight")
    )
    prior = create_literal_df(examples.sparkSession, [{"label": 0.0, "weight": 1e-9}])
    estimator = LinearRegression(solver="l-bfgs", **SOLVER_PARAMS)
    return FactorModel(
        *_fit_pipeline(
            estimator, aggregated.unionByName(prior, allowMissingColumns=True), factors
        ),
        F.col("prediction"),
    )


def _fit_pipeline(
    estimator: Predictor, train_df: DataFrame, factors: Sequence[str]
) -> tuple[Levels, PipelineModel]:
    """Encode the factors and fit ``estimator``. The L2 penalty weighs as one example, so it fades with more data."""
    train_df = stage(train_df)
    levels = Levels.of(train_df, factors)
    encoder = OneHotEncoder(
        inputCols=levels.columns,
        outputCols=[f"{column}_flags" for column in levels.columns],
    )
    assembler = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features")
    estimator.setRegParam(1 / float(train_df.agg(F.sum("weight")).first()[0]))
    return levels, Pipeline(stages=[encoder, assembler, estimator]).fit(
        stage(levels.indexed(train_df))
    )
