"""Train and apply a binary classifier."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.plans.lineage import materialize_with_metrics, release

# Round probabilities because the last digits of a distributed fit depend on task completion order.
_PROBABILITY_DECIMALS = 6


def training_label(label_col: str) -> Column:
    """Return the manually annotated ``label_col`` as ``label``, set to null for holdout rows."""
    return F.when(~F.col("holdout"), F.col(label_col)).alias("label")


def train(
    examples: DataFrame,
    feature_cols: Sequence[str],
    model_path: str,
    preprocessors: Sequence[Transformer] = (),
    reg_param: float = 0.001,
) -> None:
    """Fit a logistic regression to the rows that have a boolean ``label``; save it to a new path.

    Features should have similar scales, since the same L2 penalty ``reg_param`` applies to all.
    If either class is missing, the saved model predicts a constant probability of 0.5.
    """
    labelled, metrics = materialize_with_metrics(
        examples.filter("label IS NOT NULL").withColumn(
            "label", F.col("label").cast("double")
        ),
        kinds=F.size(F.collect_set("label")),
    )
    if metrics["kinds"] < 2:
        stages = [
            SQLTransformer(statement="SELECT *, 0.5D AS probability FROM __THIS__")
        ]
    else:
        stages = [
            *preprocessors,
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        ]
        estimator = LogisticRegression(
            regParam=reg_param,
            standardization=False,
            maxIter=50,
            tol=1e-4,
            probabilityCol="chances",
        )
        stages.append(estimator.fit(PipelineModel(stages).transform(labelled)))
    PipelineModel(stages).save(model_path)
    release(labelled)


def with_probability(df: DataFrame, model_path: str) -> DataFrame:
    """Add the positive-class ``probability`` predicted by the saved model."""
    predictions = PipelineModel.load(model_path).transform(df.drop("label"))
    if "chances" not in predictions.columns:
        return predictions
    probability = vector_to_array(F.col("chances"))[1]
    return predictions.withColumn(
        "probability", F.round(probability, _PROBABILITY_DECIMALS)
    )
