"""Logistic regression shared by the receipt and member models."""

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def predict_probability(
    scoring_df: DataFrame, training_df: DataFrame, encoder: Transformer
) -> DataFrame:
    """Fit on `training_df` (`label`, `weight`) and add the positive-class `probability` to `scoring_df`.

    `encoder` builds the `features` column for both. One row of weight 0.5 is added per class, so a
    model can be fitted even if the training data is empty or has only one class.
    """
    pseudo_examples = training_df.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("label"), F.lit(0.5).alias("weight")
    )
    padded = training_df.unionByName(pseudo_examples, allowMissingColumns=True).fillna(
        0
    )
    encoded = encoder.transform(padded).withColumn(
        "label", F.col("label").cast("double")
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-3).fit(encoded)
    scored = model.transform(encoder.transform(scoring_df))
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )
