"""Predicting the tenure of holdings whose tenure is missing or unreadable.

Holdings whose tenure code is A, M or P are the labelled examples; a
multinomial logistic regression (Spark ML, trained across the cluster) learns
the tenure from the holding's extent, crops, machinery and district, and
predicts it for the rest. Missing measures are zero with a missing-value flag;
the district is one-hot encoded, with unseen districts kept as their own level.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.codes import TENURE_CODES
from padron.operators.holdings import NUMERIC_CELLS

FEATURE_CELLS = NUMERIC_CELLS


def _features(holdings: DataFrame) -> DataFrame:
    cols = {}
    for c in FEATURE_CELLS:
        cols[f"f_{c}"] = F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)))
        cols[f"m_{c}"] = F.col(c).isNull().cast("double")
    return holdings.withColumns(cols)


def tenure_model(labelled: DataFrame, max_iter: int = 50, reg: float = 0.01) -> PipelineModel:
    """Fit the pipeline on holdings whose tenure is A, M or P."""
    district = StringIndexer(inputCol="source", outputCol="district_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["district_ix"], outputCols=["district_vec"], handleInvalid="keep")
    label = StringIndexer(inputCol="tenure", outputCol="label")
    inputs = [f"f_{c}" for c in FEATURE_CELLS] + [f"m_{c}" for c in FEATURE_CELLS] + ["district_vec"]
    assemble = VectorAssembler(inputCols=inputs, outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[district, onehot, label, assemble, lr]).fit(_features(labelled))


def predict_tenure(model: PipelineModel, holdings: DataFrame) -> DataFrame:
    labels = model.stages[2].labels
    to_code = IndexToString(inputCol="prediction", outputCol="predicted_tenure", labels=labels)
    scored = to_code.transform(model.transform(_features(holdings)))
    return scored.withColumn("probability", F.array_max(vector_to_array("probability")))


def impute_missing_tenure(clean: DataFrame) -> DataFrame:
    """Holdings with a tenure other than A, M or P, with the predicted tenure and its probability."""
    known = F.coalesce(F.col("tenure").isin(*TENURE_CODES), F.lit(False))
    model = tenure_model(clean.where(known))
    unknown = clean.where(~known)
    return predict_tenure(model, unknown).select(
        "source", "row_no", "loaded_at", F.col("tenure").alias("tenure_code"), "predicted_tenure", "probability"
    )
