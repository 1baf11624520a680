"""Churn models with Spark ML.

Features come from staged customer lines: the categorical columns one-hot
encoded (NULL and unseen values get their own slot), and the numeric text
columns read as numbers with a missing-value indicator each, so unreadable or
missing values never drop a row. Training and scoring are distributed Spark
ML jobs; only model parameters (one weight per feature) reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.cleaning import unknown_digest
from churnlens.functions.parsing import parse_double
from churnlens.operators.sequences import rank_descending
from churnlens.schema import CHURNED, RETAINED

CATEGORICAL_FEATURES = ["ContractType", "InternetService", "TechSupport", "Gender", "Region"]
NUMERIC_FEATURES = ["Age", "Tenure", "MonthlyCharges", "TotalCharges"]
_MISSING = "__missing__"


def labelled(staged: DataFrame) -> DataFrame:
    """Staged lines whose churn label is exactly ``Yes`` or ``No``."""
    return staged.filter(F.col("Churn").isin(CHURNED, RETAINED))


def feature_frame(staged: DataFrame) -> DataFrame:
    """Model inputs: categorical text (NULL as its own value), numbers with missing flags, label."""
    cols = {f"cat_{c}": F.coalesce(F.col(c), F.lit(_MISSING)) for c in CATEGORICAL_FEATURES}
    for c in NUMERIC_FEATURES:
        value = parse_double(c)
        cols[f"num_{c}"] = F.coalesce(value, F.lit(0.0))
        cols[f"nan_{c}"] = value.isNull().cast("double")
    cols["label"] = (F.col("Churn") == F.lit(CHURNED)).cast("double")
    return staged.withColumns(cols)


def _pipeline(model: str) -> Pipeline:
    indexer = StringIndexer(
        inputCols=[f"cat_{c}" for c in CATEGORICAL_FEATURES],
        outputCols=[f"idx_{c}" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"idx_{c}" for c in CATEGORICAL_FEATURES],
        outputCols=[f"oh_{c}" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
        dropLast=False,
    )
    numeric = [f"num_{c}" for c in NUMERIC_FEATURES] + [f"nan_{c}" for c in NUMERIC_FEATURES]
    assembler = VectorAssembler(inputCols=[f"oh_{c}" for c in CATEGORICAL_FEATURES] + numeric, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    if model == "gbt":
        learner = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=7)
    else:
        learner = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, scaler, learner])


def train_churn_model(staged: DataFrame, model: str = "logistic") -> PipelineModel:
    """Fit a churn classifier (``logistic`` or ``gbt``) on labelled staged lines.

    Logistic regression on standardized one-hot and numeric features ranks
    held-out customers as well as boosted trees on this data, in less time.
    """
    return _pipeline(model).fit(feature_frame(labelled(staged)))


def save_and_reload(fitted: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted pipeline and return the saved copy.

    Scoring uses the reloaded copy: it carries no training summary, which
    would otherwise tie the live session into every scoring task.
    """
    fitted.write().overwrite().save(path)
    return PipelineModel.load(path)


def churn_probability(fitted: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with a ``churn_probability`` column in [0, 1]."""
    scored = fitted.transform(feature_frame(rows))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("churn_probability", prob).select(*rows.columns, "churn_probability")


def is_test_row() -> F.Column:
    """Held-out rows: ID digests starting with c, d, e or f (a quarter of digests)."""
    return F.substring("CustomerID", 1, 1).isin("c", "d", "e", "f")


def churn_classifier(staged: DataFrame, model_path: str, model: str = "logistic") -> DataFrame:
    """Train on labelled non-test rows, save the model to ``model_path``, score the held-out rows.

    Output: CustomerID digest, Churn as given, churn_probability.
    """
    rows = labelled(staged)
    fitted = save_and_reload(_pipeline(model).fit(feature_frame(rows.filter(~is_test_row()))), model_path)
    scored = churn_probability(fitted, rows.filter(is_test_row()))
    return scored.select("CustomerID", "Churn", "churn_probability")


def churn_risk_scores(staged: DataFrame, model_path: str, model: str = "logistic") -> DataFrame:
    """Risk of leaving for every retained customer, ranked (1 = highest; ties share a rank).

    Trained on all labelled lines; a customer on several retained lines keeps
    its highest score. Ranking is a distributed range sort, not a one-task
    window.
    """
    fitted = save_and_reload(train_churn_model(staged, model), model_path)
    retained = staged.filter((F.col("Churn") == F.lit(RETAINED)) & (F.col("CustomerID") != unknown_digest()))
    scored = churn_probability(fitted, retained)
    per_customer = scored.groupBy("CustomerID").agg(F.max("churn_probability").alias("risk"))
    ranked = rank_descending(per_customer, "risk", "risk_rank")
    return ranked.select("CustomerID", "risk", F.col("risk_rank").cast("int").alias("risk_rank"))


def churn_driver_weights(spark: SparkSession, staged: DataFrame) -> DataFrame:
    """Standardized logistic-regression weight of every encoded feature.

    Columns: attribute (source column), feature (value or measure), weight
    (positive raises churn odds), abs_weight, and importance_rank. Weights are
    on standardized features, so they compare across attributes.
    """
    fitted = train_churn_model(staged, "logistic")
    lr = fitted.stages[-1]
    # Feature names come from the assembled vector's metadata; reading the
    # schema of the (lazy) transform runs no job.
    meta = fitted.transform(feature_frame(labelled(staged))).schema["raw_features"].metadata["ml_attr"]["attrs"]
    names = {}
    for group in meta.values():
        for attr in group:
            names[attr["idx"]] = attr["name"]
    coefficients = lr.coefficients.toArray().tolist()
    rows = []
    for i, w in enumerate(coefficients):
        name = names.get(i, f"f{i}")
        if name.startswith("oh_"):
            attribute, _, value = name[3:].partition("_")
        elif name.startswith(("num_", "nan_")):
            attribute, value = name[4:], ("value" if name.startswith("num_") else "missing")
        else:
            attribute, value = name, ""
        rows.append((attribute, value, float(w), abs(float(w))))
    weights = spark.createDataFrame(rows, "attribute string, feature string, weight double, abs_weight double")
    ranked = rank_descending(weights, "abs_weight", "importance_rank")
    return ranked.withColumn("importance_rank", F.col("importance_rank").cast("int"))
