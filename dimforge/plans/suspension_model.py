"""Suspension model: predict a client's suspension flag from its other raw attributes.

Examples are the latest landing record of each client with a known flag. Training
and scoring run as Spark ML pipelines (distributed feature encoding and logistic
regression), so they scale with the landing table. Clients whose id ends in 0, 1 or
2 are held out and scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import json_member
from dimforge.operators.records import latest_per_key
from dimforge.sources.tables import read_landing
from dimforge.specs import CLIENTS, EMITTED_AT, RECORD_ID, VISIBLE_AT

# Encoded categorical features. Status (case and spacing normalised) carries most of
# the signal; adding plan, industry or region one-hots overfits the smaller tables.
CATEGORICAL = ("status_norm",)
REGULARIZATION = 0.01


def suspension_examples(landing: DataFrame) -> DataFrame:
    used = ["clientid", "suspended", "status", "clienttype", "planid", "salaryadvanceaccesslevel", "industrytype",
            "address", "hasgroupwallet", "numofemployees", EMITTED_AT, VISIBLE_AT, RECORD_ID]
    latest = latest_per_key(landing.select(*used), "clientid").where(F.col("suspended").isNotNull())
    return latest.select(
        "clientid",
        F.col("suspended").alias("label"),
        F.upper(F.trim("status")).alias("status_norm"),
        "clienttype",
        "planid",
        "salaryadvanceaccesslevel",
        "industrytype",
        json_member(F.col("address"), "governorate").alias("governorate"),
        F.coalesce(F.col("hasgroupwallet").cast("double"), F.lit(0.5)).alias("groupwallet"),
        F.log1p(F.coalesce(F.col("numofemployees"), F.lit(0.0))).alias("log_employees"),
        F.col("numofemployees").isNull().cast("double").alias("employees_missing"),
    )


def held_out(df: DataFrame) -> F.Column:
    return F.substring(F.col("clientid"), -1, 1).isin("0", "1", "2")


def client_suspension_model(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = suspension_examples(read_landing(spark, data_dir, CLIENTS)).cache()
    filled = ex.fillna("(none)", subset=list(CATEGORICAL))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["groupwallet", "log_employees", "employees_missing"],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=REGULARIZATION, maxIter=100)
    train = filled.where(~held_out(filled)).withColumn("y", F.col("label").cast("double"))
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)
    return filled.where(held_out(filled)).select("clientid", "label", suspension_score(model).alias("score"))


def suspension_score(model: PipelineModel) -> F.Column:
    """The fitted model as a column expression, so that scoring needs no model objects."""
    weights = model.stages[-1].coefficients.toArray().tolist()
    total = F.lit(float(model.stages[-1].intercept))
    for i, name in enumerate(CATEGORICAL):
        labels = model.stages[i].labels
        own, weights = weights[: len(labels) + 1], weights[len(labels) + 1:]  # the last is for unknown values
        known = F.create_map(*[F.lit(x) for pair in zip(labels, own) for x in pair])
        total = total + F.coalesce(F.try_element_at(known, F.col(name)), F.lit(own[-1]))
    for name, weight in zip(("groupwallet", "log_employees", "employees_missing"), weights, strict=True):
        total = total + F.lit(weight) * F.col(name)
    return 1 / (1 + F.exp(-total))
