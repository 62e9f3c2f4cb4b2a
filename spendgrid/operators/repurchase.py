"""Which members will buy again within a quarter, learned from earlier quarters."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.operators.rfm import as_date
from spendgrid.session import without_summary

FEATURES = ["_recency", "_log_recency", "_log_frequency", "_log_monetary"]


def members_at(fact: DataFrame, cut_off: dt.date, days: int = 365, horizon: int = 90) -> DataFrame:
    """Recency, frequency and monetary value of the ``days`` up to ``cut_off`` per member with a
    purchase in them, and whether a purchase follows within ``horizon`` days. One pass over the fact."""
    end, date = as_date(cut_off), F.col("transaction_date")
    before = date <= end
    return (fact.where(date.between(F.date_sub(end, days - 1), F.date_add(end, horizon))).groupBy("gid")
            .agg(F.datediff(end, F.max(F.when(before, date))).cast("int").alias("recency"),
                 F.count(F.when(before, F.col("transaction_id"))).alias("frequency"),
                 F.sum(F.when(before, F.col("transaction_amount").cast("long"))).alias("monetary"),
                 F.max(~before).alias("bought_again"))
            .where("recency is not null"))


def _with_features(members: DataFrame) -> DataFrame:
    def log(column: str):
        return F.log1p(F.greatest(F.coalesce(column, F.lit(0)), F.lit(0)).cast("double"))

    return members.withColumns({"_recency": F.col("recency").cast("double"), "_log_recency": log("recency"),
                                "_log_frequency": log("frequency"), "_log_monetary": log("monetary")})


def fit_repurchase(fact: DataFrame, cut_off: dt.date, quarters: int = 2, horizon: int = 90) -> PipelineModel:
    """Logistic regression on members at the ``quarters`` cut-offs before ``cut_off``, each with the
    purchases of the ``horizon`` days after it. Rows after ``cut_off`` are not read, so every outcome
    was known by then.

    One made-up buyer and one non-buyer are added: few or one-sided outcomes then give cautious
    estimates instead of none.
    """
    known = fact.where(F.col("transaction_date") <= as_date(cut_off))
    examples = known.sparkSession.createDataFrame([(30, 1, 100, True), (30, 1, 100, False)],
                                                  "recency int, frequency long, monetary long, bought_again boolean")
    for quarter in range(1, quarters + 1):
        past = members_at(known, cut_off - dt.timedelta(days=horizon * quarter), horizon=horizon)
        examples = examples.unionByName(past.drop("gid"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True),
        LogisticRegression(featuresCol="_scaled", labelCol="_label", probabilityCol="_probability", regParam=0.001)])
    fitted = model.fit(_with_features(examples).withColumn("_label", F.col("bought_again").cast("double")))
    return without_summary(known.sparkSession, fitted)


def repurchase_estimates(fact: DataFrame, cut_off: dt.date, model: PipelineModel, horizon: int = 90) -> DataFrame:
    """Every member at ``cut_off`` with the estimated ``probability`` to buy again, and whether it did."""
    scored = model.transform(_with_features(members_at(fact, cut_off, horizon=horizon)))
    return scored.select("gid", "recency", "frequency", "monetary", "bought_again",
                         vector_to_array("_probability")[1].alias("probability"))
