"""Which of the group's merchants a member is likeliest to try next, learned from earlier quarters."""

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

HABITS = ["_recency", "_purchases", "_spend", "_tried_count"]


def untried_merchants(fact: DataFrame, merchants: list[str], cut_off: dt.date, days: int = 365,
                      horizon: int = 90) -> DataFrame:
    """Every member with a purchase in the ``days`` up to ``cut_off``, once for each of ``merchants``
    where it had none, with its habits and whether it ``bought`` there within ``horizon`` days.

    One pass over the fact; what is gathered per member is no longer than ``merchants``.
    """
    end, date = as_date(cut_off), F.col("transaction_date")
    before, offered = date <= end, F.col("merchant_name").isin(*merchants)
    amount = F.when(before, F.col("transaction_amount").cast("double"))
    members = (fact.where(date.between(F.date_sub(end, days - 1), F.date_add(end, horizon))).groupBy("gid")
               .agg(F.datediff(end, F.max(F.when(before, date))).cast("double").alias("_recency"),
                    F.log1p(F.count_if(before).cast("double")).alias("_purchases"),
                    F.log1p(F.greatest(F.coalesce(F.sum(amount), F.lit(0.0)), F.lit(0.0))).alias("_spend"),
                    F.collect_set(F.when(before & offered, F.col("merchant_name"))).alias("_tried"),
                    F.collect_set(F.when(~before & offered, F.col("merchant_name"))).alias("_next"))
               .where("_recency is not null"))
    everything = F.array(*[F.lit(m) for m in merchants]).cast("array<string>")
    return (members.withColumn("_tried_count", F.size("_tried").cast("double"))
            .withColumn("merchant_name", F.explode(F.array_except(everything, F.col("_tried"))))
            .select("gid", "merchant_name", *HABITS, F.array_contains("_next", F.col("merchant_name")).alias("bought")))


def _with_merchant(pairs: DataFrame, merchants: list[str]) -> DataFrame:
    """One indicator per merchant, so that each has a popularity of its own."""
    return pairs.withColumns({f"_at_{i}": (F.col("merchant_name") == m).cast("double") for i, m in enumerate(merchants)})


def fit_offers(fact: DataFrame, merchants: list[str], cut_off: dt.date, quarters: int = 2, horizon: int = 90) -> PipelineModel:
    """Logistic regression on the pairs at the ``quarters`` cut-offs before ``cut_off``. Rows after
    ``cut_off`` are not read, so every outcome was known by then.

    One made-up purchase and one refusal per merchant are added, so that a merchant nobody has tried
    yet, or everybody has, still gets a cautious estimate.
    """
    known = fact.where(F.col("transaction_date") <= as_date(cut_off))
    examples = known.sparkSession.createDataFrame(
        [(m, 30.0, 1.0, 5.0, 1.0, bought) for m in merchants for bought in (True, False)],
        "merchant_name string, _recency double, _purchases double, _spend double, _tried_count double, bought boolean")
    for quarter in range(1, quarters + 1):
        past = untried_merchants(known, merchants, cut_off - dt.timedelta(days=horizon * quarter), horizon=horizon)
        examples = examples.unionByName(past.drop("gid"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=HABITS + [f"_at_{i}" for i in range(len(merchants))], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True),
        LogisticRegression(featuresCol="_scaled", labelCol="_label", probabilityCol="_probability", regParam=0.001)])
    fitted = model.fit(_with_merchant(examples, merchants).withColumn("_label", F.col("bought").cast("double")))
    return without_summary(known.sparkSession, fitted)


def merchant_offers(fact: DataFrame, merchants: list[str], cut_off: dt.date, model: PipelineModel,
                    horizon: int = 90) -> DataFrame:
    """Every member and untried merchant at ``cut_off`` with a ``score``, greater the likelier it buys
    there within ``horizon`` days, beside whether it did."""
    scored = model.transform(_with_merchant(untried_merchants(fact, merchants, cut_off, horizon=horizon), merchants))
    return scored.select("gid", "merchant_name", vector_to_array("_probability")[1].alias("score"), "bought")
