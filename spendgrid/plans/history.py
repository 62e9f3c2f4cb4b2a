"""Jobs that look back: labels by the rules of the day, versions, scores over time, cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.functions.rules import RuleBook
from spendgrid.operators import member_history, offers, repurchase, rule_history, value, versions
from spendgrid.labels import IN_GROUP
from spendgrid.operators.merchants import merchant_dimension
from spendgrid.operators.overrides import SAME_BATCH
from spendgrid.operators.rule_history import RuleHistory
from spendgrid.plans import expected_sql
from spendgrid.plans.ingest import gated_transactions
from spendgrid.plans.params import DEFAULT_AS_OF, DEFAULT_CUT_OFF
from spendgrid.session import work_dir
from spendgrid.sources.tables import Sources


def _written(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def relabel_fact_by_rule_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The fact with merchant labels by the rules in force when each row arrived, written as a table."""
    sources = Sources(spark, source_dir)
    relabelled = rule_history.relabel_by_history(
        sources.fact, RuleHistory.from_frame(sources.rule_versions), RuleBook.from_frame(sources.rules))
    return _written(spark, relabelled, target or work_dir(spark, "relabelled-fact"))


def rule_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, members and amount whose labels the newest published rules would change."""
    sources = Sources(spark, source_dir)
    return rule_history.rule_change_impact(
        sources.fact, RuleBook.from_frame(sources.rules), RuleHistory.from_frame(sources.rule_versions).newest)


def _all_versions(sources: Sources) -> DataFrame:
    return gated_transactions(sources, scope=SAME_BATCH).unionByName(sources.fact)


def transaction_version_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every version of every transaction with the time in which it was current, written as a table."""
    history = versions.version_history(_all_versions(Sources(spark, source_dir)))
    return _written(spark, history, target or work_dir(spark, "transaction-history"))


def sales_as_published(spark: SparkSession, source_dir: str, last: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly merchant sales as they stood at each later month end, to show how late, corrected and
    re-sent transactions moved published figures."""
    return versions.sales_as_published(_all_versions(Sources(spark, source_dir)), last)


#: What ``sales_as_published`` returns: the versions standing at every single month end, summed.
SALES_AS_PUBLISHED_SQL = f"""
WITH history AS ({expected_sql("transaction_version_history")}),
ends AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end
    FROM generate_series((SELECT date_trunc('month', min(valid_from) AT TIME ZONE 'UTC') FROM history),
                         TIMESTAMP '{DEFAULT_AS_OF}', INTERVAL 1 MONTH) s(m)
),
standing AS (
    SELECT month_end, date_trunc('month', transaction_date)::DATE AS transaction_month, merchant_name, transaction_id, transaction_amount
    FROM history JOIN ends ON CAST(valid_from AT TIME ZONE 'UTC' AS DATE) <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, gid, transaction_id, transaction_date
        ORDER BY valid_from DESC, transaction_amount DESC NULLS LAST, merchant_name DESC NULLS LAST) = 1
),
sums AS (
    SELECT transaction_month, merchant_name, month_end, count(transaction_id) AS transactions, sum(transaction_amount) AS amount
    FROM standing GROUP BY ALL
),
firsts AS (SELECT transaction_month, merchant_name, min(month_end) AS first_end FROM sums GROUP BY ALL)
SELECT f.transaction_month, f.merchant_name, e.month_end, coalesce(transactions, 0), coalesce(amount, 0),
       coalesce(amount, 0) - lag(coalesce(amount, 0)) OVER (PARTITION BY f.transaction_month, f.merchant_name ORDER BY e.month_end)
FROM firsts f JOIN ends e ON e.month_end >= first_end
LEFT JOIN sums s ON s.transaction_month IS NOT DISTINCT FROM f.transaction_month AND s.merchant_name = f.merchant_name
    AND s.month_end = e.month_end
"""


def member_rfm_history(spark: SparkSession, source_dir: str, last: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each member's trailing-year scores at every month end up to ``last``."""
    return member_history.member_rfm_history(Sources(spark, source_dir).fact, last)


def member_cohort_value(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Retention and running spend of members by the month of their first purchase."""
    return value.member_cohort_value(Sources(spark, source_dir).fact, as_of)


def till_invoice_double_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales of the group's own chain with and without purchases recorded twice."""
    return value.till_invoice_double_counts(Sources(spark, source_dir).fact)


def member_repurchase_model(spark: SparkSession, source_dir: str, cut_off: dt.date = DEFAULT_CUT_OFF,
                            model_path: str | None = None) -> DataFrame:
    """Estimated chance of every member to buy again within 90 days of ``cut_off``, beside what
    happened. The model is learned from earlier quarters and saved."""
    fact = Sources(spark, source_dir).fact
    path = model_path or work_dir(spark, "repurchase-model")
    repurchase.fit_repurchase(fact, cut_off).write().overwrite().save(path)
    return repurchase.repurchase_estimates(fact, cut_off, PipelineModel.load(path))


def group_merchant_offers(spark: SparkSession, source_dir: str, cut_off: dt.date = DEFAULT_CUT_OFF,
                          model_path: str | None = None) -> DataFrame:
    """How likely every member is to try each of the group's merchants within 90 days of ``cut_off``,
    beside what happened. The model is learned from earlier quarters and saved."""
    sources = Sources(spark, source_dir)
    of_group = merchant_dimension(sources.rules).where(F.col("affiliation_type") == IN_GROUP)
    merchants = sorted(r["name"] for r in of_group.select("name").collect())
    if not merchants:
        return spark.createDataFrame([], "gid string, merchant_name string, score double, bought boolean")
    path = model_path or work_dir(spark, "offer-model")
    offers.fit_offers(sources.fact, merchants, cut_off).write().overwrite().save(path)
    return offers.merchant_offers(sources.fact, merchants, cut_off, PipelineModel.load(path))
