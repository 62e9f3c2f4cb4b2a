"""The fact rebuilt with one id per member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.functions.rules import RuleBook
from spendgrid.labels import TillLabels
from spendgrid.operators.conform import unified_transactions
from spendgrid.operators.member_ids import id_report, member_ids, with_member_ids
from spendgrid.operators.merchants import merchant_dimension
from spendgrid.operators.overrides import SAME_BATCH
from spendgrid.operators.quality import gate
from spendgrid.operators.upsert import latest_per_key
from spendgrid.session import work_dir
from spendgrid.sources.schemas import FACT_COLUMNS
from spendgrid.sources.tables import Sources, table_path


def resolve_member_ids(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Give members written in several ways one id and rebuild the fact with the rows this recovers.

    ``target`` (a new working folder by default) gets ``member_ids``, with the repaired id of every id
    given; ``feed_rows``, the labelled feeds under both ids; and ``txn_fact``, the rebuilt fact. Returns the
    members concerned, with their transactions before and after.
    """
    root, sources = target or work_dir(spark, "resolved"), Sources(spark, source_dir)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(table_path(root, name))
        return spark.read.schema(rows.schema).parquet(table_path(root, name))

    members_till = sources.till.where(F.col("job_id") == TillLabels().job_id).select(F.col("mid").alias("gid"))
    ids = stored(member_ids(sources.fact.select("gid").unionByName(sources.invoices.select("gid")).unionByName(members_till)),
                 "member_ids")
    book = RuleBook.from_frame(sources.rules)
    labelled = unified_transactions(sources.till, sources.invoices, sources.group_lines, book,
                                    merchant_dimension(sources.rules, book.fallback), SAME_BATCH)
    feeds = stored(with_member_ids(labelled, ids), "feed_rows")
    fact = with_member_ids(sources.fact, ids)
    resolved = stored(latest_per_key(gate(feeds).select(*FACT_COLUMNS).unionByName(fact.select(*FACT_COLUMNS))), "txn_fact")
    return id_report(ids, feeds, fact, resolved)
