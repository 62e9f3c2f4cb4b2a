"""Batch ingestion: conform both feeds, label, override, gate and upsert into the fact."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendgrid.functions.columns import observation
from spendgrid.functions.rules import RuleBook
from spendgrid.labels import IN_GROUP, TillLabels
from spendgrid.operators.conform import unified_transactions
from spendgrid.operators.merchants import merchant_dimension
from spendgrid.operators.overrides import NEWEST
from spendgrid.operators.quality import default_checks, gate
from spendgrid.plans.fact_store import FactStore
from spendgrid.sources.schemas import FACT_COLUMNS
from spendgrid.sources.tables import Sources


@dataclass
class GateCounts:
    """Rows entering the gate and failures per named check."""

    rows_in: int = 0
    failures: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_observation(cls, obs: Observation) -> "GateCounts":
        m = obs.get
        return cls(int(m.get("rows_in", 0)),
                   {k[: -len("_failed")]: int(v) for k, v in m.items() if k.endswith("_failed")})


@dataclass
class IngestResult:
    fact: FactStore
    months: list
    gate: GateCounts


def gated_transactions(sources: Sources, book: RuleBook | None = None, scope: str = NEWEST,
                       labels: TillLabels = TillLabels(),
                       observation: Observation | None = None) -> DataFrame:
    """Both feeds conformed, labelled, overridden and passed through the quality gate."""
    rules = sources.rules
    book = book or RuleBook.from_frame(rules)
    unified = unified_transactions(sources.till, sources.invoices, sources.group_lines, book,
                                   merchant_dimension(rules, book.fallback), scope, labels)
    return gate(unified, default_checks(), observation)


def ingest_batch(spark: SparkSession, sources: Sources, store: FactStore,
                 scope: str = NEWEST, labels: TillLabels = TillLabels()) -> IngestResult:
    """One batch run over the whole feeds into ``store``; rewrites only touched months."""
    obs = observation("gate")
    rows = gated_transactions(sources, scope=scope, labels=labels, observation=obs)
    months = store.upsert(rows.select(*FACT_COLUMNS))
    return IngestResult(store, months, GateCounts.from_observation(obs))


def ingest_transactions(spark: SparkSession, source_dir: str, fact_root: str | None = None) -> DataFrame:
    """One batch run: the stored fact plus the gated feeds, latest version per key.

    The fact store lives under ``fact_root`` (a new working folder by default). A new store
    is first loaded from the source folder's ``txn_fact``; an existing one is used as it is.
    The run then rewrites only the partitions holding the keys of the feed rows, and leaves its rows
    and failures per quality check in ``_gate_counts`` beside the fact.
    """
    from spendgrid.session import work_dir

    sources = Sources(spark, source_dir)
    store = FactStore(spark, fact_root or work_dir(spark, "fact"))
    if not store.exists():
        store.initialize(sources.fact, reduce=False)
    gate = ingest_batch(spark, sources, store).gate
    (spark.createDataFrame([(check, gate.rows_in, failed) for check, failed in gate.failures.items()],
                           "check_name string, checked_rows bigint, failed_rows bigint")
     .coalesce(1).write.mode("overwrite").parquet(f"{store.path}/_gate_counts"))
    return store.read()


def replay_fact_new_version(spark: SparkSession, source_dir: str, version: int = 1,
                            fact_root: str | None = None) -> DataFrame:
    """Rebuild the fact from all feed data under its own version folder.

    The version's target is replaced whole, so rerunning a version gives the same fact and
    nothing of an older version is carried over.
    """
    from spendgrid.session import work_dir

    root = fact_root or work_dir(spark, "replay")
    store = FactStore(spark, f"{root.rstrip('/')}/v{int(version)}")
    store.initialize(gated_transactions(Sources(spark, source_dir)).select(*FACT_COLUMNS))
    return store.read()


def reapply_late_overrides(spark: SparkSession, source_dir: str, fact_root: str | None = None) -> DataFrame:
    """Mark every invoice listed in any batch in-group, and return the repaired fact.

    Repairs the store under ``fact_root``, rewriting only partitions with such an invoice; a new
    store is first loaded from the source folder's ``txn_fact``.
    """
    from spendgrid.operators.overrides import reapply_late_overrides as repaired
    from spendgrid.session import work_dir

    sources = Sources(spark, source_dir)
    store = FactStore(spark, fact_root or work_dir(spark, "repaired-fact"))
    if not store.exists():
        store.initialize(sources.fact, reduce=False)
    others = store.read().where(~F.col("affiliation_type").eqNullSafe(IN_GROUP))
    changed = repaired(others, sources.group_lines).where(F.col("affiliation_type") == IN_GROUP)
    store.rewrite(changed, lambda rows: repaired(rows, sources.group_lines))
    return store.read()
