"""Quality gate: keep transaction rows that pass every named check.

A check is a boolean column where null counts as failure. Failures per check are counted
with ``DataFrame.observe``: the counts ride along the job that consumes the rows, so no
extra pass over the data is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spendgrid.functions.columns import member_id_valid, positive_amount
from spendgrid.labels import MEMBER_ID_LENGTHS, TillLabels


def default_checks(lengths: tuple[int, ...] = MEMBER_ID_LENGTHS) -> dict[str, Column]:
    """The transaction checks: amount above zero and a member id of a valid length."""
    return {
        "valid_amount": positive_amount("transaction_amount"),
        "valid_gid": member_id_valid("gid", lengths),
    }


def _all(checks: dict[str, Column]) -> Column:
    out = F.lit(True)
    for c in checks.values():
        out = out & c
    return out


def failure_metrics(checks: dict[str, Column]) -> list[Column]:
    return [F.count_if(~c).alias(f"{name}_failed") for name, c in checks.items()] + [
        F.count(F.lit(1)).alias("rows_in")
    ]


def gate(df: DataFrame, checks: dict[str, Column] | None = None,
         observation: Observation | None = None) -> DataFrame:
    """Rows passing all checks; failure counts per check go to ``observation`` if given."""
    checks = checks or default_checks()
    if observation is not None:
        df = df.observe(observation, *failure_metrics(checks))
    return df.where(_all(checks))


def failures_by_arrival(df: DataFrame, checks: dict[str, Column] | None = None) -> DataFrame:
    """Per arrival time and check: rows checked and rows failing it, 0 included."""
    checks = checks or default_checks()
    outcomes = [F.struct(F.lit(name).alias("check_name"), F.count_if(~c).alias("failed_rows"))
                for name, c in checks.items()]
    return (df.groupBy("_ingest_dt").agg(F.count("*").alias("checked_rows"), F.array(*outcomes).alias("checks"))
            .select("_ingest_dt", "checked_rows", F.explode("checks").alias("outcome"))
            .select("_ingest_dt", "outcome.check_name", "checked_rows", "outcome.failed_rows"))


def gate_rejects(df: DataFrame, checks: dict[str, Column] | None = None) -> DataFrame:
    """Rows failing the gate, with the names of the failed checks in check order."""
    checks = checks or default_checks()
    failed = F.filter(
        F.array(*[F.when(~c, F.lit(name)) for name, c in checks.items()]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("failed_checks", failed).where(F.size("failed_checks") > 0)


def gate_report(till: DataFrame, invoices: DataFrame, labels: TillLabels = TillLabels(),
                lengths: tuple[int, ...] = MEMBER_ID_LENGTHS) -> DataFrame:
    """Per feed and arrival batch: rows read, job-filtered, failing each check, passed."""

    def per_batch(df: DataFrame, feed: str, amount: str, member: str, kept: Column) -> DataFrame:
        ok_amount = positive_amount(amount)
        ok_member = member_id_valid(member, lengths)
        return df.groupBy("_ingest_dt").agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(~kept).alias("job_filtered"),
            F.count_if(kept & ~ok_amount).alias("failed_amount"),
            F.count_if(kept & ~ok_member).alias("failed_gid"),
            F.count_if(kept & ok_amount & ok_member).alias("passed"),
        ).select(F.lit(feed).alias("feed"), "*")

    till_kept = F.coalesce(F.col("job_id") == F.lit(labels.job_id), F.lit(False))
    return per_batch(till, "till", "total_sm_of_mny", "mid", till_kept).unionByName(
        per_batch(invoices, "invoice", "amount", "gid", F.lit(True))
    ).select("feed", "_ingest_dt", *[F.col(c).cast("long").alias(c) for c in
                                     ("input_rows", "job_filtered", "failed_amount", "failed_gid", "passed")])
