"""Member activity reports built on the fact and the member RFM figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions.columns import month_start
from spendgrid.labels import IN_GROUP, OUT_GROUP
from spendgrid.operators.rfm import MONTH


def monthly_active_members(fact: DataFrame) -> DataFrame:
    """Distinct members, transactions and amount per month over all merchants."""
    return fact.groupBy(month_start("transaction_date").alias(MONTH)).agg(
        F.count_distinct("gid").cast("long").alias("active_members"),
        F.count("transaction_id").cast("long").alias("transactions"),
        F.sum(F.col("transaction_amount").cast("long")).alias("amount"),
    )


def member_in_group_share(member_affiliation: DataFrame, in_group: str = IN_GROUP) -> DataFrame:
    """Each member's monthly in-group amount, total amount and in-group share."""
    out = member_affiliation.groupBy("gid", MONTH).agg(
        F.coalesce(F.sum(F.when(F.col("affiliation_type") == in_group, F.col("monetary"))),
                   F.lit(0)).cast("long").alias("in_group_amount"),
        F.sum("monetary").cast("long").alias("total_amount"),
    )
    return out.withColumn(
        "in_group_share",
        F.when(F.col("total_amount") > 0,
               F.col("in_group_amount").cast("double") / F.col("total_amount").cast("double")),
    )


def cross_group_members_monthly(member_affiliation: DataFrame, in_group: str = IN_GROUP,
                                out_group: str = OUT_GROUP) -> DataFrame:
    """Per month: members shopping only inside the group, only outside, or both."""
    per_member = (
        member_affiliation
        .where(F.col("affiliation_type").isin(in_group, out_group) & F.col("gid").isNotNull())
        .groupBy(MONTH, "gid")
        .agg(F.max(F.col("affiliation_type") == in_group).alias("_in"),
             F.max(F.col("affiliation_type") == out_group).alias("_out"))
    )
    return per_member.groupBy(MONTH).agg(
        F.count_if(F.col("_in") & ~F.col("_out")).cast("long").alias("inside_only"),
        F.count_if(~F.col("_in") & F.col("_out")).cast("long").alias("outside_only"),
        F.count_if(F.col("_in") & F.col("_out")).cast("long").alias("both"),
    )


def retention_flows(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Monthly member flows (active, new, retained, returning, lapsed) per ``by`` group.

    Activity is first reduced to distinct (group, member, month) rows; the window over a
    member's months therefore holds at most one row per calendar month, however many
    purchases the member made. Each group's month spine runs from its first to its last
    active month, so months without activity appear with zero counts.
    """
    by = by or []
    rows = fact.where(F.col("transaction_date").isNotNull())
    for c in by:
        rows = rows.where(F.col(c).isNotNull())
    active = rows.select(*by, "gid", month_start("transaction_date").alias(MONTH)).distinct()
    w = Window.partitionBy(*by, "gid").orderBy(MONTH)
    flows = active.select(
        *by, "gid", MONTH,
        F.lag(MONTH).over(w).alias("_prev"),
        F.lead(MONTH).over(w).alias("_next"),
    )
    prev_month = F.add_months(F.col(MONTH), -1)
    next_month = F.add_months(F.col(MONTH), 1)
    by_month = flows.groupBy(*by, MONTH).agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("_prev").isNull()).alias("new"),
        F.count_if(F.col("_prev") == prev_month).alias("retained"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != prev_month)).alias("returning"),
    )
    lapsed = (
        flows.where(F.col("_next").isNull() | (F.col("_next") != next_month))
        .groupBy(*by, next_month.alias(MONTH)).agg(F.count(F.lit(1)).alias("lapsed"))
    )
    bounds = active.groupBy(*by).agg(F.min(MONTH).alias("_lo"), F.max(MONTH).alias("_hi"))
    spine = bounds.select(
        *by, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(MONTH))
    counts = ["active", "new", "retained", "returning", "lapsed"]
    keys = [*by, MONTH]
    return (
        spine.join(by_month, keys, "left").join(lapsed, keys, "left")
        .select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    )


def member_retention_monthly(fact: DataFrame) -> DataFrame:
    """Monthly member flows over all merchants."""
    return retention_flows(fact)


def merchant_retention_monthly(fact: DataFrame) -> DataFrame:
    """Monthly member flows of each merchant: who came back to the same merchant."""
    return retention_flows(fact, ["merchant_name"]).select(
        MONTH, "merchant_name", "active", "new", "retained", "returning", "lapsed")


def top_merchants_monthly(merchant_sales: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` merchants of each month by sales amount, ties broken by name.

    A month holds one row per merchant group, so the window per month is bounded by the
    number of merchants.
    """
    w = Window.partitionBy(MONTH).orderBy(
        F.col("total_transaction_amount").desc_nulls_last(), F.col("merchant_name").asc_nulls_last(),
        F.col("affiliation_type").asc_nulls_last(), F.col("merchant_category").asc_nulls_last())
    return (
        merchant_sales.where(F.col(MONTH).isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select(MONTH, F.col("rank").cast("int").alias("rank"), "merchant_name", "affiliation_type",
                "merchant_category", "total_transaction_amount", "unique_member_count")
    )


def merchants_under_both_affiliations(fact: DataFrame, in_group: str = IN_GROUP,
                                      out_group: str = OUT_GROUP) -> DataFrame:
    """Merchant-months with both in-group and outside rows, with each side's volume."""
    is_in = F.col("affiliation_type") == in_group
    is_out = F.col("affiliation_type") == out_group
    amount = F.col("transaction_amount").cast("long")
    return (
        fact.where(F.col("transaction_date").isNotNull())
        .groupBy(month_start("transaction_date").alias(MONTH), "merchant_name")
        .agg(
            F.count_if(is_in).cast("long").alias("inside_rows"),
            F.sum(F.when(is_in, amount)).cast("long").alias("inside_amount"),
            F.count_if(is_out).cast("long").alias("outside_rows"),
            F.sum(F.when(is_out, amount)).cast("long").alias("outside_amount"),
        )
        .where((F.col("inside_rows") > 0) & (F.col("outside_rows") > 0))
    )


def high_volume_members(member_merchant: DataFrame, min_transactions: int = 500) -> DataFrame:
    """Member-months with at least ``min_transactions`` purchases, with distinct merchants."""
    return (
        member_merchant.groupBy("gid", MONTH)
        .agg(
            F.sum("frequency").cast("long").alias("transactions"),
            F.sum("monetary").cast("long").alias("amount"),
            F.count_distinct("merchant_name").cast("long").alias("merchants"),
        )
        .where(F.col("transactions") >= min_transactions)
    )


def merchant_cross_shopping(member_merchant: DataFrame) -> DataFrame:
    """Members shared by each pair of merchants per month.

    Each member-month is reduced to its sorted set of merchant names, bounded by the number
    of merchant names. Identical sets are counted together first, so pairs are expanded
    once per distinct set and month rather than once per member.
    """
    baskets = (
        member_merchant.where(F.col(MONTH).isNotNull() & F.col("merchant_name").isNotNull()
                              & F.col("gid").isNotNull())
        .groupBy(MONTH, "gid")
        .agg(F.array_sort(F.collect_set("merchant_name")).alias("basket"))
        .where(F.size("basket") >= 2)
        .groupBy(MONTH, "basket")
        .agg(F.count(F.lit(1)).alias("members"))
    )
    pairs = F.flatten(F.transform(
        F.col("basket"),
        lambda a, i: F.transform(
            F.slice(F.col("basket"), i + 2, F.size("basket")),
            lambda b: F.struct(a.alias("merchant_a"), b.alias("merchant_b")),
        ),
    ))
    return (
        baskets.select(MONTH, "members", F.explode(pairs).alias("pair"))
        .groupBy(MONTH, "pair.merchant_a", "pair.merchant_b")
        .agg(F.sum("members").cast("long").alias("shared_members"))
    )


def member_lifetime_summary(fact: DataFrame, in_group: str = IN_GROUP) -> DataFrame:
    """One profile per member over the whole fact.

    Rows are first reduced to one per member, month and merchant: counting two kinds of distinct
    values expands every row, which the whole fact is spared.
    """
    amount = F.col("transaction_amount").cast("long")
    visits = fact.groupBy("gid", month_start("transaction_date").alias(MONTH), "merchant_name").agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count("transaction_id").alias("transactions"),
        F.sum(amount).alias("amount"),
        F.sum(F.when(F.col("affiliation_type") == in_group, amount)).alias("in_group_amount"),
    )
    return visits.groupBy("gid").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count_distinct(MONTH).cast("long").alias("active_months"),
        F.sum("transactions").alias("transactions"),
        F.sum("amount").alias("amount"),
        F.coalesce(F.sum("in_group_amount"), F.lit(0)).cast("long").alias("in_group_amount"),
        F.count_distinct("merchant_name").cast("long").alias("merchants"),
    )


def merchant_sales_mom(merchant_sales: DataFrame) -> DataFrame:
    """Each merchant-month's amount with the previous calendar month's amount and change."""
    keys = ["affiliation_type", "merchant_category", "merchant_name"]
    current = merchant_sales.where(F.col(MONTH).isNotNull()).select(
        MONTH, *keys, "total_transaction_amount")
    previous = current.select(
        F.add_months(F.col(MONTH), 1).alias("_m"),
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        F.col("total_transaction_amount").alias("prev_amount"),
    )
    cond = [current[MONTH] == previous["_m"]] + [current[k].eqNullSafe(previous[f"_p_{k}"]) for k in keys]
    return current.join(previous, cond, "left").select(
        MONTH, *keys, "total_transaction_amount",
        F.col("prev_amount").cast("long"),
        (F.col("total_transaction_amount") - F.col("prev_amount")).cast("long").alias("amount_change"),
    )


def fact_to_mart_reconciliation(fact: DataFrame, merchant_sales: DataFrame,
                                affiliation_sales: DataFrame) -> DataFrame:
    """Per month, transactions and amount in the fact and in both sales marts."""
    f = fact.groupBy(month_start("transaction_date").alias(MONTH)).agg(
        F.count("transaction_id").cast("long").alias("fact_transactions"),
        F.sum(F.col("transaction_amount").cast("long")).alias("fact_amount"),
    )

    def totals(sales: DataFrame, prefix: str) -> DataFrame:
        return sales.groupBy(F.col(MONTH).alias(f"_{prefix}_m")).agg(
            F.sum("total_transaction_count").cast("long").alias(f"{prefix}_transactions"),
            F.sum("total_transaction_amount").cast("long").alias(f"{prefix}_amount"),
        )

    m, a = totals(merchant_sales, "merchant"), totals(affiliation_sales, "affiliation")
    joined = (f.join(m, f[MONTH].eqNullSafe(m["_merchant_m"]), "left")
              .join(a, f[MONTH].eqNullSafe(a["_affiliation_m"]), "left"))
    balanced = (
        F.col("fact_transactions").eqNullSafe(F.col("merchant_transactions"))
        & F.col("fact_transactions").eqNullSafe(F.col("affiliation_transactions"))
        & F.col("fact_amount").eqNullSafe(F.col("merchant_amount"))
        & F.col("fact_amount").eqNullSafe(F.col("affiliation_amount"))
    )
    return joined.select(
        MONTH, "fact_transactions", "fact_amount", "merchant_transactions", "merchant_amount",
        "affiliation_transactions", "affiliation_amount", balanced.alias("balanced"),
    )
