"""Hand-written rows for the jobs that look back. All rows are invented."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from spendgrid.functions.rules import MerchantRule, RuleBook
from spendgrid.operators import member_history, repurchase, rule_history, value, versions
from spendgrid.plans.cutover import CatalogTables, compare_by_month, replay_version, replay_version_cutover
from spendgrid.sources.schemas import FACT, GROUP_LINES, INVOICES, RULES, TILL

IN, OUT, OTHER, CHAIN = "集團內", "集團外", "其他", "SunriseMart"
G, H = "G" * 17, "H" * 32
D = dt.date


def at(day, hour=2):
    return dt.datetime(2025, 7, day, hour, tzinfo=dt.timezone.utc)


def row(gid=G, place="red shop", merchant="Red", date=D(2025, 6, 1), ident="T1", amount=10, arrived=at(1), affiliation=OUT):
    return (gid, affiliation, "c", merchant, "線下", place, date, ident, amount, "f", arrived)


def facts(spark, *rows):
    return spark.createDataFrame(list(rows), FACT)


def rule(priority, pattern, name, affiliation=OUT):
    return MerchantRule(priority, pattern, name, affiliation, f"cat {name}", "線下")


def test_rows_get_the_rules_of_the_day_they_arrived(spark):
    old, new = RuleBook([rule(1, "red", "Red")]), RuleBook([rule(1, "red", "Rosso", IN), rule(2, "shop", "Shop")])
    history = rule_history.RuleHistory(((D(2025, 7, 3), new), (D(2025, 7, 2), old)))
    fact = facts(spark, row(ident="early", arrived=at(1)), row(ident="old", arrived=at(2)),
                 row(ident="last minute", arrived=at(2, 23)), row(ident="new", arrived=at(3, 0)),
                 row(ident="listed", arrived=at(2), affiliation=IN), row(ident="no place", place=None, arrived=at(3)),
                 row(ident="till", place=CHAIN, merchant=CHAIN, arrived=at(3), affiliation=IN))
    out = rule_history.relabel_by_history(fact, history, old)
    assert out.columns == fact.columns
    assert {r.transaction_id: (r.merchant_name, r.affiliation_type, r.merchant_category) for r in out.collect()} == {
        "early": (OTHER, OUT, OTHER), "old": ("Red", OUT, "cat Red"), "last minute": ("Red", OUT, "cat Red"),
        "new": ("Rosso", IN, "cat Rosso"), "listed": ("Red", IN, "cat Red"), "no place": (OTHER, OUT, OTHER),
        "till": (CHAIN, IN, "c")}


def test_impact_of_a_rule_change(spark):
    old, new = RuleBook([rule(1, "red", "Red"), rule(2, "blue", "Blue")]), RuleBook([rule(1, "red", "Red", IN), rule(2, "blue", "Azul")])
    fact = facts(spark, row(amount=1), row(ident="T2", amount=2), row(H, amount=4), row(place="blue", amount=8),
                 row(ident="listed", amount=16, affiliation=IN), row(place=None, amount=32))
    found = {tuple(r)[:6]: tuple(r)[6:] for r in rule_history.rule_change_impact(fact, old, new).collect()}
    assert found == {("Red", "cat Red", OUT, "Red", "cat Red", IN): (3, 2, 7),
                     ("Blue", "cat Blue", OUT, "Azul", "cat Azul", OUT): (1, 1, 8), (None,) * 6: (4, 2, 15)}
    assert [tuple(r) for r in rule_history.rule_change_impact(fact, old, old).collect()] == [(None,) * 6 + (0, 0, 0)]


def test_versions_that_arrive_together_share_a_span(spark):
    rows = [row(amount=1), row(amount=1), row(amount=2, arrived=at(2)), row(amount=3, arrived=at(2)), row(amount=4, arrived=at(4)),
            row(ident=None, date=None, amount=5), row(ident=None, date=None, amount=6, arrived=at(9))]
    history = versions.version_history(facts(spark, *rows))
    day = lambda t: t and t.astimezone(dt.timezone.utc).day
    found = sorted((r.transaction_amount, day(r.valid_from), day(r.valid_to), r.is_current) for r in history.select(
        "transaction_amount", F.to_utc_timestamp("valid_from", "UTC").alias("valid_from"), "valid_to", "is_current").collect())
    assert found == [(1, 1, 2, False), (2, 2, 4, False), (3, 2, 4, False), (4, 4, None, True), (5, 1, 9, False), (6, 9, None, True)]
    assert sorted(r.transaction_amount for r in versions.as_published(history, at(3)).collect()) == [2, 3, 5]


def test_score_limits_against_sorting(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([0, 0, rng.randrange(50)])) for g in "aab" for _ in range(rng.randint(1, 300))] + [("c", 7), ("c", None)]
    limits = member_history.score_limits(spark.createDataFrame(rows, "g string, v long"), ["g"], "v")
    by_group = {r.g: r.limits for r in limits.collect()}
    for group in "abc":
        values = sorted(v for g, v in rows if g == group and v is not None)
        for v in values:
            assert 1 + sum(t is not None and t <= v for t in by_group[group]) == 1 + 5 * values.index(v) // len(values)


def test_the_window_of_a_leap_year_starts_on_the_second(spark):
    fact = facts(spark, row(date=D(2024, 1, 1), amount=1), row(date=D(2024, 1, 2), amount=2), row(date=None, amount=4))
    found = {r.month_end: (r.recency, r.monetary) for r in member_history.trailing_years(fact, D(2024, 12, 31)).collect()}
    assert len(found) == 12
    assert found[D(2024, 1, 31)] == (29, 3) and found[D(2024, 11, 30)] == (333, 3) and found[D(2024, 12, 31)] == (364, 2)


def test_cohorts_keep_months_without_purchases(spark):
    fact = facts(spark, row(date=D(2025, 1, 9), amount=5), row(H, date=D(2025, 1, 31), amount=7), row(date=D(2025, 3, 1), amount=11),
                 row("N" * 17, date=D(2025, 3, 2), amount=13), row(date=D(2025, 4, 1), amount=17), row(date=None, amount=19))
    found = sorted(tuple(r) for r in value.member_cohort_value(fact, D(2025, 3, 31)).collect())
    assert found == [(D(2025, 1, 1), 0, 2, 2, 1.0, 12, 12), (D(2025, 1, 1), 1, 2, 0, 0.0, 0, 12),
                     (D(2025, 1, 1), 2, 2, 1, 0.5, 11, 23), (D(2025, 3, 1), 0, 1, 1, 1.0, 13, 13)]


def test_each_row_pairs_once(spark):
    till, invoice = {"place": CHAIN, "merchant": CHAIN}, {"place": None, "merchant": CHAIN}
    fact = facts(spark, *[row(ident=f"t{i}", **till) for i in range(3)], *[row(ident=f"i{i}", **invoice) for i in range(2)],
                 row(H, ident="alone", **till), row(H, ident="other day", date=D(2025, 6, 2), **invoice), row(ident="another shop"),
                 row(date=D(2025, 5, 1), **invoice))
    found = sorted(tuple(r) for r in value.till_invoice_double_counts(fact).collect())
    assert found == [(D(2025, 5, 1), 0, 1, 0, 0, 10, 0, 10), (D(2025, 6, 1), 4, 3, 2, 1, 70, 20, 50)]


def test_estimates_do_not_know_the_future(spark):
    rng, cut_off = random.Random(5), D(2025, 3, 31)
    rows = [row(f"{i:017}", ident=f"{i}-{n}", date=D(2024, 4, 5) + dt.timedelta(days=rng.randrange(360)), amount=rng.randint(1, 99))
            for i in range(60) for n in range(1 + i % 7)]
    past = facts(spark, *rows)
    later = past.unionByName(facts(spark, *[row(f"{i:017}", ident="later", date=cut_off + dt.timedelta(days=1 + i)) for i in range(60)]))
    estimates = []
    for fact in (past, later):
        model = repurchase.fit_repurchase(fact, cut_off)
        estimates.append({r.gid: r for r in repurchase.repurchase_estimates(fact, cut_off, model).collect()})
    before, after = estimates
    assert before.keys() == after.keys()
    assert all(before[g].probability == pytest.approx(after[g].probability, abs=1e-9) for g in before)
    assert not any(r.bought_again for r in before.values()) and all(r.bought_again for r in after.values())
    nothing = repurchase.fit_repurchase(past.where("false"), cut_off)
    assert {round(r.probability, 6) for r in repurchase.repurchase_estimates(past, cut_off, nothing).collect()} == {0.5}


def test_estimates_in_a_session_that_observed_metrics(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    past = facts(spark, row(date=D(2025, 3, 1)))
    model = repurchase.fit_repurchase(past.where("false"), D(2025, 3, 31))
    assert repurchase.repurchase_estimates(past, D(2025, 3, 31), model).first().probability == pytest.approx(0.5)


def test_months_of_two_facts(spark):
    live = facts(spark, row(), row(ident="gone"), row(ident=None, date=None, amount=1))
    new = facts(spark, row(amount=12), row(ident=None, date=None, amount=1), row(ident="new", date=D(2025, 5, 2)))
    assert {tuple(r) for r in compare_by_month(live, new).collect()} == {
        (D(2025, 6, 1), 2, 1, 1, 0, 1, 20, 12), (None, 1, 1, 0, 0, 0, 1, 1), (D(2025, 5, 1), 0, 1, 0, 1, 0, 0, 10)}


def test_a_version_goes_on_where_it_stopped(spark, tmp_path):
    database = f"cutover_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/db'")
    tables = CatalogTables(*[f"{database}.{n}" for n in ("till", "invoices", "lines", "rules", "fact")])

    def receipt(number, amount, day):
        return (number, "23", G, D(2025, 6, 1), None, amount, 1, "cash", 1, 1, "f", at(day))

    def save(name, rows, schema, mode="errorifexists"):
        spark.createDataFrame(rows, schema).write.mode(mode).option("path", f"{tmp_path}/{name}").saveAsTable(getattr(tables, name))

    save("till", [receipt("R1", 5, 1), receipt("R2", 6, 1)], TILL)
    for name, schema in (("invoices", INVOICES), ("rules", RULES)):
        save(name, [], schema)
    save("group_lines", [], GROUP_LINES)
    save("fact", [row(ident="R1", amount=5, **{"place": CHAIN, "merchant": CHAIN})], FACT)
    first = replay_version(spark, tables, 1, f"{tmp_path}/state")
    assert {(r.transaction_id, r.transaction_amount) for r in spark.table(first).collect()} == {("R1", 5), ("R2", 6)}
    save("till", [receipt("R1", 7, 2)], TILL, "append")
    report = replay_version_cutover(spark, tables, 1, f"{tmp_path}/state").collect()
    assert {(r.transaction_id, r.transaction_amount) for r in spark.table(first).collect()} == {("R1", 7), ("R2", 6)}
    assert [(r.live_rows, r.rebuilt_rows, r.live_only, r.rebuilt_only, r.changed_rows) for r in report] == [(1, 2, 0, 1, 1)]
    assert spark.table(replay_version(spark, tables, 2, f"{tmp_path}/state")).count() == 2
    assert spark.table(tables.fact).count() == 1


def test_published_sales_follow_late_corrections(spark):
    june = lambda day: dt.datetime(2025, 6, day, 23, 59, tzinfo=dt.timezone.utc)
    fact = facts(spark, row(amount=10, arrived=june(1)), row(amount=12, arrived=june(30)),  # corrected within June
                 row(amount=12, arrived=june(30)),  # a repeat
                 row(merchant="Blue", amount=12, arrived=at(31)),  # moved to another merchant in July
                 row(ident=None, amount=5, arrived=dt.datetime(2025, 9, 2, tzinfo=dt.timezone.utc)),
                 row(ident="later", amount=99, arrived=dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)))
    found = {(r.merchant_name, r.month_end.month): tuple(r)[3:] for r in versions.sales_as_published(fact, D(2025, 9, 30)).collect()}
    assert found == {("Red", 6): (1, 12, None), ("Red", 7): (0, 0, -12), ("Red", 8): (0, 0, 0), ("Red", 9): (0, 5, 5),
                     ("Blue", 7): (1, 12, None), ("Blue", 8): (1, 12, 0), ("Blue", 9): (1, 12, 0)}
    assert versions.sales_as_published(fact.where("false"), D(2025, 9, 30)).count() == 0
