"""Rule book, merchant dimension and classification on hand-built rows."""

import pytest

from spendgrid.functions.rules import MerchantRule, RuleBook
from spendgrid.labels import OTHER, OUT_GROUP
from spendgrid.operators import merchants

RULES = [
    (1, "^red (ring|bolt)$", "Redline", "in", "hardware", "offline"),
    (2, "widget|gizmo", "Gadgetry", "out", "gadgets", "offline"),
    (3, "(?i)quickstop", "QuickStop", "out", "convenience", "offline"),
    (4, "^red[ ]", "Redline Outlet", "out", "hardware", "offline"),
    (5, "康寧\\+藥局", "Kangning", "out", "drugstore", "offline"),
    (6, "gizmo", "Gadgetry", "in", "conflict", "online"),
    (7, "shadowed|widget", "Shadow", "out", "x", "offline"),
]
SCHEMA = "priority int, pattern string, name string, affiliation_type string, merchant_category string, sales_channel string"


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, SCHEMA)


@pytest.fixture(scope="module")
def book(rules):
    return RuleBook.from_frame(rules)


@pytest.mark.parametrize("place, expected", [
    ("red ring", "Redline"),
    ("red bolt", "Redline"),
    ("red ring store", "Redline Outlet"),      # anchored rule fails on a suffix; next rule wins
    ("blue widget", "Gadgetry"),
    ("QUICKSTOP 24h", "QuickStop"),            # inline case-insensitive flag
    ("ＱＵＩＣＫＳＴＯＰ", OTHER),               # full-width letters are different characters
    ("康寧+藥局 台北", "Kangning"),             # escaped plus
    ("康寧藥局", OTHER),
    (" red ring", OTHER),                      # leading space breaks the anchor
    ("", OTHER),
    (None, OTHER),
    ("Red ring", OTHER),                       # case counts
])
def test_classification_first_match_wins(spark, book, place, expected):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(place,)], "place_name string")
    assert df.select(book.merchant_name(F.col("place_name"))).first()[0] == expected


def test_overlapping_rules_pick_lowest_priority(spark, book):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("gizmo widget",)], "place_name string")
    row = df.select(book.winner(F.col("place_name")).alias("w"),
                    book.matches(F.col("place_name")).alias("m")).first()
    assert row["w"]["priority"] == 2
    assert [m["priority"] for m in row["m"]] == [2, 6, 7]


def test_empty_rule_book_gives_fallback(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("anything",), (None,)], "place_name string")
    book = RuleBook([])
    assert [r[0] for r in df.select(book.merchant_name(F.col("place_name"))).collect()] == [OTHER, OTHER]


def test_rule_book_rejects_duplicate_priorities():
    r = MerchantRule(1, "a", "A", "x", "y", "z")
    with pytest.raises(ValueError):
        RuleBook([r, r])


def test_dimension_first_rule_per_name_and_fallback(spark, rules):
    extra = spark.createDataFrame([(9, "x", OTHER, "in", "bad", "bad")], SCHEMA)
    dim = {r["name"]: tuple(r)[1:] for r in merchants.merchant_dimension(rules.unionByName(extra)).collect()}
    assert dim["Gadgetry"] == ("out", "gadgets", "offline")        # priority 2 beats 6
    assert dim[OTHER] == (OUT_GROUP, OTHER, OTHER)                  # fallback beats a rule named other
    assert len(dim) == 7                                            # six rule names + fallback


def test_classify_places_counts_rows_per_distinct_name(spark, book):
    inv = spark.createDataFrame(
        [("red ring", 1), ("red ring", 2), (None, 3), ("", 4), ("nowhere", 5)],
        "place_name string, amount int").selectExpr("*", "cast(null as timestamp) as _ingest_dt")
    out = {r["place_name"]: (r["merchant_name"], r["rule_priority"], r["row_count"])
           for r in merchants.classify_places(inv, book).collect()}
    assert out == {"red ring": ("Redline", 1, 2), None: (OTHER, None, 1), "": (OTHER, None, 1),
                   "nowhere": (OTHER, None, 1)}


def test_rule_hit_counts_conserve_rows(spark, rules, book):
    inv = spark.createDataFrame(
        [("gizmo widget", 1)] * 3 + [("widget", 1), ("nowhere", 1), (None, 1)],
        "place_name string, amount int").selectExpr("*", "cast(null as timestamp) as _ingest_dt")
    hits = {r["priority"]: r for r in merchants.rule_hit_counts(inv, rules, book).collect()}
    assert hits[2]["matching_rows"] == 4 and hits[2]["winning_rows"] == 4 and hits[2]["winning_places"] == 2
    assert hits[6]["matching_rows"] == 3 and hits[6]["winning_rows"] == 0
    assert hits[7]["matching_rows"] == 4 and hits[7]["winning_rows"] == 0
    assert sum(h["winning_rows"] for h in hits.values()) + 2 == 6
