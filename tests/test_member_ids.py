"""Repair of member ids on hand-written rows. All ids are invented."""

from spendgrid.operators.member_ids import member_ids, with_member_ids


def test_most_frequent_spelling_wins_and_ties_go_to_the_least(spark):
    given = ["Ann", " ann", "ann\t", "BOB", "bob ", "　Zoë", "ZOË", None, "", "  "]
    ids = member_ids(spark.createDataFrame([(g,) for g in given], "gid string"))
    assert {r.spelling: r.gid for r in ids.collect()} == {
        "Ann": "ann", " ann": "ann", "ann\t": "ann", "BOB": "BOB", "bob ": "BOB", "　Zoë": "Zoë", "ZOË": "ZOË",
        "": "", "  ": ""}


def test_rows_keep_the_id_they_came_with(spark):
    rows = spark.createDataFrame([("Ann", 1), ("ann", 2), ("ann", 3), (None, 4)], "gid string, n int")
    out = with_member_ids(rows, member_ids(rows))
    assert sorted((r.n, r.gid, r["_given"]) for r in out.collect()) == [
        (1, "ann", "Ann"), (2, "ann", "ann"), (3, "ann", "ann"), (4, None, None)]
