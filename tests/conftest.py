import datetime as dt
import decimal
import os
from collections import Counter
from pathlib import Path

import pytest

from spendgrid.session import local_session

TABLES = ["einvoices", "till_receipts", "group_invoice_lines", "merchant_rules", "merchant_rule_versions", "txn_fact"]


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(app="spendgrid-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def spark_rows(df):
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str):
    return Counter(tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, label: str = ""):
    if actual != expected:
        missing = list((expected - actual).items())[:5]
        extra = list((actual - expected).items())[:5]
        raise AssertionError(
            f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected\n"
            f"missing: {missing}\nextra: {extra}")
