"""Declared schemas of the source tables.

Every reader passes these schemas explicitly, so a file with extra columns still loads,
a missing column reads as null, and streaming sources (which cannot infer) share them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampType()
I = T.IntegerType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INVOICES = _schema(
    ("invoice_number", S), ("gid", S), ("place_name", S), ("seller_ban", S),
    ("buyer_ban", S), ("carrier_id", S), ("invoice_date", D), ("invoice_time", TS),
    ("random_code", S), ("amount", I), ("_source_file", S), ("_ingest_dt", TS),
)

TILL = _schema(
    ("rec_no", S), ("job_id", S), ("mid", S), ("data_date", D), ("txn_time", TS),
    ("total_sm_of_mny", I), ("item_cnt", I), ("pay_type", S), ("store_id", L),
    ("pos_no", I), ("_source_file", S), ("_ingest_dt", TS),
)

GROUP_LINES = _schema(
    ("invoice_number", S), ("seq_number", S), ("item_name", S), ("line_amount", I),
    ("_ingest_dt", TS),
)

RULES = _schema(
    ("priority", I), ("pattern", S), ("name", S), ("affiliation_type", S),
    ("merchant_category", S), ("sales_channel", S),
)

RULE_VERSIONS = T.StructType([T.StructField("valid_from", D, True), *RULES.fields])

FACT = _schema(
    ("gid", S), ("affiliation_type", S), ("merchant_category", S), ("merchant_name", S),
    ("sales_channel", S), ("place_name", S), ("transaction_date", D),
    ("transaction_id", S), ("transaction_amount", I), ("_source_file", S), ("_ingest_dt", TS),
)

FACT_COLUMNS = [f.name for f in FACT.fields]
FACT_KEY = ["gid", "transaction_id", "transaction_date"]

SCHEMAS = {
    "einvoices": INVOICES,
    "till_receipts": TILL,
    "group_invoice_lines": GROUP_LINES,
    "merchant_rules": RULES,
    "merchant_rule_versions": RULE_VERSIONS,
    "txn_fact": FACT,
}
