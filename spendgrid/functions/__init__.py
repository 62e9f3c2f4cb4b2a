"""Column expressions and the merchant rule book."""

from spendgrid.functions.columns import (
    member_id_valid,
    month_start,
    positive_amount,
    truncating_div,
    utc_date,
)
from spendgrid.functions.rules import MerchantRule, RuleBook

__all__ = [
    "MerchantRule",
    "RuleBook",
    "member_id_valid",
    "month_start",
    "positive_amount",
    "truncating_div",
    "utc_date",
]
