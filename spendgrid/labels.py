"""Label values used by the member-spend data model.

These strings are data: they must equal the values stored in the source tables and expected
by downstream readers, so they are kept together here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Affiliation of a merchant to the retail group: inside / outside.
IN_GROUP = "集團內"
OUT_GROUP = "集團外"
# Fallback label for an unclassified merchant, category or channel ("other").
OTHER = "其他"
# Merchant category of convenience stores.
CONVENIENCE = "超商"
# Sales channel "offline".
OFFLINE = "線下"
# Merchant and place name given to every receipt of the group's own convenience chain.
TILL_CHAIN = "SunriseMart"
# Feed job id that marks member purchases in the till feed.
MEMBER_PURCHASE_JOB = "23"
# Line number that marks an invoice listed as in-group.
LISTING_LINE = "001"
# Valid member-id lengths, in characters.
MEMBER_ID_LENGTHS = (17, 32)


@dataclass(frozen=True)
class TillLabels:
    """Constant labels stamped on every conformed till row."""

    merchant_name: str = TILL_CHAIN
    place_name: str = TILL_CHAIN
    affiliation_type: str = IN_GROUP
    merchant_category: str = CONVENIENCE
    sales_channel: str = OFFLINE
    job_id: str = MEMBER_PURCHASE_JOB


@dataclass(frozen=True)
class Fallback:
    """Attributes of a place name that no rule matches."""

    name: str = OTHER
    affiliation_type: str = OUT_GROUP
    merchant_category: str = OTHER
    sales_channel: str = OTHER
