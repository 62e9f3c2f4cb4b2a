"""The ordered merchant rule book.

A rule maps a regular expression, searched in an invoice's place name, to a merchant name
and its attributes. The rule with the lowest priority among those that match wins. Null and
empty place names never match, so they fall back to the "other" merchant.

The rules are configuration, not data: the table is small and does not grow with the feeds.
``RuleBook.from_frame`` collects it to build one conditional expression per rule.
Classification is then a narrow projection evaluated inside whole-stage codegen on the
executors, with no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.labels import Fallback

LABELS = ["merchant_name", "affiliation_type", "merchant_category", "sales_channel"]


@dataclass(frozen=True)
class MerchantRule:
    priority: int
    pattern: str
    name: str
    affiliation_type: str
    merchant_category: str
    sales_channel: str


class RuleBook:
    """Rules sorted by priority, with expressions that apply them to a place-name column."""

    def __init__(self, rules: list[MerchantRule], fallback: Fallback = Fallback()):
        ordered = sorted(rules, key=lambda r: r.priority)
        priorities = [r.priority for r in ordered]
        if len(set(priorities)) != len(priorities):
            raise ValueError("merchant rules must have distinct priorities")
        self.rules: tuple[MerchantRule, ...] = tuple(ordered)
        self.fallback = fallback

    @classmethod
    def from_frame(cls, rules: DataFrame, fallback: Fallback = Fallback()) -> "RuleBook":
        rows = rules.select(
            "priority", "pattern", "name", "affiliation_type", "merchant_category", "sales_channel"
        ).collect()
        return cls([MerchantRule(*r) for r in rows if r["priority"] is not None
                    and r["pattern"] is not None], fallback)

    def __len__(self) -> int:
        return len(self.rules)

    @staticmethod
    def _searchable(place: Column) -> Column:
        return place.isNotNull() & (place != F.lit(""))

    def winner(self, place: Column) -> Column:
        """Struct ``(priority, name)`` of the first matching rule, null when none matches."""
        hits = [
            F.when(place.rlike(r.pattern),
                   F.struct(F.lit(r.priority).alias("priority"), F.lit(r.name).alias("name")))
            for r in self.rules
        ]
        if not hits:
            return F.lit(None).cast("struct<priority:int,name:string>")
        first = F.coalesce(*hits) if len(hits) > 1 else hits[0]
        return F.when(self._searchable(place), first)

    def merchant_name(self, place: Column) -> Column:
        """Merchant name of the place: first matching rule's name, else the fallback name."""
        return F.coalesce(self.winner(place)["name"], F.lit(self.fallback.name))

    def attributes(self) -> dict[str, tuple[str, str, str]]:
        """Affiliation, category and channel by merchant name, from the name's first rule."""
        found = {self.fallback.name: (self.fallback.affiliation_type, self.fallback.merchant_category,
                                      self.fallback.sales_channel)}
        for r in self.rules:
            found.setdefault(r.name, (r.affiliation_type, r.merchant_category, r.sales_channel))
        return found

    def labels(self, place: Column) -> Column:
        """Struct of the four labels of a place, in the order of ``LABELS``: those of its first
        matching rule's merchant, else the fallback's."""
        attributes = self.attributes()

        def named(name: str) -> Column:
            return F.struct(*[F.lit(v).alias(c) for c, v in zip(LABELS, (name, *attributes[name]))])

        hits = [F.when(self._searchable(place) & place.rlike(r.pattern), named(r.name)) for r in self.rules]
        return F.coalesce(*hits, named(self.fallback.name))

    def matches(self, place: Column) -> Column:
        """Array of ``(priority, name)`` structs of every matching rule, in priority order."""
        if not self.rules:
            return F.array().cast("array<struct<priority:int,name:string>>")
        hits = F.array(*[
            F.when(place.rlike(r.pattern),
                   F.struct(F.lit(r.priority).alias("priority"), F.lit(r.name).alias("name")))
            for r in self.rules
        ])
        return F.when(self._searchable(place), F.filter(hits, lambda h: h.isNotNull())) \
            .otherwise(F.array().cast("array<struct<priority:int,name:string>>"))
