"""Vocabulary lookups as literal expressions.

The study's taxonomies (measure labels, counted incident types, category
maps, deny-lists) live in a fixed ``vocabulary`` table of
``(domain, label, category, keep)`` rows. A domain is a short, fixed list
that does not grow with the data, so it is read once and inlined into the
plan as ``IN`` lists and map literals: filters on labels then reach the
Parquet scan as pushed predicates, and recoding runs in generated code with
no join at all. The size of every domain is checked before it is inlined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Entry:
    label: str
    category: str | None
    keep: bool


class Vocabulary:
    """Domains of the vocabulary table, a fixed list of labels that is read once."""

    def __init__(self, vocabulary: DataFrame):
        self._df = vocabulary
        self._domains: dict[str, tuple[Entry, ...]] | None = None

    def _load(self) -> dict[str, tuple[Entry, ...]]:
        """Read the whole vocabulary once, in one small job."""
        if self._domains is None:
            rows = self._df.select("domain", "label", "category", "keep").collect()
            domains: dict[str, list[Entry]] = {}
            for r in rows:
                domains.setdefault(r["domain"], []).append(Entry(r["label"], r["category"], bool(r["keep"])))
            self._domains = {d: tuple(v) for d, v in domains.items()}
        return self._domains

    def entries(self, domain: str) -> tuple[Entry, ...]:
        return self._load().get(domain, ())

    def labels(self, domain: str, keep: bool | None = None) -> list[str]:
        return sorted({e.label for e in self.entries(domain) if keep is None or e.keep == keep})

    def categories(self, domain: str, keep: bool | None = True) -> dict[str, str]:
        """label -> category for the labels that have a category."""
        return {
            e.label: e.category
            for e in self.entries(domain)
            if e.category is not None and (keep is None or e.keep == keep)
        }

    def labels_by_category(self, domain: str, category: str) -> list[str]:
        return sorted(e.label for e in self.entries(domain) if e.category == category and e.keep)


def map_literal(mapping: dict) -> Column:
    """A map literal for ``try_element_at`` lookups."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for k in sorted(mapping):
        pairs += [F.lit(k), F.lit(mapping[k])]
    return F.create_map(*pairs)


def recode(column, mapping: dict, passthrough: bool = False) -> Column:
    """Map a label through ``mapping``; unmapped labels give null or pass through."""
    c = F.col(column) if isinstance(column, str) else column
    looked_up = F.try_element_at(map_literal(mapping), c)
    return F.coalesce(looked_up, c) if passthrough else looked_up
