"""Transaction categories from ordered description rules.

Rules are tried in order on the description with surrounding white space
removed; the first match wins and anything unmatched, null included, is
``other``.  The rule list is small configuration, so it becomes one CASE
expression evaluated in generated code rather than a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneyloom.functions.parsing import strip_white_space

OTHER = "other"



@dataclass(frozen=True)
class CategoryRule:
    match_kind: str  # "equals" or "starts_with"
    pattern: str
    label: str


# The bank's own labelling, in priority order (case-sensitive, first match wins).
DEFAULT_RULES: tuple[CategoryRule, ...] = (
    CategoryRule("equals", "GBP Assets service fee", "fee"),
    CategoryRule("starts_with", "Received money", "transfer_in"),
    CategoryRule("starts_with", "Sent money", "transfer_out"),
    CategoryRule("starts_with", "Card transaction", "card"),
    CategoryRule("starts_with", "Wise Charges for", "fee"),
)

TRANSACTION_TYPES = ("fee", "transfer_in", "transfer_out", "card", OTHER)


def rules_from_table(rules: DataFrame) -> tuple[CategoryRule, ...]:
    """Load a (rule_order, match_kind, pattern, label) table."""
    rows = rules.select("rule_order", "match_kind", "pattern", "label").orderBy("rule_order").collect()
    out = []
    for r in rows:
        if r.match_kind not in ("equals", "starts_with"):
            raise ValueError(f"unknown match_kind {r.match_kind!r} in rule {r.rule_order}")
        out.append(CategoryRule(r.match_kind, r.pattern, r.label))
    return tuple(out)


def categorize(description: Column | str, rules: Sequence[CategoryRule] | None = None) -> Column:
    """Label a description by the first matching rule, else ``other``."""
    rules = DEFAULT_RULES if rules is None else tuple(rules)
    desc = F.col(description) if isinstance(description, str) else description
    stripped = strip_white_space(desc)
    expr = None
    for rule in rules:
        if rule.match_kind == "equals":
            cond = stripped == F.lit(rule.pattern)
        else:
            cond = stripped.startswith(F.lit(rule.pattern))
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    if expr is None:
        return F.lit(OTHER)
    return expr.otherwise(F.lit(OTHER))


def labels(rules: Iterable[CategoryRule]) -> list[str]:
    return sorted({r.label for r in rules} | {OTHER})
