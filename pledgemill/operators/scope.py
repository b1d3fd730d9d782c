"""Filter rules that define which rows are in scope for analysis.

Cleaning, audits and streaming jobs all share these rules so that they stay consistent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemill.functions.measures import FINISHED_STATES
from pledgemill.functions.parsing import parse_number


@dataclass(frozen=True)
class Rule:
    """A named predicate on one column. A row fails the rule if `passes` is false or null."""

    name: str
    column: str
    passes: Column

    @property
    def fails(self) -> Column:
        return ~self.passes.eqNullSafe(True)


@dataclass(frozen=True)
class Scope:
    """Campaign filter criteria. Defaults to finished US campaigns in USD with a positive goal.

    Filtering to one country and currency keeps amounts comparable. Set a field to None or False to
    disable its rule. States must match exactly. Country and currency codes are case-insensitive,
    but are not trimmed.
    """

    states: Sequence[str] | None = FINISHED_STATES
    country: str | None = "US"
    currency: str | None = "USD"
    positive_goal: bool = True

    def rules(self, df: DataFrame) -> list[Rule]:
        """Return the ordered rules for a raw or typed table, skipping any on missing columns."""
        dtypes = dict(df.dtypes)
        rules = []
        if self.states is not None:
            rules.append(Rule("state", "state", F.col("state").isin(*self.states)))
        for name, code in (("country", self.country), ("currency", self.currency)):
            if code is not None:
                rules.append(Rule(name, name, F.upper(name) == code.upper()))
        if self.positive_goal:
            goal = F.col("usd_goal_real")
            is_raw = dtypes.get("usd_goal_real") == "string"
            amount = parse_number(goal) if is_raw else F.nanvl(goal, F.lit(0.0))
            rules.append(Rule("goal", "usd_goal_real", amount > 0))
        return [rule for rule in rules if rule.column in dtypes]

    def includes(self, df: DataFrame) -> Column:
        """Build a predicate that is true if a row passes all rules, and false or null otherwise."""
        return reduce(and_, (rule.passes for rule in self.rules(df)), F.lit(True))

    def filter(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, with their values unchanged."""
        return df.filter(self.includes(df))

    def describe(self) -> str:
        """Return a human-readable summary of the scope for audit records."""
        states = "|".join(self.states) if self.states is not None else "any"
        return (
            f"country={self.country or 'any'}, currency={self.currency or 'any'}, "
            f"state={states}, goal{'>0' if self.positive_goal else '=any'}"
        )


DEFAULT_SCOPE = Scope()
ALL_MARKETS = Scope(country=None, currency=None)


def first_failed_rule_index(rules: Sequence[Rule]) -> Column:
    """Return the 0-based index of the first rule a row fails, or null if it passes them all."""
    failures = [F.when(rule.fails, index) for index, rule in enumerate(rules)]
    return F.coalesce(*failures, F.lit(None).cast("int"))


def rule_name(rules: Sequence[Rule], index: Column) -> Column:
    """Return the name of the rule at a 0-based index."""
    return F.get(F.lit([rule.name for rule in rules]).cast("array<string>"), index)
