"""Data-quality rules: hard filters, rule flags, counts and quarantine.

A rule is a named boolean expression that is true when a row *fails* it.  Hard
rules decide which rows reach the clean tables; soft rules are only counted.
Counting and quarantining use the same expressions as the filter, so the
numbers always add up.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    fails: Column
    hard: bool


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows where any of ``cols`` is null.

    Unlike ``dropna`` this keeps NaN, which is a value, not a missing one.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def failing_any(rules: Sequence[Rule], hard_only: bool = True) -> Column:
    """True when a row fails at least one (hard) rule."""
    cond = F.lit(False)
    for r in rules:
        if r.hard or not hard_only:
            cond = cond | F.coalesce(r.fails, F.lit(False))
    return cond


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``rule, hard, failing_rows, total_rows``.

    All counts come from a single pass (one partial and one final aggregate),
    and every rule appears even when nothing fails it.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [
        F.count_if(F.coalesce(r.fails, F.lit(False))).alias(f"_r{i}")
        for i, r in enumerate(rules)
    ]
    counts = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.lit(r.hard).alias("hard"),
                    F.col(f"_r{i}").alias("failing_rows"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return counts.select(stack.alias("_s"), F.col("_total").alias("total_rows")).select(
        "_s.rule", "_s.hard", "_s.failing_rows", "total_rows"
    )


def failure_reasons(rules: Sequence[Rule], sep: str = ",") -> Column:
    """The names of the hard rules a row fails, joined in rule order; null if none."""
    parts = [F.when(F.coalesce(r.fails, F.lit(False)), F.lit(r.name)) for r in rules if r.hard]
    joined = F.concat_ws(sep, *parts)
    return F.when(joined != "", joined)
