"""Splitting a table into rows that pass a rule and rows that do not."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = Column | Callable[[DataFrame], Column]


def rule_verdict(df: DataFrame, rule: Rule) -> Column:
    """The rule as a non-null boolean: a null verdict counts as a failure."""
    c = rule(df) if callable(rule) else rule
    return F.coalesce(c, F.lit(False))


def split_by_rule(df: DataFrame, rule: Rule) -> tuple[DataFrame, DataFrame]:
    """``(passed, failed)``: the two halves cover the input exactly.

    The verdict is computed once as a column, so callers that persist the
    input evaluate the rule once for both outputs.
    """
    marked = df.withColumn("_passed", rule_verdict(df, rule))
    passed = marked.where(F.col("_passed")).drop("_passed")
    failed = marked.where(~F.col("_passed")).drop("_passed")
    return passed, failed


def mark_by_rule(df: DataFrame, rule: Rule, into: str = "passed") -> DataFrame:
    """The input with the verdict as a boolean column, for one-pass routing."""
    return df.withColumn(into, rule_verdict(df, rule))
