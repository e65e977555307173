"""Caller-supplied transformation chains, the same in batch and streaming."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

Step = Callable[[DataFrame], DataFrame]


def transform_chain(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply ``steps`` to ``df`` in order."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def joined_rule_chain(df: DataFrame, steps: Sequence[Step], profile_col: str = "profile") -> DataFrame:
    """Apply steps that see each event with its profile, then drop the profile."""
    return transform_chain(df, steps).drop(profile_col)
