"""Relational operators built from DataFrame primitives."""

from gamepulse.operators.asof import as_of_join
from gamepulse.operators.chain import joined_rule_chain, transform_chain
from gamepulse.operators.lookup import broadcast_if_small, lookup_join, resolve_name
from gamepulse.operators.minute import minute_aggregate
from gamepulse.operators.split import mark_by_rule, rule_verdict, split_by_rule

__all__ = [
    "as_of_join",
    "broadcast_if_small",
    "joined_rule_chain",
    "lookup_join",
    "mark_by_rule",
    "minute_aggregate",
    "resolve_name",
    "rule_verdict",
    "split_by_rule",
    "transform_chain",
]
