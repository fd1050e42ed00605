"""Behaviour weights and time decay for tag scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.schema import (
    BEHAVIOUR_WEIGHTS,
    BEHAVIOUR_WEIGHTS_AS_CODED,
    DECAY_RATE,
    DEFAULT_BEHAVIOUR_WEIGHT,
    SAVED_CART,
)


def behavior_weight(
    type_col: Column,
    weights: dict[str, float] | None = None,
    default: float = DEFAULT_BEHAVIOUR_WEIGHT,
    as_coded: bool = False,
) -> Column:
    """Initial weight of an action looked up by its exact behaviour text."""
    table = weights or (BEHAVIOUR_WEIGHTS_AS_CODED if as_coded else BEHAVIOUR_WEIGHTS)
    expr = None
    for name, w in table.items():
        cond = type_col == F.lit(name)
        value = F.lit(float(w))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(float(default)))


def time_decay(
    type_col: Column,
    date_col: Column,
    as_of: str,
    rate: float = DECAY_RATE,
    exempt: tuple[str, ...] = (SAVED_CART,),
) -> Column:
    """``exp(-rate * days before as_of)``; 1 for exempt behaviours.

    Not clamped, so actions after ``as_of`` weigh more than 1.
    """
    days = F.datediff(F.lit(as_of).cast("date"), date_col)
    return F.when(type_col.isin(*exempt), F.lit(1.0)).otherwise(
        F.exp(F.lit(-float(rate)) * days.cast("double"))
    )
