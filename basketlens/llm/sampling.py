"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def bounded_sample(rows: DataFrame, limit: int, id_column: str = "doc_id") -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of their id."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(_PARTS)) < int(share * _PARTS))
