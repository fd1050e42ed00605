"""basketlens: e-commerce behaviour-log analytics as composable Spark jobs.

Every operator is a function from DataFrame to DataFrame built on the
DataFrame API, so Catalyst plans the scans, shuffles and joins.  Table-level
jobs that read stored tables and publish results live in ``basketlens.plans``;
streaming variants live in ``basketlens.streaming``.
"""

__all__ = ["schema", "session"]
