"""Find a table-level job of the library by its query name."""

from __future__ import annotations

import importlib

MODULES = [
    "basketlens.plans.labels",
    "basketlens.plans.tags",
    "basketlens.plans.metrics",
    "basketlens.plans.explore",
    "basketlens.plans.ingest",
    "basketlens.plans.approx",
    "basketlens.plans.campaign",
    "basketlens.streaming.jobs",
]


def job(name: str):
    for module in MODULES:
        mod = importlib.import_module(module)
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
