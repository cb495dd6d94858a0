"""Lookup of a named job among the plan modules."""

from __future__ import annotations

from stancewire.plans import dashboard, evaluation, feed, models, monitoring, streams, topic

MODULES = (feed, monitoring, topic, evaluation, dashboard, models, streams)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
