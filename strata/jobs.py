"""Every job that reads a folder of extracts, by name (used by ``python -m strata``)."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import analysis, audits, gold, loads, order_traces, reports, silver


def _takes_folder(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    required = [p for p in params if p.default is inspect.Parameter.empty]
    return [p.name for p in params[:2]] == ["spark", "folder"] and len(required) == 2


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function of ``(spark, folder)``."""
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (silver, audits, loads, gold, reports, analysis, order_traces):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if _takes_folder(fn):
                jobs[name[:-4] if name.endswith("_job") else name] = fn
    return dict(sorted(jobs.items()))
