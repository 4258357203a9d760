"""Predefined jobs. Each takes a SparkSession and a market data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import audits, bars, lines, live, models, streams, trading

Job = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Job]:
    """Return all jobs by name: the public functions defined in this package's job modules."""
    return {
        name: job
        for module in (live, bars, lines, streams, trading, audits, models)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
