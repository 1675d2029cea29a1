"""Run-scoped constants: the run date and the audit timestamp of a refresh."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column

from learnmart.functions.columns import date_literal, ts_literal

DEFAULT_AS_OF = "2025-01-01"


def run_timestamp(run_ts=None) -> str:
    """The audit time of a run, fixed once so every table of the run agrees."""
    if run_ts is None:
        run_ts = _dt.datetime.now().replace(microsecond=0)
    return run_ts if isinstance(run_ts, str) else run_ts.strftime("%Y-%m-%d %H:%M:%S")


def run_ts_col(run_ts=None) -> Column:
    return ts_literal(run_timestamp(run_ts))


def as_of_col(as_of=None) -> Column:
    return date_literal(as_of or DEFAULT_AS_OF)
