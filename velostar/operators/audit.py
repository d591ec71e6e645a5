"""Audit columns: source load time and build time, in UTC and local wall time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame

from velostar.functions.timezones import run_ts_literal, to_local


def audit_columns(prefix: str, run_ts: datetime | str, zone: str) -> list[Column]:
    """``{prefix}_load_ts_utc`` (the run time) and ``{prefix}_load_ts_nz``, as columns."""
    ts = run_ts_literal(run_ts)
    return [ts.alias(f"{prefix}_load_ts_utc"), to_local(ts, zone).alias(f"{prefix}_load_ts_nz")]


def with_audit(df: DataFrame, prefix: str, run_ts: datetime | str, zone: str) -> DataFrame:
    """Add ``{prefix}_load_ts_utc`` (the run time) and ``{prefix}_load_ts_nz``."""
    ts = run_ts_literal(run_ts)
    return df.withColumns({f"{prefix}_load_ts_utc": ts, f"{prefix}_load_ts_nz": to_local(ts, zone)})
