"""Helpers that compose the DuckDB reference SQL kept beside each query."""

from __future__ import annotations


def with_silver(body: str, extra: str = "") -> str:
    """Prefix ``body`` with the silver CTE (and optional further CTEs)."""
    from gridflow.operators.silver import SILVER_READINGS_SQL

    more = f",\n{extra}" if extra else ""
    return f"WITH silver AS ({SILVER_READINGS_SQL}){more}\n{body}"


def r2(expr: str, scale: int = 2) -> str:
    """DuckDB form of round_half_away."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,9)), {scale}) AS DOUBLE)"


def pct(num: str, den: str) -> str:
    return f"({num}) / nullif({den}, 0) * 100"
