"""DuckDB SQL stating what some queries return, kept beside their code.

Each ``<query>.sql`` file next to an operator module is one self-contained
statement over the input tables registered as views under their own names.
Tests compare the Spark result with the DuckDB result of the same file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Incremental jobs return exactly what a full rebuild of their table returns.
SAME_AS = {
    "incremental_fact_bookings": "fact_bookings",
    "incremental_revenue_daily": "gold_revenue_daily",
    "incremental_venue_performance": "gold_venue_performance",
    "incremental_customer_metrics": "gold_customer_metrics",
}


def expected_sql() -> dict[str, str]:
    out = {}
    for f in sorted(_HERE.rglob("*.sql")):
        out[f.stem] = f.read_text()
    for name, same in SAME_AS.items():
        if same in out:
            out[name] = out[same]
    return out
