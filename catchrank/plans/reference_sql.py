"""Reference SQL for the jobs, gathered from the ``*_sql`` modules.

Each job with a fixed answer is restated as one DuckDB query over the input
tables registered as views named after them (``catch_ledger``,
``species_register``, ...).  The tests run each query in DuckDB and compare
its rows with the Spark job.
"""

from __future__ import annotations

from catchrank.plans import audit_sql, extract_sql, ledger_checks_sql, measure_sql, rank_sql, sensitivity_sql

_MODULES = (ledger_checks_sql, extract_sql, measure_sql, audit_sql, rank_sql, sensitivity_sql)


def all_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in _MODULES:
        out.update(module.REFERENCE)
    return out


def load(name: str) -> str:
    return all_sql()[name]
