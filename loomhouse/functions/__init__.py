"""Column expressions shared by the loads and reports.

All are compositions of ``pyspark.sql.functions`` built-ins, so they stay in
whole-stage code generation and never call back into Python.
"""

from loomhouse.functions.expressions import (
    DONE,
    KNOWN_STATUSES,
    completed_years,
    days_between,
    is_done,
    lit_like,
    report_period,
    run_clock,
    share,
    take_if_changed,
    value_changed,
    values_key,
)

__all__ = [
    "DONE",
    "KNOWN_STATUSES",
    "completed_years",
    "days_between",
    "is_done",
    "lit_like",
    "report_period",
    "run_clock",
    "share",
    "take_if_changed",
    "value_changed",
    "values_key",
]
