"""Scalar expressions: dates, money, status tests and merge predicates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# The order statuses the report counts, exactly as stored.
DONE = "done"
KNOWN_STATUSES = ("created", "in progress", "delivery", "done")

RUN_TS_CONF = "loomhouse.run_ts"


def run_clock(spark: SparkSession, run_ts: datetime | None = None,
              as_of: date | None = None) -> tuple[datetime, date]:
    """The load stamp and the age reference date of one run.

    The stamp is fixed once per run and passed into every stage as a literal,
    so all tables of a run carry the same ``load_dttm`` and a rerun with the
    same stamp reproduces them. Without an argument it comes from the
    ``loomhouse.run_ts`` setting (ISO 8601), else it is the current time.
    ``as_of`` defaults to the stamp's UTC date.
    """
    if run_ts is None:
        configured = spark.conf.get(RUN_TS_CONF, None)
        if configured:
            run_ts = datetime.fromisoformat(configured)
        else:
            run_ts = datetime.now(timezone.utc)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    if as_of is None:
        as_of = run_ts.astimezone(timezone.utc).date()
    return run_ts, as_of


def completed_years(birthday: Column | str, as_of: date | Column) -> Column:
    """Whole years from ``birthday`` to ``as_of``; a 29 February birthday is
    reached on 1 March in other years."""
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.timestamp_diff("YEAR", F.col(birthday) if isinstance(birthday, str) else birthday, ref)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Elapsed days as an int; NULL when either date is NULL."""
    return F.datediff(F.col(end) if isinstance(end, str) else end,
                      F.col(start) if isinstance(start, str) else start)


def report_period(created: Column | str) -> Column:
    """The 'YYYY-MM' month label of a date."""
    c = F.col(created) if isinstance(created, str) else created
    return F.date_format(F.trunc(c, "month"), "yyyy-MM")


def is_done(status: Column | str = "order_status") -> Column:
    """Status exactly 'done' (NULL for a NULL status, which counts as false)."""
    c = F.col(status) if isinstance(status, str) else status
    return c == F.lit(DONE)


def share(amount: Column, rate: str) -> Column:
    """An exact decimal fraction of a decimal amount (``rate`` such as '0.9')."""
    return amount * F.lit(Decimal(rate))


def value_changed(old: Column, new: Column) -> Column:
    """True only when both values are non-NULL and differ: a change to or from
    NULL is not a change."""
    return old.isNotNull() & new.isNotNull() & (old != new)


def take_if_changed(old: Column, new: Column) -> Column:
    return F.when(value_changed(old, new), new).otherwise(old)


def values_key(columns: Iterable[str], null_safe: bool = False) -> Column:
    """16 bytes that stand for the values of ``columns`` in joins, equal where all values are.

    Joins on long texts can shuffle this key in their place. It is half a SHA-256
    over the values and their lengths, so different values have different keys. A
    NULL among the values makes the key NULL; with ``null_safe`` only NULLs alone
    do, and keys are to be compared with NULL equal to NULL.
    """
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    if null_safe:
        parts = [F.coalesce(p, F.lit("-")) for p in parts]
    key = F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))
    return F.when(F.coalesce(*texts).isNotNull(), key) if null_safe else key


def lit_like(value, dtype: DataType) -> Column:
    """A literal cast to a column's type (date strings become dates)."""
    return F.lit(value).cast(dtype)
