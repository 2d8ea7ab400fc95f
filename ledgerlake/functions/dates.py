"""Date rules: cash months, day-first receipt dates and card invoice cycles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The snapshot date the ledger reports are run against unless a caller says otherwise.
DEFAULT_AS_OF = dt.date(2026, 4, 15)

# ``MM/YYYY`` with a month from 01 to 12.
CASH_MONTH_PATTERN = r"^(0[1-9]|1[0-2])/[0-9]{4}\z"

# Words that mean "no date" in receipts.
NULL_DATE_WORDS = ("null", "none", "não informado", "nao informado")


def cash_month(text: Column) -> Column:
    """First day of the month named by ``MM/YYYY`` text; NULL when the text breaks the form."""
    return F.when(
        text.rlike(CASH_MONTH_PATTERN),
        F.make_date(F.substring(text, 4, 4).cast("int"), F.substring(text, 1, 2).cast("int"), F.lit(1)),
    )


def cash_month_is(text: Column, month) -> Column:
    """``cash_month(text) == month`` written as a text equality the parquet scan can use.

    A readable ``MM/YYYY`` text names exactly one month, and that month formats
    back to exactly that text, so the two predicates select the same rows.
    """
    if isinstance(month, Column):
        return cash_month(text) == month
    if isinstance(month, str):
        month = dt.date.fromisoformat(month)
    return text == F.lit(f"{month.month:02d}/{month.year:04d}")


def cash_year_is(text: Column, year: int) -> Column:
    """Whether ``MM/YYYY`` text names a month of ``year``, as a list of texts the parquet scan can use."""
    return text.isin([f"{month:02d}/{year:04d}" for month in range(1, 13)])


def in_year(day: Column, year: int) -> Column:
    """Whether a date lies in ``year``, as a range the parquet scan can use."""
    return day.between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def day_first_date(text: Column) -> Column:
    """Read day/month/four-digit-year text (one or two digits for day and month).

    Impossible dates such as 31/02 give NULL rather than an error.
    """
    return F.when(
        text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
        F.try_to_date(text, "d/M/yyyy"),
    )


def invoice_due_date(purchase: Column, closing_day: Column, due_day: Column) -> Column:
    """Due date of the card invoice a purchase falls into.

    A 0/0 card (prepaid wallet, or a card not in the registry) answers the
    purchase date itself. Otherwise start at the first of the purchase month, add
    a month when the purchase is on or after the closing day and another when the
    due day comes before the closing day, then move to the due day clamped to the
    month's length (a due day of 0 keeps day 1).
    """
    c = F.coalesce(closing_day, F.lit(0))
    u = F.coalesce(due_day, F.lit(0))
    step = F.when(F.dayofmonth(purchase) >= c, 1).otherwise(0) + F.when(u < c, 1).otherwise(0)
    target = F.add_months(F.trunc(purchase, "month"), step)
    day = F.when(u <= 0, F.lit(1)).otherwise(F.least(u, F.dayofmonth(F.last_day(target))))
    return F.when((c == 0) & (u == 0), purchase).otherwise(F.date_add(target, day - 1))


def invoice_due_date_sql(d: str, c: str, u: str) -> str:
    """SQL form of :func:`invoice_due_date`; ``c`` and ``u`` must already be non-NULL."""
    step = f"((CASE WHEN day({d}) >= {c} THEN 1 ELSE 0 END) + (CASE WHEN {u} < {c} THEN 1 ELSE 0 END))"
    target = f"CAST(date_trunc('month', {d}) + to_months({step}) AS DATE)"
    day = f"(CASE WHEN {u} <= 0 THEN 1 ELSE least({u}, day(last_day({target}))) END)"
    return f"(CASE WHEN {c} = 0 AND {u} = 0 THEN {d} ELSE {target} + CAST({day} - 1 AS INTEGER) END)"
