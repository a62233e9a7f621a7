"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of SAS date numbers.
SAS_EPOCH = _dt.date(1960, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN turned into SQL NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def to_int(c: str | Column) -> Column:
    """Truncate a double toward zero to int; NULL, NaN or out-of-range give NULL."""
    return _col(c).try_cast("int")


def sas_date(c: str | Column) -> Column:
    """1960-01-01 plus the truncated day count; NULL or NaN give NULL."""
    return F.date_add(F.lit(SAS_EPOCH), to_int(c))


def strict_date(c: str | Column, pattern: str, regex: str) -> Column:
    """Parse text as a date only when it has the exact shape and names a real day.

    ``regex`` guards the shape (digit counts), ``pattern`` parses it; the
    round trip through ``date_format`` rejects days the parser would roll over.
    """
    text = _col(c)
    parsed = F.try_to_date(text, pattern)
    ok = text.rlike(regex) & (F.date_format(parsed, pattern) == text)
    return F.when(ok, parsed)


def iso_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; anything else gives NULL."""
    return strict_date(c, "yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$")


def mmddyyyy_date(c: str | Column) -> Column:
    """Parse ``MMddyyyy`` text, eight digits naming a real day; else NULL."""
    return strict_date(c, "MMddyyyy", r"^\d{8}$")


def revision_of(source_file: str | Column) -> Column:
    """Revision number N of a file named ``..._rN.sas7bdat``; 0 otherwise."""
    n = F.regexp_extract(_col(source_file), r"_r(\d+)\.sas7bdat$", 1)
    return F.when(n == "", F.lit(0)).otherwise(n.try_cast("int"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, NULL when either is NULL or den is 0."""
    d = _col(den)
    return F.when(d != 0, _col(num).cast("double") / d.cast("double"))
