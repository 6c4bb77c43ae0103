"""Column expressions used across the jobs.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: ColumnLike, zone: str = "-04:00", source_zone: str = "UTC") -> Column:
    """Show a zone-less instant, read as ``source_zone`` wall time, in ``zone``.

    The result is a TIMESTAMP_NTZ and does not depend on the session time zone.
    """
    return F.convert_timezone(F.lit(source_zone), F.lit(zone), _col(ts).cast("timestamp_ntz"))


def date_of(ts: ColumnLike) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def days_between(end: ColumnLike, start: ColumnLike) -> Column:
    """Whole calendar days from ``start`` to ``end``, ignoring time of day."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def parse_datetime(c: ColumnLike, fmt: str | None = None) -> Column:
    """Parse text as a zone-less timestamp; NULL and unparseable text give NULL.

    Without ``fmt`` the text must be ISO ``yyyy-MM-dd HH:mm:ss``, parsed by a
    plain cast (much cheaper than a pattern formatter).
    """
    if fmt is None:
        return _col(c).try_cast("timestamp_ntz")
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz")


def work_hours(start: ColumnLike, end: ColumnLike) -> Column:
    """Hours of the seconds part of ``end - start``.

    Whole days are dropped and a negative difference wraps around the day,
    so 25 hours gives 1 and minus one hour gives 23.  NULL when either side is.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    seconds = F.floor(micros / F.lit(1_000_000))
    return F.pmod(seconds, F.lit(86_400)).cast("double") / F.lit(3600.0)


def ratio(num: ColumnLike, den: ColumnLike, scale: float = 1.0, digits: int | None = None) -> Column:
    """``num / den * scale``, optionally rounded; NULL on a zero or NULL denominator."""
    den_c = _col(den)
    value = F.try_divide(_col(num).cast("double"), F.when(den_c != 0, den_c.cast("double")))
    if scale != 1.0:
        value = value * F.lit(float(scale))
    return F.round(value, digits) if digits is not None else value


def convert_currency(c: ColumnLike, rate: float = 0.016) -> Column:
    """Multiply an amount by a fixed exchange rate."""
    return _col(c).cast("double") * F.lit(float(rate))


def odds(coef: ColumnLike) -> Column:
    """Odds ratio of a logistic coefficient: e raised to it."""
    return F.exp(_col(coef))


def percent_label(c: ColumnLike, digits: int = 15) -> Column:
    """Format a share as a percentage: 0.25 gives '25%'.

    The value times 100 is written with at most ``digits`` significant digits
    and no trailing zeros.  NULL stays NULL.
    """
    pct = _col(c).cast("double") * F.lit(100.0)
    text = F.format_string(f"%.{digits}g", pct)
    mantissa = F.regexp_extract(text, r"^([^eE]*)", 1)
    exponent = F.regexp_extract(text, r"([eE].*)$", 1)
    trimmed = F.regexp_replace(F.regexp_replace(mantissa, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(pct.isNotNull(), F.concat(trimmed, exponent, F.lit("%")))


def seeded_uniform(seed: int, purpose: str, *keys: ColumnLike) -> Column:
    """A uniform number in [0, 1) that depends only on the seed, a purpose and keys.

    The first 8 hex digits of ``md5('seed:purpose:key...')`` read as an integer
    and divided by 2**32.  Unlike ``rand()`` it does not depend on partitioning
    or row order, and any engine with md5 can reproduce it.
    """
    parts = [F.lit(f"{seed}:{purpose}")]
    for k in keys:
        parts.append(F.coalesce(_col(k).cast("string"), F.lit("")))
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def seeded_order_key(seed: int, purpose: str, *keys: ColumnLike) -> Column:
    """Deterministic shuffle key: the md5 text of seed, purpose and keys."""
    parts = [F.lit(f"{seed}:{purpose}")]
    for k in keys:
        parts.append(F.coalesce(_col(k).cast("string"), F.lit("")))
    return F.md5(F.concat_ws(":", *parts))
