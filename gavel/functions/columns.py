"""Column expressions shared by the operators. All are built-in Spark expressions (codegen, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Opening hours of every courtroom: sittings run from 09:00 to 17:00 in one-hour blocks.
OPEN_HOUR = 9
CLOSE_HOUR = 17
HOURS_PER_DAY = CLOSE_HOUR - OPEN_HOUR

# Default weights of the priority score: undertrial, (1 - vulnerability), 1/(gap + 1), urgency.
W_UNDERTRIAL = 0.4
W_VULNERABILITY = 0.3
W_GAP = 0.2
W_URGENCY = 0.1


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def hour_of(hhmmss) -> Column:
    """The hour of an ``HH:mm:ss`` text; NULL when the text does not start with two digits."""
    c = col(hhmmss)
    return F.when(c.rlike(r"^[0-9]{2}:"), F.substring(c, 1, 2).cast("int"))


def hour_text(hour) -> Column:
    """An hour as ``HH:00:00`` text."""
    return F.format_string("%02d:00:00", col(hour))


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later``; NULL when either is NULL; negative allowed."""
    return F.datediff(col(later), col(earlier))


def percent(numerator, denominator) -> Column:
    """100 * n / d as a double, 0.0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(col(numerator).cast("double") * F.lit(100.0), col(denominator)), F.lit(0.0))


def priority_score(
    undertrial="is_undertrial",
    vulnerability="vulnerability_index",
    gap="last_hearing_gap_days",
    urgency="urgency_score",
    w_undertrial: float = W_UNDERTRIAL,
    w_vulnerability: float = W_VULNERABILITY,
    w_gap: float = W_GAP,
    w_urgency: float = W_URGENCY,
) -> Column:
    """Weighted priority of a case, in doubles, summed left to right.

    NULL when any input is NULL or the gap is -1 (a zero divisor). Values are used as given, so
    out-of-range scores pass through; note that a higher vulnerability and a longer gap both lower
    the score, exactly as the weights define it.
    """
    u = F.when(col(undertrial), F.lit(1.0)).when(~col(undertrial), F.lit(0.0))
    recency = F.try_divide(F.lit(1.0), col(gap).cast("double") + F.lit(1.0))
    recency = F.when(col(gap) != F.lit(-1), recency)
    return (
        F.lit(float(w_undertrial)) * u
        + F.lit(float(w_vulnerability)) * (F.lit(1.0) - col(vulnerability).cast("double"))
        + F.lit(float(w_gap)) * recency
        + F.lit(float(w_urgency)) * col(urgency).cast("double")
    )


def id_text(c) -> Column:
    """An integer id as decimal text (NULL stays NULL)."""
    return col(c).cast("string")


def two_decimals(c, percent_sign: bool = False) -> Column:
    """A number as display text with two decimals (half-up), optionally followed by ``%``."""
    text = F.format_string("%.2f", col(c))
    return F.concat(text, F.lit("%")) if percent_sign else text
