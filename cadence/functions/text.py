"""String helpers for names, labels and message templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.periods import ColumnOrName, _col


def normalized(name: ColumnOrName) -> Column:
    """Trimmed, lower-cased text, as names and statuses are compared."""
    return F.lower(F.trim(_col(name)))


def fill_template(template: ColumnOrName, values: dict[str, Column]) -> Column:
    """Replace every ``{key}`` in a template column with the value column.

    A NULL value leaves the placeholder empty; a NULL template stays NULL.
    """
    out = _col(template)
    for key, value in values.items():
        out = F.replace(out, F.lit("{" + key + "}"), F.coalesce(value.cast("string"), F.lit("")))
    return out


def bound_text(ts: ColumnOrName) -> Column:
    """A wall-clock bound as ``yyyy-MM-dd HH:mm:ss``, whole seconds."""
    ts = _col(ts)
    return F.concat(F.to_date(ts).cast("string"), F.lit(" "),
                    F.lpad(F.hour(ts).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.minute(ts).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.floor(F.second(ts)).cast("string"), 2, "0"))


def run_time_label(ts: ColumnOrName) -> Column:
    """The run time as ``yyyy-MM-dd @ HH:mm`` on the 24-hour clock followed by
    AM or PM, as in ``2022-05-14 @ 17:05 PM``."""
    ts = _col(ts)
    hour = F.hour(ts)
    return F.concat(F.to_date(ts).cast("string"), F.lit(" @ "),
                    F.lpad(hour.cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.minute(ts).cast("string"), 2, "0"), F.lit(" "),
                    F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")))


def mmddyyyy(d: ColumnOrName) -> Column:
    return F.date_format(_col(d), "MMddyyyy")


def month_year(d: ColumnOrName) -> Column:
    """Full month name and year of a date, as in ``May 2022``."""
    return F.date_format(_col(d), "MMMM yyyy")
