"""Column expressions shared by every job."""

from cadence.functions.clock import (REPORT_TZ, as_of_date, instant_of, parse_override, today_in, wall_clock,
                                     with_as_of)
from cadence.functions.periods import (DAILY, MONTHLY, SCHEDULES, WEEKLY, daily_as_of,
                                       daily_period_start, daily_window, flatten_window,
                                       monthly_period_start, monthly_window, period_calendar,
                                       period_start, prior_week_window, schedule_window,
                                       weekly_period_start, weekly_window, window_for,
                                       window_struct)
from cadence.functions.text import (bound_text, fill_template, mmddyyyy, month_year, normalized,
                                    run_time_label)

__all__ = [
    "REPORT_TZ", "as_of_date", "instant_of", "parse_override", "today_in", "wall_clock", "with_as_of",
    "DAILY", "MONTHLY", "SCHEDULES", "WEEKLY", "daily_as_of", "daily_period_start",
    "daily_window", "flatten_window", "monthly_period_start", "monthly_window",
    "period_calendar", "period_start", "prior_week_window", "schedule_window",
    "weekly_period_start", "weekly_window", "window_for", "window_struct",
    "bound_text", "fill_template", "mmddyyyy", "month_year", "normalized", "run_time_label",
]
