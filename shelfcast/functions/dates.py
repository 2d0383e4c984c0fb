"""Date parsing and calendar features."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    dayofmonth,
    lit,
    month,
    regexp_replace,
    struct,
    substring,
    when,
)

ISO_DATE_FORMAT = "yyyy-MM-dd"
_DATE_FIELD_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
_TIME_SUFFIX_PATTERN = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?\z"

# Fourier terms: seasonal periods in days, harmonic orders, and forward phase shift in days.
HARMONIC_PERIODS = (365, 180, 90, 60, 28, 14)
HARMONIC_ORDERS = (1, 2, 3)
HARMONIC_SHIFT_DAYS = 28

HARMONIC_NAMES = [
    template.format(f"{func}_{period}_{order}")
    for period in HARMONIC_PERIODS
    for order in HARMONIC_ORDERS
    for func in ("sin", "cos")
    for template in ("{}", "{}_shift", "log_{}")
]

# Russia's fixed public holidays as month and day, used when no holiday table is given.
PUBLIC_HOLIDAYS = (
    "01-01",
    "01-02",
    "01-03",
    "01-04",
    "01-05",
    "01-06",
    "01-07",
    "01-08",
    "02-23",
    "03-08",
    "05-01",
    "05-09",
    "06-12",
    "11-04",
)


def parse_date(text: Column, date_format: str = ISO_DATE_FORMAT) -> Column:
    """Parse the entire string as a date in ``date_format``, returning null if it is invalid.

    The format must contain ``yyyy``, ``MM`` and ``dd`` once each, with any separators. Unlike
    ``to_date``, this ignores session config and requires the exact number of ASCII digits.
    """
    tokens = re.split(f"({'|'.join(_DATE_FIELD_PATTERNS)})", date_format)
    if sorted(tokens[1::2]) != sorted(_DATE_FIELD_PATTERNS) or re.search(
        "[A-Za-z]", "".join(tokens[::2])
    ):
        raise ValueError(
            f"{date_format} is not a format of yyyy, MM, dd and separators"
        )
    pattern = "".join(
        _DATE_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens
    )
    fields = [
        substring(text, date_format.index(field) + 1, len(field))
        for field in _DATE_FIELD_PATTERNS
    ]
    return when(text.rlike(rf"\A{pattern}\z"), concat_ws("-", *fields).try_cast("date"))


def parse_first_matching_format(text: Column, date_formats: Sequence[str]) -> Column:
    """Return a ``(date, date_format)`` struct for the first format that parses, or null."""
    parsed_dates = {fmt: parse_date(text, fmt) for fmt in date_formats}
    return coalesce(
        *[
            when(
                date.isNotNull(),
                struct(date.alias("date"), lit(fmt).alias("date_format")),
            )
            for fmt, date in parsed_dates.items()
        ]
    )


def parse_date_or_timestamp(
    text: Column, date_formats: Sequence[str] = (ISO_DATE_FORMAT,)
) -> Column:
    """Parse a date using the first matching format, ignoring an optional time suffix."""
    candidates = (text, regexp_replace(text, _TIME_SUFFIX_PATTERN, ""))
    return coalesce(
        *[parse_date(value, fmt) for value in candidates for fmt in date_formats]
    )


def month_and_day(date_col: Column | str) -> Column:
    """Encode the month and day as an MMDD integer, e.g. 308 for 8 March."""
    return month(date_col) * 100 + dayofmonth(date_col)


def is_public_holiday(date_col: Column | str) -> Column:
    return month_and_day(date_col).isin(
        [int(holiday.replace("-", "")) for holiday in PUBLIC_HOLIDAYS]
    )


def calendar_parts(date_col: str = "date") -> dict[str, str]:
    """Map calendar feature names to SQL expressions. Uses ISO weeks, with Monday as weekday 0."""
    return {
        "day_of_week": f"weekday({date_col})",
        "month": f"month({date_col})",
        "year": f"year({date_col})",
        "quarter": f"quarter({date_col})",
        "day_of_month": f"dayofmonth({date_col})",
        "day_of_year": f"dayofyear({date_col})",
        "week_of_year": f"weekofyear({date_col})",
        "is_weekend": f"int(weekday({date_col}) >= 5)",
        "week_of_month": f"int(dayofmonth({date_col}) div 7 + 1)",
    }


def harmonics(day_of_year: str) -> str:
    """Build SQL for the ``HARMONIC_NAMES`` array: base, shifted and log-magnitude Fourier terms."""
    cycles = ", ".join(
        f"named_struct('days', {period}, 'overtone', {order})"
        for period in HARMONIC_PERIODS
        for order in HARMONIC_ORDERS
    )
    angle, shifted_angle = (
        f"2 * pi() * cycle.overtone * ({day_of_year} + {shift_days}) / cycle.days"
        for shift_days in (0, HARMONIC_SHIFT_DAYS)
    )
    terms = ", ".join(
        f"{func}({angle}), {func}({shifted_angle}), log1p(abs({func}({angle})))"
        for func in ("sin", "cos")
    )
    return f"flatten(transform(array({cycles}), cycle -> array({terms})))"
