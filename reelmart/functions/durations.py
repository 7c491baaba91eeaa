"""Parse ISO 8601 durations and format them in several styles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3600, 86400
UNIT_SECONDS = {"D": DAY, "H": HOUR, "M": MINUTE, "S": 1}

# Maps each duration band label to its exclusive upper bound in seconds.
DURATION_BANDS = {
    "Shorts (<1 мин)": 60,
    "Clips (1-5 мин)": 300,
    "Standarts (5-10 мин)": 600,
    "Longs (10-30 мин)": 1800,
}


def duration_seconds(text: Column) -> Column:
    """Convert a duration like PT4M13S to seconds, using the first number before each of D, H, M and S.

    Parsing is lenient: nulls, malformed text and numbers that overflow 32 bits count as 0. M always means minutes.
    """

    def extract_component(unit: str) -> Column:
        digits = F.regexp_extract(text, f"(?<![0-9])([0-9]++){unit}", 1)
        # Prepend a zero so that a unit without digits avoids the cast's slow failure path.
        return F.zeroifnull(
            F.when(text.contains(unit), F.concat(F.lit("0"), digits).try_cast("int"))
        ).cast("long")

    days, hours, minutes, seconds = (
        extract_component(unit) * unit_seconds
        for unit, unit_seconds in UNIT_SECONDS.items()
    )
    return days + hours + minutes + seconds


def duration_band(seconds: Column, longer: str | None = None) -> Column:
    """Return the duration band label, or `longer` for durations of 30 minutes or more."""
    labels = [
        F.when(seconds < upper_bound, label)
        for label, upper_bound in DURATION_BANDS.items()
    ]
    return F.coalesce(*labels, F.when(seconds.isNotNull(), F.lit(longer)))


def format_duration(seconds: Column, style: str = "seconds") -> Column:
    """Format seconds in one of `STYLES`. Any other style returns the input unchanged."""
    return STYLES[style](seconds) if style in STYLES else seconds


def parse_and_format_duration(text: Column, style: str = "seconds") -> Column:
    """Parse an ISO 8601 duration and format it in one of `STYLES`."""
    return format_duration(duration_seconds(text), style)


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _seconds_to_units(seconds: Column, unit_seconds: int, decimals: int) -> Column:
    # Round with integer arithmetic, because doubles can't reliably represent exact ties.
    scale = 10**decimals
    return (
        _int_div(seconds.cast("long") * scale + unit_seconds // 2, unit_seconds) / scale
    )


def _format_clock(seconds: Column) -> Column:
    def zero_pad(component: Column) -> Column:
        return F.lpad(component.cast("string"), 2, "0")

    hours = _int_div(seconds, HOUR)
    minutes = _int_div(seconds % HOUR, MINUTE)
    prefix = F.when(hours > 0, F.concat_ws(":", hours, zero_pad(minutes))).otherwise(
        minutes.cast("string")
    )
    return F.concat(prefix, F.lit(":"), zero_pad(seconds % MINUTE))


def _format_two_largest_units(seconds: Column) -> Column:
    hours_text = F.concat(_int_div(seconds, HOUR), F.lit("h"))
    minutes_text = F.concat(_int_div(seconds % HOUR, MINUTE), F.lit("m"))
    seconds_text = F.concat(seconds % MINUTE, F.lit("s"))
    return (
        F.when(seconds >= HOUR, F.concat_ws(" ", hours_text, minutes_text))
        .when(seconds >= MINUTE, F.concat_ws(" ", minutes_text, seconds_text))
        .otherwise(seconds_text)
    )


STYLES: dict[str, Callable[[Column], Column]] = {
    "minutes": lambda seconds: _seconds_to_units(seconds, MINUTE, decimals=2),
    "hours": lambda seconds: _seconds_to_units(seconds, HOUR, decimals=2),
    "hours_minutes": lambda seconds: _seconds_to_units(seconds, HOUR, decimals=1),
    "human": _format_clock,
    "human_short": _format_two_largest_units,
    "category": duration_band,
}
