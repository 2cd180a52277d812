"""Column expressions for play timestamps and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted play timestamp format: yyyy-MM-dd'T'HH:mm:ss.SSS'Z'.
_PLAY_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z"
)


def play_date(date_added: Column) -> Column:
    """Extract the date from a play timestamp string, or return null if it is not strictly valid.

    The regex validates the format and time of day, and the cast validates the date. The string is never
    converted to a timestamp, so the session time zone and parser policy cannot shift the date.
    """
    return F.when(
        date_added.rlike(_PLAY_TIME_PATTERN),
        F.substring(date_added, 1, 10).try_cast("date"),
    )


def parse_play_time(date_added: Column) -> Column:
    """Parse a string accepted by ``play_date`` into a ``timestamp_ntz`` holding the UTC time."""
    return F.substring(date_added, 1, 23).try_cast("timestamp_ntz")


def is_within_season(day: Column, end_date: Column) -> Column:
    """Return true if the season has no end date, or the play is dated on or before it."""
    return F.coalesce(day <= end_date, end_date.isNull())


def longest_streak(days: Column) -> Column:
    """Return the length of the longest run of consecutive days in an array of distinct dates; 0 if empty."""

    def build_state(day: Column, length: Column, longest: Column) -> Column:
        return F.struct(
            day.alias("day"), length.alias("length"), longest.alias("longest")
        )

    def update_state(acc: Column, day: Column) -> Column:
        length = F.when(F.datediff(day, acc["day"]) == 1, acc["length"] + 1).otherwise(
            1
        )
        return build_state(day, length, F.greatest(acc["longest"], length))

    initial_state = build_state(F.lit(None).cast("date"), F.lit(0), F.lit(0))
    return F.aggregate(F.sort_array(days), initial_state, update_state)["longest"]
