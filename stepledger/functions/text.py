"""String expressions for building identifiers and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def summary_id(season: Column, chart_id: Column) -> Column:
    """Concatenate the season and the chart id, zero-padding the id to at least three characters.

    ``lpad`` alone truncates longer strings, which would give charts 123 and 1234 the same id.
    """
    chart_id_str = chart_id.cast("string")
    return F.concat(
        season,
        F.when(F.length(chart_id_str) < 3, F.lpad(chart_id_str, 3, "0")).otherwise(
            chart_id_str
        ),
    )


def song_label(text: Column) -> Column:
    """Normalize a title, subtitle or difficulty for matching across seasons."""
    return F.lower(F.trim(F.coalesce(text, F.lit(""))))


def tech_tags(description: Column) -> Column:
    """Extract the distinct technique tags from a description: ``"Twist+, stall-"`` gives twist and stall."""
    words = F.regexp_extract_all(description, F.lit("[A-Za-z]+"), 0)
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))
