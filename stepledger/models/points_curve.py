"""Fit each season's curve mapping accuracy to the share of a chart's points earned."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.operators.catalog import with_chart_attributes
from stepledger.rules import PERFECT_EX


def fit_points_curve(submissions: DataFrame, charts: DataFrame) -> DataFrame:
    """Fit an isotonic (non-decreasing) regression of points share on accuracy from raw submissions.

    The fit depends only on the count and the sum of the shares at each accuracy. Spark aggregates the
    submissions to at most 10,001 rows per season, then the pool adjacent violators algorithm runs on those.
    """

    def fit_isotonic(season_pdf: pd.DataFrame) -> pd.DataFrame:
        season_pdf = season_pdf.sort_values("ex_hundredths")
        pools = []
        for total, count in zip(
            season_pdf.pop("share_total"), season_pdf["num_submissions"]
        ):
            width = 1
            while pools and pools[-1][0] / pools[-1][1] > total / count:
                total, count, width = np.add((total, count, width), pools.pop())
            pools.append((total, count, width))
        totals, counts, widths = np.array(pools).T
        return season_pdf.assign(
            fitted_share=np.repeat(totals / counts, widths.astype(int))
        )

    valid_submissions = submissions.where(
        F.col("ex").between(0, PERFECT_EX) & F.col("points").isNotNull()
    )
    return (
        with_chart_attributes(valid_submissions, charts, max_points="points")
        .where("max_points > 0")
        .groupBy("tournament_year", F.col("ex").alias("ex_hundredths"))
        .agg(
            F.count("*").alias("num_submissions"),
            F.expr("sum(points / max_points) AS share_total"),
        )
        .groupBy("tournament_year")
        .applyInPandas(
            fit_isotonic,
            "tournament_year STRING, ex_hundredths BIGINT, num_submissions BIGINT, "
            "fitted_share DOUBLE",
        )
    )
