"""Historical and forecast monthly catalogue additions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    lead,
    lit,
    make_date,
    posexplode,
    sequence,
    try_divide,
    when,
    year,
)

from reelmart.models.analyses import is_tv_show
from reelmart.models.lists import dimension_values
from reelmart.sources.scratch import materialize

TRAILING_MONTHS = 12


def monthly_catalogue_growth(staged: DataFrame) -> DataFrame:
    """Return additions, cumulative size and trailing TV share for every month from the first addition to the last.

    The windows are unpartitioned but run over one row per month. Four-digit years limit this to 120,000 rows.
    """
    monthly_counts = staged.groupBy(_month_number().alias("month")).agg(
        count("*").alias("n_titles"), count_if(is_tv_show()).alias("n_tv_shows")
    )
    month_window = Window.orderBy("month")
    gap_end = coalesce(lead("month").over(month_window) - 1, "month")
    month_ranges = monthly_counts.where(col("month").isNotNull()).withColumn(
        "gap_end", gap_end
    )
    exploded_months = posexplode(sequence("month", "gap_end")).alias("gap", "month")
    calendar = month_ranges.select("n_titles", "n_tv_shows", exploded_months)
    titles_added, tv_added = (
        when(col("gap") == 0, col(column)).otherwise(0)
        for column in ("n_titles", "n_tv_shows")
    )
    trailing_window = month_window.rowsBetween(1 - TRAILING_MONTHS, Window.currentRow)
    return calendar.select(
        _month_start(col("month")),
        titles_added.alias("titles_added"),
        F.sum(titles_added).over(month_window).alias("catalogue_size"),
        try_divide(
            F.sum(tv_added).over(trailing_window),
            F.sum(titles_added).over(trailing_window),
        ).alias("tv_share_12m"),
    )


def forecast_additions(staged: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast each genre's monthly additions for ``horizon`` months using least-squares linear regression.

    All genres are fitted over the same period, from the first month with an addition to the last.
    Months without additions contribute nothing to the regression sums, so they are never generated.
    """
    additions = staged.select(
        _month_number().alias("month"),
        explode_outer(dimension_values("genre")).alias("genre"),
    )
    counts = materialize(
        additions.groupBy("genre", "month").count().where(col("month").isNotNull())
    )
    first_month, last_month = (
        month or 0 for month in counts.agg(F.min("month"), F.max("month")).first()
    )
    n_months = last_month - first_month + 1
    centred_month = col("month") - (first_month + last_month) / 2
    sum_of_squares = n_months * (n_months**2 - 1) / 12

    by_genre = counts.where(col("genre").isNotNull()).groupBy("genre")
    coefficients = by_genre.agg(
        (F.sum("count") / n_months).alias("mean"),
        coalesce(
            try_divide(F.sum(centred_month * col("count")), lit(sum_of_squares)),
            lit(0.0),
        ).alias("slope"),
    )
    future_months = coefficients.withColumn(
        "month", explode(sequence(lit(last_month + 1), lit(last_month + horizon)))
    )
    forecast = col("mean") + col("slope") * centred_month
    return future_months.select(
        "genre", _month_start(col("month")), forecast.alias("forecast")
    )


def _month_number() -> Column:
    return year("date_added") * 12 + F.month("date_added") - 1


def _month_start(month_number: Column) -> Column:
    return make_date(floor(month_number / 12), month_number % 12 + 1, lit(1)).alias(
        "month_start"
    )
