"""Detect distribution drift between an incoming delivery and the stored catalogue.

Source data can satisfy the contract and still be wrong, for example when a list arrives in another
language or a column becomes empty. Such problems appear as shifts in value distributions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    lit,
    map_from_arrays,
    try_divide,
    when,
    year,
)

from reelmart.functions.aggregates import leader
from reelmart.models.lists import dimension_values
from reelmart.models.staging import parse_measures
from reelmart.operators.skew import skew_join
from reelmart.sources.scratch import materialize

# Placeholder for missing or unparseable values, so they are included in the distribution.
MISSING_VALUE_LABEL = "(none)"


def delivery_drift(stored_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Compare the value distribution of each attribute between two DataFrames of typed raw records.

    ``distance`` is the total variation distance between the two distributions, from 0 to 1.
    ``unseen_share`` is the share of delivered values absent from the stored table, and
    ``most_shifted`` is the value whose share changed most. All are null if either input is empty.
    """
    combined_df = stored_df.withColumn("is_stored", lit(True)).unionByName(
        delivered_df.select(*stored_df.columns, lit(False).alias("is_stored"))
    )
    counts = materialize(
        parse_measures(combined_df)
        .select(
            "is_stored", explode(_build_attribute_map()).alias("attribute", "values")
        )
        .withColumn("value", explode_outer("values"))
        .groupBy(
            "attribute", coalesce("value", lit(MISSING_VALUE_LABEL)).alias("value")
        )
        .agg(
            count_if("is_stored").alias("n_stored"),
            count_if(~col("is_stored")).alias("n_delivered"),
        )
    )
    totals = (
        counts.groupBy("attribute")
        .sum("n_stored", "n_delivered")
        .toDF("attribute", "all_stored", "all_delivered")
    )
    stored_share, delivered_share = (
        try_divide(f"n_{side}", f"all_{side}") for side in ("stored", "delivered")
    )
    share_diff = F.abs(delivered_share - stored_share)
    return (
        skew_join(counts, totals, "attribute")
        .groupBy("attribute")
        .agg(
            (F.sum(share_diff) / 2).alias("distance"),
            F.sum(delivered_share * (stored_share == 0).cast("int")).alias(
                "unseen_share"
            ),
            leader(when(share_diff.isNotNull(), col("value")), share_diff).alias(
                "most_shifted"
            ),
        )
    )


def _build_attribute_map() -> Column:
    """Build a map from each compared attribute to an array of the record's values."""
    duration_unit = when(isnotnull("duration_minutes"), "minutes").when(
        isnotnull("num_seasons"), "seasons"
    )
    attributes = {
        "type": array("type"),
        "rating": array("rating"),
        "genre": dimension_values("genre"),
        "country": dimension_values("country"),
        "release_year": array(col("release_year").cast("string")),
        "year_added": array(year("date_added").cast("string")),
        "duration_unit": array(duration_unit),
    }
    return map_from_arrays(lit(list(attributes)), array(*attributes.values()))
