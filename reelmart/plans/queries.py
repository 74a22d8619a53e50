"""Load jobs and end-to-end pipeline runs over the tables in a data directory. Each returns a report.

Archived exports are first restored to CSV files, then processed through the same entry points as a
live export. Jobs use a scratch warehouse when no ``warehouse`` is provided.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from datetime import date, datetime
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, bit_or, col, count_if, explode, lit, sequence

from reelmart.functions.keys import fingerprint
from reelmart.models.lineage import LAYERS, TABLE_LAYERS, get_warehouse_models
from reelmart.operators.sets import union_all
from reelmart.plans.access import open_warehouse
from reelmart.quality.contract import coerce_types
from reelmart.schema import CSV_COLUMNS, RAW_SCHEMA, TITLE_COLUMNS
from reelmart.session import run_concurrently, create_report_df
from reelmart.sources.inputs import AS_OF_DATE, read_input
from reelmart.sources.scratch import materialize, scratch_scope
from reelmart.sources.warehouse import WriteTarget, Warehouse

JDBC_URL_SETTING = "spark.reelmart.jdbc.url"

# Cutoffs for the two incremental runs over a directory's extract. The second run loads all remaining rows.
CUTOFFS = (datetime(2025, 1, 15), None)


class SimulatedCrash(BaseException):
    """Simulates a killed process by aborting a run without retries or cleanup."""


def _count_row_changes(
    snapshots: Sequence[Mapping[str, DataFrame]],
) -> dict[tuple[int, str], tuple[int, int, int]]:
    """Return total, added and removed row counts per (snapshot index, table), relative to the previous snapshot.

    Assumes tables have no duplicate rows. Only a hash of each row and a bitmask identifying its snapshot are shuffled.
    """
    digests = union_all(
        df.select(
            lit(name).alias("name"),
            fingerprint("*").alias("digest"),
            lit(1 << index).alias("states"),
        )
        for index, snapshot in enumerate(snapshots)
        for name, df in snapshot.items()
    )
    presence_masks = digests.groupBy("name", "digest").agg(
        bit_or("states").alias("states")
    )
    transitions = presence_masks.withColumn(
        "number", explode(sequence(lit(1), lit(len(snapshots) - 1)))
    )
    in_current = bit_get("states", "number")
    in_previous = bit_get("states", col("number") - 1)
    totals = transitions.groupBy("number", "name").agg(
        F.sum(in_current),
        count_if(in_current > in_previous),
        count_if(in_current < in_previous),
    )
    return {(index, name): tuple(counts) for index, name, *counts in totals.collect()}
