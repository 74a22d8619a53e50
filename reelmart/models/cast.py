"""Optional star schema tables: the actor dimension and the title-actor bridge."""

from pyspark.sql import DataFrame

from reelmart.functions.keys import surrogate_key
from reelmart.models import star
from reelmart.models.lists import explode_title_cast
from reelmart.operators import checks
from reelmart.session import run_concurrently
from reelmart.sources.warehouse import Warehouse

CAST_CHECKS = (
    checks.relationship("bridge_title_cast", "title_key", "dim_title"),
    checks.relationship("bridge_title_cast", "actor_key", "dim_actor"),
)


def write_cast_tables(staged_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write ``dim_actor`` and ``bridge_title_cast``, and return the bridge rows with actor names.

    Both foreign keys must pass referential integrity checks. If the warehouse has no ``dim_title``, title keys are
    validated against the staged titles instead.
    """
    cast_df = explode_title_cast(staged_df)
    credits_df = star.bridge(cast_df, "actor", "actor", "billing_order")
    models = {
        "dim_actor": star.member_dimension(cast_df, "actor"),
        "bridge_title_cast": credits_df.drop("actor"),
    }
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).replace(models[name]),
        models,
    )

    def read_table(name: str) -> DataFrame:
        if name == "dim_title" and not warehouse.table(name).exists():
            return staged_df.select(surrogate_key("show_id").alias("title_key"))
        return warehouse.read(name)

    checks.require_checks_pass(CAST_CHECKS, read_table)
    return credits_df
