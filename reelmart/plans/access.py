"""SQL access to an existing warehouse."""

from pyspark.sql import SparkSession

from reelmart.models.views import define_views
from reelmart.sources.warehouse import Warehouse


def open_warehouse(
    spark: SparkSession, root: str, prefix: str = "", in_catalog: bool = True
) -> Warehouse:
    """Register all tables and views of the warehouse at ``root`` for SQL queries, without modifying any data.

    Each is available by name in this session, and as ``namespace.name`` if ``in_catalog`` is set. Views reflect
    raw table reloads made through that catalog. Reopen the warehouse after a reload through a different catalog.
    """
    warehouse = Warehouse(spark, root, prefix, in_catalog)
    tables = {
        table.name: table
        for table in [warehouse.table("raw_titles"), *warehouse.stored_tables()]
    }
    for table in tables.values():
        table.register()
    for name in [*tables, *define_views(warehouse)]:
        if in_catalog:
            spark.sql(
                f"CREATE OR REPLACE TEMP VIEW {prefix}{name} AS SELECT * FROM {warehouse.sql_name(name)}"
            )
    return warehouse
