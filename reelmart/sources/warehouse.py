"""Access warehouse tables and views by name under a common root directory."""

import uuid
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.files import Location
from reelmart.sources.refusals import RejectionStore
from reelmart.sources.scratch import application_scratch_path
from reelmart.sources.table import Table

# Primary key columns of every persisted table, grouped by namespace.
LAYOUT = {
    "raw": {
        "raw_titles": ("show_id",),
        "quarantined_titles": ("record_id",),
        "landed_titles": (),
        "landed_files": ("export_date", "file_name"),
    },
    "changes": {
        "accepted_changes": ("change_id",),
        "quarantined_changes": ("change_id",),
        "pending_changes": ("show_id",),
        "applied_changes": ("show_id",),
        "new_title_candidates": ("show_id",),
        "latest_titles": ("show_id",),
        "surviving_titles": ("folded_title", "type"),
        "change_countries": ("change_id", "country"),
        "title_history": ("show_id", "version_no"),
    },
    "marts": {
        "dim_title": ("title_key",),
        "dim_genre": ("genre_key",),
        "dim_director": ("director_key",),
        "dim_country": ("country_key",),
        "dim_actor": ("actor_key",),
        "bridge_title_genre": ("title_key", "genre_key"),
        "bridge_title_director": ("title_key", "director_key"),
        "bridge_title_country": ("title_key", "country_key"),
        "bridge_title_cast": ("title_key", "actor_key"),
        "director_country": ("director",),
        "title_wide": ("show_id",),
    },
    "analysis": {
        "director_movie_tv_split": ("director",),
        "top_comedy_country": ("country",),
        "top_director_by_year": ("year_added",),
        "avg_duration_by_genre": ("genre",),
        "horror_comedy_directors": ("director",),
        "content_mix_by_year": ("year_added",),
        "acquisition_lag": ("release_decade",),
        "daily_changes": ("change_date",),
    },
}

# Namespace for non-materialized views.
VIEW_NAMESPACE = "staging"

_NAMESPACES = {
    name: namespace for namespace, tables in LAYOUT.items() for name in tables
}


class WriteTarget(Protocol):
    """A table that supports full overwrites: a warehouse ``Table`` or a ``DatabaseTable``."""

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the row count."""


class ModelStore(Protocol):
    """A storage backend for models: a ``Warehouse`` or a ``Database``."""

    spark: SparkSession

    def table(self, name: str) -> WriteTarget:
        """Return a handle to the named table, which may not exist yet."""

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""

    def sql_name(self, name: str) -> str:
        """Return the Spark SQL identifier of a table or view."""

    def define_view(self, name: str, query: str) -> None:
        """Define a non-materialized view over ``query``."""


class Warehouse:
    """A collection of tables stored at ``root/namespace/table``.

    Tables are registered in the catalog as ``namespace.table``, or as unqualified temporary views if
    ``in_catalog`` is false. ``prefix`` is prepended to these identifiers so that multiple warehouses can coexist.
    """

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = "", in_catalog: bool = True
    ):
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.prefix = prefix
        self.in_catalog = in_catalog
        self.refusals = RejectionStore(spark, f"{self.root}/refusals")
        self._tables: dict[str, Table] = {}
        self._mounted: dict[str, DataFrame] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, **mounted_tables: DataFrame) -> "Warehouse":
        """Create a temporary warehouse on shared storage that lasts until the application ends.

        It initially contains only ``mounted_tables``, which are read in place. It is not registered in a
        catalog that would outlive the warehouse or those tables.
        """
        in_catalog = (
            not mounted_tables
            and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        warehouse = cls(
            spark,
            application_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:8]}_",
            in_catalog,
        )
        warehouse._mounted = mounted_tables
        for name, df in mounted_tables.items():
            df.createOrReplaceTempView(warehouse.sql_name(name))
        return warehouse

    def reopened(self) -> "Warehouse":
        """Reopen the warehouse without its in-memory state, as a new process would."""
        return Warehouse(self.spark, self.root, self.prefix, self.in_catalog)

    def table(self, name: str) -> Table:
        """Return a handle to a table in ``LAYOUT``. The table may not exist yet."""
        if name not in self._tables:
            namespace = _NAMESPACES[name]
            folder = f"{self.root}/{namespace}"
            key = LAYOUT[namespace][name]
            self._tables[name] = Table(
                self.spark, folder, self.prefix + namespace, name, key, self._publish
            )
        return self._tables[name]

    def stored_tables(self) -> list[Table]:
        """Return the tables that exist in storage."""
        return [table for table in map(self.table, _NAMESPACES) if table.exists()]

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table or registered view."""
        if name in self._mounted:
            return self._mounted[name]
        return (
            self.table(name).read()
            if name in _NAMESPACES
            else self.spark.table(self.sql_name(name))
        )

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        self.table(name).replace(rows)
        return self.read(name)

    def sql_name(self, name: str) -> str:
        """Return the Spark SQL identifier of a table or view."""
        namespace = (
            f"{_NAMESPACES.get(name, VIEW_NAMESPACE)}." if self.in_catalog else ""
        )
        return f"{self.prefix}{namespace}{name}"

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a non-materialized view, creating its namespace if needed."""
        if self.in_catalog:
            namespace = _NAMESPACES.get(name, VIEW_NAMESPACE)
            create_database_sql = f"CREATE DATABASE IF NOT EXISTS {self.prefix}{namespace} LOCATION {{at}}"
            self.spark.sql(create_database_sql, at=f"{self.root}/{namespace}")
        self.spark.sql(
            f"CREATE OR REPLACE {'' if self.in_catalog else 'TEMP'} VIEW {self.sql_name(name)} AS {query}"
        )

    def _publish(self, table: Table) -> None:
        if self.in_catalog:
            self.define_view(table.name, table.sql())
        else:
            table.read().createOrReplaceTempView(self.sql_name(table.name))


@cache
def session_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Return the scratch warehouse for models, cached per session and data directory."""
    return Warehouse.scratch(spark)
