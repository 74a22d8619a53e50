"""Quarantine storage for invalid records from rejected exports, so that they can be inspected and fixed."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.sets import union_all
from reelmart.schema import TITLE_COLUMNS
from reelmart.session import create_report_df
from reelmart.sources.files import Location
from reelmart.sources.table import Table

REJECTION_SCHEMA = (
    f"export_date date, file_name string, record_no bigint, {' string, '.join(TITLE_COLUMNS)} string,"
    " damaged boolean, failures array<struct<rule: string, column_name: string, value: string>>"
)


class RejectionStore:
    """A directory with one table per rejected export, holding the invalid records from its latest rejection."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)

    def store(self, export_name: str, invalid_records: DataFrame) -> str:
        """Write the invalid records for ``export_name`` and return the path of the Parquet directory."""
        table = self._table(export_name)
        table.replace(invalid_records)
        return table.copy_path()

    def read(self) -> DataFrame:
        """Read the invalid records from all rejected exports."""
        rejected_dfs = (
            table.read()
            for table in map(self._table, self._folder.names())
            if table.exists()
        )
        return union_all(
            [create_report_df(self._folder.spark, [], REJECTION_SCHEMA), *rejected_dfs]
        )

    def _table(self, export_name: str) -> Table:
        return Table(self._folder.spark, self._folder.path, "refusals", export_name)
