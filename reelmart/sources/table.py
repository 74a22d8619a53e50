"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and updating a few
rows requires a full rewrite. Each write therefore goes to its own numbered directory::

    dim_title/00000007/rows                                      full snapshot
    dim_title/00000007/increments/write=00000001.merge.batch-4   upserts and deletes by key
    dim_title/00000007/increments/write=00000002.append.load-2   appended rows

A write is committed once Spark creates its ``_SUCCESS`` marker. The table consists of the latest
snapshot and its increments. Files are immutable, so previously read DataFrames remain valid.
Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from reelmart.functions.bitmaps import build_bitmap_filter
from reelmart.session import broadcast_limit
from reelmart.sources.files import Location
from reelmart.sources.scratch import store_with_metrics

MAX_INCREMENTS = 100

_COMPACTED_FROM_PREFIX = "compacted-from-"
_MIN_STORED_ROW_BYTES = 32
_INCREMENT_FIELDS = (
    StructField("_deleted", BooleanType()),
    StructField("write", StringType()),
)


class MissingTableError(LookupError):
    """Raised when reading a table that has no committed snapshot."""


class Table:
    """A versioned Parquet table. The ``publish`` callback registers it with Spark SQL after each write.

    A write may include a ``tag``, such as a micro-batch ID, as an idempotency key. Repeating the latest
    write with the same tag is a no-op, so a job can safely retry its last step after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        namespace: str,
        name: str,
        key: Sequence[str] = (),
        publish: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self.name = name
        self.key = list(key)
        self._publish = publish
        self._location = Location(spark, f"{folder}/{name}")
        self._schemas: dict[str, StructType] = {}

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"

    def exists(self) -> bool:
        return bool(self._copies())

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        snapshot, increments = self._current()
        folder = f"{self._location.path}/{snapshot}"
        schema = self._schema(snapshot)
        snapshot_df = self.spark.read.schema(schema).parquet(f"{folder}/rows")
        if not increments:
            return snapshot_df
        increments_df = self.spark.read.schema(
            StructType([*schema, *_INCREMENT_FIELDS])
        ).parquet(f"{folder}/increments")
        return self.spark.sql(
            self._definition(snapshot, increments),
            rows=snapshot_df,
            increments=increments_df,
        )

    def tags(self) -> set[str]:
        """Return the tags of the current snapshot and increments. Compaction preserves the latest write's tag."""
        if not self.exists():
            return set()
        snapshot, increments = self._current()
        return {
            *snapshot.split(".", 1)[1:],
            *(tag for name in increments for tag in name.split(".", 2)[2:]),
        }

    def generation(self) -> int:
        """Return the generation number, which changes on replace but not on merge or compaction."""
        snapshot, _ = self._current()
        markers = [
            name
            for name in (self._location / snapshot).names()
            if name.startswith(_COMPACTED_FROM_PREFIX)
        ]
        return int(
            markers[0].removeprefix(_COMPACTED_FROM_PREFIX)
            if markers
            else snapshot.split(".")[0]
        )

    def version(self) -> str:
        """Return a version string that changes with every committed write."""
        snapshot, increments = self._current()
        return "/".join([self.name, snapshot, *increments])

    def copy_path(self) -> str:
        """Return the Parquet directory of the latest snapshot."""
        return f"{self._location.path}/{self._current()[0]}/rows"

    def replace(self, rows: DataFrame, tag: str = "") -> int:
        """Overwrite the table and return the row count. ``rows`` may be derived from the table itself."""
        n_rows = (
            self.read().count()
            if tag in self.tags()
            else self._write_copy(rows, self._next_copy(tag))
        )
        self.register()
        return n_rows

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._write_increment("append", rows, None, tag)

    def merge(
        self, upserts: DataFrame, deletes: DataFrame | None = None, tag: str = ""
    ) -> None:
        """Apply ``upserts`` and delete the keys in ``deletes``. Each key may appear only once."""
        if not self.key:
            raise ValueError(f"{self} has no key to merge on")
        self._write_increment("merge", upserts, deletes, tag)

    def compact(self) -> None:
        """Compact the increments into a new snapshot so that reads need only a plain scan."""
        _, increments = self._current()
        if increments:
            snapshot = self._next_copy(*increments[-1].split(".", 2)[2:])
            (
                self._location
                / f"{snapshot}/{_COMPACTED_FROM_PREFIX}{self.generation()}"
            ).make_marker()
            self._write_copy(self.read(), snapshot)
            self.register()

    def superseded(self) -> list[str]:
        """Return the directories of older snapshots. The table's owner is responsible for deleting them."""
        snapshot, _ = self._current()
        return [
            f"{self._location.path}/{name}"
            for name in self._location.names()
            if name < snapshot
        ]

    def sql(self) -> str:
        """Return a session-independent SQL query for the table's current rows."""
        snapshot, increments = self._current()
        scans = {
            subdir: f"parquet.`{self._location.path}/{snapshot}/{subdir}`"
            for subdir in ("rows", "increments")
        }
        return self._definition(snapshot, increments).format(**scans)

    def register(self) -> None:
        """Register the current table version with Spark SQL."""
        if self._publish:
            self._publish(self)

    def _next_copy(self, tag: str = "") -> str:
        return _next_name(self._location.names(), tag)

    def _write_copy(self, rows: DataFrame, snapshot: str) -> int:
        def write_snapshot(observed_df: DataFrame) -> DataFrame:
            self._write(observed_df, f"{snapshot}/rows")
            self._schemas[snapshot] = rows.schema
            return self.read()

        return store_with_metrics(rows, write_snapshot, n_rows=count("*"))[1]["n_rows"]

    def _write_increment(
        self, kind: str, rows: DataFrame, deletes: DataFrame | None, tag: str
    ) -> None:
        if not self.exists():
            self.replace(rows, tag)
            return
        snapshot, increments = self._current()
        if tag not in self.tags():
            missing_fields = [
                field
                for field in self._schema(snapshot)
                if field.name not in rows.columns
            ]
            rows = rows.withColumns(
                {field.name: lit(None).cast(field.dataType) for field in missing_fields}
            )
            rows = rows.withColumn("_deleted", lit(False))
            if deletes is not None:
                tombstones_df = deletes.select(*self.key, lit(True).alias("_deleted"))
                rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
            existing_names = [
                name.removeprefix("write=")
                for name in (self._location / f"{snapshot}/increments").names()
            ]
            self._write(
                rows,
                f"{snapshot}/increments/write={_next_name(existing_names, kind, tag)}",
            )
        if len(increments) < MAX_INCREMENTS:
            self.register()
        else:
            self.compact()

    def _write(self, rows: DataFrame, folder: str) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self._location.path}/{folder}")

    def _definition(self, snapshot: str, increments: list[str]) -> str:
        """Build the SQL template for the current rows, with ``{rows}`` and ``{increments}`` as placeholders.

        If the increments are too large to broadcast, a Bloom filter limits which snapshot rows are joined to them.
        A hint forces a sort-merge join because Spark greatly underestimates the key size of wide, compressed rows.
        """
        columns = ", ".join(f"`{name}`" for name in self._schema(snapshot).names)
        snapshot_sql = f"SELECT {columns} FROM {{rows}} kept"
        if not increments:
            return snapshot_sql
        increments_sql = f"(SELECT * FROM {{increments}} WHERE write IN ({', '.join(map(repr, increments))})) newer"
        if all(name.split(".")[1] == "append" for name in increments):
            return f"{snapshot_sql} UNION ALL SELECT {columns} FROM {increments_sql}"
        key = ", ".join(self.key)
        join_condition = " AND ".join(
            f"kept.{column} <=> newer.{column}" for column in self.key
        )
        anti_join_sql = f"{columns} FROM {{rows}} kept LEFT ANTI JOIN {increments_sql} ON {join_condition}"
        unchanged_sql = f"SELECT {anti_join_sql}"
        n_bytes = (self._location / f"{snapshot}/increments").size()
        if n_bytes > broadcast_limit(self.spark):
            bloom_filter = build_bitmap_filter(
                self.key, increments_sql, n_bytes // _MIN_STORED_ROW_BYTES
            )
            filtered_join_sql = (
                f"SELECT /*+ MERGE(newer) */ {anti_join_sql} WHERE {bloom_filter}"
            )
            unchanged_sql = f"{snapshot_sql} WHERE NOT ({bloom_filter}) UNION ALL {filtered_join_sql}"
        return f"""
            {unchanged_sql}
            UNION ALL
            SELECT {columns}
            FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY write DESC) AS _age FROM {increments_sql})
            WHERE _age = 1 AND NOT _deleted"""

    def _schema(self, snapshot: str) -> StructType:
        if snapshot not in self._schemas:
            self._schemas[snapshot] = self.spark.read.parquet(
                f"{self._location.path}/{snapshot}/rows"
            ).schema
        return self._schemas[snapshot]

    def _copies(self) -> list[str]:
        return self._location.folders_with("rows/_SUCCESS")

    def _current(self) -> tuple[str, list[str]]:
        """Return the names of the latest committed snapshot and its committed increments."""
        snapshots = self._copies()
        if not snapshots:
            raise MissingTableError(
                f"{self} has not been written to {self._location.path}"
            )
        increments = (self._location / f"{snapshots[-1]}/increments").folders_with(
            "_SUCCESS"
        )
        return snapshots[-1], [name.removeprefix("write=") for name in increments]


def _next_name(existing_names: list[str], *labels: str) -> str:
    """Return a numbered name that sorts after ``existing_names``, including those left by failed writes."""
    sequence_number = (
        max(
            (int(name.split(".")[0]) for name in existing_names if name[0].isdigit()),
            default=0,
        )
        + 1
    )
    return ".".join([f"{sequence_number:08d}", *filter(None, labels)])
