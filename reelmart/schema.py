"""Column names and schemas for the catalogue's source data."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MOVIE = "Movie"
TV_SHOW = "TV Show"
TITLE_TYPES = (MOVIE, TV_SHOW)

TITLE_COLUMNS = (
    "show_id",
    "type",
    "title",
    "director",
    "cast_members",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)

# Maps CSV header names to table columns. "cast" is renamed because CAST is a reserved word in SQL.
CSV_COLUMNS = {
    "cast" if column == "cast_members" else column: column for column in TITLE_COLUMNS
}

# Maps each dimension to the column that holds its values as a comma-separated list.
PACKED_LISTS = {
    "genre": "listed_in",
    "director": "director",
    "country": "country",
    "actor": "cast_members",
}

# Dimensions linked to titles through bridge tables in the star schema.
STAR_DIMENSIONS = ("genre", "director", "country")

RAW_SCHEMA = StructType(
    [
        StructField(name, LongType() if name == "release_year" else StringType())
        for name in TITLE_COLUMNS
    ]
)

DELIVERY_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        *(StructField(name, StringType()) for name in TITLE_COLUMNS),
    ]
)

CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("extracted_at", TimestampNTZType()),
        StructField("is_deleted", BooleanType()),
        *RAW_SCHEMA,
    ]
)

EXPORT_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("export_date", DateType()),
        StructField("file_name", StringType()),
        StructField("line_text", StringType()),
    ]
)
