"""Range partitioning into shards of roughly equal byte size using histogram sort (Kale and Krishnan, 1993).

Keys and sizes are scanned a few times to compute exact byte counts below candidate boundaries. Only the bins that
still contain an unresolved boundary are refined. The full rows are shuffled once, at the end. The implementation
uses only built-in DataFrame functions.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    row_number,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from reelmart.llm.corpus import unique_column_name
from reelmart.operators.skew import MIN_HOT_KEY_ROWS
from reelmart.sources.scratch import materialize, scratch_scope

TOLERANCE = 0.002


class _Bin(NamedTuple):
    """A histogram bin for one key prefix: minimum key, maximum key, total bytes and row count."""

    low: bytes
    high: bytes
    n_bytes: int
    n_rows: int


class _KeyRange(NamedTuple):
    """A key range sorted by one task: its lower bound, its shard and its starting slot within that shard."""

    low: bytes
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    key: Column,
    size: Column,
    n_shards: int,
    tolerance: float = TOLERANCE,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based position within the shard in ``key`` order.

    ``key`` is a string or binary column, and shards are contiguous key ranges. Every boundary is within ``tolerance``
    times the target shard size of its ideal position, or as close as possible without splitting a key. Rows with
    equal keys, such as duplicates, get consecutive slots in one shard, so append an id to the key if it may be skewed.

    Sorting uses about ``n_ranges`` tasks in total, defaulting to the session's shuffle partition count. Each pass
    collects at most 257 counts per boundary, regardless of the row count. If a hot key has too many rows for one
    task, the rows are first materialized with unique ids that spread the key across tasks. Its shard is unchanged.

    A null key is treated as empty and sorts first, and a null size counts as 0. If there are fewer keys than shards,
    some shards are empty. Empty input returns an empty DataFrame. Existing ``shard`` and ``slot`` columns are
    overwritten, and all other columns are preserved.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    n_ranges = n_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = coalesce(key.cast("binary"), lit(b""))
    size = coalesce(size.cast("long"), lit(0))
    bins = _build_refined_histogram(df, key, size, n_shards, n_ranges, tolerance)
    boundaries = _find_shard_boundaries(bins, n_shards)

    range_id_col = unique_column_name(df, "range_number")
    unique_key_col = unique_column_name(df, "untied")
    if any(
        cost > 1 / n_ranges and bin_.n_rows > MIN_HOT_KEY_ROWS
        for bin_, cost in zip(bins, _estimate_sort_costs(bins))
    ):
        # Generated row ids are nondeterministic across task retries, so materialize them before they are used.
        df = materialize(
            df.withColumn(
                unique_key_col,
                struct(_make_unique_key(key).alias("key"), size.alias("size")),
            )
        )
        key = col(unique_key_col)["key"]
        size = col(unique_key_col)["size"]
        bins = _build_refined_histogram(df, key, size, 1, n_ranges, tolerance)
        boundaries = [boundary.hex().upper().encode() for boundary in boundaries]

    lower_bounds, shards, first_slots = zip(
        *_build_key_ranges(bins, boundaries, n_ranges)
    )
    partitioned = df.withColumn(
        range_id_col, _find_floor_index(lower_bounds, key)
    ).repartitionById(len(lower_bounds), range_id_col)
    offset_in_range = (
        row_number().over(Window.partitionBy(range_id_col).orderBy(key)) - 1
    )
    slot = get(_array_literal(first_slots), range_id_col) + offset_in_range
    shard = get(_array_literal(shards), range_id_col).cast("int")
    return partitioned.withColumns({"shard": shard, "slot": slot}).drop(
        range_id_col, unique_key_col
    )


def build_content_key(text: Column | str, row_id: Column | str) -> Column:
    """Build a uniformly distributed key that keeps duplicate texts adjacent but lets large groups be split by id."""
    parts = (lpad(F.hex(part), 16, "0") for part in (xxhash64(text), row_id))
    return unhex(concat_ws("", *parts))


def _make_unique_key(key: Column) -> Column:
    """Build a unique, order-preserving key from the hex-encoded ``key``, a space and a generated row id."""
    row_id = unhex(lpad(F.hex(monotonically_increasing_id()), 16, "0"))
    return concat(F.hex(key).cast("binary"), lit(b" "), row_id)


def _build_refined_histogram(
    df: DataFrame,
    key: Column,
    size: Column,
    n_shards: int,
    n_ranges: int,
    tolerance: float,
) -> list[_Bin]:
    """Build a histogram of all keys, refining it until no bin is too coarse."""
    with scratch_scope(df.sparkSession):
        key_sizes = materialize(df.select(key.alias("key"), size.alias("size")))
        bins = _build_prefix_histogram(key_sizes, [b""])
        while coarse := _find_coarse_bins(bins, n_shards, n_ranges, tolerance):
            refined = _build_prefix_histogram(
                key_sizes,
                sorted(commonprefix([bin_.low, bin_.high]) for bin_ in coarse),
            )
            bins = sorted({*bins} - coarse | {*refined})
    return bins


def _build_prefix_histogram(
    key_sizes: DataFrame, prefixes: Sequence[bytes]
) -> list[_Bin]:
    """Bin the keys that start with one of the sorted ``prefixes`` by that prefix plus the next byte."""
    with_prefix = key_sizes.withColumn(
        "prefix", get(_array_literal(prefixes), _find_floor_index(prefixes, col("key")))
    )
    prefix_length = length("prefix")
    matched = with_prefix.where(substring("key", 1, prefix_length) == col("prefix"))
    bins = matched.groupBy(substring("key", 1, prefix_length + 1)).agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    )
    return sorted(
        _Bin(bytes(low), bytes(high), n_bytes, n_rows)
        for _, low, high, n_bytes, n_rows in bins.collect()
    )


def _find_coarse_bins(
    bins: list[_Bin], n_shards: int, n_ranges: int, tolerance: float
) -> set[_Bin]:
    """Return the multi-key bins that leave a shard boundary outside ``tolerance`` or are too large for one task."""
    byte_offsets = [0, *accumulate(bin_.n_bytes for bin_ in bins)]
    shard_bytes = byte_offsets[-1] / n_shards
    coarse = {
        bin_
        for bin_, cost in zip(bins, _estimate_sort_costs(bins))
        if cost > 1 / n_ranges
    }
    for shard in range(1, n_shards):
        target = shard * shard_bytes
        if (
            abs(byte_offsets[_find_nearest_index(byte_offsets, target)] - target)
            > tolerance * shard_bytes
        ):
            coarse.add(bins[bisect_left(byte_offsets, target) - 1])
    return {bin_ for bin_ in coarse if bin_.low != bin_.high}


def _find_shard_boundaries(bins: list[_Bin], n_shards: int) -> list[bytes]:
    """Return the start key of every shard after the first, omitting trailing empty shards."""
    byte_offsets = [0, *accumulate(bin_.n_bytes for bin_ in bins)]
    start_indices = (
        _find_nearest_index(byte_offsets, shard * byte_offsets[-1] / n_shards)
        for shard in range(1, n_shards)
    )
    return [bins[index].low for index in start_indices if index < len(bins)]


def _build_key_ranges(
    bins: list[_Bin], boundaries: list[bytes], n_ranges: int
) -> list[_KeyRange]:
    """Group the bins into shards at ``boundaries``, then split each shard into ranges of roughly equal sort cost."""
    ranges: dict[tuple[int, int], _KeyRange] = {}
    shard_row_counts = [0] * (len(boundaries) + 1)
    for bin_, cumulative_cost in zip(
        bins, accumulate(_estimate_sort_costs(bins), initial=0)
    ):
        shard = bisect_right(boundaries, bin_.low)
        ranges.setdefault(
            (shard, int(cumulative_cost * n_ranges)),
            _KeyRange(bin_.low, shard, shard_row_counts[shard]),
        )
        shard_row_counts[shard] += bin_.n_rows
    return list(ranges.values()) or [_KeyRange(b"", 0, 0)]


def _estimate_sort_costs(bins: list[_Bin]) -> list[float]:
    """Estimate each bin's fraction of the total sort cost, weighting bytes and rows equally."""
    total_bytes = sum(bin_.n_bytes for bin_ in bins)
    total_rows = sum(bin_.n_rows for bin_ in bins)
    return [
        (bin_.n_bytes / max(total_bytes, 1) + bin_.n_rows / total_rows) / 2
        for bin_ in bins
    ]


def _find_nearest_index(sorted_values: list[int], target: float) -> int:
    upper_idx = min(bisect_left(sorted_values, target), len(sorted_values) - 1)
    return min(
        max(upper_idx - 1, 0),
        upper_idx,
        key=lambda index: abs(sorted_values[index] - target),
    )


def _find_floor_index(bounds: Sequence[bytes], key: Column) -> Column:
    """Binary search the sorted ``bounds`` for the index of the last value <= ``key``, or 0 if there is none."""
    bounds_array = _array_literal(bounds)
    steps = lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def _array_literal(values: Sequence[bytes | int]) -> Column:
    literals = (
        f"X'{value.hex()}'" if isinstance(value, bytes) else f"{value}L"
        for value in values
    )
    return expr(f"array({', '.join(literals)})")
