"""A Bloom filter in plain SQL, so it can be used in both views and jobs."""

from collections.abc import Sequence

BITS_PER_KEY = 64

# Maximum filter size. Exceeding the filter's key capacity only raises the false positive rate.
# Spark copies a filter into every branch of a union, and a plan over merged tables has dozens of branches. The driver
# serialises all those copies at once for each running job, so their combined size must stay small.
MAX_BYTES = 1024 * 1024


def build_bitmap_filter(key_columns: Sequence[str], relation: str, n_keys: int) -> str:
    """Build a SQL predicate that matches every row whose key is in ``relation``, with few false positives.

    The predicate is never null. ``key_columns`` must have the same types on both sides, or the hashes will differ.
    """
    n_words = min(n_keys * BITS_PER_KEY // 64 + 1, MAX_BYTES // 8)
    key_hash = f"xxhash64({', '.join(f'`{column}`' for column in key_columns)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {n_words})"
    bit_index = f"int({key_hash} & 63)"
    bitmap_sql = f"""
        SELECT sort_array(collect_list(struct(word, bits))).bits
        FROM (
            SELECT word, bit_or(bits) AS bits
            FROM (
                SELECT {word_index} AS word, shiftleft(1L, {bit_index}) AS bits FROM {relation}
                UNION ALL SELECT id, 0L FROM range({n_words})
            )
            GROUP BY word
        )"""
    return f"bit_get(get(({bitmap_sql}), int({word_index})), {bit_index}) = 1"
