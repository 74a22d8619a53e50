"""Tests for the general-purpose operators against brute-force results."""

from itertools import combinations, product

import pytest

from reelmart.operators.edits import find_one_edit_pairs
from reelmart.operators.sets import anti_join_large_table, diff, filter_by_keys
from reelmart.session import create_report_df
from tests.support import rows


def is_one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_find_one_edit_pairs_matches_brute_force(spark):
    short_texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("a 🎬", repeat=length)
    ]
    base = "the quick brown fox jumps"
    long_texts = {
        base[:pos] + inserted + base[pos + n_deleted :]
        for pos in range(26)
        for n_deleted in (0, 1)
        for inserted in ("", "o")
    }
    records = list(
        enumerate(
            [(0, text) for text in [*short_texts, *sorted(long_texts)]]
            + [(1, text) for text in short_texts[::7]]
        )
    )
    df = create_report_df(
        spark,
        [(row_id, *values) for row_id, values in records],
        "id int, year int, text string",
    )

    expected = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(records, 2)
        if a[0] == b[0] and is_one_edit(a[1], b[1])
    ]
    assert (
        rows(
            find_one_edit_pairs(df, "id", "text", within=["year"]).select(
                "a.id", "b.id"
            )
        )
        == expected
    )


def test_diff_uses_exact_null_safe_comparison(spark):
    schema = "id int, b string, a string"
    before_df = create_report_df(
        spark, [(1, None, "x"), (2, None, None), (3, "x", None)], schema
    )
    after_df = create_report_df(
        spark, [(1, None, "x"), (3, "X", ""), (4, None, None)], schema
    )

    assert rows(diff(before_df, after_df, ["id"])) == [
        (2, "delete", None, None, None),
        (3, "update", "X", "", "a,b"),
        (4, "insert", None, None, None),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "1b"])
def test_semi_and_anti_joins_do_not_duplicate_rows(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    left_df = create_report_df(spark, [(1,), (1,), (2,), (3,)], "id int")
    right_df = create_report_df(spark, [(1,), (1,), (3,), (4,)], "id int")

    assert rows(filter_by_keys(left_df, right_df)) == [(1,), (1,), (3,)]
    assert rows(anti_join_large_table(left_df, right_df, "id")) == [(2,)]
