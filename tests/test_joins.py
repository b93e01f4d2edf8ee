"""Test joins that shuffle only the rows whose join keys may match."""

import pytest

from claimlake.operators import joins
from tests.compare import assert_same_rows


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("words", [1, joins.BITMAP_WORDS])
def test_sparse_lookup_matches_join_with_nulls_duplicates_and_narrower_key_type(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    left_df = spark.range(600).selectExpr(
        "id AS bitmap_word", "int(nullif(id % 300, 7) - 100) AS key"
    )
    lookup_df = spark.range(40).selectExpr(
        "nullif(id % 30, 3) * 11 - 100 AS key", "id AS value"
    )
    for right_df in (lookup_df, lookup_df.limit(0)):
        assert_same_rows(
            joins.sparse_lookup(left_df, right_df, ["key"], how),
            left_df.join(right_df, "key", how),
        )
