"""Tests for deduplication, surrogate keys, and the dimension and fact builders."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException

from starloom.operators import running, star
from starloom.operators.dedupe import keep_first, keep_last
from starloom.operators.keys import build_key_map, with_row_number
from tests.support import at, make_export_df, rows_of, table


def test_keep_first_and_keep_last_preserve_entire_rows(spark):
    df = make_export_df(
        spark,
        "id bigint, a string, b int",
        (1, None, 5),
        (1, "x", None),
        (None, "p", 1),
        (None, "q", 2),
    )
    assert rows_of(keep_first(df, "id")) == [(10, 1, None, 5), (30, None, "p", 1)]
    assert rows_of(keep_last(df, "id")) == [(20, 1, "x", None), (40, None, "q", 2)]


def test_surrogate_keys_follow_first_occurrence_and_skip_nulls(spark):
    ids_df = make_export_df(spark, "id bigint", (30,), (10,), (None,), (30,), (20,))
    assert rows_of(build_key_map(ids_df, "id", "key")) == [(10, 2), (20, 3), (30, 1)]


@pytest.mark.parametrize("thresholds", [(0, 0), (0, 2**60), (2**60, 2**60)])
def test_row_numbers_are_consecutive_for_any_positions_and_level_count(
    spark, monkeypatch, thresholds
):
    monkeypatch.setattr(running, "LEVEL_FROM_BYTES", thresholds)
    rng = random.Random(1)
    positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (4, 19, 30, 42, 63)
        for _ in range(100)
    }
    positions |= {-(2**63), 2**63 - 1, 2**18 - 1, 2**18, 2**41 - 1, 2**41}
    df = table(spark, "src_pos bigint", *zip(positions)).repartition(7)
    assert rows_of(with_row_number(df, "number", start=5)) == list(
        zip(sorted(positions), range(5, 10_000))
    )


def test_dimension_keeps_first_row_per_natural_key(spark):
    customers_df = make_export_df(
        spark, "name string, customer_id bigint", ("a", 7), ("b", 5), ("c", 7)
    )
    dimension_df = star.dimension(customers_df, "customer", "customer_id")
    assert dimension_df.columns == ["customer_key", "name", "customer_natural_key"]
    assert rows_of(dimension_df) == [(1, "a", 7), (2, "b", 5)]


def test_dimension_rejects_null_natural_key_despite_column_pruning(spark):
    customers_df = make_export_df(
        spark, "customer_id bigint, name string", (1, "a"), (None, "b")
    ).repartition(2)
    with pytest.raises(PySparkException, match="null customer_id"):
        star.dimension(customers_df, "customer", "customer_id").select("name").count()


def test_date_dimension_assigns_keys_to_observed_dates_only(spark):
    timestamps = [
        "2024-03-05 10:00:00",
        "junk",
        None,
        "2024-03-01 09:00:00",
        "2024-03-05 23:59:59",
    ]
    expected = [(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 5))]
    assert (
        rows_of(
            star.build_date_dimension(
                table(spark, "stamp string", *zip(timestamps)), "stamp"
            )
        )
        == expected
    )
    typed_df = table(
        spark,
        "stamp timestamp_ntz",
        (at("2024-03-05 23:59"),),
        (None,),
        (at("2024-03-01"),),
    )
    assert rows_of(star.build_date_dimension(typed_df, "stamp")) == expected


def test_fact_keeps_all_rows_and_duplicate_ids_share_surrogate_key(spark):
    payments_df = make_export_df(
        spark,
        "id bigint, payer bigint, amount int",
        (9, 7, 1),
        (9, 99, 2),
        (None, None, 3),
        (4, 7, 4),
    )
    payers_df = table(spark, "payer bigint, payer_key bigint", (7, 1))
    lookups = {
        "id": build_key_map(payments_df, "id", "key"),
        "payer": payers_df,
        "absent_id": payers_df,
    }
    fact_df = star.fact(payments_df, lookups, ["absent", "amount"])
    assert fact_df.columns == ["key", "payer_key", "amount"]
    assert rows_of(fact_df) == [(1, 1, 1), (1, None, 2), (2, 1, 4), (None, None, 3)]


def test_bridge_lookup_uses_last_parent_row_even_if_foreign_key_is_null(spark):
    orders_df = make_export_df(
        spark,
        "order_id bigint, store_id bigint",
        (1, 2),
        (1, None),
        (2, None),
        (2, 2),
        (None, 2),
    )
    stores_df = table(spark, "store_id bigint, store_key bigint", (2, 1))
    assert rows_of(
        star.build_bridge_lookup(orders_df, "order_id", {"store_id": stores_df})
    ) == [(1, None), (2, 1)]
