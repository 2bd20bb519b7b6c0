"""Test schema-adaptive projections and left joins."""

import pytest

from starloom.errors import MissingColumnError
from starloom.operators import columns
from starloom.operators.joins import attach, lookup, merge
from tests.support import make_export_df, rows_of, table


def test_projections_adapt_to_available_columns(spark):
    df = table(spark, "a int, `b.c` int, d int", (1, 2, 3))
    assert columns.build_prefix_mapping(["y_a", "y_b.c"], "x_") == {
        "y_a": "x_y_a",
        "y_b.c": "x_y_b.c",
    }
    assert rows_of(columns.select_existing(df, ["d", "absent", "b.c"])) == [(3, 2)]
    assert columns.move_keys_first(df, ["absent", "d"]).columns == ["d", "a", "b.c"]
    assert columns.first_existing_column(df, ["A", "d", "a"]) == "d"
    assert columns.first_existing_column(df, ["absent"]) is None
    with pytest.raises(MissingColumnError, match="absent"):
        columns.project(df, ["a", "absent"])


def test_attach_keeps_unmatched_rows_and_fans_out_on_duplicate_parent_keys(spark):
    child_df = table(spark, "id bigint", (7,), (8,), (None,))
    parent_df = table(spark, "id bigint, name string", (7, "a"), (7, "b"))
    joined_df = attach(
        child_df,
        parent_df,
        "id",
        "id",
        columns.build_prefix_mapping(parent_df.columns, "p_"),
    )
    assert joined_df.columns == ["id", "p_id", "p_name"]
    assert rows_of(joined_df) == [
        (7, 7, "a"),
        (7, 7, "b"),
        (8, None, None),
        (None, None, None),
    ]


@pytest.mark.parametrize(("kind", "make_id"), [("bigint", int), ("string", str)])
def test_salted_null_keys_never_match_non_null_keys(at_scale, kind, make_id):
    ids = [make_id(number) for number in range(20)]
    child_df = make_export_df(at_scale, f"id {kind}", *zip(ids + [None] * 40))
    parent_df = table(
        at_scale,
        f"id {kind}, name string",
        *((key, f"id {key}") for key in ids),
        (None, "no id"),
    )
    matched_rows = sorted((key, f"id {key}") for key in ids)
    assert (
        rows_of(merge(child_df, parent_df, "id").drop("src_pos"))
        == matched_rows + [(None, "no id")] * 40
    )
    assert (
        rows_of(lookup(child_df, parent_df, "id").drop("src_pos"))
        == matched_rows + [(None, None)] * 40
    )


def test_attach_supports_self_join(spark):
    tree_df = table(spark, "id bigint, up bigint", (1, None), (2, 1), (3, 2))
    joined_df = attach(
        tree_df,
        tree_df,
        "up",
        "id",
        columns.build_prefix_mapping(tree_df.columns, "parent_"),
    )
    assert rows_of(joined_df) == [(1, None, None, None), (2, 1, 1, None), (3, 2, 2, 1)]


def test_attach_supports_role_playing_dimension(spark):
    orders_df = table(spark, "bill_to bigint, ship_to bigint", (None, 5))
    addresses_df = table(spark, "id bigint, city string", (5, "Ulm"))
    with_billing_df = attach(
        orders_df, addresses_df, "bill_to", "id", {"city": "bill_city"}
    )
    assert rows_of(
        attach(with_billing_df, addresses_df, "ship_to", "id", {"city": "ship_city"})
    ) == [(None, 5, None, "Ulm")]


def test_merge_suffixes_conflicting_columns_and_preserves_join_key_position(spark):
    child_df = table(spark, "Note string, id bigint, own int", ("ours", 1, 2))
    parent_df = table(spark, "id bigint, note string, other int", (1, "theirs", 3))
    joined_df = merge(child_df, parent_df, "id")
    assert joined_df.columns == ["Note_x", "id", "own", "note_y", "other"]
    assert rows_of(joined_df) == [("ours", 1, 2, "theirs", 3)]
