"""Test reports and audits against hand-calculated results for a tiny shop dataset."""

import datetime as dt

import pytest

from starloom.quality import audits, reconcile
from starloom.quality.quarantine import quarantine_order_items
from starloom.reports import allocation, customers, fulfilment, sales
from starloom.sources.exports import COLUMN_TYPES
from tests.awkward import write_exports
from tests.support import assert_same_rows, at, rows_of

JAN = dt.date(2024, 1, 1)
FEB = dt.date(2024, 2, 1)
JAN_31 = dt.date(2024, 1, 31)
FEB_2 = dt.date(2024, 2, 2)
EARLY, LATE = at("2024-01-31"), at("2024-02-02")

# Rows specify only the leading columns of each table. Customer 1 was exported twice, and order 11 was revised.
SHOP = {
    "customer": [(1, "first"), (1, "second"), (2, "other")],
    "product": [(5,), (6,)],
    "sales_order": [
        (10, 1, 1, 3, EARLY, None, None, 10.0),
        (11, 1, 1, 3, LATE, None, None, 99.0),
        (11, 2, 1, 3, LATE, None, None, 30.0),
        (12, 1, 1, None, LATE, None, None, 20.0),
    ],
    "sales_order_item": [
        (3, 10, 5, 1, 2),
        (1, 10, 6, 2, 1),
        (2, 10, 5, 1, 2),
        (4, 11, 9, 3, 10),
        (None, 77, 5),
    ],
    "payment": [
        (1, 10, 10.0, None, "card", "PENDING"),
        (1, 10, 10.0, None, " Card", "PAID", EARLY),
        (2, 11, 30.0, None, "CASH", "PAID", LATE),
        (3, 12, 20.0, None, "CARD", "FAILED"),
        (4, 13, -0.05, None, None, "PAID"),
    ],
    "shipment": [(1, 10, EARLY), (1, 10, EARLY, LATE), (2, 11, LATE)],
    "nps_response": [
        (n, 1, 1, score, None, LATE) for n, score in enumerate([10, 9, 7, 6, 99])
    ],
}

EXPECTED = {
    sales.monthly_sales_by_channel: [
        (JAN, 1, None, 1, 1, 10.0, 10.0, None),
        (FEB, 1, None, 2, 2, 50.0, 25.0, 10.0),
    ],
    sales.store_sales_trend: [
        (3, JAN_31, 1, 1000, 1000, 1000),
        (3, FEB, 0, 0, 1000, 0),
        (3, FEB_2, 1, 3000, 4000, 3000),
    ],
    sales.payment_method_mix: [
        (1, "CARD", 2, 1, 1, 0, 10.0, 0.5),
        (1, "CASH", 1, 1, 0, 0, 30.0, 0.5),
        (None, "UNKNOWN", 1, 1, 0, 0, -0.05, 1.0),
    ],
    customers.cohort_retention: [
        (JAN, 0, 1, 1, 1.0),
        (JAN, 1, 1, 1, 1.0),
        (FEB, 0, 1, 1, 1.0),
    ],
    customers.monthly_customer_lifecycle: [
        (JAN, "new", 1, 10.0),
        (FEB, "new", 1, 30.0),
        (FEB, "retained", 1, 20.0),
    ],
    customers.monthly_nps_by_channel: [(FEB, 1, None, 4, 2, 1, 1, 25.0)],
    customers.customer_rfm_scores: [(1, 0, 2, 3000, 1, 3, 1), (2, 0, 1, 3000, 1, 1, 1)],
    customers.customer_drill_across: [
        (1, 1, 2, 30.0, LATE, 4, 10.0, 1, 0, 8.0),
        (2, 2, 1, 30.0, LATE, 3, 30.0, 1, 0, None),
    ],
    fulfilment.daily_shipment_backlog: [
        (JAN_31, 1, 0, 1),
        (FEB, 0, 0, 1),
        (FEB_2, 1, 1, 1),
    ],
    fulfilment.order_fulfilment_snapshot: [
        (10, EARLY, EARLY, 1, EARLY, LATE, "delivered", 48.0),
        (11, LATE, LATE, 1, LATE, None, "shipped", None),
        (12, LATE, None, 0, None, None, "placed", None),
    ],
    allocation.allocate_payments_to_items: [
        (10, 1, 6, 334),
        (10, 2, 5, 333),
        (10, 3, 5, 333),
        (11, 4, 9, 3000),
        (13, None, None, -5),
    ],
    audits.audit_join_fanout: [
        (0, 10, 1, 2, 1, 1, 1, 2, 10.0),
        (1, 11, 1, 2, 1, 1, 1, 2, 99.0),
        (3, 12, 1, 2, 1, 1, 1, 2, 20.0),
    ],
    audits.audit_order_conflicts: [(1, 11, "customer_id", 1, 2, 2)],
    reconcile.reconcile_order_amounts: [
        (10, 1000, 600, 1000, False, True),
        (12, 2000, 0, 0, False, False),
    ],
    reconcile.reconcile_raw_with_facts: [
        ("fact_sales_order", 4, 7, 3, 159.0, 288.0),
        ("fact_payments", 5, 10, 4, 69.95, 169.95),
        ("fact_sales_order_item", 5, 10, 4, 36.0, 102.0),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    tables = {
        name: [dict(zip(COLUMN_TYPES[name], row)) for row in rows]
        for name, rows in SHOP.items()
    }
    return write_exports(tmp_path_factory.mktemp("shop"), **tables)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_calculated_results(spark, shop, query):
    assert_same_rows(rows_of(query(spark, shop)), EXPECTED[query])


def test_audits_count_duplicate_ids_and_orphaned_references(spark, shop):
    assert ("sales_order", 4, 0, 3, 1, 1, 2) in rows_of(
        audits.audit_natural_keys(spark, shop)
    )
    assert ("sales_order_item", "order_id", 5, 0, 1, 1, 1) in rows_of(
        audits.audit_references(spark, shop)
    )


def test_quarantine_lists_all_rejection_reasons(spark, shop):
    rejected_df = quarantine_order_items(spark, shop).select("src_pos", "reasons")
    assert rows_of(rejected_df) == [
        (3, "no_product"),
        (4, "null_id,no_order,null_measure"),
    ]
