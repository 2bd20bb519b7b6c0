"""Test streaming loads with out-of-order input and mid-batch failures."""

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from starloom.errors import VersionOrderError
from starloom.streaming.facts import PaymentFact, WebSessionFact
from starloom.streaming.matching import OrderPaymentMatch
from starloom.streaming.totals import DailyChannelSales, HourlyTraffic
from starloom.streaming.visits import CustomerVisits
from tests.awkward import arrow_table
from tests.support import (
    assert_same_rows,
    at,
    make_export_df,
    rows_of,
    stop_before_commit,
)

# This local time does not exist in the session time zone (DST gap).
START = at("2024-03-10 02:30")


def after(**offset):
    return START + dt.timedelta(**offset)


@pytest.fixture
def places(tmp_path):
    return tmp_path / "inbox", tmp_path / "tables"


@pytest.fixture
def deliver(places):
    """Return a function that writes the given columns and rows to a Parquet file in the input directory."""
    file_counter = itertools.count()

    def write_input_file(table_name, columns, *rows):
        path = places[0] / table_name / f"{next(file_counter)}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(
                table_name,
                [dict(zip(columns.split(), row, strict=True)) for row in rows],
            ),
            path,
        )
        return path

    return write_input_file


def test_session_key_sequence_continues_across_batches_and_restart(
    spark, places, deliver
):
    columns = "src_pos session_id customer_id"
    customers_df = make_export_df(spark, "customer_id bigint", (8,), (7,), (7,))
    load = WebSessionFact(spark, *places, customers_df)
    deliver("web_session", columns, (2, 10, 8), (1, 30, 99))
    load.catch_up()
    deliver("web_session", columns, (3, 20, 7), (4, 30, None), (5, None, 8))
    with stop_before_commit(2):
        load.catch_up()
    assert load.result().count() == 2

    WebSessionFact(spark, *places, customers_df).catch_up()
    keys = rows_of(load.result().select("session_key", "customer_key"))
    assert keys == [(1, None), (1, None), (2, 1), (3, 2), (3, 2), (None, 1)]


def test_rejects_existing_tables_without_checkpoint(spark, places):
    (places[1] / "orders").mkdir(parents=True)
    with pytest.raises(VersionOrderError, match="no checkpoint"):
        DailyChannelSales(spark, *places).catch_up()


def test_payments_are_updated_when_order_arrives_or_changes(spark, places, deliver):
    dimensions = {
        name: make_export_df(spark, f"{name}_id bigint", (7,), (8,))
        for name in ("customer", "channel", "store")
    }
    load = PaymentFact(spark, *places, dimensions)
    order_columns = "src_pos order_id customer_id store_id"

    def collect_keys():
        return rows_of(load.result().select("src_pos", "customer_key", "store_key"))

    deliver("payment", "src_pos order_id", (1, 100), (2, 200), (3, None))
    deliver("sales_order", order_columns, (5, 200, 7, 7), (6, None, 8, 8))
    load.catch_up()
    assert collect_keys() == [(1, None, None), (2, 1, 1), (3, None, None)]

    deliver("sales_order", order_columns, (8, 100, 8, 8), (9, 200, 8, None))
    with stop_before_commit(2):
        load.catch_up()
    deliver("sales_order", order_columns, (7, 100, 7, 7))
    deliver("payment", "src_pos order_id", (4, 100), (1, 100))
    load.catch_up()
    assert collect_keys() == [(1, 2, 2), (2, 2, None), (3, None, None), (4, 2, 2)]


def test_revised_order_is_retracted_from_original_daily_total(spark, places, deliver):
    load = DailyChannelSales(spark, *places)
    columns = "src_pos order_id order_date channel_id total_amount"
    deliver(
        "sales_order",
        columns,
        (5, 1, START, 1, 1e15),
        (6, 2, START, 1, 0.1),
        (7, 3, START, 2, 4.0),
        (8, 4, START, 3, 1.0),
    )
    load.catch_up()
    revisions = [
        (9, 1, after(days=1), None, None),
        (1, 2, START, 1, 99.0),
        (10, 3, None, 2, 4.0),
        (11, None, START, 1, 5.0),
    ]
    deliver("sales_order", columns, *revisions, (8, 4, START, 3, 1.0))
    with stop_before_commit(2):
        load.catch_up()
    load.catch_up()
    assert rows_of(load.result()) == [
        (START.date(), 1, 1, 0.1),
        (START.date(), 3, 1, 1.0),
        (after(days=1).date(), None, 1, 0.0),
    ]


def test_traffic_counts_first_row_per_session_including_files_with_old_mtime(
    spark, places, deliver
):
    load = HourlyTraffic(spark, *places)
    columns = "src_pos session_id customer_id started_at source"
    deliver(
        "web_session",
        columns,
        (1, 1, None, START, " Search"),
        (2, 2, 7, None, "social"),
        (3, 1, 7, START, "x"),
    )
    query = load.start(every="100 milliseconds", max_files=1)
    query.processAllAvailable()
    query.stop()
    late_file = deliver(
        "web_session",
        columns,
        (4, 2, 7, START, "social"),
        (5, 3, 7, after(minutes=29), "search "),
    )
    os.utime(late_file, (1e9, 1e9))
    load.catch_up()
    assert rows_of(load.result()) == [
        (at("2024-03-10 02:00"), "search", "unknown", 2, 1)
    ]


def test_unpaid_order_row_is_retracted_when_payment_arrives(spark, places, deliver):
    load = OrderPaymentMatch(spark, *places)
    payment_columns = "payment_id order_id status paid_at"
    deliver("sales_order", "order_id order_date", (1, START), (2, START), (4, None))
    deliver(
        "payment", payment_columns, (30, 3, "PAID", START), (20, 2, "FAILED", START)
    )
    load.catch_up()
    assert rows_of(load.result()) == [(1, START, None, None), (2, START, None, None)]

    deliver(
        "sales_order",
        "order_id order_date",
        (3, START),
        (3, after(seconds=1)),
        (1, START),
    )
    deliver(
        "payment",
        payment_columns,
        (10, 1, "PAID", after(hours=72)),
        (21, 2, "PAID", after(hours=72, microseconds=1)),
    )
    with stop_before_commit(3):
        load.catch_up()
    deliver(
        "payment",
        payment_columns,
        (10, 1, "REFUNDED", after(hours=72)),
        (11, 1, "PAID", START),
        (30, 3, "PAID", START),
    )
    load.catch_up()
    assert rows_of(load.result()) == [
        (1, START, 10, after(hours=72)),
        (1, START, 11, START),
        (2, START, None, None),
        (3, START, 30, START),
        (3, after(seconds=1), None, None),
    ]


def test_visits_match_brute_force_with_out_of_order_sessions(spark, places, deliver):
    rng = random.Random(9)
    sessions = [
        (
            rng.choice((1, 2, None)),
            rng.choice((7, 7, 8, None)),
            after(minutes=10 * rng.randrange(150), microseconds=rng.randrange(2)),
        )
        for _ in range(240)
    ]
    load = CustomerVisits(spark, *places)
    for offset in (0, 80, 160):
        deliver(
            "web_session",
            "session_id customer_id started_at",
            *sessions[offset : offset + 100],
        )
        if offset == 80:
            with stop_before_commit(2):
                load.catch_up()
        load.catch_up()

    visits = defaultdict(list)
    for _, customer_id, started_at in sorted(
        {row for row in sessions if None not in row}, key=lambda row: row[2]
    ):
        if not visits[customer_id] or started_at - visits[customer_id][-1][
            -1
        ] > dt.timedelta(minutes=30):
            visits[customer_id].append([])
        visits[customer_id][-1].append(started_at)
    expected = [
        (customer_id, visit[0], visit[-1], len(visit))
        for customer_id in visits
        for visit in visits[customer_id]
    ]
    assert_same_rows(rows_of(load.result()), expected)
