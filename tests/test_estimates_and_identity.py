"""Validate approximate aggregates against exact results and fuzzy matching against known duplicates."""

import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from starloom.quality.fuzzy import find_fuzzy_matches
from starloom.quality.identity_sql import CUSTOMER_IDENTITY_GROUPS
from starloom.reports import estimates
from starloom.sources.exports import Exports
from starloom.sources.exports_sql import WITH_EXPORTS
from tests.support import make_export_df, rows_of, run_sql

ACCOUNT_SCHEMA = "customer_id bigint, full_name string, email string, phone string"


@pytest.fixture(params=["awkward_exports", "large_exports"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_active_customers_are_close(spark, exports_dir):
    _, exact_counts = run_sql(
        """WITH visits AS (
            SELECT customer_id, started_at::DATE AS day FROM raw_web_session
            WHERE customer_id IS NOT NULL AND day IS NOT NULL
        )
        SELECT 'day', day, count(DISTINCT customer_id) FROM visits GROUP BY ALL
        UNION ALL SELECT 'month', date_trunc('month', day)::DATE, count(DISTINCT customer_id) FROM visits GROUP BY ALL
        UNION ALL SELECT 'all', min(day), count(DISTINCT customer_id) FROM visits""",
        exports_dir,
    )
    approx_counts = rows_of(estimates.approx_active_customers(spark, exports_dir))
    assert approx_counts == [
        (grain, start, pytest.approx(count, rel=0.03))
        for grain, start, count in exact_counts
    ]


def test_active_customers(spark, folder):
    assert_active_customers_are_close(spark, folder)


def test_active_customers_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    sessions_sql = """SELECT n % 200003 AS customer_id, TIMESTAMP '2024-01-30' + to_days(n % 4) AS started_at
        FROM range(500000) t(n)"""
    duckdb.sql(sessions_sql).write_parquet(str(tmp_path / "raw_web_session.parquet"))
    assert_active_customers_are_close(spark, str(tmp_path))


def test_order_amount_quantiles(spark, folder):
    _, groups = run_sql(
        f"""{WITH_EXPORTS}
        SELECT date_trunc('month', order_date)::DATE, channel_id, list(total_amount ORDER BY total_amount)
        FROM last_order WHERE order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL""",
        folder,
    )
    approx_rows = rows_of(estimates.approx_order_amount_quantiles(spark, folder))
    assert [row[:3] for row in approx_rows] == [
        (month, channel, len(amounts)) for month, channel, amounts in groups
    ]
    for row, (_, _, amounts) in zip(approx_rows, groups):
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = math.floor((quantile - 0.001) * len(amounts))
            max_rank = math.ceil((quantile + 0.001) * len(amounts))
            assert amounts[max(min_rank, 1) - 1] <= value <= amounts[max_rank - 1]


def test_hot_join_keys(spark, folder):
    exact_sql = " UNION ALL ".join(
        f"""SELECT 'raw_{table_name}', '{join_key}', {join_key}, count(*), (SELECT count(*) FROM raw_{table_name}) AS total
        FROM raw_{table_name} GROUP BY {join_key} HAVING count(*) * 100 >= (SELECT count(*) FROM raw_{table_name})"""
        for table_name, join_key in estimates.JOIN_KEYS
    )
    assert (
        rows_of(estimates.approx_hot_join_keys(spark, folder))
        == run_sql(exact_sql, folder)[1]
    )


def test_fuzzy_matching_links_misspellings_but_not_distinct_customers_with_same_name(
    spark,
):
    # All names and contact details are synthetic test data.
    accounts = [
        (1, "Renélu Vorcelzem", "a@shop.example", None),
        (2, "RENELU VORCELZEH", "b@shop.example", None),
        (3, "Renelu Vocrelzem", None, None),
        (4, "Vorcelzem, Renélu", None, None),
        (5, "Renelu Galjalmor", "a@shop.example", None),
        (6, "Al Ko", None, "555 0100"),
        (7, "Al Koh", None, "(555) 01-00"),
        (8, "Al Ko", None, None),
        (9, None, None, "555 0100"),
        *(
            (customer_id, "Tamik Zorvelson", f"{customer_id}@shop.example", "000 0000")
            for customer_id in range(20, 32)
        ),
        (32, "Tamik Zorvelsen", "25@shop.example", None),
    ]
    matches_df = find_fuzzy_matches(make_export_df(spark, ACCOUNT_SCHEMA, *accounts))
    assert rows_of(
        matches_df.select("customer_id", "matched_customer_id", "evidence")
    ) == [
        (2, 1, "rare name"),
        (3, 1, "rare name"),
        (4, 1, "rare name"),
        (7, 6, "name and contact"),
        (32, 25, "name and contact"),
    ]


def test_short_single_token_and_common_names_are_scored_without_transitive_matches(
    spark,
):
    # These names are synthetic test data.
    names = [
        "Li Wu",
        "Li Wo",
        "Orvelinatamik",
        "Orvelinatamuk",
        "Orvelinatumuk",
        *["Jo Doe"] * 30,
    ]
    customers_df = make_export_df(
        spark,
        ACCOUNT_SCHEMA,
        *((customer_id, name, None, None) for customer_id, name in enumerate(names)),
    )
    scores = {
        (row[0], row[1]): row[-1]
        for row in rows_of(find_fuzzy_matches(customers_df, min_score=0))
    }
    assert list(scores) == [
        (1, 0),
        (3, 2),
        (4, 3),
        *((customer_id, 5) for customer_id in range(6, 35)),
    ]
    assert scores[3, 2] > 0.9 > scores[1, 0] > 0.01 > scores[6, 5]


@pytest.mark.parametrize("strangers", [3_000, 60_000])
def test_false_match_rate_stays_low_as_population_grows(spark, strangers):
    # Names are sampled from a fixed pool, so the larger population has many more name collisions.
    rng = random.Random(1)
    syllables = [
        prefix + suffix
        for prefix in "bdgklm"
        for suffix in ("ar", "el", "in", "os", "ut")
    ]
    names = [
        " ".join("".join(rng.choices(syllables, k=k)) for k in (1, 3))
        for _ in range(strangers)
    ]
    accounts = [
        (customer_id, name, f"{customer_id}@shop.example", None)
        for customer_id, name in enumerate(names)
    ]
    known_duplicates = [
        (strangers + customer_id, name[:-1], email, None)
        for customer_id, name, email, _ in accounts[:200]
    ]
    matches = dict(
        row[:2]
        for row in rows_of(
            find_fuzzy_matches(
                make_export_df(spark, ACCOUNT_SCHEMA, *accounts, *known_duplicates)
            )
        )
    )
    assert [matches.pop(account[0], None) for account in known_duplicates] == list(
        range(200)
    )
    assert len(matches) < 0.003 * strangers


def test_name_only_matching_recovers_most_contact_based_links(spark, large_exports):
    customers_df = Exports(spark, large_exports)["customer"]
    without_contacts_df = customers_df.withColumns(
        {"email": F.lit(""), "phone": F.lit("")}
    )
    matches = dict(
        rows_of(
            find_fuzzy_matches(without_contacts_df).select(
                "customer_id", "matched_customer_id"
            )
        )
    )
    identity_groups = run_sql(CUSTOMER_IDENTITY_GROUPS, large_exports)[1]
    expected_links = [
        (customer_id, canonical_id)
        for customer_id, canonical_id, _ in identity_groups
        if customer_id != canonical_id
    ]
    recovered_count = sum(
        matches.get(customer_id, customer_id) == matches.get(canonical_id, canonical_id)
        for customer_id, canonical_id in expected_links
    )
    assert recovered_count > 0.9 * len(expected_links)
    assert recovered_count > 0.8 * len(matches)
