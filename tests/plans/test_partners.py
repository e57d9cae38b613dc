"""Tests for the partner jobs. All partners and responses are synthetic."""

import json

import pytest

from riskloom.clock import DEFAULT_AS_OF
from riskloom.plans.partners import jobs
from riskloom.plans.partners.details import ExchangeRates
from riskloom.plans.partners.publishing import (
    join_partner_metrics,
    partners_table,
    publish_partners,
)
from riskloom.sources.landing import read_table
from tests.support import list_data_files, with_task_failure, collect_sorted_tuples


def make_partner_responses(*rows):
    return [
        row | {"response_id": i, "fetched_at": "2024-07-01"}
        for i, row in enumerate(rows)
    ]


def page(page_number, *entries):
    return {"page": page_number, "body": json.dumps({"data": entries})}


def test_deduplication_keeps_listing_from_lowest_page(spark, landing):
    responses = make_partner_responses(
        page(2, {"id": "7", "name": "Later"}),
        page(
            1, {"id": 7, "surname": "First"}, {"id": 7, "name": "Second"}, {"id": 7.5}
        ),
    )
    directory_df = jobs.partner_directory(spark, landing(partner_responses=responses))
    columns = ("partner_id", "name", "first_page", "listings")
    assert collect_sorted_tuples(directory_df, *columns) == [("7", "First", 1, 3)]


def test_currency_conversion_uses_exact_decimal_arithmetic(spark, landing):
    expected = {
        "2.675": (2.68, True),
        "2.665": (2.66, True),
        "1e3": (1000.0, True),
        "1e18": (1e18, True),
        "-2e40": (-2e40, True),
        "1e-999999999": (0.0, True),
        "25e-3": (0.02, True),
        "0.005000000000000000000001": (0.01, True),
        f"0.014{'9' * 60}": (0.01, True),
        '{"USD": "0.005000000000000000000001"}': (0.01, True),
        '{"EUR": 1e18, "EUR": 1}': (1.1e18, True),
        '"12"': (0.0, True),
        '{"eur": "0.15"}': (0.16, True),
        '{"GBP": 100, "AUD": 1}': (127.0, True),
        '{"CHF": 5}': (5.0, False),
        '{"EUR": "1,000"}': (0.0, True),
    }
    details = [
        {
            "partner_id": amount,
            "body": f'{{"data": {{"commissions": {{"paid": {amount}}}}}}}',
        }
        for amount in expected
    ]
    amounts_df = jobs.partner_amounts_usd(
        spark, landing(partner_responses=make_partner_responses(*details))
    )
    actual = collect_sorted_tuples(
        amounts_df, "partner_id", "commissions_paid_usd", "rate_found"
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_accepts_custom_exchange_rates(spark, landing):
    body = json.dumps(
        {"data": {"commissions": {"paid": {"CHF": 10}, "pending": {"EUR": 10}}}}
    )
    data_dir = landing(
        partner_responses=make_partner_responses({"partner_id": "p", "body": body})
    )
    amounts_df = jobs.partner_amounts_usd(
        spark, data_dir, ExchangeRates({"CHF": 1.1234})
    )
    assert collect_sorted_tuples(amounts_df) == [("p", 0.0, 11.23, 10.0, False)]


def test_published_table_is_replaced_atomically(spark, landing, odd_dir, warehouse):
    jobs.partner_sync(spark, odd_dir, warehouse.root)
    next_batch_dir = landing(
        partner_responses=make_partner_responses(page(1, {"id": 1}))
    )
    jobs.partner_sync(spark, next_batch_dir, warehouse.root)
    failing_df = with_task_failure(read_table(spark, odd_dir, "partner_responses"))
    with pytest.raises(Exception, match="stopped for the test"):
        publish_partners(
            join_partner_metrics(failing_df, ExchangeRates(), DEFAULT_AS_OF), warehouse
        )

    published_table = partners_table(warehouse)
    assert collect_sorted_tuples(published_table.read(), "partner_id", "signups") == [
        ("1", 0)
    ]
    assert list_data_files(warehouse.root) == list_data_files(published_table.path)


def test_duplicate_json_key_or_oversized_id_does_not_drop_partners(spark, landing):
    body = '{"data":[{"id":"a"},{"id":"b","name":"x","name":"y"},{"id":"c"}]}'
    second_page = page(
        2, {"id": 12345678901234567890}, '{"id": "text, not an entry"}', 5, None
    )
    responses = make_partner_responses({"page": 1, "body": body}, second_page)
    directory_df = jobs.partner_directory(spark, landing(partner_responses=responses))
    assert collect_sorted_tuples(directory_df, "partner_id") == [
        ("12345678901234567890",),
        ("a",),
        ("b",),
        ("c",),
    ]


def test_valid_json_body_is_preferred_over_body_with_unescaped_tab(spark, landing):
    bodies = [
        '{"data":{"referrals":{},"note":"a\tb"}}',
        '{"data":{"referrals":{"revenue":50}}}',
    ]
    responses = make_partner_responses(
        *[{"partner_id": "p", "body": body} for body in bodies]
    )
    amounts_df = jobs.partner_amounts_usd(spark, landing(partner_responses=responses))
    assert collect_sorted_tuples(amounts_df, "revenue_usd") == [(50.0,)]
