"""Small landing tables of edge cases: nulls, ties, duplicates, boundary values and hot keys.

All names, addresses and malformed JSON strings in this module are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

FLAGS = [True, False, None]
TEXTS = [
    None,
    "",
    " ",
    "Ada",
    "ada",
    " Ada ",
    'a,"b"',
    "two\nlines",
    "a\r\nb\\",
    "Zoë 😀",
    "NA",
]
AMOUNTS = [
    None,
    "0",
    "-100",
    "0.01",
    "19.99",
    "100",
    "100.01",
    "1000",
    "1000.01",
    "9999999999.99",
]
COUNTRIES = [
    None,
    "US",
    "NG",
    "ng",
    " NG",
    "BR",
    "IN",
    "NA",
    "DE",
    "FR",
    "GB",
    "RU",
    "VN",
    "ÅX",
]
METHODS = [None, "card", "Card", "paypal", " bank "]
PLANS = [None, "basic", "pro", "Pro", "enterprise", "legacy"]
EMAILS = [
    *[
        None,
        "",
        "@",
        "plain",
        "a@b@c",
        "x@fleetbox.example@y",
        "oncemail@postbay.example",
    ],
    *["aaa@voidpost.example", "Jo.Doe+7@Fleetbox.example", "ab12٣@mailnest.example"],
    *["😀😀é_²@inboxly.example", "line\n9\n@a.example", "ab" * 3_000 + "@long.example"],
]
AGENTS = [
    None,
    "",
    " ",
    "GoogleBOT",
    "curl/8",
    "Mozilla (iPhone)",
    "Android " + "x" * 5_000,
]
STATEMENTS = [
    *[f"INSERT INTO t{(n + 1) % 7} SELECT * FROM t{n}" for n in range(7)],
    "create  or\nreplace table Mart.A as select * from t1 JOIN raw.b on 1 join RAW.B on 2",
    "INSERT INTO same SELECT extract(day FROM created) FROM same -- from a comment",
    "CREATE TABLE c AS WITH w AS (SELECT 1 FROM mart.a) SELECT * FROM (SELECT 1 FROM w)",
    *[
        "SELECT valid_from x FROM where",
        "FROM JOIN both",
        "CREATE TABLE alone (id int)",
        "",
        5,
    ],
]
USER_PROPERTIES = [
    *[None, "", "null", "[]", '"web"', '[{"source": "web"}]', '{"source": "web", "bro'],
    *[
        '{"source": "web"}',
        '{"source": "w\\u0065b"}',
        '{"source": "Web "}',
        '{"source": 5}',
    ],
    *['{"source": null}', '{"source": {"a": "b"}}', '{"a": {"source": "inner"}}'],
    *[
        '{"source": "first", "source": "second"}',
        '{"source": "web"} tail',
        '{"source": ""}',
    ],
    "{'source': 'x'}",
]
JSON_COUNTS = [
    *[None, 0, 3, 8, -5, 7.9, 800],
    *["1,204", "-5", "18 people", "n/a", "1.2.3", ".5", "9" * 30, True, []],
]
JSON_AMOUNTS = [
    *[
        None,
        12,
        2.675,
        -0.125,
        "10",
        [],
        {},
        {"EUR": 10.55},
        {"eur": "0.335"},
        {"JPY": 750},
    ],
    *[
        {"USD": 1, "AUD": 2},
        {"XXX": 4.5},
        {"GBP": "1,000"},
        {"CAD": None},
        {"CHF": [1]},
        1e-7,
    ],
]
JSON_TIMES = [
    *[None, 5, "", "2024-02-30T00:00:00Z", "2024-03-10T02:30:00Z", "2024-03-10 02:30"],
    *["2024-01-01T00:30:00.5+05:30", "2024-01-01T00:30:00", "2024-01-01"],
]
JSON_DAYS = [
    *[f"2024-06-{day}" for day in (20, 21, 25, 28, 29, 30)],
    "2024-07-01",
    "2024-6-1",
    7,
]

_BOUNDARY_TIMES = [
    *[
        "2022-12-31",
        "2023-01-01",
        "2023-12-31",
        "2024-01-01",
        "2024-01-08",
        "2024-01-31",
    ],
    *["2024-03-10 02:30", "2024-04-01", "2024-06-01", "2024-06-01 12:00", "2024-06-17"],
    *[
        "2024-06-24",
        "2024-06-25",
        "2024-06-30",
        "2024-06-30 12:00",
        "2024-07-01",
        "2024-07-02",
    ],
]
_TICK = timedelta(microseconds=1)
_OFFSETS = [
    timedelta(0),
    timedelta(0),
    -_TICK,
    timedelta(hours=1),
    timedelta(hours=1) + _TICK,
]
_EXTREME_TIMES = [
    datetime.min,
    datetime(1582, 10, 10),
    datetime(1969, 12, 31),
    datetime(9999, 1, 1),
]
NON_NULL_TIMES = [
    datetime.fromisoformat(day) + offset
    for day in _BOUNDARY_TIMES
    for offset in _OFFSETS
]
NON_NULL_TIMES += _EXTREME_TIMES * 2
TIMES = NON_NULL_TIMES + [None] * 5
BURST_TIMES = [
    datetime(2024, 5, 31, 9) + timedelta(minutes=20 * step) for step in range(90)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)

    def make_rows(
        count: int, id_column: str | None = None, **pools: list
    ) -> list[dict]:
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        return (
            [row | {id_column: i} for i, row in enumerate(rows, 1)]
            if id_column
            else rows
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 25

    def make_json_objects(count: int, **pools: list) -> list[dict]:
        """Generate JSON objects with some fields randomly omitted."""
        return [
            {name: value for name, value in row.items() if rng.random() < 0.93}
            for row in make_rows(count, **pools)
        ]

    user_ids = _make_skewed_ids(45)
    device_ids = _make_skewed_ids(70, hot=8)
    transaction_ids = _make_skewed_ids(300, hot=6)
    burst_payments = make_rows(
        90,
        transaction_id=transaction_ids,
        user_id=[1, 2],
        amount=AMOUNTS,
        created_at=BURST_TIMES,
    )
    return {
        "payments": add_duplicates(
            make_rows(
                400,
                transaction_id=transaction_ids,
                user_id=user_ids,
                device_id=device_ids,
                shop_id=_make_skewed_ids(20),
                account_id=_make_skewed_ids(2),
                amount=AMOUNTS,
                currency=[None, "usd", "EUR"],
                transaction_type=[None, "purchase", "top_up"],
                payment_method=METHODS,
                plan=PLANS,
                status=[None, "completed", "Completed", "cancelled", "refunded", "é"],
                is_successful=FLAGS,
                is_3ds=FLAGS,
                is_recurring=FLAGS,
                device_type=TEXTS,
                country_code=COUNTRIES,
                city=TEXTS,
                created_at=TIMES,
                _loaded_at=TIMES,
            )
            + burst_payments
        ),
        "app_users": make_rows(
            40,
            "user_id",
            name=TEXTS,
            email=EMAILS[:4],
            account_status=[
                None,
                "active",
                "banned",
                "forgotten",
                "forgotten",
                "Forgotten",
            ],
            is_verified=FLAGS,
            signup_source=TEXTS[:6],
            signup_country=COUNTRIES,
            signup_device_type=TEXTS[5:],
            ab_variant=[None, "control", "variant_a", "Control", ""],
            created_at=TIMES,
            anonymized_at=[None, TIMES[0]],
        ),
        "devices": add_duplicates(
            make_rows(
                60,
                device_id=device_ids,
                user_id=user_ids,
                is_emulator=FLAGS,
                is_rooted=FLAGS,
            )
        ),
        "fraud_labels": add_duplicates(
            make_rows(
                70,
                fraud_event_id=_make_skewed_ids(60, hot=3),
                transaction_id=transaction_ids,
                user_id=user_ids,
                fraud_type=[None, "card_testing", "Card_Testing", "chargeback"],
                fraud_source=[None, "rule", "Rule", "ml_model", "manual_review"],
                confidence_score=[
                    None,
                    nan,
                    0.0,
                    0.25,
                    0.5,
                    0.5000001,
                    0.9,
                    1.0,
                    -3.0,
                    inf,
                ],
                is_confirmed=FLAGS,
                detected_at=TIMES,
                notes=TEXTS,
            )
        ),
        "chargebacks": add_duplicates(
            make_rows(
                80,
                chargeback_id=TEXTS + [f"cb{n}" for n in range(40)],
                transaction_id=transaction_ids,
                transaction_date=TIMES,
                chargeback_date=TIMES,
                amount=AMOUNTS,
                reason_category=[
                    None,
                    "fraud",
                    "Fraud",
                    "service",
                    "authorization",
                    " processing",
                ],
                reason_description=TEXTS,
                payment_method=METHODS,
                country=COUNTRIES,
                plan=PLANS,
                is_3ds=FLAGS,
                dispute_filed=FLAGS,
                dispute_won=FLAGS,
                resolution_date=TIMES,
                status=TEXTS,
            )
        ),
        "signups": make_rows(
            300,
            "user_id",
            signup_timestamp=NON_NULL_TIMES,
            email=EMAILS,
            ip_address=[
                None,
                "",
                "192.0.2.1",
                "192.0.2.1",
                *[f"192.0.2.{n}" for n in range(9)],
            ],
            device_fingerprint=TEXTS,
            user_agent=AGENTS,
            session_duration_seconds=[None, -1, 0, 29, 30, 31, 600, 2**31 - 1],
            pages_viewed=[None, 0, 1, 2, 2**31 - 1],
            form_fill_time_seconds=[None, 0, 9, 10],
            mouse_movements=[None, 0, 49, 50],
            typing_speed_cpm=[None, -4, 0, 1, 200, 201, 400, 600, 601, 2**31 - 1],
            timezone_offset=[None, -8],
            is_vpn=FLAGS,
            profile_completeness=[
                None,
                None,
                nan,
                -0.1,
                0.0,
                0.1 + 0.2,
                0.7,
                1.0,
                1.5,
                inf,
            ],
            has_profile_photo=FLAGS,
            bio_length=[None, 0, 80],
            claimed_country=COUNTRIES[:4],
            ip_country=COUNTRIES[:4],
            ip_signup_count_24h=[None, -2, 0, 1, 3, 4, 5, 2**31 - 1],
            device_signup_count_24h=[None, 0, 2, 3, 2**31 - 1],
            is_fraud=FLAGS,
        ),
        "funnel_events": add_duplicates(
            make_rows(
                150,
                user_id=user_ids,
                event_type=[
                    *[
                        None,
                        "welcome_email_sent",
                        "email_sent",
                        "email_opened",
                        "email_clicked",
                    ],
                    *["trial_started", "paid_conversion", "Paid_Conversion"],
                ],
                event_time=TIMES,
                email_type=[None, "welcome", "welcome", "promo"],
                plan=PLANS,
                revenue=AMOUNTS,
            )
            + [{}]
        ),
        "activity_logs": _generate_activity_logs(
            make_rows, make_json_objects, user_ids
        ),
        "shops": make_rows(
            40,
            "id",
            account_id=[1, 2],
            platform=[None, "", "web", "app"],
            enabled=[True, True, *FLAGS],
            deleted_at=[None] * 5 + TIMES[:1],
            created_at=TIMES,
        ),
        "mailings": make_rows(
            400,
            "id",
            account_id=[1, 2, 3],
            type=[
                None,
                "campaign",
                "campaign",
                "Campaign",
                "automation",
                "transactional",
            ],
            status=[None, "sent", "sent", "sent ", "draft", "scheduled"],
            created_at=TIMES,
            updated_at=TIMES,
        ),
        "partner_responses": _generate_partner_responses(make_rows, make_json_objects),
        "contact_versions": add_duplicates(
            make_rows(
                200,
                "version_id",
                contact_id=[1] * 15 + list(range(2, 32)),
                account_id=user_ids,
                name=[*TEXTS, "ANON_ABCDEFGH", "ANONxABCDEFGH", "deleted_1"],
                email=[None, "", "a@a.example", "deleted_0a1b2c3d@anonymized.local"],
                phone=[None, "000-000-0000", "555-0100"],
                address=[None, "REDACTED", "redacted"],
                role=[None, "owner", "Owner"],
                updated_at=TIMES,
                updated_by=TEXTS,
            )
        ),
    }


def _make_skewed_ids(count: int, hot: int | None = None) -> list[int | None]:
    """Return IDs 1 to ``count`` plus nulls. ID 1 appears ``hot`` times (default: about a third of the pool)."""
    return (
        [1] * (hot or count // 2)
        + list(range(2, count + 1))
        + [None] * (count // 10 + 1)
    )


def _generate_activity_logs(make_rows, make_json_objects, user_ids) -> list[dict]:
    payloads_by_event = {
        "sql_executed": make_json_objects(
            80,
            job=[None, 1, "a", "b", "c"],
            sql=STATEMENTS,
            status=["success", "failed", 0],
        ),
        "sync_checkpoint": make_json_objects(
            150,
            table_name=[3, "", "T1", *[f"t{n}" for n in range(15)]],
            sync_date=[*JSON_DAYS, "2024-02-30"],
            last_max_id=[0, 5, 9, 12, 2**62, -1, "7", 7.5],
            is_finished=[True, True, False, False, "true"],
        ),
        "backfill_status": make_json_objects(
            90,
            backfill_id=[4, *[f"b{n}" for n in range(30)]],
            table_name=["a", "a", "a", "B", None],
            start_date=JSON_DAYS,
            end_date=JSON_DAYS,
            status=["in_progress", "completed", "failed", "Failed"],
            rows_affected=[None, 7, "7", 7.5],
            error_message=[None, 5, "boom", "😀" * 1_200],
        ),
    }
    timestamp_pools = {"created_at": TIMES, "updated_at": TIMES}
    event_names = [
        "page_view",
        "Page_View",
        "add_to_cart",
        "purchase",
        *payloads_by_event,
    ]
    rows = make_rows(
        500,
        user_id=user_ids,
        event_name=event_names,
        properties=USER_PROPERTIES,
        **timestamp_pools,
    )
    for event, payloads in payloads_by_event.items():
        rows += make_rows(
            len(payloads),
            event_name=[event],
            properties=_serialize_with_malformed_copies(payloads),
            **timestamp_pools,
        )
    return [row | {"id": (i * 7_919) % 10_007 - 50} for i, row in enumerate(rows)]


def _generate_partner_responses(make_rows, make_json_objects) -> list[dict]:
    partner_ids = ["7", "", *[f"p{n}" for n in range(60)]]
    partners = make_json_objects(
        150,
        id=[None, 7, 1.5, True, *partner_ids],
        name=[*TEXTS, 3],
        surname=[*TEXTS, []],
        email=EMAILS[:5],
        status=["active", False],
        created_at=JSON_TIMES,
        custom_fields=[None, [], "x", {"country": "DE", "website": 5}],
    )
    pages = [{"data": [*partners[i::15], None, "x"]} for i in range(15)]
    referrals = make_json_objects(
        60, signups=JSON_COUNTS, customers=JSON_COUNTS, revenue=JSON_AMOUNTS
    )
    details = make_json_objects(
        150,
        referrals=[[], *referrals],
        commissions=[
            None,
            "x",
            *make_json_objects(30, paid=JSON_AMOUNTS, pending=JSON_AMOUNTS),
        ],
    )
    errors = [
        {"error": "busy"},
        {"data": None},
        {"data": "x"},
        {"data": {}},
        {"data": []},
    ]
    rows = make_rows(
        30, page=[1, 2, 3], body=_serialize_with_malformed_copies(pages + errors)
    )
    bodies = _serialize_with_malformed_copies(
        [{"data": data} for data in details] + errors * 3
    )
    rows += make_rows(150, partner_id=[None, *partner_ids], body=bodies)
    return [
        row | {"response_id": i, "fetched_at": TIMES[0]} for i, row in enumerate(rows)
    ]


def _serialize_with_malformed_copies(documents: list[dict]) -> list[str | None]:
    """Serialize documents to JSON, adding a null and some copies that are truncated or have trailing data."""
    valid_json = [json.dumps(document) for document in documents]
    malformed_json = [text[:-1] for text in valid_json[::15]] + [
        f"{text}]" for text in valid_json[::25]
    ]
    return [None, *valid_json, *malformed_json]
