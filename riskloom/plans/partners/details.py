"""Parse partner referral and commission metrics from loosely typed API responses."""

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.json_values import (
    as_entries,
    as_number,
    as_object,
    as_text,
    with_parsed_object,
)
from riskloom.functions.rules import translate
from riskloom.operators.shaping import top_n_per_group

# US dollars per unit of each payout currency.
USD_RATES = {
    "USD": 1.0,
    "EUR": 1.10,
    "GBP": 1.27,
    "CAD": 0.74,
    "AUD": 0.66,
    "JPY": 0.0067,
}

COUNT_FIELDS = {"signups": "referrals.signups", "customers": "referrals.customers"}
AMOUNT_FIELDS = {
    "revenue_usd": "referrals.revenue",
    "commissions_paid_usd": "commissions.paid",
    "commissions_pending_usd": "commissions.pending",
}

DETAIL_BODY_SCHEMA = "data: string"
DETAIL_FIELDS = {
    "referrals": ("signups", "customers", "revenue"),
    "commissions": ("paid", "pending"),
}

# At or above this magnitude a double is far too coarse to represent cents, so rounding is a no-op.
_CENT_ROUNDING_LIMIT = 1e21
_UNSIGNED_DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


@dataclass(frozen=True)
class ExchangeRates:
    """Exchange rates in US dollars per unit, keyed by upper-case currency code."""

    to_usd: dict[str, float] = field(default_factory=USD_RATES.copy)

    def rate_of(self, currency: Column) -> Column:
        """Return the rate as an exact decimal, or null for an unknown currency."""
        return translate(
            currency, {code: Decimal(str(rate)) for code, rate in self.to_usd.items()}
        )


DEFAULT_RATES = ExchangeRates()


def parse_partner_metrics(
    responses: DataFrame, rates: ExchangeRates = DEFAULT_RATES
) -> DataFrame:
    """Return one row per partner with counts and USD amounts from its first valid detail response.

    Currencies with no exchange rate are converted 1:1 and flagged by setting ``rate_found`` to false.
    """
    details_df = responses.filter(F.col("partner_id").isNotNull())
    valid_df = with_parsed_object(
        details_df, "body", DETAIL_BODY_SCHEMA, "detail"
    ).filter(F.col("detail.data").startswith("{"))
    sections = {
        name: as_object(f"data.{name}", *fields)
        for name, fields in DETAIL_FIELDS.items()
    }
    raw_metrics_df = (
        top_n_per_group(valid_df, "partner_id", 1, ["response_id"])
        .withColumn("data", as_object("detail.data", *DETAIL_FIELDS))
        .withColumns(sections)
        .select(
            "partner_id",
            F.array(*COUNT_FIELDS.values()).alias("counts"),
            F.array(*map(_parse_amount, AMOUNT_FIELDS.values())).alias("amounts"),
        )
    )
    currencies = F.array_compact("amounts.currency")
    converted_df = raw_metrics_df.withColumns(
        {
            "counts": F.transform("counts", _count),
            "amounts": F.transform(
                "amounts", lambda amount: _convert_to_usd(amount, rates)
            ),
            "rate_found": F.forall(
                currencies, lambda code: rates.rate_of(code).isNotNull()
            ),
        }
    )
    return converted_df.select(
        "partner_id",
        *[F.col("counts")[i].alias(name) for i, name in enumerate(COUNT_FIELDS)],
        *[F.col("amounts")[i].alias(name) for i, name in enumerate(AMOUNT_FIELDS)],
        "rate_found",
    )


def _count(value: Column) -> Column:
    """Parse an integer from a JSON number or a string like ``1,204 people``; default to 0 if missing."""
    digits = F.regexp_replace(as_text(value), "[^0-9.]", "")
    integer_part = F.concat(F.lit("0"), F.substring_index(digits, ".", 1))
    from_text = F.when(
        digits.rlike(rf"\A{_UNSIGNED_DECIMAL}\z"), integer_part.try_cast("bigint")
    )
    number = as_number(value)
    from_scientific = F.when(
        number.rlike("[eE]"), number.cast("double").try_cast("bigint")
    )
    from_number = from_scientific.otherwise(
        F.substring_index(number, ".", 1).try_cast("bigint")
    )
    return F.when(value.isNull(), 0).otherwise(F.coalesce(from_number, from_text))


def _parse_amount(member: str) -> Column:
    """Parse an amount from a ``bare`` number or an object's first ``currency``/``value`` entry."""
    first_entry = F.get(as_entries(member), 0)
    return F.struct(
        as_number(member).alias("bare"),
        F.upper(first_entry["key"]).alias("currency"),
        first_entry["value"].alias("value"),
    )


def _convert_to_usd(amount: Column, rates: ExchangeRates) -> Column:
    text = as_text(amount["value"])
    numeric_text = F.when(text.rlike(rf"\A[+-]?{_UNSIGNED_DECIMAL}\z"), text)
    raw_amount = F.coalesce(amount["bare"], as_number(amount["value"]), numeric_text)
    rate = F.coalesce(rates.rate_of(amount["currency"]), F.lit(Decimal(1)))
    approx_amount = raw_amount.cast("double")
    return (
        F.when(F.abs(approx_amount) >= _CENT_ROUNDING_LIMIT, approx_amount * rate)
        .when(
            F.abs(approx_amount) >= 0.001,
            F.bround(_round_to_cents(raw_amount) * rate, 2).cast("double"),
        )
        .otherwise(0.0)
    )


def _round_to_cents(raw_amount: Column) -> Column:
    """Round a numeric string half-even to two decimal places, using its full precision.

    A cast rounds half-up at full precision, which can differ only if the value is exact at scale 3.
    """

    def extract_significant_digits(number: Column) -> Column:
        return F.btrim(F.regexp_replace(number, "[eE].*|[^0-9]", ""), F.lit("0"))

    amount_3dp = raw_amount.try_cast("decimal(25,3)")
    is_exact = extract_significant_digits(
        amount_3dp.cast("string")
    ) == extract_significant_digits(raw_amount)
    return F.when(is_exact, F.bround(amount_3dp, 2)).otherwise(
        raw_amount.try_cast("decimal(24,2)")
    )
