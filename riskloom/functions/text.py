"""Text feature expressions. Characters are counted as Unicode code points."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions import ColumnOrName, as_column
from riskloom.functions.numbers import or_zero, ratio


def email_local_part(email: ColumnOrName) -> Column:
    """Return the substring before the first ``@``, or the whole string if there is no ``@``."""
    return F.substring_index(email, "@", 1)


def email_domain(email: ColumnOrName) -> Column:
    """Return the second ``@``-delimited field, or an empty string if there is no ``@``."""
    return F.split_part(as_column(email), F.lit("@"), F.lit(2))


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    return reduce(or_, map(as_column(text).contains, substrings), F.lit(False))


def digit_share(text: ColumnOrName) -> Column:
    """Return the fraction of characters that are Unicode decimal digits, or 0 for empty text."""
    return or_zero(
        ratio(F.length(F.regexp_replace(text, r"\P{Nd}+", "")), F.length(text))
    )


def symbol_count(text: ColumnOrName) -> Column:
    """Count the non-alphanumeric characters."""
    return F.length(F.regexp_replace(text, r"[\p{L}\p{N}]+", ""))


def ends_with_digit(text: ColumnOrName) -> Column:
    return F.right(as_column(text), F.lit(1)).rlike(r"\p{Nd}")


def entropy_bits(text: ColumnOrName) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for empty text.

    Computed as (n log n - sum of c log c) / n, where n is the length and c is each character's
    count. Only repeated characters contribute to the sum, and sorting groups them into runs.
    """

    def n_log_n(characters: ColumnOrName) -> Column:
        return F.length(characters) * F.log2(F.length(characters))

    sorted_chars = F.array_join(F.sort_array(F.split(text, "")), "")
    runs = F.regexp_extract_all(sorted_chars, F.lit(r"(?s)(.)\1++"), 0)
    total_bits = F.aggregate(runs, n_log_n(text), lambda acc, run: acc - n_log_n(run))
    return F.when(as_column(text) == "", 0.0).otherwise(total_bits / F.length(text))
