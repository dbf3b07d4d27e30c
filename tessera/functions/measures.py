"""Column builders that repair sales measures from one another.

Both repairs read the raw amount, quantity and price; compute them in one
``select`` so that one repair never sees the other's output. Products are
computed in 64 bits, so no single large value stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import ColumnOrName, col


def product(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a`` times ``b`` as a BIGINT."""
    return col(a).cast("bigint") * col(b).cast("bigint")


def expected_amount(qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Quantity times the absolute price."""
    return col(qty).cast("bigint") * F.abs(col(price).cast("bigint"))


def repair_amount(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Replace a missing, non-positive or inconsistent amount by qty * |price|.

    When the expected amount itself is NULL the comparison is unknown and the
    raw amount stays, unless the raw amount is NULL or at most 0. An expected
    amount beyond 32 bits can't be stored and becomes NULL, which the reject
    checks report as a bad amount.
    """
    amount = col(amount)
    expected = expected_amount(qty, price)
    bad = amount.isNull() | (amount <= 0) | (amount != expected)
    return F.when(bad, expected.try_cast("int")).otherwise(amount)


def truncating_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Integer division truncated toward zero; NULL when dividing by 0."""
    return F.call_function("div", col(numerator), F.nullif(col(denominator), F.lit(0))).cast("int")


def repair_price(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Replace a missing or non-positive price by raw amount / quantity, truncated."""
    price = col(price)
    bad = price.isNull() | (price <= 0)
    return F.when(bad, truncating_divide(amount, qty)).otherwise(price)


def amounts_disagree(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """True when amount != qty * price, or any measure is NULL or at most 0."""
    amount, qty, price = col(amount), col(qty), col(price)
    any_null = amount.isNull() | qty.isNull() | price.isNull()
    return any_null | (amount != product(qty, price)) | (amount <= 0) | (qty <= 0) | (price <= 0)


def amounts_disagree_as_written(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """The older check that compares amount * qty with price."""
    amount, qty, price = col(amount), col(qty), col(price)
    any_null = amount.isNull() | qty.isNull() | price.isNull()
    return any_null | (product(amount, qty) != price) | (amount <= 0) | (qty <= 0) | (price <= 0)
