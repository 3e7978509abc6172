"""Money arithmetic of the invoice: rounding, VAT split and line kinds.

Amounts are doubles, as in the sheets they come from.  Operand order is kept
exactly as the invoice rules state it, because floating-point arithmetic is
not associative and a different order can move a rounded amount by one unit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vatline.config import InvoiceConfig

# Line kinds written in the invoice's `selection` field.
KIND_GOODS = 1
KIND_DISCOUNT = 3
KIND_GIFT = 5


def round_half_away(c: Column, places: int) -> Column:
    """Round half away from zero to `places` decimals, on doubles.

    Scales by a power of ten and rounds to a whole number first, so that
    0.5005 (stored as 0.50049999...) gives 0.5, not 0.501.
    """
    if places == 0:
        return F.round(c, 0)
    scale = float(10**places)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def r0(c: Column) -> Column:
    """Round to a whole currency unit, half away from zero."""
    return round_half_away(c, 0)


def r3(c: Column) -> Column:
    """Round a unit price to three decimals, half away from zero."""
    return round_half_away(c, 3)


def net_unit_price(gross_price: Column, tax_ratio: Column) -> Column:
    """Unit price without VAT; a missing rate counts as 0%."""
    return r3(gross_price / (F.lit(1.0) + F.coalesce(tax_ratio, F.lit(0.0))))


def net_line_total(net_price: Column, quantity: Column) -> Column:
    """Line total without VAT, from the already rounded unit price."""
    return r0(net_price * quantity)


def line_vat(net_price: Column, quantity: Column, tax_ratio: Column) -> Column:
    """VAT of a line; NULL without a rate.  Does not use the rounded total."""
    return r0((net_price * quantity) * tax_ratio)


def vat_percentage(tax_ratio: Column) -> Column:
    """Rate as a whole percentage, rounded half to even (0.29 gives 29)."""
    return F.bround(tax_ratio * F.lit(100.0), 0).cast("int")


def gift_label(catalog_name: Column, gross_price: Column, config: InvoiceConfig) -> Column:
    """Catalog name, with the gift suffix appended when the gross price is 0."""
    return F.when(
        gross_price == 0, F.concat(catalog_name, F.lit(config.gift_suffix))
    ).otherwise(catalog_name)


def line_kind(item_code: Column, net_price: Column) -> Column:
    """Invoice `selection`: 5 gift, 1 goods, 3 everything without an item code."""
    return (
        F.when(item_code.isNotNull() & (net_price == 0), F.lit(KIND_GIFT))
        .when(item_code.isNotNull(), F.lit(KIND_GOODS))
        .otherwise(F.lit(KIND_DISCOUNT))
    )


def discount_net(share: Column, tax_ratio: Column) -> Column:
    """Discount share without VAT; NULL without a rate."""
    return share / (F.lit(1.0) + tax_ratio)


def discount_vat(net: Column, tax_ratio: Column) -> Column:
    """VAT part of a discount share."""
    return net * tax_ratio


def nan_to_null(c: Column) -> Column:
    """Turn NaN into NULL, so that no NaN ever reaches a comparison or a cell."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
