"""Discount calculations, and the price and discount bands used in reports."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit, try_element_at, when

from shelfline.functions.numbers import percent


class Bands(NamedTuple):
    """Consecutive labeled ranges with inclusive upper bounds. The last band has no upper bound."""

    labels: tuple[str, ...]
    upper_bounds: tuple[float, ...]

    def number(self, value: Column) -> Column:
        """Return the 1-based index of the band that contains `value`; null for null input."""
        return sum(((value > bound).cast("int") for bound in self.upper_bounds), lit(1))

    def label(self, band_index: Column | str) -> Column:
        """Return the label for a 1-based band index."""
        return try_element_at(lit(list(self.labels)), band_index)


# Published bands for prices (integer VND) and discounts (percent).
PRICE_BANDS = Bands(
    ("<100k", "100k-300k", "300k-500k", "500k-1M", ">1M"),
    (99_999, 300_000, 500_000, 1_000_000),
)
DISCOUNT_BANDS = Bands(
    ("00-10%", "11-20%", "21-30%", "31-50%", "tren-50%"), (10, 20, 30, 50)
)


def has_voucher(list_price: Column, price: Column) -> Column:
    """Return whether the price is positive and below the list price; null if either is null."""
    return when(
        isnotnull(list_price) & isnotnull(price), (list_price > price) & (price > 0)
    )


def whole_discount(list_price: Column, price: Column) -> Column:
    """Return the discount as an integer percentage: 0 at or above the list price, null for invalid prices."""
    discount = when(price >= list_price, 0).when(
        price > 0, percent(list_price - price, list_price, 0)
    )
    return when((list_price != 0) & (price != 0), discount).cast("int")
