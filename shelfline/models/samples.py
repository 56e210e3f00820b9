"""Select training data for the numeric models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfline.functions.numbers import is_finite


def select_valid_products(flat_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct products with a valid price, sold count and discount, selecting those, `id` and `columns`."""
    is_valid = (
        (col("price") > 1)
        & (col("sold_count") >= 0)
        & is_finite(col("discount_percent"))
    )
    return (
        flat_df.filter(is_valid)
        .select("id", "price", "discount_percent", "sold_count", *columns)
        .distinct()
    )
