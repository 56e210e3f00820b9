"""Build unified product records, check which fields are populated, and flatten them for tabular export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    format_string,
    isnotnull,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from shelfline import schemas
from shelfline.functions import pricing, urls
from shelfline.functions.arrays import count_of, concat_non_null
from shelfline.functions.times import format_instant

# Fields that a crawl is expected to populate.
REQUIRED_FIELDS = (
    "name",
    "image",
    "product_id",
    "market_price",
    "price",
    "discount_percent",
    "rating_average",
    "sold_count",
    "comment_count",
    "comment_with_image_count",
    "star_breakdown",
    "category_path",
    "comments",
    "stock_quantity",
)

# The columns of a crawl job's flat export.
EXPORT_COLUMNS = (
    "source",
    "product_id",
    "sku",
    "name",
    "english_name",
    "brand",
    "url",
    "image",
    "num_images",
    "market_price",
    "price",
    "discount_percent",
    "has_voucher",
    "voucher_text",
    "price_min",
    "price_max",
    "rating_average",
    "sold_count",
    "sold_count_30d",
    "comment_count",
    "comment_with_image_count",
    "review_count",
    "star_breakdown",
    "category_path",
    "product_type",
    "tags",
    "stock_quantity",
    "num_variants",
    "promotion_text",
    "announce_number",
    "available",
    "crawl_category_key",
    "crawl_category_name",
    "scraped_at",
    "num_comments_sampled",
    "num_reviews_sampled",
)

# The columns of the consolidated flat export, and the nested fields that its table stores as JSON strings.
CONSOLIDATED_COLUMNS = (
    "source",
    "product_id",
    "sku",
    "name",
    "english_name",
    "brand",
    "brand_id",
    "url",
    "handle",
    "image",
    "num_images",
    "market_price",
    "price",
    "discount_percent",
    "has_voucher",
    "voucher_text",
    "price_min",
    "price_max",
    "rating_average",
    "sold_count",
    "sold_count_30d",
    "comment_count",
    "comment_with_image_count",
    "review_count",
    "category_path",
    "product_type",
    "tags",
    "stock_quantity",
    "num_variants",
    "promotion_text",
    "announce_number",
    "available",
    "crawl_category_key",
    "crawl_category_name",
    "scraped_at",
)
NESTED_FIELDS = (
    "star_breakdown",
    "images",
    "variants",
    "reviews",
    "comments",
    "category_breadcrumb",
)


def crawl_context_columns(source: str) -> list[Column]:
    """Return the metadata columns recording where and when an item was crawled, derived from its payload."""
    return [
        col("payload_id"),
        col("pos"),
        lit(source).alias("source"),
        format_instant("fetched_at").alias("scraped_at"),
        *(
            col(name).alias(f"crawl_{name}")
            for name in ("category_id", "category_key", "category_name")
        ),
    ]


def conform_to_record_schema(df: DataFrame) -> DataFrame:
    """Select `payload_id`, `pos` and all unified record fields, defaulting missing ones to null or an empty array."""
    existing_columns = set(df.columns)

    def build_field_expr(name: str) -> str:
        data_type = schemas.PRODUCT_RECORD[name].dataType
        default = "array()" if isinstance(data_type, ArrayType) else "null"
        return (
            name
            if name in existing_columns
            else f"cast({default} as {data_type.simpleString()}) as {name}"
        )

    return df.selectExpr(
        "payload_id", "pos", *map(build_field_expr, schemas.PRODUCT_RECORD.names)
    )


def derive_vouchers(df: DataFrame) -> DataFrame:
    """Derive `has_voucher` from `market_price` and `price`, and fill in `discount_percent` where it is null."""
    prices = col("market_price"), col("price")
    discount = coalesce("discount_percent", pricing.whole_discount(*prices))
    return df.withColumns(
        {"discount_percent": discount, "has_voucher": pricing.has_voucher(*prices)}
    )


def normalize_urls(df: DataFrame, column: str) -> DataFrame:
    """Convert the URLs in `column` to absolute URLs and extract `category_key` and `category_id` from category links."""
    normalized = df.withColumns(
        {column: urls.absolute_url(column), "category_key": urls.category_key(column)}
    )
    return normalized.withColumn("category_id", urls.category_id("category_key"))


def is_present(field: str) -> Column:
    """Return whether the field is populated. Arrays must be non-empty; zero and empty strings count as populated."""
    return (
        count_of(field) > 0
        if isinstance(schemas.PRODUCT_RECORD[field].dataType, ArrayType)
        else isnotnull(field)
    )


def flag_availability(records: DataFrame) -> DataFrame:
    """Add `data_availability`, a struct with a presence flag for each required field."""
    flags = struct(*(is_present(name).alias(name) for name in REQUIRED_FIELDS))
    return records.withColumn("data_availability", flags)


def add_missing_field_names(records: DataFrame) -> DataFrame:
    """Add `missing_fields`, an array with the names of the required fields that are not populated."""
    missing_names = array(*(when(~is_present(name), name) for name in REQUIRED_FIELDS))
    return records.withColumn("missing_fields", array_compact(missing_names))


def flatten_products(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `EXPORT_COLUMNS` followed by `extra_columns`, flattening arrays to counts or strings."""
    star_counts = F.filter("star_breakdown", lambda entry: isnotnull(entry["star"]))
    json_entries = transform(
        star_counts,
        lambda entry: format_string('"%s": %s', entry["star"], entry["count"]),
    )
    flat_columns = _flatten_array_columns() | {
        "num_comments_sampled": count_of("comments"),
        "num_reviews_sampled": count_of("reviews"),
        "star_breakdown": concat(
            lit("{"), concat_non_null(json_entries, ", "), lit("}")
        ),
    }
    return records.withColumns(flat_columns).select(*EXPORT_COLUMNS, *extra_columns)


def flatten_consolidated(
    records: DataFrame, *extra_columns: str, nested_as_json: bool = False
) -> DataFrame:
    """Select `CONSOLIDATED_COLUMNS`, with booleans cast to 1 or 0, followed by `extra_columns`.

    If `nested_as_json` is set, append the nested fields as JSON strings, using null for empty fields.
    """
    flat_columns = _flatten_array_columns() | {
        name: col(name).cast("int") for name in ("has_voucher", "available")
    }
    json_columns = {}
    if nested_as_json:
        records = flag_availability(records)
        json_columns = {
            name: when(is_present(name), to_json_with_nulls(name))
            for name in NESTED_FIELDS
        }
        json_columns["data_availability"] = to_json_with_nulls("data_availability")
    return records.withColumns(flat_columns | json_columns).select(
        *CONSOLIDATED_COLUMNS, *extra_columns, *json_columns
    )


def to_json_with_nulls(column: Column | str) -> Column:
    """Serialize a column to compact JSON, including null fields."""
    return to_json(column, {"ignoreNullFields": "false"})


def _flatten_array_columns() -> dict[str, Column]:
    return {
        "num_images": count_of("images"),
        "num_variants": count_of("variants"),
        "tags": concat_non_null("tags", "|"),
    }
