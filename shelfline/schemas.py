"""Schemas for every pipeline stage, from raw shop responses to the warehouse. No reader uses schema inference."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
WIDE_INTEGER = DecimalType(38, 0)
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of field name to data type that can be unpacked into `struct`."""
    return {field.name: field.dataType for field in schema}


# A raw shop response. Rows with the same payload_id are duplicates.
PAYLOAD = struct(
    payload_id=LONG,
    source=STRING,
    kind=STRING,
    product_id=STRING,
    category_id=STRING,
    category_key=STRING,
    category_name=STRING,
    page=INT,
    fetched_at=TIMESTAMP,
    body=STRING,
)

VARIANT = struct(
    variant_id=LONG,
    sku=STRING,
    barcode=STRING,
    title=STRING,
    option1=STRING,
    option2=STRING,
    option3=STRING,
    price=LONG,
    compare_at_price=LONG,
    discount_percent=INT,
    has_voucher=BOOLEAN,
    inventory_quantity=LONG,
    available=BOOLEAN,
    weight_grams=DOUBLE,
)
COMMENT = struct(
    content=STRING, user=STRING, created_at=LONG, like_count=LONG, replies=STRING_ARRAY
)
REVIEW = struct(
    content=STRING,
    star=INT,
    user=STRING,
    created_at=LONG,
    has_image=BOOLEAN,
    is_bought=BOOLEAN,
    images=STRING_ARRAY,
    reply=STRING,
)

# The unified product record shared by all shops. Amounts are in whole dong (VND); market_price is the list price.
PRODUCT_RECORD = struct(
    source=STRING,
    scraped_at=STRING,
    crawl_category_id=STRING,
    crawl_category_key=STRING,
    crawl_category_name=STRING,
    name=STRING,
    english_name=STRING,
    product_id=STRING,
    sku=STRING,
    url=STRING,
    handle=STRING,
    brand=STRING,
    brand_id=STRING,
    image=STRING,
    images=STRING_ARRAY,
    price=LONG,
    market_price=LONG,
    discount_percent=INT,
    has_voucher=BOOLEAN,
    voucher_text=STRING,
    price_min=LONG,
    price_max=LONG,
    rating_average=DOUBLE,
    sold_count=LONG,
    sold_count_30d=LONG,
    comment_count=LONG,
    comment_with_image_count=LONG,
    review_count=LONG,
    star_breakdown=ArrayType(struct(star=INT, count=LONG)),
    category_path=STRING,
    category_breadcrumb=ArrayType(struct(id=LONG, name=STRING, level=INT, url=STRING)),
    product_type=STRING,
    tags=STRING_ARRAY,
    comments=ArrayType(COMMENT),
    reviews=ArrayType(REVIEW),
    stock_quantity=LONG,
    variants=ArrayType(VARIANT),
    promotion_text=STRING,
    deal=STRING,
    announce_number=STRING,
    description_html=STRING,
    available=BOOLEAN,
)
# A product id is unique only within its shop. Null ids are treated as equal.
PRODUCT_KEY = ("source", "product_id")

# A crawl log record: `dataset` is the log name and `seq` is the input order.
SIGHTING = struct(seq=LONG, dataset=STRING, **get_field_types(PRODUCT_RECORD))

# Input to the cleaning job: flat exports with every data field still a string. `row_no` is the input order.
RAW_CATALOG = struct(
    row_no=LONG,
    source=STRING,
    product_id=STRING,
    name=STRING,
    brand=STRING,
    category_path=STRING,
    product_type=STRING,
    crawl_category_name=STRING,
    price=STRING,
    market_price=STRING,
    stock_quantity=STRING,
    sold_count=STRING,
    num_images=STRING,
    scraped_at=STRING,
)
CATEGORY_RULE = struct(
    rule_id=LONG, rule_kind=STRING, term=STRING, unless_term=STRING, category=STRING
)

MEASURES = {
    "num_images": LONG,
    "price": LONG,
    "market_price": LONG,
    "discount_amount": LONG,
    "discount_percent": DOUBLE,
    "has_discount": INT,
    "sold_count": LONG,
    "stock_quantity": LONG,
    "scraped_at": STRING,
}
MONEY_COLUMNS = ("price", "market_price", "discount_amount")

# Output of the cleaning job. Products are keyed by name rather than by id.
CATALOG = struct(source=STRING, name=STRING, brand=STRING, category=STRING, **MEASURES)
CATALOG_KEY = ("source", "name")


class Dimension(NamedTuple):
    """A dimension table of the star schema, with an `id` column and one name column."""

    table: str
    key: str
    name: str
    catalog_column: str
    max_length: int


SOURCES = Dimension(
    "sources",
    key="source_id",
    name="source_name",
    catalog_column="source",
    max_length=50,
)
CATEGORIES = Dimension(
    "categories",
    key="category_id",
    name="category_name",
    catalog_column="category",
    max_length=100,
)
BRANDS = Dimension(
    "brands", key="brand_id", name="brand_name", catalog_column="brand", max_length=100
)
DIMENSIONS = (SOURCES, CATEGORIES, BRANDS)

FACT = struct(
    id=LONG, source_id=LONG, category_id=LONG, brand_id=LONG, name=STRING, **MEASURES
)
FACT_MAX_LENGTHS = {"name": 500, "scraped_at": 50}
FACT_PARTITION_COLUMN = "category_id"

STAR_SCHEMAS = {
    **{dim.table: struct(id=LONG, **{dim.name: STRING}) for dim in DIMENSIONS},
    "products": FACT,
}

# The fact table denormalized with dimension names. All reports read from it.
FLAT = struct(
    id=LONG,
    name=STRING,
    source_id=LONG,
    brand_id=LONG,
    source_name=STRING,
    category_name=STRING,
    brand_name=STRING,
    **MEASURES,
    category_id=LONG,
)
_FLAT_CORE_COLUMNS = (
    "source_name",
    "category_name",
    "brand_name",
    "price",
    "discount_percent",
    "sold_count",
)
# Published column layouts of the flat table, keyed by column count.
FLAT_LAYOUTS = {
    17: tuple(FLAT.names),
    11: ("id", "name", "source_id", "brand_id", *_FLAT_CORE_COLUMNS, "category_id"),
    8: ("id", "name", *_FLAT_CORE_COLUMNS),
}

# A row change request. Only the fact columns listed in set_columns were supplied.
EDITABLE_FIELDS = {
    name: data_type for name, data_type in get_field_types(FACT).items() if name != "id"
}
ROW_EDIT = struct(
    edit_id=LONG,
    edited_at=TIMESTAMP,
    target_table=STRING,
    edit_kind=STRING,
    record_id=LONG,
    set_columns=STRING_ARRAY,
    **EDITABLE_FIELDS,
)
# A dimension change request: inserts a row with `name`, or renames the row identified by `record_id`.
DIMENSION_EDIT = struct(
    edit_id=LONG, target_table=STRING, edit_kind=STRING, record_id=LONG, name=STRING
)

# The expected value of one product field, encoded as JSON. Numbers are compared within the tolerance.
EXPECTATION = struct(
    source=STRING, product_id=STRING, field=STRING, expected=STRING, tolerance=DOUBLE
)

# A text file record that was rejected during ingestion, with its starting line number.
REJECTED_RECORD = struct(file=STRING, line_no=LONG, text=STRING, reason=STRING)

# An HTTP request and response captured in a browser; `ts` is in epoch milliseconds.
CAPTURE = struct(
    record_id=LONG,
    export_name=STRING,
    call_type=STRING,
    method=STRING,
    url=STRING,
    status=INT,
    content_type=STRING,
    request_body=STRING,
    response_body=STRING,
    page_url=STRING,
    ts=LONG,
)

TABLES = {
    "payloads": PAYLOAD,
    "sightings": SIGHTING,
    "raw_catalog": RAW_CATALOG,
    "category_rules": CATEGORY_RULE,
    "staging_products": CATALOG,
    **STAR_SCHEMAS,
    "flat_products": FLAT,
    "row_edits": ROW_EDIT,
    "capture_log": CAPTURE,
}
