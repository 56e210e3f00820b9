"""Extract embedded JSON, keyword counts and sold counts from stored HTML product pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    isnull,
    left,
    length,
    lit,
    lower,
    nullifzero,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)

from shelfline.functions.documents import member
from shelfline.functions.numbers import integer_divide
from shelfline.functions.text import null_to_empty
from shelfline.operators.responses import of_kind, parse_json_document

PAYLOAD_KIND = "product_page"

# Keywords that indicate a rating feature, and the label that precedes a sold count.
RATING_MARKERS = (
    "rating",
    "review",
    "star",
    "sao",
    "đánh giá",
    "vote",
    "Đã bán",
    "aggregateRating",
)
SOLD_LABEL = "Đã bán"

# Embedded prices are in hundredths of a dong.
_PRICE_SCALE = 100
_EMBEDDED_PRODUCT_SCHEMA = "struct<title: string, price: bigint, compare_at_price: bigint, variants: array<variant>>"
# Matches up to and including the next brace that is neither escaped nor inside a string.
_NEXT_BRACE_PATTERN = r'(?s)\G(?:[^{}"\\]++|\\.|"(?:[^"\\]++|\\.)*+")*+[{}]'


def extract_embedded_json(payloads: DataFrame, anchor: str = "var meta") -> DataFrame:
    """Extract the JSON object assigned after `anchor` on each page and parse its product fields.

    `status` is 'ok', 'no_anchor', 'unclosed' or 'invalid'. The object is extracted before deduplication to avoid
    shuffling the full HTML.
    """
    json_objects = (
        of_kind(payloads, PAYLOAD_KIND)
        .withColumn(
            "rest",
            regexp_extract(
                null_to_empty("body"), rf"(?sU)\Q{anchor}\E\s*+=\s*+(\{{.*)", 1
            ),
        )
        .withColumns(
            {
                "no_anchor": col("rest") == "",
                "object_text": left("rest", _json_object_length("rest")),
            }
        )
        .select("payload_id", "no_anchor", "object_text")
        .distinct()
    )
    status = (
        when(col("no_anchor"), "no_anchor")
        .when(isnull("object_text"), "unclosed")
        .when(isnull("document"), "invalid")
        .otherwise("ok")
    )
    product = member("document", "$.product", _EMBEDDED_PRODUCT_SCHEMA)
    products = parse_json_document(json_objects, "object_text").withColumn(
        "product", product
    )
    return products.select(
        "payload_id",
        status.alias("status"),
        "object_text",
        "product.title",
        integer_divide(col("product.price"), _PRICE_SCALE).alias("price"),
        integer_divide(col("product.compare_at_price"), _PRICE_SCALE).alias(
            "market_price"
        ),
        array_size("product.variants").alias("num_variants"),
    )


def scan_page_markers(
    payloads: DataFrame,
    markers: Sequence[str] = RATING_MARKERS,
    ignore_case: bool = True,
) -> DataFrame:
    """Count each marker's occurrences in each page's HTML and extract all displayed sold counts as strings."""
    html = null_to_empty("body")
    search_terms = lit(
        [marker.lower() if ignore_case else marker for marker in markers]
    )

    def count_occurrences(marker: Column) -> Column:
        matched_bytes = octet_length("searched") - octet_length(
            replace("searched", marker)
        )
        return integer_divide(matched_bytes, octet_length(marker)).cast("int")

    return (
        of_kind(payloads, PAYLOAD_KIND)
        .withColumn("searched", lower(html) if ignore_case else html)
        .select(
            "payload_id",
            transform(search_terms, count_occurrences).alias("marker_counts"),
            regexp_extract_all(html, lit(rf"(?U){SOLD_LABEL}\s*+([0-9.,]+)")).alias(
                "sold_values"
            ),
        )
        .distinct()
    )


def _json_object_length(column: str) -> Column:
    """Return the length from a string's leading '{' through its matching '}', or null if it is never closed."""

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"] + when(token.endswith("{"), 1).otherwise(-1)
        next_state = struct(
            depth.alias("depth"), (state["length"] + length(token)).alias("length")
        )
        return when(
            (state["depth"] > 0) | (state["length"] == 0), next_state
        ).otherwise(state)

    return aggregate(
        regexp_extract_all(column, lit(_NEXT_BRACE_PATTERN), 0),
        struct(lit(0).alias("depth"), lit(0).alias("length")),
        consume_token,
        lambda state: when(state["depth"] == 0, nullifzero(state["length"])),
    )
