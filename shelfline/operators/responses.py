"""Filter and parse stored shop responses, many of which are duplicated, truncated or not JSON."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, posexplode

from shelfline.functions.documents import member, parse_json_strict
from shelfline.scaling.ordering import first_per_key
from shelfline.scaling.workspace import with_pushdown_barrier

CRAWL_ORDER = ("payload_id", "pos")


def of_kind(payloads: DataFrame, kind: str) -> DataFrame:
    """Filter payloads by kind without deduplicating. Use when duplicates cannot affect the result."""
    return payloads.filter(col("kind") == kind)


def distinct_of_kind(payloads: DataFrame, kind: str) -> DataFrame:
    """Filter payloads by kind and deduplicate on `payload_id`."""
    return of_kind(payloads, kind).dropDuplicates(["payload_id"])


def parse_json_document(df: DataFrame, text_column: str = "body") -> DataFrame:
    """Parse `text_column` into a `document` column, which is null unless the entire text is valid JSON.

    For duplicate keys the last value is used, provided the session is configured with `allow_duplicate_json_keys`.
    """
    return with_pushdown_barrier(df, document=parse_json_strict(text_column))


def parse_content(payloads: DataFrame, path: str, schema: str) -> DataFrame:
    """Replace `body` with `content`: the value at `path`, or null on malformed JSON or a schema mismatch."""
    return with_pushdown_barrier(
        parse_json_document(payloads), content=member("document", path, schema)
    ).drop("body", "document")


def get_latest_per_product(payloads: DataFrame, kind: str, schema: str) -> DataFrame:
    """Return each product's latest valid response of the given kind, with its `data` object as `content`."""
    product_payloads = of_kind(payloads, kind).dropna(subset="product_id")
    valid_payloads = parse_content(product_payloads, "$.data", schema).dropna(
        subset="content"
    )
    return first_per_key(
        valid_payloads, ["product_id"], [desc("fetched_at"), desc("payload_id")]
    )


def dedupe_page_items(pages: DataFrame) -> DataFrame:
    """Explode pages and keep the first item per id in crawl order. This also removes items from duplicate pages."""
    return first_per_key(explode_page_items(pages), ["item.id"], CRAWL_ORDER)


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode each page's `content` array into one row per `item`, with its index as `pos`."""
    return pages.select("*", posexplode("content").alias("pos", "item")).drop("content")
