"""Enrich the first shop's product listings with their detail, review and comment responses.

Each kind of response is first deduplicated to one row per product, so the joins to the products are one-to-one no
matter how often a product was fetched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    get,
    isnotnull,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfline.functions.arrays import (
    count_of,
    find_first,
    find_last,
    null_to_empty_array,
)
from shelfline.functions.documents import amount
from shelfline.functions.text import category_path, truncate_text, tidy
from shelfline.functions.urls import to_absolute_urls
from shelfline.operators.responses import get_latest_per_product

# Limits on the number of reviews and comments per record, and on the length of each text and reply.
MAX_PREVIEW_ENTRIES = 5
MAX_TEXT_CHARS = 500
MAX_REPLY_CHARS = 300

_DETAIL_SCHEMA = """struct<blocks: array<struct<type: string, common_data: struct<
    gallery: array<struct<image: string>>, comment: struct<total: bigint>,
    rating: struct<average: double, total: bigint>, price_detail: struct<coupons: string, final_price: variant>,
    category_list: array<struct<id: bigint, name: string, level: int, url: string>>,
    announce: struct<number: string>, quantity: variant>>>>"""
_REVIEWS_SCHEMA = """struct<
    total: bigint,
    rating: struct<stars: array<struct<star: int, count: bigint>>, filter: array<struct<key: string, count: bigint>>>,
    reviews: array<struct<
        content: string, rating: struct<star: int>, user_fullname: string, created_at: bigint, is_bought: boolean,
        images: array<string>, answer_rating: string>>>"""
_COMMENTS_SCHEMA = """struct<
    meta_data: struct<comments_total: bigint>,
    comments: array<struct<
        content: string, user: struct<fullname: string>, created_at: bigint, like_count: bigint,
        sub_comments: array<struct<content: string>>>>>"""


def get_latest_details(payloads: DataFrame) -> DataFrame:
    """Extract images, counts, coupon, breadcrumb and notice number from each product's latest detail response."""
    common_data = find_first(
        "content.blocks", lambda block: block["type"] == "CommonInfo"
    )["common_data"]
    latest_df = get_latest_per_product(payloads, "detail", _DETAIL_SCHEMA).withColumn(
        "info", common_data
    )
    return latest_df.select(
        "product_id",
        "payload_id",
        to_absolute_urls(col("info.gallery.image")).alias("images"),
        col("info.comment.total").alias("comment_count"),
        col("info.rating.average").alias("rating_average"),
        col("info.rating.total").alias("review_count"),
        tidy("info.price_detail.coupons").alias("voucher_text"),
        tidy("info.announce.number").alias("announce_number"),
        amount(col("info.price_detail.final_price")).alias("final_price"),
        amount(col("info.quantity")).alias("stock_quantity"),
        category_path(col("info.category_list.name")).alias("category_path"),
        null_to_empty_array("info.category_list").alias("category_breadcrumb"),
    )


def latest_reviews(payloads: DataFrame, shown: int = MAX_PREVIEW_ENTRIES) -> DataFrame:
    """Extract counts, descending star breakdown and the first `shown` reviews from each product's latest response."""
    filters = col("content.rating.filter")
    stars = col("content.rating.stars")
    all_reviews_filter = find_first(
        filters,
        lambda entry: (entry["key"] == "filter_all") & isnotnull(entry["count"]),
    )
    has_image_filter = find_last(
        filters, lambda entry: entry["key"] == "filter_has_image"
    )

    def build_star_count(star: Column) -> Column:
        last_count = find_last(stars, lambda entry: entry["star"] == star)["count"]
        return struct(star.alias("star"), zeroifnull(last_count).alias("count"))

    distinct_stars = sort_array(array_distinct(array_compact(stars["star"])), asc=False)
    return get_latest_per_product(payloads, "reviews", _REVIEWS_SCHEMA).select(
        "product_id",
        "payload_id",
        col("content.total").alias("review_total"),
        all_reviews_filter["count"].alias("filter_all_count"),
        has_image_filter["count"].alias("comment_with_image_count"),
        null_to_empty_array(transform(distinct_stars, build_star_count)).alias(
            "star_breakdown"
        ),
        null_to_empty_array(
            transform(F.slice("content.reviews", 1, shown), _parse_review)
        ).alias("reviews"),
    )


def get_latest_comments(
    payloads: DataFrame, shown: int = MAX_PREVIEW_ENTRIES
) -> DataFrame:
    """Extract the count and the first `shown` comments, with replies, from each product's latest comment response."""
    return get_latest_per_product(payloads, "comments", _COMMENTS_SCHEMA).select(
        "product_id",
        "payload_id",
        col("content.meta_data.comments_total").alias("comment_count"),
        null_to_empty_array(
            transform(F.slice("content.comments", 1, shown), _parse_comment)
        ).alias("comments"),
    )


def enrich(
    records: DataFrame,
    payloads: DataFrame,
    with_detail: bool = True,
    with_reviews: bool = True,
    reviews: int = MAX_PREVIEW_ENTRIES,
    comments: int = MAX_PREVIEW_ENTRIES,
) -> DataFrame:
    """Enrich records with detail, review and comment responses. `reviews` and `comments` limit the entries kept."""
    if with_detail:
        records = enrich_detail(records, get_latest_details(payloads))
    if with_reviews:
        records = enrich_reviews(records, latest_reviews(payloads, reviews))
        records = enrich_comments(records, get_latest_comments(payloads, comments))
    return records


def enrich_detail(records: DataFrame, details: DataFrame) -> DataFrame:
    """Overwrite the gallery, counts, coupon and breadcrumb. Fill image, price, path and stock only where null."""
    overwrite_columns = (
        "comment_count",
        "rating_average",
        "review_count",
        "voucher_text",
        "announce_number",
    )
    return _merge(
        records,
        details,
        replace=(*overwrite_columns, "category_breadcrumb"),
        images=when(count_of("found.images") > 0, col("found.images")).otherwise(
            col("images")
        ),
        image=coalesce("image", get("found.images", 0)),
        price=coalesce("price", "found.final_price"),
        category_path=coalesce("category_path", "found.category_path"),
        stock_quantity=coalesce("stock_quantity", "found.stock_quantity"),
    )


def enrich_reviews(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add stars and reviews. The response's total overwrites the review count; its filter count only fills nulls."""
    return _merge(
        records,
        reviews,
        replace=("star_breakdown", "comment_with_image_count", "reviews"),
        review_count=coalesce(
            "found.review_total", "review_count", "found.filter_all_count"
        ),
    )


def enrich_comments(records: DataFrame, comments: DataFrame) -> DataFrame:
    """Add comments. The response's total overwrites the comment count."""
    return _merge(records, comments, replace=("comment_count", "comments"))


def _merge(
    records: DataFrame,
    updates_df: DataFrame,
    replace: tuple[str, ...],
    **merge_exprs: Column,
) -> DataFrame:
    """Left join the updates as the struct `found` and overwrite the `replace` columns with its non-null values."""
    lookup_df = updates_df.select(
        col("product_id").alias("found_id"), struct("*").alias("found")
    )
    joined_df = records.join(lookup_df, col("product_id") == col("found_id"), "left")
    overwrite_exprs = {name: coalesce(f"found.{name}", name) for name in replace}
    return joined_df.withColumns(overwrite_exprs | merge_exprs).drop(
        "found_id", "found"
    )


def _parse_review(sent: Column) -> Column:
    return struct(
        truncate_text(sent["content"], MAX_TEXT_CHARS).alias("content"),
        sent["rating"]["star"].alias("star"),
        tidy(sent["user_fullname"]).alias("user"),
        sent["created_at"].alias("created_at"),
        (count_of(sent["images"]) > 0).alias("has_image"),
        sent["is_bought"].alias("is_bought"),
        to_absolute_urls(sent["images"]).alias("images"),
        truncate_text(sent["answer_rating"], MAX_REPLY_CHARS).alias("reply"),
    )


def _parse_comment(sent: Column) -> Column:
    replies = transform(
        sent["sub_comments"]["content"],
        lambda reply: truncate_text(reply, MAX_REPLY_CHARS),
    )
    return struct(
        truncate_text(sent["content"], MAX_TEXT_CHARS).alias("content"),
        tidy(sent["user"]["fullname"]).alias("user"),
        sent["created_at"].alias("created_at"),
        sent["like_count"].alias("like_count"),
        null_to_empty_array(array_compact(replies)).alias("replies"),
    )
