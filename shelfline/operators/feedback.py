"""Archive all customer reviews and comments. Product records keep only the first entries of the latest response."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    date_from_unix_date,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    trunc,
    when,
)

from shelfline.functions.arrays import null_to_empty_array
from shelfline.functions.numbers import mean_half_even, integer_divide
from shelfline.functions.text import tidy
from shelfline.operators.responses import parse_content

_FEEDBACK_SCHEMA = """struct<
    reviews: array<struct<
        content: string, rating: struct<star: int>, user_fullname: string, created_at: bigint, is_bought: boolean,
        answer_rating: string>>,
    comments: array<struct<
        content: string, user: struct<fullname: string>, created_at: bigint, like_count: bigint,
        sub_comments: array<struct<content: string>>>>>"""
_ENTRY_KEY = ("kind", "product_id", "entry.author", "entry.created_at", "entry.content")
_DETAIL_FIELD_TYPES = {"star": "int", "is_bought": "boolean", "like_count": "bigint"}
_SECONDS_PER_DAY = 86_400
_MAX_EPOCH_SECONDS = 253_402_300_799


def parse_feedback_responses(payloads: DataFrame) -> DataFrame:
    """Parse each product review or comment response into `entries`, which is null for malformed responses."""
    feedback_df = payloads.filter(
        col("kind").isin("reviews", "comments") & isnotnull("product_id")
    )
    reviews = transform(array_compact("content.reviews"), _parse_review)
    comments = transform(array_compact("content.comments"), _parse_comment)
    entries = null_to_empty_array(
        when(col("kind") == "reviews", reviews).otherwise(comments)
    )
    return parse_content(feedback_df, "$.data", _FEEDBACK_SCHEMA).select(
        "kind",
        "product_id",
        "payload_id",
        "fetched_at",
        when(isnotnull("content"), entries).alias("entries"),
    )


def build_feedback_archive(responses: DataFrame) -> DataFrame:
    """Deduplicate the entries from `parse_feedback_responses` to their latest version, with first and last seen times.

    Entries are keyed by kind, product, author, creation time and text. Stars, likes and replies may change over time.
    """
    exploded_df = responses.select("*", posexplode("entries").alias("pos", "entry"))
    mutable_fields = [*_DETAIL_FIELD_TYPES, "replies"]
    latest_version = F.max(
        struct(
            "fetched_at",
            "payload_id",
            "pos",
            *(f"entry.{name}" for name in mutable_fields),
        )
    )
    return exploded_df.groupBy(*_ENTRY_KEY).agg(
        *(latest_version[name].alias(name) for name in mutable_fields),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def review_trends(archive: DataFrame) -> DataFrame:
    """Aggregate review count, mean rating and total and unanswered complaints by product and creation month (UTC).

    Only 1 to 5 stars count as a rating, and 1 or 2 as a complaint. The month is null if the creation time is missing
    or outside the years 1970 to 9999.
    """
    epoch_seconds = col("created_at")
    rating = when(col("star").between(1, 5), col("star"))
    epoch_day = when(
        epoch_seconds.between(0, _MAX_EPOCH_SECONDS),
        integer_divide(epoch_seconds, _SECONDS_PER_DAY),
    )
    month = trunc(date_from_unix_date(epoch_day.cast("int")), "month").alias("month")
    return (
        archive.filter(col("kind") == "reviews")
        .groupBy("product_id", month)
        .agg(
            count("*").alias("reviews"),
            mean_half_even(rating).alias("avg_stars"),
            count_if(rating <= 2).alias("complaints"),
            count_if((rating <= 2) & (size("replies") == 0)).alias(
                "unanswered_complaints"
            ),
        )
    )


def _parse_review(sent: Column) -> Column:
    replies = array(sent["answer_rating"])
    return _build_entry(
        sent,
        sent["user_fullname"],
        replies,
        star=sent["rating"]["star"],
        is_bought=sent["is_bought"],
    )


def _parse_comment(sent: Column) -> Column:
    return _build_entry(
        sent,
        sent["user"]["fullname"],
        sent["sub_comments"]["content"],
        like_count=sent["like_count"],
    )


def _build_entry(
    sent: Column, author: Column, replies: Column, **details: Column
) -> Column:
    return struct(
        tidy(author).alias("author"),
        sent["created_at"].alias("created_at"),
        tidy(sent["content"]).alias("content"),
        *(
            lit(details.get(name)).cast(data_type).alias(name)
            for name, data_type in _DETAIL_FIELD_TYPES.items()
        ),
        null_to_empty_array(array_compact(transform(replies, tidy))).alias("replies"),
    )
