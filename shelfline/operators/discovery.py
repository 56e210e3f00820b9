"""Discover crawl targets: the first shop's categories, and the second shop's collections and sitemap links."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from shelfline.functions import urls
from shelfline.functions.arrays import null_to_empty_array
from shelfline.functions.text import empty_to_null
from shelfline.operators.responses import of_kind, explode_page_items, parse_content
from shelfline.scaling.graph import shortest_paths
from shelfline.scaling.workspace import with_pushdown_barrier

# Collections that the shop uses internally and that do not represent a product range.
TECHNICAL_COLLECTIONS = ("all", "frontpage", "test", "test-nhom-qua-tang")

SITEMAP_LINK_PATTERNS = {
    "url": r"<loc>([^\n]*?)</loc>",
    "product": urls.PRODUCT_LINK_PATTERN,
    "collection": urls.COLLECTION_LINK_PATTERN,
}

_CATEGORY_FIELDS = "name: string, url: string, path: string"
_CATEGORY_TREE_SCHEMA = (
    f"array<struct<{_CATEGORY_FIELDS}, subCateItem: array<struct<{_CATEGORY_FIELDS}>>>>"
)
_COLLECTIONS_SCHEMA = "array<struct<id: bigint, handle: string, title: string>>"


def discover_categories(payloads: DataFrame) -> DataFrame:
    """Return every category requested (a seed) or listed in a category tree response, with its first non-empty name."""

    def build_category(key: Column, name: Column, is_seed: bool) -> Column:
        return struct(
            key.alias("category_key"),
            empty_to_null(name).alias("name"),
            lit(is_seed).alias("is_seed"),
        )

    def parse_node(node: Column) -> Column:
        return build_category(_key(node), node["name"], is_seed=False)

    def flatten_node(node: Column) -> Column:
        return concat(
            array(parse_node(node)),
            null_to_empty_array(transform(node["subCateItem"], parse_node)),
        )

    seed = build_category(col("category_key"), lit(""), is_seed=True)
    ordered_categories = concat(
        array(seed), null_to_empty_array(flatten(transform("content", flatten_node)))
    )
    exploded_df = _parse_category_trees(payloads).select(
        "payload_id", posexplode(ordered_categories).alias("pos", "item")
    )
    name_sort_key = when(isnotnull("item.name"), struct("payload_id", "pos"))
    categories_df = (
        exploded_df.filter(col("item.category_key") != "")
        .groupBy("item.category_key")
        .agg(
            min_by("item.name", name_sort_key).alias("category_name"),
            bool_or("item.is_seed").alias("is_seed"),
        )
    )
    category_id = urls.category_id("category_key").alias("category_id")
    return categories_df.select("category_key", category_id, "category_name", "is_seed")


def find_category_ancestors(payloads: DataFrame) -> DataFrame:
    """Return each (category, ancestor) pair with its shortest distance. Multiple parents and cycles are allowed."""
    parents_df = explode_page_items(_parse_category_trees(payloads))
    edges_df = parents_df.select("item", explode("item.subCateItem").alias("child"))
    paths_df = shortest_paths(
        with_pushdown_barrier(edges_df, start=_key(col("item")), end=_key(col("child")))
    )
    return paths_df.withColumnsRenamed({"start": "ancestor_key", "end": "category_key"})


def discover_collections(
    payloads: DataFrame, excluded_handles: Sequence[str] = TECHNICAL_COLLECTIONS
) -> DataFrame:
    """Return the collections linked from sitemaps, each with its latest id and title.

    Falls back to the shop's own collection list if no sitemap links to a collection.
    """
    linked_df = of_kind(payloads, "sitemap").select(
        explode(_extract_links(urls.COLLECTION_LINK_PATTERN)).alias("handle")
    )
    listed_df = explode_page_items(
        parse_content(
            of_kind(payloads, "collections"), "$.collections", _COLLECTIONS_SCHEMA
        )
    ).select(
        "item.handle",
        struct("payload_id", "pos", "item.id", "item.title").alias("entry"),
    )
    handles_df = (
        linked_df.unionByName(listed_df, allowMissingColumns=True)
        .filter(~col("handle").isin("", *excluded_handles))
        .groupBy("handle")
        .agg(F.max("entry").alias("entry"), bool_or(isnull("entry")).alias("is_linked"))
    )
    return handles_df.filter(col("is_linked") | ~linked_df.exists()).select(
        "handle",
        col("entry.id").alias("collection_id"),
        coalesce(empty_to_null("entry.title"), "handle").alias("collection_name"),
    )


def extract_sitemap_links(
    payloads: DataFrame, patterns: Mapping[str, str] = SITEMAP_LINK_PATTERNS
) -> DataFrame:
    """Extract the distinct links of each kind from stored sitemaps, with their counts and first occurrence.

    Links are matched by regex, so they can still be extracted from a truncated sitemap.
    """
    links_by_kind = array(
        *(
            struct(lit(kind), _extract_links(pattern))
            for kind, pattern in patterns.items()
        )
    )
    link_arrays_df = of_kind(payloads, "sitemap").select(
        "payload_id", inline(links_by_kind).alias("link_kind", "content")
    )
    first_occurrence = F.min(struct("payload_id", "pos"))
    return (
        explode_page_items(link_arrays_df.dropDuplicates(["payload_id", "link_kind"]))
        .groupBy("link_kind", col("item").alias("link"))
        .agg(
            count("*").alias("mentions"),
            count_distinct("payload_id").alias("sitemaps"),
            first_occurrence["payload_id"].alias("first_payload_id"),
            first_occurrence["pos"].alias("first_pos"),
        )
    )


def _parse_category_trees(payloads: DataFrame) -> DataFrame:
    return parse_content(
        of_kind(payloads, "category_tree"),
        "$.data.categoryLeft.subCate",
        _CATEGORY_TREE_SCHEMA,
    )


def _key(node: Column) -> Column:
    return coalesce(urls.category_key(node["url"]), urls.category_key(node["path"]))


def _extract_links(pattern: str) -> Column:
    return regexp_extract_all("body", lit(pattern))
