"""Jobs that run an end-to-end crawl over stored responses."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from shelfline.operators import discovery, enrichment, feedback
from shelfline.operators.collection_pages import (
    parse_collection_pages,
    unify_variant_products,
)
from shelfline.operators.listings import (
    parse_listing_pages,
    select_new_items,
    unify_listings,
)
from shelfline.operators.responses import of_kind
from shelfline.plans.ingest import EXPORT_FORMATS, write_exports
from shelfline.plans.results import JobResult, finish_job
from shelfline.scaling.joins import skew_safe_join, union_all
from shelfline.scaling.workspace import (
    materialize,
    run_concurrently,
    staged_by,
    staging_folder,
)
from shelfline.shops import COMPARED_SHOPS, SHOP_A, SHOP_B
from shelfline.sources.crawl_logs import CrawlLog
from shelfline.sources.inputs import TableInput, load_payloads
from shelfline.sources.parquet import write_parquet

# Response kinds per shop: the one that lists products, and those used for category discovery and enrichment.
_PAGE_KIND = {SHOP_A: "listing", SHOP_B: "collection_products"}
_OTHER_KINDS = {
    SHOP_A: ("category_tree", "detail", "reviews", "comments"),
    SHOP_B: ("sitemap", "collections"),
}


class _ShopCrawl(NamedTuple):
    """A shop's pages, discovered (key, name) category pairs, requested keys that override them, and record builder."""

    pages: DataFrame
    discovered: DataFrame
    asked_for: Sequence[str]
    make_records: Callable[[DataFrame], DataFrame]


def run_crawl_job(
    spark: SparkSession,
    payloads: TableInput,
    output: str,
    job: str = "full",
    shops: Sequence[str] = COMPARED_SHOPS,
    categories: Sequence[str] = (),
    collections: Sequence[str] = (),
    max_pages: int | None = None,
    max_products: int | None = None,
    reviews: int = enrichment.MAX_PREVIEW_ENTRIES,
    comments: int = enrichment.MAX_PREVIEW_ENTRIES,
) -> JobResult:
    """Discover each shop's categories, append their new products to the crawl log, and export each shop's records.

    `categories` and `collections` override the discovered ones. `max_pages` and `max_products` apply per category and
    run. Each shop's log is named `<shop>_<job>`, and its exports go under `exports`. Rerun an interrupted job to resume.

    Payloads are scanned once and staged by kind, so each step reads only the responses it parses.
    """
    if not shops or not set(shops) <= set(COMPARED_SHOPS):
        raise ValueError(
            f"expected one or more of {COMPARED_SHOPS}, but got {list(shops)}"
        )
    kinds = [kind for shop in shops for kind in (_PAGE_KIND[shop], *_OTHER_KINDS[shop])]

    def build_shop_crawl(shop: str, responses: DataFrame) -> _ShopCrawl:
        if shop == SHOP_B:
            handles = discovery.discover_collections(responses).select(
                "handle", "collection_name"
            )
            return _ShopCrawl(
                parse_collection_pages(responses, keep_copies=True),
                handles,
                collections,
                unify_variant_products,
            )
        category_names = discovery.discover_categories(responses).select(
            "category_key", "category_name"
        )
        enrich_records = partial(
            enrichment.enrich, payloads=responses, reviews=reviews, comments=comments
        )
        pages = parse_listing_pages(responses, keep_copies=True)
        return _ShopCrawl(
            pages,
            category_names,
            categories,
            lambda items: enrich_records(unify_listings(items, SHOP_A)),
        )

    def crawl_shop(shop: str, responses: DataFrame) -> JobResult:
        shop_crawl = build_shop_crawl(shop, responses)
        log = CrawlLog(spark, output, f"{shop}_{job}")
        logged = log.logged_so_far()
        with staging_folder(spark) as staging:
            category_names = materialize(
                shop_crawl.discovered.toDF("category_key", "discovered_name"), staging
            )
            pages = materialize(
                _flag_selected_pages(
                    shop_crawl, category_names, of_kind(responses, _PAGE_KIND[shop])
                ),
                staging,
            )
            items = select_new_items(
                pages.filter("chosen"), shop, logged, max_pages, max_products
            )
            added_count = log.append(
                _with_discovered_names(
                    materialize(shop_crawl.make_records(items), staging), category_names
                )
            )
            skipped_counts = _count_skipped_pages(pages)
        records = log.read()
        write_exports(records, f"{output}/exports/{shop}_{job}", EXPORT_FORMATS)
        stored_count = added_count if logged is None else added_count + logged.count()
        return JobResult(
            records,
            {
                "added_products": added_count,
                "stored_products": stored_count,
                **skipped_counts,
            },
        )

    with staged_by(load_payloads(spark, payloads), "kind", kinds) as staged_payloads:
        results = run_concurrently(
            spark, {shop: partial(crawl_shop, shop, staged_payloads) for shop in shops}
        )
    summaries = {shop: result.summary for shop, result in results.items()}
    return finish_job(
        union_all(result.rows for result in results.values()),
        output,
        job=job,
        **summaries,
    )


def collect_feedback(
    spark: SparkSession, payloads: TableInput, output: str
) -> JobResult:
    """Overwrite `archive` with all stored reviews and comments, deduplicated and untruncated."""
    with staging_folder(spark) as staging:
        responses = materialize(
            feedback.parse_feedback_responses(load_payloads(spark, payloads)), staging
        )
        archive = write_parquet(
            feedback.build_feedback_archive(responses), f"{output}/archive"
        )
        unreadable_count = (
            responses.filter(isnull("entries")).select("payload_id").distinct().count()
        )
    return finish_job(
        archive, output, entries=archive.count(), unreadable_responses=unreadable_count
    )


def _flag_selected_pages(
    shop_crawl: _ShopCrawl, category_names: DataFrame, raw_pages: DataFrame
) -> DataFrame:
    """Flag pages in the selected categories. Skew is measured on `raw_pages` to avoid parsing the pages twice."""
    if shop_crawl.asked_for:
        return shop_crawl.pages.withColumn(
            "chosen", col("category_key").isin(*shop_crawl.asked_for)
        ).fillna({"chosen": False})
    discovered_keys = category_names.select("category_key", lit(True).alias("chosen"))
    page_counts = raw_pages.groupBy("category_key").count()
    return skew_safe_join(
        shop_crawl.pages, discovered_keys, ["category_key"], counts=page_counts
    ).fillna({"chosen": False})


def _with_discovered_names(records: DataFrame, category_names: DataFrame) -> DataFrame:
    lookup = category_names.toDF("crawl_category_key", "crawl_category_name")
    return skew_safe_join(
        records.drop("crawl_category_name"), lookup, ["crawl_category_key"]
    )


def _count_skipped_pages(pages: DataFrame) -> dict[str, int]:
    distinct_pages = pages.select(
        "payload_id", "chosen", isnull("content").alias("unreadable")
    ).distinct()
    unreadable_count = count_if(col("chosen") & col("unreadable")).alias(
        "unreadable_responses"
    )
    return (
        distinct_pages.agg(
            unreadable_count, count_if(~col("chosen")).alias("pages_outside_categories")
        )
        .first()
        .asDict()
    )
