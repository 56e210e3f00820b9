"""Query tests with hand-computed expected results, covering nulls, ties and rounding edge cases."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shelfline.queries.registry import all_queries
from shelfline.schemas import DIMENSIONS
from tests.building import make_payload, write_tables
from tests.comparing import assert_same_rows, collect_sorted_tuples


def table(
    columns: str, *rows: tuple, numbered_by: str = "id", **defaults: object
) -> list[dict]:
    return [
        {numbered_by: n, **defaults, **dict(zip(columns.split(), row, strict=True))}
        for n, row in enumerate(rows, 1)
    ]


def listing(
    payload_id: int,
    category: str | None,
    *products: dict,
    page: int = 1,
    total: int | None = None,
) -> dict:
    body = {
        "data": {"meta_data": {"products_total": total}, "products": list(products)}
    }
    return make_payload(payload_id, "listing", body, category_key=category, page=page)


def make_category_tree_payload(
    payload_id: int, *entries: dict, seed: str | None = None
) -> dict:
    body = {"data": {"categoryLeft": {"subCate": list(entries)}}}
    return make_payload(payload_id, "category_tree", body, category_key=seed)


def entry(key: str, *children: dict, name: str | None = None) -> dict:
    return {"url": f"/danh-muc/{key}.html", "name": name, "subCateItem": list(children)}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts its rows, optionally filtered by `where`."""

    def assert_query_result(
        name: str, expected: list[tuple], where: str = "true", **tables: list[dict]
    ) -> None:
        result_df = all_queries()[name](spark, write_tables(tmp_path, **tables))
        assert_same_rows(collect_sorted_tuples(result_df.filter(where)), expected)

    return assert_query_result


def test_brand_price_compare(check):
    flat_products = table(
        "source_name brand_name price sold_count",
        *[("shop_a", "Lụa", 0, 1)] * 7,
        (" SHOP_A", " Lụa ", 1, 1),
        ("shop_b", "Lụa", 3, 2),
        ("shop_b", "Lụa", 900, None),
        ("shop_b", "lụa", 5, 1),
        *((shop, "No Brand", 5, 1) for shop in ("shop_a", "shop_b")),
    )
    check("brand_price_compare", [("Lụa", 0.12, 3.0, 10)], flat_products=flat_products)


def test_category_price(check):
    rows = [
        *[("Môi", 0, 0)] * 7,
        ("\xa0Môi", 3, -1),
        ("Môi", 900, None),
        (" ", 1, 1),
        (None, 1, 1),
    ]
    check(
        "category_price",
        [("Môi", 0.38, -0.12)],
        flat_products=table("category_name price market_price", *rows),
    )


def test_discount_bucket(check):
    rows = [
        (-5.0, -2),
        (10.0, -3),
        (10.01, 2),
        (20.0, 3),
        (50.0, None),
        (math.nan, 4),
        (None, 7),
    ]
    expected = [
        ("00-10%", -2, 2),
        ("11-20%", 3, 2),
        ("31-50%", None, 1),
        ("tren-50%", 4, 1),
        (None, 7, 1),
    ]
    flat_products = table("discount_percent sold_count", *rows, source_name="shop_a")
    check(
        "discount_bucket",
        [("shop_a", *row) for row in expected],
        flat_products=flat_products,
    )


def test_image_impact(check):
    rows = [
        (99_999, 1, 1),
        (100_000, 1, 1),
        (300_000, 1, 0),
        (200_000, 1, 1),
        (1_000_001, 0, 5),
        (5, None, 5),
    ]
    expected = [("<100k", 1, 1, 1.0), ("100k-300k", 1, 3, 0.67), (">1M", 0, 1, 5.0)]
    check(
        "image_impact",
        expected,
        flat_products=table("price num_images sold_count", *rows),
    )


def test_inventory_capital(check):
    rows = [
        ("Lụa", 2**62, 4),
        ("Lụa", 10, -1),
        ("Lụa", None, 9),
        ("Lụa ", 1, 1),
        (None, 2, 3),
    ]
    expected = [(None, "Lụa", 3, 2**64 - 10), (None, "Lụa ", 1, 1), (None, None, 3, 6)]
    flat_products = table("brand_name price stock_quantity", *rows)
    check(
        "inventory_capital",
        [(*row[:3], Decimal(row[3])) for row in expected],
        flat_products=flat_products,
    )


def test_brand_revenue(check):
    rows = [
        ("Lụa", 2**62, 2, 10.0),
        ("Lụa", 5, -1, None),
        ("Lụa", 1, 0, 15.0),
        ("Lụa", 1, None, 99.0),
    ]
    rows.append((None, 2, 3, None))
    expected = [("Lụa", Decimal(2**63 - 5), 12.5), (None, Decimal(6), None)]
    check(
        "brand_revenue",
        expected,
        flat_products=table("brand_name price sold_count discount_percent", *rows),
    )


def test_top_out_of_stock(check):
    flat_products = table(
        "stock_quantity sold_count",
        (0, None),
        (-1, 99),
        (None, 99),
        *[(0, 5)] * 10,
        (0, 6),
    )
    ranking = [(1, 14, 6), *((rank, rank + 2, 5) for rank in range(2, 11))]
    expected = [
        (rank, product_id, None, None, None, sold) for rank, product_id, sold in ranking
    ]
    check(
        "top_out_of_stock", expected, flat_products=flat_products + flat_products[-1:]
    )


def test_cross_shop_prices(check):
    flat_products = table(
        "source_name name price",
        ("shop_a", "Son Đỏ!", 50),
        ("shop_a", "son-do", 1),
        ("shop_b", "SON  DO", 40),
        ("shop_b", "Son đỏ", 90),
        *(
            (shop, name, 7)
            for shop in ("shop_a", "shop_b")
            for name in ("Kem", "!", None)
        ),
    )
    expected = [("son-do", 1, 2, 50, 40, 10, "shop_b"), ("kem", 1, 1, 7, 7, 0, "same")]
    check(
        "cross_shop_prices", expected, flat_products=flat_products + flat_products[:1]
    )


def test_search_products(check):
    products = table(
        "name price brand_id", ("Kem dưỡng (50ml)", 1990, 1), ("Kem duong", None, 2)
    )
    expected = [
        (1, 1, products[0]["name"]),
        (2, 1, "Mây, LTD"),
        (3, 1, "1990"),
        (4, 1, products[0]["name"]),
    ]
    brands = table("brand_name", ("Mây, LTD",))
    check(
        "search_products",
        [*expected, (5, 1, None), (5, 2, None)],
        products=products,
        brands=brands,
    )


def test_catalog_changes(check):
    dimension_names = {
        "source_name": "shop_a",
        "category_name": "Môi",
        "brand_name": "Lụa",
    }
    old_rows = (
        ("a", 5, "2026-01-02"),
        ("a", 1, "bad"),
        ("b", None, None),
        ("c", 1, None),
    )
    old_products = table("name price scraped_at", *old_rows, **dimension_names)
    foreign_keys = dict.fromkeys(("source_id", "category_id", "brand_id"), 1)
    new_rows = ("a", None, None), ("a", 5, None), ("b", 2, 1), ("d", 3, 1), (None, 1, 1)
    new_products = table("name price sold_count", *new_rows, **foreign_keys)
    dimensions = {
        dim.table: table(dim.name, (dimension_names[dim.name],)) for dim in DIMENSIONS
    }
    expected = [
        ("shop_a", "a", "unchanged", [], 1, 2, 5, 5),
        ("shop_a", "b", "changed", ["price", "sold_count"], 3, 3, None, 2),
        ("shop_a", "c", "removed", [], 4, None, 1, None),
        ("shop_a", "d", "added", [], None, 4, None, 3),
    ]
    check(
        "catalog_changes",
        expected,
        flat_products=old_products,
        products=new_products,
        **dimensions,
    )


def test_price_history(check):
    rows = [
        ("2026-03-03", 5),
        ("2026-03-01", 5),
        ("2026-03-02T07:00+07:00", 5),
        ("2026-03-02", 0),
        ("soon", 9),
    ]
    march_1, march_2, march_3 = (datetime(2026, 3, day) for day in (1, 2, 3))
    periods = [
        (1, 5, None, march_1, march_2, 2),
        (2, 0, 5, march_2, march_3, 1),
        (3, 5, 0, march_3, None, 1),
    ]
    sightings = table(
        "scraped_at price", *rows, numbered_by="seq", source="shop_a", product_id="7"
    )
    check(
        "price_history",
        [("shop_a", "7", *period) for period in periods],
        sightings=sightings,
    )


def test_sales_velocity(check):
    sightings = table(
        "product_id scraped_at sold_count stock_quantity",
        ("1", "2026-03-01T12:00", 30, 100),
        ("1", "2026-03-01", 10, 1),
        ("1", "2026-03-09", -1, 1),
        ("2", "2026-03-01", 9, 5),
        ("2", "2026-03-01", 7, 99_999_999),
        numbered_by="seq",
        source="shop_a",
    )
    start = datetime(2026, 3, 1)
    noon = datetime(2026, 3, 1, 12)
    expected = [
        ("shop_a", "1", start, noon, 20, 40.0, 100, 2.5),
        ("shop_a", "2", start, start, -2, None, 0, None),
    ]
    check("sales_velocity", expected, sightings=sightings)


def test_weekly_price_index(check):
    raw_catalog = table(
        "name price scraped_at",
        ("a", "100", "2026-03-09T06:59+07:00"),
        ("b", "100", "2026-03-02"),
        ("c", "100", "2026-03-02"),
        ("a", "800", "2026-03-09"),
        ("b", "50", "2026-03-15"),
        ("b", "70", "2026-03-14"),
        ("c", "1001", "2026-03-09"),
        ("a", "5", "2026-03-23"),
        numbered_by="row_no",
        source="shop_a",
    )
    weeks = [
        (2, 3, 0, 0, 0, None, 100.0),
        (9, 3, 2, 1, 1, 2.0, 200.0),
        (23, 1, 0, 0, 0, None, 200.0),
    ]
    expected = [
        ("shop_a", "Khác", date(2026, 3, day), *metrics) for day, *metrics in weeks
    ]
    check("weekly_price_index", expected, raw_catalog=raw_catalog)


def test_check_expected_values(check):
    sightings = table(
        "price sold_count",
        (50, 10),
        (60, 99),
        numbered_by="seq",
        source="shop_a",
        product_id="7",
    )
    rows = [("7", "50", "70", "15"), ("7", "5.0", None, "16"), (" 7", "50", None, None)]
    raw_catalog = table(
        "product_id price market_price sold_count",
        *rows,
        numbered_by="row_no",
        source="shop_a",
    )
    expected = [
        (1, "price", "shop_a", "7", 50, 50, "ok"),
        (1, "market_price", "shop_a", "7", 70, None, "wrong"),
        (1, "sold_count", "shop_a", "7", 15, 10, "ok"),
        (2, "sold_count", "shop_a", "7", 16, 10, "wrong"),
        (3, "price", "shop_a", " 7", 50, None, "not_found"),
    ]
    check(
        "check_expected_values", expected, sightings=sightings, raw_catalog=raw_catalog
    )


def test_field_coverage(check):
    rows = [("1", "", []), ("1", "Son", None), (None, None, [{"content": None}])]
    sightings = table(
        "product_id name comments", *rows, numbered_by="seq", dataset="log"
    )
    expected = [
        ("log", "name", 3, 2, 2, 66),
        ("log", "comments", 3, 2, 1, 33),
        ("log", "price", 3, 2, 0, 0),
    ]
    check(
        "field_coverage",
        expected,
        "field in ('name', 'comments', 'price')",
        sightings=sightings,
    )


def test_crawl_completeness(check):
    payloads = [
        listing(1, "a", {"id": 7}, total=400),
        *[listing(2, "a", {"id": "7"}, {"id": 8}, {}, page=3, total=121)] * 2,
        *[make_payload(3, "listing", '{"data": {"prod', category_key="a", page=2)] * 2,
        listing(4, None),
        listing(5, "b", total=99_999_999_999),
    ]
    expected = [
        ("a", 121, 4, [2, 4], 1, 2),
        (None, 0, 1, [], 0, 0),
        ("b", 99_999_999_999, None, None, 0, 0),
    ]
    check("crawl_completeness", expected, payloads=payloads)


def test_crawl_completeness_lists_ten_million_missing_pages(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, payloads=[listing(1, "a", page=2, total=400_000_041)]
    )
    pages = (
        all_queries()["crawl_completeness"](spark, input_dir)
        .toArrow()["missing_pages"][0]
        .values
    )
    assert (len(pages), pages[:2].to_pylist(), pages[-1].as_py()) == (
        10_000_001,
        [1, 3],
        10_000_002,
    )


def test_billions_of_missing_pages_are_reported_only_as_ranges(check):
    payloads = [
        listing(page, "a", page=page, total=80_000_000_001) for page in (-1, 2, 3, 5)
    ]
    payloads += [
        listing(6, "b", page=7, total=2**63 - 1),
        listing(7, None, page=9, total=80),
        listing(8, "c"),
    ]
    ranges = [
        ("a", 1, 1),
        ("a", 4, 4),
        ("a", 6, 2_000_000_001),
        ("b", 1, 6),
        ("b", 8, 2**63 // 40 + 1),
        (None, 1, 2),
    ]
    check("missing_page_ranges", ranges, payloads=payloads)
    check(
        "crawl_completeness",
        [("a", 80_000_000_001, 2_000_000_001, None, 0, 0)],
        payloads=payloads[:4],
    )


def test_review_trends(check):
    def make_review(
        author: str, created_at: int | None, star: int, answer: str = " "
    ) -> dict:
        return {
            "user_fullname": author,
            "created_at": created_at,
            "rating": {"star": star},
            "answer_rating": answer,
        }

    march_start = 1_772_323_200
    reviews = [
        make_review("a", march_start - 1, 1),
        make_review("b", march_start, 2, "sorry"),
        make_review("c", march_start, 1),
        make_review("d", march_start, 5),
    ]
    reviews += [
        make_review("e", march_start, 0),
        make_review("f", None, 9),
        make_review("g", 10**18, 0),
    ]
    payloads = [
        make_payload(
            payload_id, "reviews", {"data": {"reviews": reviews}}, product_id="7"
        )
        for payload_id in (1, 2)
    ]
    expected = [
        (date(2026, 2, 1), 1, 1.0, 1, 1),
        (date(2026, 3, 1), 4, 2.67, 2, 1),
        (None, 2, None, 0, 0),
    ]
    check("review_trends", [("7", *row) for row in expected], payloads=payloads)


def test_cap_per_category(check):
    second_page = listing(
        1, "a", *({"id": product_id} for product_id in range(40)), page=2
    )
    payloads = [
        second_page,
        second_page,
        listing(2, "a", {"id": 0}, {"id": 1}, {}),
        listing(3, "b", {"id": 1}, page=3),
    ]
    existing_sightings = table(
        "product_id",
        ("0",),
        (None,),
        numbered_by="seq",
        dataset="shop_a_full",
        source="shop_a",
    )
    expected = [
        ("a", 1, 1, 2, 1, "1"),
        *(("a", pos + 1, 2, 1, pos, str(pos)) for pos in range(1, 25)),
    ]
    check("cap_per_category", expected, payloads=payloads, sightings=existing_sightings)


def test_discover_categories(check):
    entry_without_url = {
        "name": "no link",
        "subCateItem": [entry("son-c2", name=""), entry("son-c2", name="Son")],
    }
    payloads = [
        make_category_tree_payload(2, entry("son-c2", name="Later"), seed="top"),
        make_category_tree_payload(1, entry_without_url),
        make_payload(3, "category_tree", None),
    ]
    check(
        "discover_categories",
        [("son-c2", 2, "Son", False), ("top", None, None, True)],
        payloads=payloads,
    )


def test_category_rollup(check):
    hierarchy = make_category_tree_payload(
        1,
        entry("a-c1", entry("b-c2"), entry("c-c3"), entry("d-c4")),
        entry("b-c2", entry("a-c1")),
    )
    older = {"id": 1, "price": 9, "bought_count": 9}
    newer = {"id": "1", "price": 10, "bought_count": 2, "quantity": 0}
    payloads = [
        hierarchy,
        listing(2, "b-c2", older, {"id": 2, "bought_count": -1}),
        listing(3, "c-c3", newer, {}),
    ]
    totals = [
        ("a-c1", 0, 2, 1, 20, 1),
        ("b-c2", 2, 2, 1, 20, 1),
        ("c-c3", 1, 1, 2, 20, 1),
        ("d-c4", 0, 0, 0, 0, 0),
    ]
    check(
        "category_rollup",
        [(*row[:4], Decimal(row[4]), row[5]) for row in totals],
        payloads=payloads,
    )


def test_extract_sitemap_links(check):
    truncated_sitemap = make_payload(
        2,
        "sitemap",
        "<loc>/products/son</loc><loc>/products/Kem\n</loc><loc>/products/son",
    )
    payloads = [
        make_payload(1, "sitemap", "/products/kem /products/son"),
        truncated_sitemap,
        truncated_sitemap,
    ]
    expected = [
        ("product", "kem", 1, 1, 1, 0),
        ("product", "son", 3, 2, 1, 1),
        ("url", "/products/son", 1, 1, 2, 0),
    ]
    check("extract_sitemap_links", expected, payloads=payloads)


def test_endpoint_profile(check):
    rows = [
        ("https://A.example:8/p/1/22?x=/3", "đỏ!", None),
        ("//A.example:8/p/0/5#top", None, "GET"),
    ]
    rows.append((None, "", "get"))
    expected = [
        ("A.example:8/p/{id}/{id}", 2, 1, None, None, None),
        ("", 1, 0, "get", None, None),
    ]
    check(
        "endpoint_profile",
        expected,
        capture_log=table("url response_body method", *rows, numbered_by="record_id"),
    )


def test_audit_discounts(at_scale, check):
    def to_datetime(day_offset: float) -> datetime:
        return datetime(2026, 1, 1) + timedelta(days=day_offset)

    # The price of 50 ends on day 40, so it stays in the lookback window until just before day 70.
    # The placeholder price of 1 is always ignored.
    observations = [
        (0, 50, 100),
        (5, 50, 50),
        (40, 100, 100),
        (45, 1, 9),
        (69.5, 80, 100),
        (70, 60, 80),
        (70, 30, 120),
    ]
    rows = (
        (to_datetime(day_offset).isoformat(), *prices)
        for day_offset, *prices in observations
    )
    expected = [
        (1, to_datetime(0), 50, 100, None, 50.0, None, "unknown"),
        (4, to_datetime(69.5), 80, 100, 50, 20.0, -60.0, "no_saving"),
        (5, to_datetime(70), 60, 80, 80, 25.0, 25.0, "genuine"),
        (6, to_datetime(70), 30, 120, 60, 75.0, 50.0, "overstated"),
    ]
    sightings = table(
        "scraped_at price market_price",
        *rows,
        numbered_by="seq",
        source="s",
        product_id="p",
    )
    check(
        "audit_discounts", [("s", "p", *row) for row in expected], sightings=sightings
    )


def test_summaries_use_highest_priority_record_per_product(check):
    rows = [
        ("shop_a_listing", "10", 999, 90, 999),
        ("shop_a_full", "10", 10, 50, 7),
        ("shop_a_full", "9", 25, 49, 7),
        ("shop_a_listing", None, None, 60, None),
        ("shop_a_full", "8", -5, None, 0),
        ("shop_a_20260101", "7", 1, 99, 500),
    ]
    sightings = table(
        "dataset product_id price discount_percent sold_count",
        *rows,
        numbered_by="seq",
        source="shop_a",
    )
    check(
        "source_summary",
        [("shop_a", 4, 10.0, 53.0, None, None, 14)],
        sightings=sightings,
    )
    check(
        "top_sellers",
        [(1, "10", None, 7), (2, "9", None, 7), (3, "8", None, 0)],
        sightings=sightings,
    )
    expected_discounts = [
        ("shop_a", "10", 1, None, 10, 50, 7),
        ("shop_a", None, 2, None, None, 60, None),
    ]
    check("deep_discounts", expected_discounts, sightings=sightings)


def test_browse_products(check):
    products = [
        {"id": 4, "brand_id": 1, "source_id": 404, "price": 5},
        {"id": 9, "name": " Son "},
    ]
    expected = [
        (9, 1, None, None, None, " Son ", None, None, None),
        (4, 2, None, None, "Lụa", None, 5, None, None),
    ]
    check(
        "browse_products",
        expected,
        products=products,
        brands=table("brand_name", ("Lụa",)),
    )


def test_top_compared_brands(check):
    offers = [
        (shop, f"{brand:02}", 10, brand // 2)
        for brand in range(18)
        for shop in ("shop_a", " SHOP_B")
    ]
    flat_products = table(
        "source_name brand_name price sold_count",
        *offers,
        ("shop_a", "one shop", 10, 99),
    )
    ranked_brands = [16, 17, 14, 15, 12, 13, 10, 11, 8, 9, 6, 7, 4, 5, 2]
    expected = [
        (rank, f"{brand:02}", 10.0, 10.0, brand // 2 * 2)
        for rank, brand in enumerate(ranked_brands, 1)
    ]
    check("top_compared_brands", expected, flat_products=flat_products)


def test_extract_json_paths(check):
    body = json.dumps(
        {
            "data": {
                "meta_data": {"products_total": 3},
                "products": [{"id": 7, "name": "Đỏ"}, {"id": 8}],
            }
        }
    )
    rows = [
        ("/main/products?p=1", body),
        ("/main/products", body[:-1]),
        ("/MAIN/products", body),
        (None, body),
    ]
    expected = [(1, 3, "7", "Đỏ", None, body), (2, None, None, None, None, body[:-1])]
    check(
        "extract_json_paths",
        expected,
        capture_log=table("url response_body", *rows, numbered_by="record_id"),
    )


def test_list_variants(check):
    discounted_variant = {
        "id": 5,
        "price": "1.750 ₫",
        "compare_at_price": 2000,
        "grams": 3,
    }
    full_price_variant = {"price": 2.5, "compare_at_price": 0}
    page = make_payload(
        1,
        "collection_products",
        {"products": [{}, {"variants": [discounted_variant, full_price_variant]}]},
    )
    expected = [
        (0, 5, None, 1750, 2000, 12, True, None, None, 3.0),
        (1, None, None, 2, None, 0, *[None] * 4),
    ]
    check("list_variants", [(1, 1, *row) for row in expected], payloads=[page, page])


def test_flatten_products(check):
    scalar_fields = {
        "name": "",
        "image": "",
        "product_id": "7",
        "category_path": "",
        "rating_average": 0.0,
    }
    scalar_fields |= dict.fromkeys(
        ("market_price", "price", "discount_percent", "sold_count", "comment_count"), 0
    )
    stars = [{"star": 5, "count": 12}, {"count": 1}, {"star": 4}]
    nested_fields = {
        "images": ["a", None],
        "comments": [],
        "tags": ["x", None, "y"],
        "star_breakdown": stars,
    }
    missing_fields = ["comment_with_image_count", "comments", "stock_quantity"]
    expected = [
        (1, "s", "7", 2, 0, 0, 0, "x|y", '{"5": 12, "4": null}', missing_fields)
    ]
    check(
        "flatten_products",
        expected,
        sightings=[{"seq": 1, "source": "s"} | scalar_fields | nested_fields],
    )


def test_enrichment_uses_latest_valid_response(check):
    def make_responses(kind: str, data: dict) -> list[dict]:
        bodies = ({"data": {}}, {"data": data}, {"data": []}, '{"data": {')
        return [
            make_payload(payload_id, kind, body, product_id="7")
            for payload_id, body in enumerate(bodies, 1)
        ]

    common_data = {
        "gallery": [{"image": " //a.example/1"}, {"image": ""}],
        "price_detail": {"coupons": " 5%\n off ", "final_price": "3.000 ₫"},
        "category_list": [{"name": "A"}, {"name": ""}, {"name": "B"}],
        "quantity": 0.5,
    }
    blocks = [
        {"type": "Banner", "common_data": {"quantity": 9}},
        {"type": "CommonInfo", "common_data": common_data},
    ]
    expected_detail = (
        "7",
        2,
        ["https://a.example/1"],
        None,
        None,
        None,
        "5% off",
        None,
        3000,
        0,
        "A / B",
    )
    check(
        "enrich_detail",
        [expected_detail],
        payloads=make_responses("detail", {"blocks": blocks}),
    )

    stars = [{"star": 4, "count": 1}, {"star": 5}, {"star": 4, "count": 2}]
    reviews = [
        {"content": "x" * 501, "rating": {"star": 5}, "answer_rating": " "},
        *[{}] * 5,
    ]
    data = {
        "total": 6,
        "rating": {"stars": stars, "filter": [{"key": "filter_all", "count": 8}]},
        "reviews": reviews,
    }
    expected_reviews = (
        "7",
        2,
        6,
        8,
        None,
        "5:0,4:2",
        [5, *[None] * 4],
        ["x" * 500 + "…", *[None] * 4],
        [None] * 5,
    )
    check(
        "enrich_reviews", [expected_reviews], payloads=make_responses("reviews", data)
    )

    comments = [
        {"content": " a  b", "sub_comments": [{"content": " "}, {"content": "c"}]},
        {"user": {"fullname": "N"}},
    ]
    expected_comments = ("7", 2, None, ["a b", None], [None, "N"], [1, 0], ["c"])
    check(
        "enrich_comments",
        [expected_comments],
        payloads=make_responses("comments", {"comments": comments}),
    )
