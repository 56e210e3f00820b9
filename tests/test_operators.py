"""Operator tests for edge cases that random data rarely hits and parameters that built-in queries leave at defaults."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id, substring

from shelfline import schemas
from shelfline.operators import (
    capture,
    cleaning,
    discovery,
    edits,
    product_pages,
    records,
    reports,
    similarity,
)
from shelfline.operators.categories import classify_product_type, map_categories
from shelfline.operators.summaries import approx_distinct_products
from shelfline.sources.parquet import read_table
from tests.building import CATEGORY_RULES, edit, make_payload
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def rules(make):
    return make(schemas.CATEGORY_RULE, *CATEGORY_RULES)


def test_map_categories_scales_to_50k_rules(spark, at_scale, make, rules):
    generated_rules = spark.range(100, 50_100).selectExpr(
        "id",
        "array('root', 'keyword', 'whole', 'slug')[int(id % 4)]",
        "concat(if(id % 4 = 3, 'loai-', 'loai san pham '), id, 'x')",
        "if(id = 105, 'mini', null)",
        "concat('Nhóm ', id)",
    )
    cases = [
        ({"source": "shop_a", "category_path": "loai san pham 50096x / Con"}, 50_096),
        ({"product_type": "Bộ LOẠI  sản phẩm 50097x, loại sản phẩm 101x"}, 101),
        (
            {
                "product_type": "loại sản phẩm 105x mini",
                "crawl_category_name": "Loại 50099x!",
            },
            50_099,
        ),
        (
            {"product_type": "Loại sản phẩm 50098x", "category_path": "Loại 103x"},
            50_098,
        ),
        ({"product_type": "loại sản phẩm 50098xx"}, None),
    ]
    raw_df = make(
        schemas.RAW_CATALOG, *(row | {"row_no": n} for n, (row, _) in enumerate(cases))
    )
    expected = [
        (n, rule_id, f"Nhóm {rule_id}" if rule_id else "Khác")
        for n, (_, rule_id) in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(
            map_categories(raw_df, rules.union(generated_rules)),
            "row_no",
            "rule_id",
            "category",
        )
        == expected
    )


def test_classify_product_type_uses_first_matching_rule(make, rules):
    expected = {
        "Nước hoa": "Hương",
        "Nước hoa hồng": "Da Mặt",
        "Nước hoa cho tóc": "Tóc",
        "Restock": "Tóc",
    }
    expected |= {"KHÁC": "Khác", "Khác biệt": None, "": None}
    df = make("product_type string", *((product_type,) for product_type in expected))
    assert (
        dict(
            collect_sorted_tuples(
                classify_product_type(df, rules), "product_type", "category"
            )
        )
        == expected
    )


def test_dedupe_keeps_latest_row_and_breaks_ties_by_price_stock_sales_and_input_order(
    make, rules
):
    ranked_values = [
        ("2026-03-02", "900", "0", "0"),
        ("2026-03-01T07:00+07:00", str(-(2**63)), "0", "0"),
        ("2026-03-01T00:00Z", "50", "9", "0"),
        ("2026-03-01", "50", "99999999", "7"),
        ("2026-03-01", "50", "-1", "7"),
        ("hôm qua", "2", "10", "10"),
    ]
    columns = ("scraped_at", "price", "stock_quantity", "sold_count")
    input_order = (9, 8, 7, 1, 2, 0)
    rows = [
        dict(
            zip(columns, values),
            name=str(top_rank),
            brand=str(rank),
            row_no=10 * top_rank + input_order[rank],
        )
        for top_rank in range(6)
        for rank, values in enumerate(ranked_values)
        if rank >= top_rank
    ]
    catalog_df = cleaning.clean_catalog(make(schemas.RAW_CATALOG, *rows), rules)
    assert collect_sorted_tuples(catalog_df, "name", "brand") == [
        (str(n), str(n)) for n in range(6)
    ]


def test_chained_cleaning_steps_match_clean_catalog(spark, odd_dir, rules):
    raw_df = read_table(spark, odd_dir, "raw_catalog")
    deduped_df = cleaning.dedupe_latest(
        cleaning.candidates(cleaning.parse_export(raw_df.repartition(5)), rules)
    )
    assert collect_sorted_tuples(
        cleaning.to_catalog_rows(deduped_df)
    ) == collect_sorted_tuples(cleaning.clean_catalog(raw_df, rules))


def test_category_links_are_normalized(make):
    df = make("url string", (" //shop.example/danh-muc/son-c24.html",), ("",))
    expected = [
        (None, None, None),
        ("https://shop.example/danh-muc/son-c24.html", "son-c24", 24),
    ]
    assert collect_sorted_tuples(records.normalize_urls(df, "url")) == expected


@pytest.mark.parametrize(
    ("sitemap", "handles"),
    [(None, ["Sale"]), ("/collections/all", []), ("/collections/a", ["a"])],
)
def test_discover_collections_falls_back_to_listing_only_without_sitemap_links(
    make, sitemap, handles
):
    collections_body = {
        "collections": [{"handle": "Sale"}, {"handle": "test"}, {"handle": ""}]
    }
    payloads_df = make(
        schemas.PAYLOAD,
        make_payload(1, "collections", collections_body),
        make_payload(2, "sitemap", sitemap),
    )
    assert [
        handle
        for (handle,) in collect_sorted_tuples(
            discovery.discover_collections(payloads_df), "handle"
        )
    ] == handles


def test_extract_embedded_json_handles_large_deeply_nested_object(make):
    embedded_json = (
        '{"product": {"title": "'
        + '\\"}' * 50_000
        + '"}, "deep": '
        + '{"a": ' * 500
        + "1"
        + "}" * 501
    )
    pages_df = make(
        schemas.PAYLOAD,
        make_payload(
            1, "product_page", "🌿" * 50_000 + f"window.data = {embedded_json}}};"
        ),
    )
    extracted_df = product_pages.extract_embedded_json(pages_df, anchor="window.data")
    assert collect_sorted_tuples(extracted_df, "status", "object_text", "title") == [
        ("ok", embedded_json, '"}' * 50_000)
    ]


def test_marker_matches_are_non_overlapping_and_optionally_case_sensitive(make):
    pages_df = make(schemas.PAYLOAD, make_payload(1, "product_page", "aaaaa AA a.a"))
    assert collect_sorted_tuples(
        product_pages.scan_page_markers(pages_df, ["aa", "a.a"]), "marker_counts"
    ) == [([3, 1],)]
    assert collect_sorted_tuples(
        product_pages.scan_page_markers(pages_df, ["AA"], ignore_case=False),
        "marker_counts",
    ) == [([1],)]


def test_response_body_is_truncated_only_above_limit(make):
    limit = capture.MAX_RESPONSE_CHARS
    log_df = make(
        schemas.CAPTURE,
        *(
            {"record_id": n, "url": "/", "response_body": "ữ" * (limit + n)}
            for n in (0, 1)
        ),
    )
    suffixes_df = capture.filter_capture_log(log_df, []).select(
        substring("response_body", limit, 99)
    )
    assert collect_sorted_tuples(suffixes_df) == [("ữ",), ("ữ...[truncated]",)]


def test_bcg_matrix_treats_discount_equal_to_mean_as_high(make):
    for discounts in ([0.1] * 3, [0.1, 0.2, 0.3], [2 / 3] * 7, [1e300] * 2):
        rows = [
            {"id": n, "sold_count": 2**62 + 1, "discount_percent": value}
            for n, value in enumerate(discounts)
        ]
        groups = dict(
            collect_sorted_tuples(
                reports.bcg_matrix(make(schemas.FLAT, *rows)), "id", "bcg_group"
            )
        )
        assert groups[len(discounts) // 2] == "star"


def test_bcg_matrix_accepts_custom_thresholds(make):
    flat_df = make(
        schemas.FLAT,
        *({"id": n, "sold_count": n // 2, "discount_percent": n % 2} for n in range(4)),
    )
    groups = collect_sorted_tuples(
        reports.bcg_matrix(flat_df, sold_cut=0, discount_cut=1), "id", "bcg_group"
    )
    assert groups == [(0, "cash_cow"), (1, "star"), (2, "cash_cow"), (3, "star")]


def test_dimension_row_can_be_deleted_once_unreferenced(make):
    star_tables = {
        name: make(schema, {"id": 1}) for name, schema in schemas.STAR_SCHEMAS.items()
    }
    star_tables["products"] = make(
        schemas.FACT, {"id": 7, "brand_id": 1}, {"id": 8, "brand_id": 1}
    )
    steps = [
        (1, "brands", 1, "refused"),
        (2, "products", 7, "deleted"),
        (3, "brands", 1, "refused"),
        (4, "products", 7, "not_found"),
        (5, "products", 8, "deleted"),
        (6, "brands", 1, "deleted"),
        (7, "brands", 1, "not_found"),
    ]
    deletes = [
        edit(edit_id, "delete", target_id, table, brand_id=target_id)
        for edit_id, table, target_id, _ in steps
    ]
    assert (
        collect_sorted_tuples(
            edits.resolve_deletes(star_tables, make(schemas.ROW_EDIT, *deletes))
        )
        == steps
    )


def test_duplicate_rows_do_not_change_approx_distinct_counts(spark, sample_dir):
    raw_df = read_table(spark, sample_dir, "raw_catalog")
    baseline_df, duplicated_df = (
        approx_distinct_products(df).drop("total_rows")
        for df in (raw_df, raw_df.union(raw_df).repartition(5))
    )
    assert collect_sorted_tuples(baseline_df) == collect_sorted_tuples(duplicated_df)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5), Fraction(1)])
def test_similarity_join_finds_all_pairs_at_any_name_length(make, threshold):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(150)]
    token_sets = []
    for size in (1, 2, 4, 5, 9, 10, 24, 31, 33, 36, 40, 41, 45, 50, 100):
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(24):
            sampled_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 4))
            token_sets.append(
                {
                    *sampled_tokens,
                    *rng.sample(
                        [*vocabulary, f"own{len(token_sets)}"], rng.choice([0, 0, 1, 3])
                    ),
                }
            )
    shops = ("shop_a", "shop_b")
    rows = [
        {"id": n, "source_name": shops[n % 2], "name": " ".join(tokens)}
        for n, tokens in enumerate(token_sets)
    ]
    expected = [
        (a, b)
        for a in range(0, len(rows), 2)
        for b in range(1, len(rows), 2)
        if Fraction(
            len(token_sets[a] & token_sets[b]), len(token_sets[a] | token_sets[b])
        )
        >= threshold
    ]
    assert (
        collect_sorted_tuples(
            similarity.find_similar_listings(make(schemas.FLAT, *rows), threshold),
            "id_a",
            "id_b",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("hot_shop", "other_shop"), [("shop_a", "shop_b"), ("shop_b", "shop_a")]
)
def test_similarity_join_balances_partitions_when_either_side_is_skewed(
    at_scale, make, hot_shop, other_shop
):
    rows = [(hot_shop, "son moi")] * 2000 + [(other_shop, "Son môi")] * 10
    rows += [
        (shop, f"kem {number}")
        for shop in (hot_shop, other_shop)
        for number in range(4000)
    ]
    flat_df = make(
        schemas.FLAT,
        *(
            {"id": n, "source_name": shop, "name": name}
            for n, (shop, name) in enumerate(rows)
        ),
    )
    matched_df = similarity.find_similar_listings(flat_df)
    partition_sizes = [
        pair_count
        for _, pair_count in collect_sorted_tuples(
            matched_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 2 * 24_000 / 8
