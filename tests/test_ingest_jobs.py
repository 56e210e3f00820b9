import json
from pathlib import Path

import pytest

from shelfline import schemas
from shelfline.operators.records import (
    CONSOLIDATED_COLUMNS,
    EXPORT_COLUMNS,
    REQUIRED_FIELDS,
)
from shelfline.plans import cleaning, crawl, ingest
from shelfline.sources import crawl_logs
from tests.building import (
    CATEGORY_RULES,
    csv_records,
    read_json_lines,
    make_payload,
    get_records_read,
    write_tables,
)
from tests.comparing import collect_dicts, collect_sorted_tuples


def listing(payload_id: int, *products: dict, category: str = "son-c1") -> dict:
    return make_payload(
        payload_id,
        "listing",
        {"data": {"products": list(products)}},
        category_key=category,
    )


def test_ingest_listings_builds_full_records_and_counts_unreadable_responses(
    spark, make, out
):
    product = {
        "id": 7,
        "name": " Son  Lụa ",
        "price": "369.000 ₫",
        "market_price": 490_000,
        "deal": {"slot": 3},
    }
    page = listing(1, product)
    # The error page is synthetic test data.
    failed = make_payload(2, "listing", "<html>502</html>", category_key="son-c1")
    payloads = make(
        schemas.PAYLOAD,
        page,
        page,
        failed,
        failed,
        listing(3),
        listing(4, {"id": 8}, category="kem-c2"),
    )
    _, summary = ingest.ingest_listings(spark, payloads, out, categories=["son-c1"])

    assert summary == {"responses": 3, "unreadable_responses": 1, "records": 1}
    assert json.loads(Path(out, "summary.json").read_text()) == summary
    (record,) = read_json_lines(f"{out}/json")
    assert set(schemas.PRODUCT_RECORD.names) < set(record)
    assert (record["scraped_at"], record["deal"], record["tags"]) == (
        "2026-03-01T12:01:00+00:00",
        '{"slot":3}',
        [],
    )
    copied_fields = {
        "variant_id": 7,
        "title": "Son Lụa",
        "price": 369_000,
        "compare_at_price": 490_000,
    }
    derived_fields = {"discount_percent": 25, "has_voucher": True}
    assert record["variants"] == [
        dict.fromkeys(schemas.VARIANT.names) | copied_fields | derived_fields
    ]
    (row,) = csv_records(f"{out}/csv")
    assert tuple(row) == EXPORT_COLUMNS and (row["name"], row["num_variants"]) == (
        "Son Lụa",
        "1",
    )


def test_ingest_collection_products_aggregates_variants(spark, make, out):
    offers = [
        (144_000, 180_000, 48),
        (3000, 6000, 7331),
        (0, 0, -2),
        (219_000, 250_000, 60),
        (3000, 4000, None),
    ]
    variants = [
        dict(zip(("price", "compare_at_price", "inventory_quantity"), offer))
        for offer in offers
    ]
    page = make_payload(
        1,
        "collection_products",
        {"products": [{"id": 1, "handle": "son", "variants": variants}]},
    )
    payloads = make(schemas.PAYLOAD, page)
    records, _ = ingest.ingest_collection_products(
        spark, payloads, out, formats=["csv"], shop_url="https://b.example"
    )

    columns = (
        "price",
        "market_price",
        "discount_percent",
        "price_min",
        "price_max",
        "stock_quantity",
        "url",
    )
    assert collect_sorted_tuples(records, *columns) == [
        (3000, 6000, 50, 3000, 219_000, 7437, "https://b.example/products/son")
    ]
    assert Path(out, "csv").exists() and not Path(out, "json").exists()
    for shop_records in (records, ingest.build_enriched_products(payloads)):
        assert (
            shop_records.drop("payload_id", "pos").schema.simpleString()
            == schemas.PRODUCT_RECORD.simpleString()
        )


def test_unknown_format_raises(spark, make, out):
    with pytest.raises(ValueError, match="xml"):
        ingest.ingest_listings(spark, make(schemas.PAYLOAD), out, formats=["xml"])


def test_deep_ingest_deduplicates_products_across_runs(spark, make, out):
    info = {"category_list": [{"id": 4, "name": "Môi", "level": 1}]}
    # The review and the comment are synthetic test data.
    review = {
        "content": "thơm",
        "rating": {"star": 5},
        "user_fullname": "khach_1",
        "images": ["//img.example/r"],
    }
    comment = {"content": "còn không"}
    responses = [
        listing(1, {"id": 7}, {"name": "no id"}),
        make_payload(
            2,
            "detail",
            {"data": {"blocks": [{"type": "CommonInfo", "common_data": info}]}},
            product_id="7",
        ),
        make_payload(3, "reviews", {"data": {"reviews": [review]}}, product_id="7"),
        *(
            make_payload(
                n, "comments", {"data": {"comments": [comment]}}, product_id=str(n)
            )
            for n in (7, 8)
        ),
    ]
    first_batch = make(schemas.PAYLOAD, *responses)
    assert (
        ingest.ingest_deep_products(spark, first_batch, out, "job").summary[
            "added_products"
        ]
        == 2
    )
    second_batch = make(
        schemas.PAYLOAD,
        *responses,
        listing(9, {"id": "7"}, {"id": 8}, {"name": "no id either"}),
    )
    assert (
        ingest.ingest_deep_products(
            spark, second_batch, out, "job", with_reviews=False
        ).summary["added_products"]
        == 1
    )

    log = read_json_lines(f"{out}/job")
    by_id = {record["product_id"]: record for record in log}
    assert len(log) == len(by_id) == 3 and by_id["8"]["comments"] == []
    assert by_id["7"]["category_breadcrumb"] == [
        {"id": 4, "name": "Môi", "level": 1, "url": None}
    ]
    (logged_review,) = by_id["7"]["reviews"]
    assert logged_review["has_image"] and logged_review["images"] == [
        "https://img.example/r"
    ]
    populated_fields = ("product_id", "category_path", "comments")
    assert by_id["7"]["data_availability"] == {
        field: field in populated_fields for field in REQUIRED_FIELDS
    }


@pytest.fixture
def repeated_sightings(make):
    sightings = [
        ("one", "Môi", None),
        ("one", "", "a much fuller record " * 9),
        ("one", "Môi", None),
        ("two", "Da", None),
    ]
    columns = ("dataset", "crawl_category_name", "description_html")
    common = {"source": "shop_a", "product_id": "7", "crawl_category_key": "son-c1"}
    rows = (
        common | dict(zip(columns, values), seq=seq)
        for seq, values in enumerate(sightings)
    )
    return make(schemas.SIGHTING, *rows)


def test_finalize_job_logs_partitions_exports_by_dataset(
    spark, repeated_sightings, out
):
    assert ingest.finalize_job_logs(spark, repeated_sightings, out).summary == {
        "unique_products": 2
    }
    assert {
        row["dataset"]: row["products"] for row in read_json_lines(f"{out}/counts")
    } == {"one": 1, "two": 1}
    (record,) = read_json_lines(f"{out}/json/dataset=one")
    assert (record["seq"], record["seen_in_categories"]) == (1, ["Môi", "son-c1"])
    assert [
        row["seen_in_categories"] for row in csv_records(f"{out}/csv/dataset=one")
    ] == ["Môi|son-c1"]


def test_dedupe_first_seen_exports_and_counts_earliest_records(
    spark, repeated_sightings, out
):
    _, summary = ingest.dedupe_first_seen(spark, repeated_sightings, out)
    assert summary == {"input_records": 4, "unique_products": 1}
    assert [record["seq"] for record in read_json_lines(f"{out}/json")] == [0]
    assert [row["seen_in_categories"] for row in csv_records(f"{out}/csv")] == [
        "Môi|son-c1|Da"
    ]


def test_consolidated_logs_can_be_queried_and_cleaned(spark, make, tmp_path, out):
    def make_log_line(product_id: str, name: str, **fields: object) -> str:
        return (
            json.dumps(
                {
                    "source": "shop_a",
                    "product_id": product_id,
                    "name": name,
                    "price": 50,
                }
                | fields
            )
            + "\n"
        )

    earliest = make_log_line("1", 'Son "Lụa",\nđỏ', images=["a"], variants=[])
    (tmp_path / "full.jsonl").write_text(earliest + make_log_line("1", "later"))
    (tmp_path / "listing.jsonl").write_text(
        make_log_line("1", "less trusted") + make_log_line("2", "Kem")
    )
    logs = {
        name: str(tmp_path / f"{name}.jsonl") for name in ("missing", "full", "listing")
    }
    for _ in range(2):
        _, summary = ingest.consolidate_catalog(spark, logs, out, "consolidated")

    assert summary == {"products": 2} and len(read_json_lines(f"{out}/json")) == 2
    assert read_json_lines(f"{out}/counts") == [{"source": "shop_a", "products": 2}]
    stored = spark.sql("SELECT product_id, images, variants FROM consolidated.catalog")
    assert collect_sorted_tuples(stored) == [("1", '["a"]', None), ("2", None, None)]
    assert tuple(csv_records(f"{out}/csv")[0]) == CONSOLIDATED_COLUMNS
    catalog, _ = cleaning.clean_catalog(
        spark,
        f"{out}/csv",
        make(schemas.CATEGORY_RULE, *CATEGORY_RULES),
        f"{out}/clean",
    )
    assert {row["name"]: row["num_images"] for row in collect_dicts(catalog)} == {
        'Son "Lụa", đỏ': 1,
        "Kem": 0,
    }


def test_deep_ingest_respects_limits(spark, make, out):
    # The reviews and comments are synthetic test data.
    entries = [{"content": text} for text in "abc"]
    payloads = make(
        schemas.PAYLOAD,
        listing(1, {"id": 1}, {"id": 1}, {"id": 2}, {"id": 3}) | {"page": 1},
        listing(2, {"id": 4}) | {"page": 2},
        listing(3, {"id": 5}, category="kem-c2") | {"page": 1},
        make_payload(4, "reviews", {"data": {"reviews": entries}}, product_id="1"),
        make_payload(5, "comments", {"data": {"comments": entries}}, product_id="1"),
    )
    limits = {
        "categories": ["son-c1"],
        "max_pages": 1,
        "max_products": 2,
        "reviews": 1,
        "comments": 2,
    }
    runs = [
        ingest.ingest_deep_products(spark, payloads, out, **limits) for _ in range(3)
    ]
    assert [summary["added_products"] for _, summary in runs] == [2, 1, 0]
    log = sorted(collect_dicts(runs[-1].rows), key=lambda record: record["seq"])
    assert [
        (record["product_id"], len(record["reviews"]), len(record["comments"]))
        for record in log
    ] == [
        ("1", 1, 2),
        ("2", 0, 0),
        ("3", 0, 0),
    ]


def test_crawl_log_imports_existing_lines_and_recovers_from_interrupted_write(
    spark, make, out, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    Path(out, "job").mkdir(parents=True)
    Path(out, "job", "part-earlier.json").write_text(
        json.dumps({"source": "shop_a", "product_id": "1"})
    )
    payloads = make(schemas.PAYLOAD, listing(1, {"id": 1}, {"id": 2}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(crawl_logs, "write_json_lines", raise_interrupted)
        ingest.ingest_deep_products(spark, payloads, out, "job")
    assert ingest.ingest_deep_products(spark, payloads, out, "job").rows.count() == 2
    assert sorted(record["product_id"] for record in read_json_lines(f"{out}/job")) == [
        "1",
        "2",
    ]


def test_crawl_job_filters_by_category_and_resumes(spark, make, out):
    tree = {
        "data": {
            "categoryLeft": {
                "subCate": [{"name": "Son môi", "url": "/danh-muc/son-c1.html"}]
            }
        }
    }
    payloads = make(
        schemas.PAYLOAD,
        make_payload(1, "category_tree", tree),
        listing(2, {"id": 7}),
        listing(3, {"id": 8}, category="kem-c2"),
        make_payload(4, "listing", None, category_key="son-c1"),
        make_payload(5, "sitemap", "<loc>https://b.example/collections/toc</loc>"),
        make_payload(
            6,
            "collection_products",
            {"products": [{"id": 7}]},
            category_key="toc",
            category_name="Tóc",
        ),
    )
    records, summary = crawl.run_crawl_job(spark, payloads.union(payloads), out)
    assert collect_sorted_tuples(
        records, "source", "product_id", "crawl_category_name", "category_path"
    ) == [
        ("shop_a", "7", "Son môi", None),
        ("shop_b", "7", "toc", "Tóc"),
    ]
    assert (
        set(summary["shop_a"].values()) == {1}
        and summary["shop_b"]["added_products"] == 1
    )

    _, summary = crawl.run_crawl_job(
        spark, payloads, out, shops=["shop_a"], categories=["son-c1", "kem-c2"]
    )
    assert (
        summary["shop_a"]["added_products"],
        summary["shop_a"]["stored_products"],
    ) == (1, 2)
    assert (
        len(read_json_lines(f"{out}/exports/shop_a_full/json"))
        == len(csv_records(f"{out}/exports/shop_a_full/csv"))
        == 2
    )


def test_crawl_job_scans_payloads_once(spark, tmp_path, out):
    tree = make_payload(1, "category_tree", {}, category_key="son-c1")
    details = [
        make_payload(3 + i, "detail", {"data": {"blocks": []}}, product_id="7")
        for i in range(1000)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        payloads=[
            tree,
            listing(2, {"id": 7}),
            *details,
            make_payload(0, "sitemap", ""),
        ],
    )

    records_before = get_records_read(spark)
    summary = crawl.run_crawl_job(spark, f"{input_dir}/payloads.parquet", out).summary
    assert get_records_read(spark) - records_before < 2.1 * len(details)
    assert [summary[shop]["stored_products"] for shop in ("shop_a", "shop_b")] == [1, 0]


def test_crawl_job_handles_null_keys_duplicates_and_empty_input(
    at_scale, spark, make, out
):
    page = listing(2, {"id": 7}, {"name": "Son"}, {"name": "Kem"})
    edge_cases = (
        listing(3, {"id": 8}, category=None),
        make_payload(4, "listing", None, category_key="son-c1"),
        make_payload(5, "", ""),
    )
    payloads = make(
        schemas.PAYLOAD,
        make_payload(1, "category_tree", None, category_key="son-c1"),
        page,
        page,
        *edge_cases,
        *edge_cases,
    )

    for input_df, expected_counts in (
        (payloads, [2, 2, 1, 1]),
        (make(schemas.PAYLOAD), [0, 2, 0, 0]),
    ):
        records, summary = crawl.run_crawl_job(spark, input_df, out, shops=["shop_a"])
        assert set(collect_sorted_tuples(records, "product_id", "name")) == {
            ("7", None),
            (None, "Son"),
        }
        assert list(summary["shop_a"].values()) == expected_counts


def test_collect_feedback_deduplicates_to_latest_version_without_truncation(
    spark, make, out
):
    # The comments and the error page are synthetic test data.
    def make_comments_payload(payload_id, *entries):
        return make_payload(
            payload_id,
            "comments",
            {"data": {"comments": list(entries)}},
            product_id="7",
        )

    question = {
        "content": "còn  không " * 99,
        "user": {"fullname": " An "},
        "like_count": 1,
    }
    answered = question | {
        "like_count": 4,
        "sub_comments": [{"content": " "}, {"content": "còn"}],
    }
    failed = make_payload(3, "reviews", "<html>502</html>", product_id="7")
    payloads = make(
        schemas.PAYLOAD,
        make_comments_payload(1, question, None),
        make_comments_payload(2, question, answered),
        failed,
        failed,
    )
    archive, summary = crawl.collect_feedback(spark, payloads, out)
    (entry,) = collect_dicts(archive)
    assert summary == {"entries": 1, "unreadable_responses": 1}
    assert (
        entry["author"],
        len(entry["content"]),
        entry["like_count"],
        entry["replies"],
    ) == ("An", 989, 4, ["còn"])
    assert (entry["first_seen"].minute, entry["last_seen"].minute) == (1, 2)


def test_verify_catalog_fields_supports_any_field(spark, make, out):
    stars = [
        {"star": 4, "count": 1},
        {"star": None, "count": 9},
        {"star": 5, "count": 3},
        {"star": 4, "count": 2},
    ]
    record = {
        "seq": 1,
        "source": "shop_a",
        "product_id": "7",
        "name": "Son Lụa",
        "sold_count": 100,
        "available": True,
    }
    record |= {
        "tags": ["a", None],
        "star_breakdown": stars,
        "rating_average": float("nan"),
    }
    cases = [
        ("name", '"Son Lụa"', None, "ok"),
        ("name", '"son lụa"', None, "wrong"),
        ("sold_count", "105", 5.0, "ok"),
        ("sold_count", "106", 5.0, "wrong"),
        ("sold_count", '"many"', None, "wrong"),
        ("available", "true", None, "ok"),
        ("rating_average", "NaN", None, "ok"),
        ("tags", '["a", null]', None, "ok"),
        ("tags", '[null, "a"]', None, "wrong"),
        ("star_breakdown", '{"5": 3, "4": 2}', None, "ok"),
        (
            "star_breakdown",
            '[{"star": 5, "count": 3}, {"star": 4, "count": 2}]',
            None,
            "ok",
        ),
        ("star_breakdown", '{"5": 3, "4": 1}', None, "wrong"),
        ("price", "5", None, "wrong"),
        ("colour", '"red"', None, "wrong"),
    ]
    unknown_product = ("shop_b", "7", "sku", "1", None)
    expectations = make(
        schemas.EXPECTATION,
        *(("shop_a", "7", *case[:3]) for case in cases),
        unknown_product,
    )
    findings, summary = ingest.verify_catalog_fields(
        spark, make(schemas.SIGHTING, record), expectations, out
    )
    outcomes = collect_sorted_tuples(
        findings, "field", "expected", "tolerance", "outcome"
    )
    assert set(outcomes) == {*cases, ("sku", "1", None, "not_found")}
    assert summary == {"ok": 7, "wrong": 7, "not_found": 1, "succeeded": False}
