"""Check queries that have no SQL equivalent against a pure-Python reference implementation or their error bounds."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime

from shelfline import schemas, shops
from shelfline.queries import analysis, capture, cleaning, crawl, sightings, warehouse
from tests import plain_python as plain
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)


def group_rows_by(rows: list[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def extract_embedded_json(body: str) -> tuple[str, str | None]:
    anchor = re.search(r"var meta\s*=\s*(?=\{)", body)
    if not anchor:
        return "no_anchor", None
    depth = 0
    for token in re.finditer(
        r'\\.|"(?:[^"\\]|\\.)*(?:"|\\?\Z)|[{}]', body[anchor.end() :], re.DOTALL
    ):
        depth += {"{": 1, "}": -1}.get(token[0], 0)
        if depth == 0:
            text = body[anchor.end() :][: token.end()]
            return (
                "invalid" if plain.parse_json(text) is plain.INVALID_JSON else "ok"
            ), text
    return "unclosed", None


def test_extract_embedded_json(spark, data_dir):
    expected = []
    for page in plain.deduplicate_by(
        read_table_rows(data_dir, "payloads"), "payload_id"
    ):
        if page["kind"] == "product_page":
            status, text = extract_embedded_json(page["body"] or "")
            product = (
                json.loads(text).get("product") if status == "ok" else None
            ) or {}
            prices = [
                product.get(name) and product[name] // 100
                for name in ("price", "compare_at_price")
            ]
            variant_count = len(product["variants"]) if "variants" in product else None
            expected.append(
                (
                    page["payload_id"],
                    status,
                    text,
                    product.get("title"),
                    *prices,
                    variant_count,
                )
            )
    assert {row[1] for row in expected} == {"ok", "no_anchor", "unclosed", "invalid"}
    assert_same_rows(
        collect_sorted_tuples(crawl.extract_embedded_json(spark, data_dir)), expected
    )


def walk_json_values(value: object, path: str = "$", remaining_depth: int = 5):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield (path, json_types.get(type(value), "number")), value
    if remaining_depth and isinstance(value, dict):
        for key, child in value.items():
            yield from walk_json_values(child, f"{path}.{key}", remaining_depth - 1)
    if remaining_depth and isinstance(value, list) and value:
        yield from walk_json_values(value[0], f"{path}[0]", remaining_depth - 1)


def test_profile_json(spark, data_dir):
    record_ids = defaultdict(set)
    values = defaultdict(list)
    for record in read_table_rows(data_dir, "capture_log"):
        if isinstance(
            document := plain.parse_json(record["response_body"]), dict | list
        ):
            for path_and_type, value in walk_json_values(document):
                record_ids[path_and_type].add(record["record_id"])
                values[path_and_type].append(value)

    profile = collect_sorted_tuples(capture.profile_json(spark, data_dir))
    assert sorted(row[:2] for row in profile) == sorted(record_ids)
    for path, json_type, count, max_size, sample in profile:
        observed_values = values[path, json_type]
        assert count == len(record_ids[path, json_type])
        assert max_size == (
            max(map(len, observed_values))
            if json_type in ("object", "array", "string")
            else None
        )
        if json_type in ("object", "array", "null"):
            assert sample is None
        else:
            assert sample in {
                (value if json_type == "string" else json.dumps(value))[:60]
                for value in observed_values
            }


def test_finalize_job_log(spark, data_dir):
    def get_json_length(row: dict) -> int:
        return len(
            json.dumps(
                {name: row[name] for name in schemas.PRODUCT_RECORD.names},
                ensure_ascii=False,
                separators=",:",
            )
        )

    expected = []
    for key, rows in group_rows_by(
        read_table_rows(data_dir, "sightings"), "dataset", "source", "product_id"
    ).items():
        rows.sort(key=lambda row: row["seq"])
        largest_row = max(reversed(rows), key=get_json_length)
        categories = dict.fromkeys(
            row["crawl_category_name"] or row["crawl_category_key"] for row in rows
        )
        expected.append(
            (
                *key,
                len(rows),
                list(filter(None, categories)),
                largest_row["seq"],
                largest_row["name"],
                largest_row["price"],
            )
        )
    assert_same_rows(
        collect_sorted_tuples(sightings.finalize_job_log(spark, data_dir)), expected
    )


def test_product_identity_clusters(spark, data_dir):
    rows = read_table_rows(data_dir, "sightings")
    edges = [
        (row["seq"], (column, row["source"], row[column]))
        for row in rows
        for column in ("product_id", "name")
        if row[column]
    ]
    expected = []
    for node, cluster in plain.components(edges).items():
        if isinstance(node, tuple) and node[0] == "product_id":
            seqs = [member for member in cluster if isinstance(member, int)]
            ids = [
                member
                for member in cluster
                if isinstance(member, tuple) and member[0] == "product_id"
            ]
            expected.append((*node[1:], min(seqs), len(ids), len(seqs)))
    assert max(row[3] for row in expected) > 2
    assert_same_rows(
        collect_sorted_tuples(sightings.product_identity_clusters(spark, data_dir)),
        expected,
    )


def test_approx_distinct_products(spark, data_dir):
    products = defaultdict(list)
    for row in read_table_rows(data_dir, "raw_catalog"):
        if row["source"] and row["product_id"]:
            for group in (
                ("all", None, None),
                ("source", row["source"], None),
                ("brand", row["source"], row["brand"]),
            ):
                products[group].append((row["source"], row["product_id"]))

    estimates = collect_sorted_tuples(
        cleaning.approx_distinct_products(spark, data_dir)
    )
    assert_same_rows(
        [row[:4] for row in estimates],
        [(*group, len(rows)) for group, rows in products.items()],
    )
    errors = [
        (abs(row[4] - len(set(products[row[:3]]))), len(set(products[row[:3]])))
        for row in estimates
    ]
    assert all(error <= max(0.15 * exact_count, 3) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 1) for error, exact_count in errors
    ) >= 0.95 * len(errors)


def test_approx_price_quantiles(spark, data_dir):
    priced_rows = [
        row
        for row in read_table_rows(data_dir, "flat_products")
        if (row["price"] or 0) > 0
    ]
    groups = group_rows_by(priced_rows, "source_name", "category_name")
    quantiles = collect_sorted_tuples(analysis.approx_price_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in quantiles],
        [(*key, len(rows)) for key, rows in groups.items()],
    )
    for source, category, count, *estimates in quantiles:
        prices = sorted(row["price"] for row in groups[source, category])
        assert estimates == sorted(estimates)
        for probability, estimate in zip(
            (0.25, 0.5, 0.75, 0.95), estimates, strict=True
        ):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = math.ceil((probability + 0.01) * count)
            assert estimate in prices[min_rank - 1 : max_rank]


def get_loadable_rows(data_dir: str) -> list[dict]:
    def normalize_row(row: dict) -> dict:
        string_columns = {
            name
            for name, data_type in schemas.get_field_types(schemas.CATALOG).items()
            if data_type == schemas.STRING
        }
        defaults = {
            name: (
                "Unknown"
                if name in string_columns
                else 0.0 if name == "discount_percent" else 0
            )
            for name in row
        }
        filled = defaults | {
            name: value for name, value in row.items() if value is not None
        }
        return filled | {name: plain.strip(filled[name]) for name in string_columns}

    rows = map(normalize_row, read_table_rows(data_dir, "staging_products"))
    return [row for row in rows if row["source"] and row["category"] and row["brand"]]


def test_load_star_schema(spark, data_dir):
    facts_df = warehouse.load_star_schema(spark, data_dir)
    catalog_rows = collect_sorted_tuples(
        facts_df,
        "source_name",
        "name",
        "brand_name",
        "category_name",
        *schemas.MEASURES,
    )
    assert_same_rows(
        catalog_rows, [tuple(row.values()) for row in get_loadable_rows(data_dir)]
    )

    rows = collect_dicts(facts_df)
    assert sorted(row["id"] for row in rows) == list(range(1, len(rows) + 1))
    for dimension in schemas.DIMENSIONS:
        ids, names = zip(*{(row[dimension.key], row[dimension.name]) for row in rows})
        assert sorted(ids) == list(range(1, len(set(names)) + 1))


def test_upsert_catalog(spark, data_dir):
    def parse_scraped_at(row: dict) -> datetime:
        return plain.instant(row["scraped_at"]) or datetime.min

    def get_measures(row: dict) -> tuple:
        return row["price"], row["stock_quantity"], row["sold_count"]

    incoming = {
        key: max(
            rows,
            key=lambda row: (
                parse_scraped_at(row),
                -row["price"],
                row["stock_quantity"],
                row["sold_count"],
            ),
        )
        for key, rows in group_rows_by(
            get_loadable_rows(data_dir), "source", "name"
        ).items()
    }
    source_names = {
        row["id"]: row["source_name"] for row in read_table_rows(data_dir, "sources")
    }
    products, expected, unmatched_keys = (
        read_table_rows(data_dir, "products"),
        [],
        set(incoming),
    )
    for product in products:
        key = source_names.get(product["source_id"]), product["name"]
        unmatched_keys.discard(key)
        is_newer = key in incoming and parse_scraped_at(
            incoming[key]
        ) > parse_scraped_at(product)
        values = (
            (*get_measures(incoming[key]), "updated")
            if is_newer
            else (*get_measures(product), "kept")
        )
        expected.append((product["id"], *key, *values))
    expected += [
        (None, *key, *get_measures(incoming[key]), "inserted") for key in unmatched_keys
    ]

    merged_df = warehouse.upsert_catalog(spark, data_dir)
    assert set(Counter(row[-1] for row in expected)) == {"inserted", "updated", "kept"}
    assert_same_rows(collect_sorted_tuples(merged_df.drop("id")), expected)
    id_pairs = collect_sorted_tuples(merged_df, "old_id", "id")
    max_existing_id = max(product["id"] for product in products)
    assert len({new_id for _, new_id in id_pairs}) == len(id_pairs)
    assert all(
        new_id > max_existing_id if old_id is None else new_id == old_id
        for old_id, new_id in id_pairs
    )


def test_verify_catalog_fields(spark, data_dir):
    def canonicalize(field: str, value: object) -> str:
        if field == "star_breakdown" and value is not None:
            valid_entries = (
                entry for entry in value if entry and entry["star"] is not None
            )
            value = sorted(
                {entry["star"]: entry["count"] for entry in valid_entries}.items()
            )
        return json.dumps(value)

    rows = read_table_rows(data_dir, "sightings")
    catalog = {}
    expected = []
    trusted_rows = [row for row in rows if row["dataset"] in shops.LOG_PRIORITY]
    for row in sorted(
        trusted_rows,
        key=lambda row: (shops.LOG_PRIORITY.index(row["dataset"]), row["seq"]),
    ):
        catalog.setdefault((row["source"], row["product_id"]), row)
    for row in (
        row
        for row in rows
        if row["dataset"] not in shops.LOG_PRIORITY and row["product_id"] is not None
    ):
        record = catalog.get((row["source"], row["product_id"]))
        for field in {
            name for name in schemas.PRODUCT_RECORD.names if row[name] is not None
        } - set(schemas.PRODUCT_KEY):
            is_match = record and canonicalize(field, row[field]) == canonicalize(
                field, record[field]
            )
            outcome = "ok" if is_match else "wrong" if record else "not_found"
            expected.append((row["seq"], field, record and record["seq"], outcome))
    result_df = sightings.verify_catalog_fields(spark, data_dir)
    assert_same_rows(
        collect_sorted_tuples(result_df, "seq", "field", "catalog_seq", "outcome"),
        expected,
    )
