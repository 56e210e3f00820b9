"""DuckDB reference SQL for the cleaning queries."""

from shelfline.queries.shared_sql import (
    fold_case_and_accents,
    divide_half_even,
    instant,
    shop_comparison,
    slug,
    normalize_whitespace,
    strip,
)

_AMOUNT_COLUMNS = (
    "price",
    "market_price",
    "stock_quantity",
    "sold_count",
    "num_images",
)
_SERVICE_CATEGORIES_SQL = (
    "(SELECT term FROM category_rules WHERE rule_kind = 'service')"
)
_REPAIRED_COLUMNS_SQL = """
    CASE WHEN coalesce(brand, '') IN ('', 'Unknown') THEN 'Không rõ' ELSE brand END AS brand,
    coalesce(num_images, 0) AS num_images, CASE WHEN sold_count > 0 THEN sold_count ELSE 0 END AS sold_count,
    CASE WHEN stock_quantity > 0 AND stock_quantity < 99999999 THEN stock_quantity ELSE 0 END AS stock_quantity"""


def _parse_amount_sql(column: str) -> str:
    return rf"""list_transform([replace({strip(column)}, ',', '')], lambda t: CASE
        WHEN regexp_full_match(t, '[+-]?\d+(\.\d*)?') THEN try_cast(split_part(t, '.', 1) AS BIGINT)
        WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(trunc(try_cast(t AS DECIMAL(38, 15))) AS BIGINT)
        ELSE try_cast(regexp_extract(regexp_replace(t, '[^0-9-]', '', 'g'), '^-?\d+$') AS BIGINT) END)[1]"""


def _map_categories_sql(relation: str) -> str:
    return f"""
    WITH tidied AS (
        SELECT row_no, {normalize_whitespace("source")} AS source, trim(split_part({normalize_whitespace("category_path")}, '/', 1), ' ') AS root,
            {fold_case_and_accents(normalize_whitespace("product_type"))} AS kind,
            {slug("CASE WHEN root = '' THEN coalesce(crawl_category_name, '') ELSE root END")} AS collection
        FROM {relation}),
    matched AS (
        SELECT row_no, min(rule_id) AS rule_id FROM tidied JOIN category_rules ON CASE
            WHEN source = 'shop_a' THEN rule_kind = 'root' AND term = root
            WHEN rule_kind = 'keyword' THEN contains(kind, term) AND NOT coalesce(contains(kind, unless_term), false)
            ELSE rule_kind = 'whole' AND term = kind END
        GROUP BY row_no),
    by_collection AS (
        SELECT row_no, min(rule_id) AS rule_id FROM tidied JOIN category_rules ON term = collection
        WHERE source <> 'shop_a' AND rule_kind = 'slug' GROUP BY row_no)
    SELECT row_no, root, r.rule_id, coalesce(r.category, nullif(root, ''), 'Khác') AS category
    FROM tidied LEFT JOIN matched USING (row_no) LEFT JOIN by_collection USING (row_no)
    LEFT JOIN category_rules r ON r.rule_id = coalesce(matched.rule_id, by_collection.rule_id)"""


def _drop_reason_sql(typed_query: str) -> str:
    return f"""
    WITH typed AS MATERIALIZED ({typed_query})
    SELECT typed.* REPLACE ({normalize_whitespace("source")} AS source, {normalize_whitespace("name")} AS name, {normalize_whitespace("brand")} AS brand),
        category,
        CASE WHEN price IS NULL THEN 'missing_price' WHEN price = 0 THEN 'price_zero' WHEN price = 1 THEN 'price_one'
            WHEN price > market_price THEN 'price_above_market' WHEN category IN {_SERVICE_CATEGORIES_SQL} THEN 'service_spa'
            ELSE 'kept' END AS fate
    FROM typed JOIN ({_map_categories_sql("typed")}) USING (row_no)"""


def _dedupe_sql(typed_query: str, partition_by: str = "source, name") -> str:
    return f"""
    FROM (SELECT * REPLACE ({_REPAIRED_COLUMNS_SQL}, coalesce(market_price, price) AS market_price)
        FROM ({_drop_reason_sql(typed_query)}) WHERE fate = 'kept')
    QUALIFY row_number() OVER (PARTITION BY {partition_by}
        ORDER BY instant DESC NULLS LAST, price, stock_quantity DESC, sold_count DESC, row_no) = 1"""


def clean_catalog_sql(typed_query: str) -> str:
    """Build the clean catalog SQL from a query whose numeric columns and `instant` are already parsed."""
    return _derive_discounts_sql(f"({_dedupe_sql(typed_query)})")


def _derive_discounts_sql(relation: str) -> str:
    return f"""
    SELECT source, name, brand, category, num_images, price, market_price, saving AS discount_amount,
        coalesce({divide_half_even("100 * saving::HUGEINT", "market_price", 2)}, 0) AS discount_percent,
        (saving > 0)::INT AS has_discount, sold_count, stock_quantity, scraped_at
    FROM (SELECT *, CASE WHEN market_price > price THEN market_price - price ELSE 0 END AS saving FROM {relation})"""


_PARSED_AMOUNTS_SQL = ", ".join(
    f"{_parse_amount_sql(column)} AS {column}" for column in _AMOUNT_COLUMNS
)
_TYPED_RAW_CATALOG = f"""
SELECT * REPLACE ({_PARSED_AMOUNTS_SQL}, {normalize_whitespace("scraped_at")} AS scraped_at), {instant("scraped_at")} AS instant
FROM raw_catalog"""
_PRODUCT_TYPE_ONLY_CATALOG = "(SELECT * REPLACE ('' AS source, '' AS category_path, '' AS crawl_category_name) FROM raw_catalog)"

PARSE_AMOUNTS = f"SELECT row_no, {_PARSED_AMOUNTS_SQL} FROM raw_catalog"

PARSE_EVENT_TIMES = f"""
SELECT row_no, instant,
    CASE WHEN {normalize_whitespace("scraped_at")} = '' THEN 'blank' WHEN instant IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM ({_TYPED_RAW_CATALOG})"""

ADD_MATCH_KEYS = f"""
SELECT *, {fold_case_and_accents("tidy_name")} AS folded_name, {slug("tidy_name")} AS slug
FROM (SELECT row_no, {normalize_whitespace("name")} AS tidy_name FROM raw_catalog)"""

MAP_CATEGORIES = _map_categories_sql("raw_catalog")

NORMALIZE_TEXT = f"""
SELECT row_no, {", ".join(f"{normalize_whitespace(column)} AS {column}" for column in ("source", "name", "brand", "scraped_at"))}
FROM raw_catalog"""

CLASSIFY_PRODUCT_TYPE = f"""
SELECT product_type, count(*) AS total_rows, rule_id, CASE WHEN rule_id IS NOT NULL THEN category END AS category
FROM raw_catalog JOIN ({_map_categories_sql(_PRODUCT_TYPE_ONLY_CATALOG)}) USING (row_no) GROUP BY ALL"""

FILTER_PRICE_NOISE = f"""
FROM (SELECT row_no, price, coalesce(market_price, price) AS market_price FROM ({PARSE_AMOUNTS}))
WHERE price NOT IN (0, 1) AND price <= market_price"""

DEDUPE_LATEST = (
    f"SELECT source, name, row_no, instant FROM ({_dedupe_sql(_TYPED_RAW_CATALOG)})"
)

DROP_SERVICE_ROWS = f"SELECT * FROM staging_products ANTI JOIN {_SERVICE_CATEGORIES_SQL} ON category = term"

REPAIR_VALUES = f"SELECT * REPLACE ({_REPAIRED_COLUMNS_SQL}) FROM staging_products"

DERIVE_DISCOUNTS = _derive_discounts_sql("staging_products")

CLEAN_CATALOG = clean_catalog_sql(_TYPED_RAW_CATALOG)

CLEANING_AUDIT = f"""
WITH assessed AS ({_drop_reason_sql(_TYPED_RAW_CATALOG)}),
names AS (SELECT count(*) AS copies FROM assessed WHERE fate = 'kept' GROUP BY source, name),
totals AS (
    SELECT count(*) AS input_rows,
        count(*) FILTER (fate = 'missing_price') AS dropped_missing_price,
        count(*) FILTER (fate = 'price_zero') AS dropped_price_zero,
        count(*) FILTER (fate = 'price_one') AS dropped_price_one,
        count(*) FILTER (fate = 'price_above_market') AS dropped_price_above_market,
        count(*) FILTER (fate = 'service_spa') AS dropped_service_spa,
        count(*) FILTER (price NOT IN (0, 1) AND market_price IS NULL) AS market_price_imputed_from_price,
        count(*) FILTER (fate = 'kept' AND brand IN ('', 'Unknown')) AS brand_unknown_to_khong_ro,
        count(*) FILTER (fate = 'kept' AND stock_quantity < 0) AS stock_negative_to_zero,
        count(*) FILTER (fate = 'kept' AND stock_quantity >= 99999999) AS stock_sentinel_to_zero,
        count(*) FILTER (fate = 'kept' AND sold_count < 0) AS sold_count_negative_to_zero,
        (SELECT count(*) FROM names WHERE copies > 1) AS duplicate_keys_resolved,
        (SELECT coalesce(sum(copies - 1), 0)::BIGINT FROM names) AS duplicate_rows_removed,
        (SELECT count(*) FROM names) AS output_rows
    FROM assessed)
SELECT * FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME metric VALUE total)"""

VALIDATE_CATALOG = f"""
WITH totals AS (
    SELECT count(*) AS "rows",
        (SELECT count(*) FROM (SELECT 1 FROM staging_products GROUP BY source, name HAVING count(*) > 1))
            AS duplicate_keys_remaining,
        count(*) FILTER (stock_quantity < 0) AS negative_stock_remaining,
        count(*) FILTER (price IS NULL OR price <= 1) AS missing_or_invalid_price_remaining,
        count(*) FILTER (category IN {_SERVICE_CATEGORIES_SQL}) AS service_spa_remaining,
        count(*) FILTER (price > market_price) AS price_above_market_remaining,
        coalesce(max(stock_quantity), 0) AS max_stock_quantity, coalesce(max(sold_count), 0) AS max_sold_count
    FROM staging_products)
SELECT 'category_count' AS metric, category, count(*) AS total FROM staging_products GROUP BY category
UNION ALL SELECT metric, NULL, total FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME metric VALUE total)"""

RAW_CATALOG_TO_REPORTS = shop_comparison(f"""
SELECT *, source AS source_name, {strip("category")} AS category_name FROM ({CLEAN_CATALOG})
WHERE category_name <> ''""")

WEEKLY_PRICE_INDEX = f"""
WITH weekly AS MATERIALIZED (
    SELECT source, name, category, price::HUGEINT AS price, date_trunc('week', instant)::DATE AS week_start
    FROM ({_dedupe_sql(f"FROM ({_TYPED_RAW_CATALOG}) WHERE price > 0", "source, name, date_trunc('week', instant)")})
    WHERE instant IS NOT NULL AND name <> '')
SELECT w.source, w.category, w.week_start, count(*) AS num_products, count(e.price) AS matched_products,
    count(*) FILTER (w.price > e.price) AS price_rises, count(*) FILTER (w.price < e.price) AS price_cuts,
    geomean(w.price / e.price) AS weekly_ratio,
    100 * coalesce(product(weekly_ratio) OVER (PARTITION BY w.source, w.category ORDER BY w.week_start), 1)
        AS price_index
FROM weekly w LEFT JOIN weekly e ON e.source = w.source AND e.name = w.name AND e.week_start = w.week_start - 7
    AND w.price <= 10 * e.price AND e.price <= 10 * w.price
GROUP BY 1, 2, 3"""

READ_CATALOG_CSV = """
SELECT * REPLACE (nullif(source, '') AS source, nullif(name, '') AS name, nullif(brand, '') AS brand,
    nullif(category, '') AS category, nullif(scraped_at, '') AS scraped_at)
FROM staging_products"""
