"""DuckDB SQL reference implementations of the crawl log queries."""

from shelfline.operators.records import REQUIRED_FIELDS
from shelfline.queries.shared_sql import (
    to_absolute_url,
    instant,
    is_discounted,
    integer_discount_percent,
)

_CONSOLIDATED_CATALOG = """(
    SELECT * FROM sightings WHERE dataset IN ('shop_a_full', 'shop_a_listing', 'shop_b_full')
    QUALIFY row_number() OVER (PARTITION BY source, product_id
        ORDER BY list_position(['shop_a_full', 'shop_a_listing', 'shop_b_full'], dataset), seq) = 1)"""
_FIRST_SIGHTINGS = "(FROM sightings QUALIFY row_number() OVER (PARTITION BY source, product_id ORDER BY seq) = 1)"
_JOINED_TAGS = "list_aggregate(tags, 'string_agg', '|')"


def _size(array_expr: str) -> str:
    return f"coalesce(len({array_expr}), 0)::INT"


def _is_present(field: str) -> str:
    return (
        f"{_size(field)} > 0"
        if field in ("star_breakdown", "comments")
        else f"{field} IS NOT NULL"
    )


DEDUPE_FIRST_SEEN = f"""
WITH seen AS (
    SELECT min(seq) AS seq, count(*) AS num_sightings,
        list(coalesce(nullif(crawl_category_name, ''), crawl_category_key) ORDER BY seq) AS met
    FROM sightings GROUP BY source, product_id)
SELECT source, product_id, seq, name, brand, price, scraped_at, num_sightings,
    list_filter(met, lambda category, i: category <> '' AND list_position(met, category) = i) AS seen_in_categories
FROM sightings JOIN seen USING (seq)"""

CONSOLIDATE_CATALOG = f"""
SELECT source, product_id, dataset, seq, name, brand, category_path, product_type, {_JOINED_TAGS} AS tags,
    {_size("images")} AS num_images, {_size("variants")} AS num_variants, price, market_price,
    has_voucher::INT AS has_voucher, available::INT AS available, sold_count, stock_quantity, scraped_at
FROM {_CONSOLIDATED_CATALOG}"""

_MISSING_FIELDS = ", ".join(
    f"CASE WHEN NOT {_is_present(field)} THEN '{field}' END"
    for field in REQUIRED_FIELDS
)

FLATTEN_PRODUCTS = f"""
SELECT seq, source, product_id, {_size("images")} AS num_images, {_size("variants")} AS num_variants,
    {_size("comments")} AS num_comments_sampled, {_size("reviews")} AS num_reviews_sampled, {_JOINED_TAGS} AS tags,
    '{{' || list_aggregate(['"' || s.star || '": ' || coalesce(s.count::TEXT, 'null') FOR s IN star_breakdown],
        'string_agg', ', ') || '}}' AS star_breakdown,
    [field FOR field IN missing IF field IS NOT NULL] AS missing_fields
FROM (SELECT *, [{_MISSING_FIELDS}] AS missing FROM sightings)"""

READ_LATEST_EXPORT = f"""
SELECT seq, left(dataset, 6) AS site, dataset, product_id, name, price, images, {_size("variants")} AS num_variants
FROM sightings WHERE left(dataset, 7) IN ('shop_a_', 'shop_b_')
QUALIFY dataset = max(dataset) OVER (PARTITION BY site)"""

SKIP_SEEN = """
SELECT seq, dataset, source, product_id, name, price FROM sightings incoming
WHERE NOT ends_with(dataset, '_full') AND NOT EXISTS (
    FROM sightings known WHERE ends_with(known.dataset, '_full') AND known.source = incoming.source
        AND known.product_id IS NOT DISTINCT FROM incoming.product_id)"""

FLAG_AVAILABILITY = f"""
SELECT seq, {", ".join(f"{_is_present(field)} AS {field}" for field in REQUIRED_FIELDS)} FROM sightings"""

DERIVE_VOUCHERS = f"""
SELECT seq, coalesce(discount_percent, {integer_discount_percent("market_price")}) AS discount_percent,
    {is_discounted("market_price")} AS has_voucher
FROM sightings"""

ROLLUP_VARIANTS = """
WITH offers AS (SELECT seq, unnest(variants) AS v, generate_subscripts(variants, 1) AS pos FROM sightings)
SELECT seq, first(v.price ORDER BY nullif(v.price, 0) NULLS LAST, pos) AS price,
    first(v.compare_at_price ORDER BY nullif(v.price, 0) NULLS LAST, pos) AS market_price,
    min(nullif(v.price, 0)) AS price_min, max(nullif(v.price, 0)) AS price_max,
    coalesce(sum(v.inventory_quantity), 0)::BIGINT AS stock_quantity
FROM (SELECT seq FROM sightings) LEFT JOIN offers USING (seq) GROUP BY seq"""

NORMALIZE_URLS = rf"""
SELECT DISTINCT {to_absolute_url("crumb.url")} AS url,
    nullif(regexp_extract(url, '/danh-muc/([a-z0-9-]+-c\d+)\.html', 1), '') AS category_key,
    split_part(category_key, '-c', -1)::BIGINT AS category_id
FROM (SELECT unnest(category_breadcrumb) AS crumb FROM sightings)"""

FIELD_COVERAGE = "\nUNION ALL ".join(
    f"""SELECT dataset, '{field}' AS field, count(*) AS total_rows, count(DISTINCT [product_id]) AS distinct_products,
        count(*) FILTER ({_is_present(field)}) AS present_rows, (100 * present_rows // total_rows)::INT AS present_percent
    FROM sightings GROUP BY dataset"""
    for field in REQUIRED_FIELDS
)

CHECK_EXPECTED_VALUES = "\nUNION ALL ".join(
    f"""SELECT row_no, '{field}' AS field, source, product_id, try_cast(known.{field} AS BIGINT) AS expected,
        s.{field} AS actual, CASE WHEN seq IS NULL THEN 'not_found'
            WHEN abs(expected::HUGEINT - actual) <= {tolerance} THEN 'ok' ELSE 'wrong' END AS outcome
    FROM raw_catalog known LEFT JOIN {_FIRST_SIGHTINGS} s USING (source, product_id)
    WHERE source <> '' AND product_id <> '' AND regexp_full_match(known.{field}, '[0-9]{{1,18}}')"""
    for field, tolerance in (("price", 0), ("market_price", 0), ("sold_count", 5))
)

SOURCE_SUMMARY = f"""
SELECT source, count(*) AS num_products, avg(price) AS avg_price, avg(discount_percent) AS avg_discount_percent,
    avg(rating_average) AS avg_rating, sum(stock_quantity)::BIGINT AS total_stock, sum(sold_count)::BIGINT AS total_sold
FROM {_CONSOLIDATED_CATALOG} GROUP BY source"""

BRAND_STATS = f"SELECT brand, count(*) AS num_products, avg(price) AS avg_price FROM {_CONSOLIDATED_CATALOG} GROUP BY brand"

TOP_BRANDS = f"""
SELECT (row_number() OVER (ORDER BY num_products DESC, brand))::INT AS place, brand, num_products
FROM ({BRAND_STATS}) WHERE brand <> '' QUALIFY place <= 5"""

TOP_SELLERS = f"""
SELECT (row_number() OVER (ORDER BY sold_count DESC NULLS LAST, product_id NULLS LAST))::INT AS place,
    product_id, name, sold_count
FROM {_CONSOLIDATED_CATALOG} WHERE source = 'shop_a' QUALIFY place <= 3"""

DEEP_DISCOUNTS = f"""
SELECT source, product_id,
    row_number() OVER (ORDER BY sold_count DESC NULLS LAST, source, product_id NULLS LAST) AS place,
    name, price, discount_percent, sold_count
FROM {_CONSOLIDATED_CATALOG} WHERE discount_percent >= 50"""

PRICE_HISTORY = f"""
WITH timed AS (
    SELECT source, product_id, price, instant, row_number() OVER product AS step,
        step - row_number() OVER (PARTITION BY source, product_id, price ORDER BY instant, seq) AS run
    FROM (SELECT *, {instant("scraped_at")} AS instant FROM sightings)
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND instant IS NOT NULL
    WINDOW product AS (PARTITION BY source, product_id ORDER BY instant, seq)),
periods AS (
    SELECT source, product_id, price, min(step) AS step, min(instant) AS valid_from, count(*) AS num_sightings
    FROM timed GROUP BY source, product_id, price, run)
SELECT source, product_id, row_number() OVER product AS period_no, price, lag(price) OVER product AS previous_price,
    valid_from, lead(valid_from) OVER product AS valid_to, num_sightings
FROM periods WINDOW product AS (PARTITION BY source, product_id ORDER BY step)"""

AUDIT_DISCOUNTS = f"""
WITH periods AS ({PRICE_HISTORY}),
steps AS (
    SELECT source, product_id, market_price,
        row_number() OVER (PARTITION BY source, product_id ORDER BY instant, seq) AS step
    FROM (SELECT *, {instant("scraped_at")} AS instant FROM sightings)
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND instant IS NOT NULL),
opened AS (
    SELECT *, sum(num_sightings) OVER (PARTITION BY source, product_id ORDER BY period_no) - num_sightings + 1 AS step
    FROM periods),
claims AS (
    SELECT source, product_id, period_no, valid_from, price, market_price,
        (SELECT min(e.price) FROM periods e
        WHERE e.source = p.source AND e.product_id = p.product_id AND e.period_no < p.period_no AND e.price > 1
            AND e.valid_to > p.valid_from - INTERVAL 720 HOURS) AS prior_price
    FROM opened p JOIN steps USING (source, product_id, step) WHERE market_price > price AND price > 1)
SELECT *, 100 * (market_price - price)::DOUBLE / market_price AS claimed_percent,
    100 * (prior_price - price)::DOUBLE / prior_price AS real_percent,
    CASE WHEN prior_price IS NULL THEN 'unknown' WHEN price >= prior_price THEN 'no_saving'
        WHEN market_price > prior_price THEN 'overstated' ELSE 'genuine' END AS verdict
FROM claims"""

SALES_VELOCITY = f"""
WITH readings AS (
    SELECT *, {instant("scraped_at")} AS instant FROM sightings
    WHERE product_id IS NOT NULL AND sold_count >= 0 AND instant IS NOT NULL)
SELECT source, product_id, min(instant) AS first_seen, max(instant) AS last_seen,
    last(sold_count ORDER BY instant, seq) - first(sold_count ORDER BY instant, seq) AS units_sold,
    units_sold / nullif((epoch_us(last_seen) - epoch_us(first_seen)) / 86400e6, 0) AS units_per_day,
    last(stock ORDER BY instant, seq) AS stock_quantity,
    CASE WHEN units_per_day > 0 THEN last(stock ORDER BY instant, seq) / units_per_day END AS days_of_stock
FROM (SELECT *, CASE WHEN stock_quantity BETWEEN 0 AND 99999998 THEN stock_quantity ELSE 0 END AS stock FROM readings)
GROUP BY source, product_id"""
