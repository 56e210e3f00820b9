"""DuckDB SQL equivalents of the report queries."""

from shelfline.queries.shared_sql import divide_half_even, mean, strip, rounded_mean

_TWO_SHOPS = "flat_products WHERE source_name IN ('shop_a', 'shop_b')"
_BAND_NO = """CASE WHEN price < 100000 THEN 1 WHEN price <= 300000 THEN 2 WHEN price <= 500000 THEN 3
    WHEN price <= 1000000 THEN 4 ELSE 5 END"""
_BAND = f"['<100k', '100k-300k', '300k-500k', '500k-1M', '>1M'][{_BAND_NO}]"

OOS_RATE = f"""
SELECT category_name, count(*) AS total_products, count(*) FILTER (stock_quantity = 0) AS total_oos,
    {divide_half_even("100 * total_oos", "total_products", 2)} AS oos_rate_percent, oos_rate_percent > 20 AS alert
FROM flat_products WHERE stock_quantity IS NOT NULL AND {strip("category_name")} <> '' GROUP BY category_name"""

PRICE_BAND_DEMAND = f"""
SELECT {_BAND} AS price_bucket, {_BAND_NO} AS band_no, sum(sold_count)::BIGINT AS total_sold_volume
FROM flat_products WHERE price IS NOT NULL AND sold_count IS NOT NULL GROUP BY ALL"""

_TRIMMED_CATEGORIES = f"""(SELECT * REPLACE ({strip("category_name")} AS category_name) FROM flat_products)
WHERE category_name <> ''"""

CATEGORY_COUNT = f"""
SELECT *, {divide_half_even("100 * total_products", "sum(total_products) OVER ()", 1)} AS share_percent
FROM (SELECT category_name, count(*) AS total_products FROM {_TRIMMED_CATEGORIES} GROUP BY ALL)"""

CATEGORY_PRICE = f"""
SELECT category_name, {mean("price")} AS avg_price, {mean("market_price")} AS avg_market_price
FROM {_TRIMMED_CATEGORIES} AND price IS NOT NULL AND market_price IS NOT NULL GROUP BY category_name"""

BRAND_PRICE_COMPARE = f"""
WITH per_shop AS (
    SELECT lower({strip("source_name")}) AS shop, {strip("brand_name")} AS brand,
        {mean("price")} AS avg_price, sum(sold_count) AS sold
    FROM flat_products WHERE price IS NOT NULL AND sold_count IS NOT NULL GROUP BY 1, 2)
SELECT brand AS brand_name, a.avg_price AS avg_price_shop_a, b.avg_price AS avg_price_shop_b,
    (a.sold + b.sold)::BIGINT AS total_sold
FROM per_shop a JOIN per_shop b USING (brand)
WHERE a.shop = 'shop_a' AND b.shop = 'shop_b' AND lower(brand) NOT IN ('', 'no brand')"""

TOP_COMPARED_BRANDS = f"""
SELECT (row_number() OVER (ORDER BY total_sold DESC, brand_name))::INT AS place, *
FROM ({BRAND_PRICE_COMPARE}) QUALIFY place <= 15"""

PRICE_GAP = f"""
SELECT source_name, category_name, {rounded_mean("market_price - price")} AS avg_price_gap
FROM {_TWO_SHOPS} GROUP BY ALL"""

DISCOUNT_BUCKET = f"""
SELECT source_name,
    CASE WHEN discount_percent <= 10 THEN '00-10%' WHEN discount_percent <= 20 THEN '11-20%'
        WHEN discount_percent <= 30 THEN '21-30%' WHEN discount_percent <= 50 THEN '31-50%'
        WHEN discount_percent > 50 THEN 'tren-50%' END AS discount_bucket,
    {rounded_mean("sold_count")} AS avg_sold_count, count(*) AS num_products
FROM {_TWO_SHOPS} GROUP BY ALL"""

CATEGORY_SCALE = f"""
SELECT source_name, category_name, count(*) AS total_products, sum(sold_count)::BIGINT AS total_sold
FROM {_TWO_SHOPS} GROUP BY ALL"""

PRICE_RANGE = f"""
SELECT source_name, category_name, min(price) AS min_price, max(price) AS max_price, {rounded_mean("price")} AS avg_price
FROM {_TWO_SHOPS} AND price > 0 GROUP BY ALL"""

CATEGORY_WINNER = """
SELECT category_name AS category, brand_name AS winning_brand, sum(sold_count)::BIGINT AS max_sold
FROM flat_products WHERE category_name IS NOT NULL AND brand_name IS NOT NULL AND sold_count IS NOT NULL
GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY category ORDER BY max_sold DESC, winning_brand) = 1"""

IMAGE_IMPACT = f"""
SELECT {_BAND} AS price_tier, num_images, count(*) AS num_products, {mean("sold_count")} AS avg_sold_count
FROM flat_products WHERE price IS NOT NULL AND num_images IS NOT NULL AND sold_count IS NOT NULL GROUP BY 1, 2"""

BCG_MATRIX = """
SELECT id,
    [['dog', 'question_mark'], ['cash_cow', 'star']]
        [1 + (sold_count >= avg(sold_count) OVER ())::INT]
        [1 + (discount_percent >= favg(discount_percent) OVER ())::INT] AS bcg_group,
    brand_name AS brand, name AS product_name, sold_count, discount_percent
FROM flat_products WHERE sold_count IS NOT NULL AND isfinite(discount_percent)"""

TOP_OUT_OF_STOCK = """
SELECT (row_number() OVER (ORDER BY sold_count DESC, id))::INT AS place,
    id, category_name AS category, brand_name AS brand, name AS product_name, sold_count
FROM (SELECT DISTINCT * FROM flat_products) WHERE stock_quantity = 0 AND sold_count IS NOT NULL QUALIFY place <= 10"""

INVENTORY_CAPITAL = """
SELECT category_name AS category, brand_name AS brand, sum(stock_quantity)::BIGINT AS total_stock,
    sum(price::HUGEINT * stock_quantity)::DECIMAL(38, 0) AS total_capital
FROM flat_products WHERE price IS NOT NULL AND stock_quantity IS NOT NULL GROUP BY ALL"""

BRAND_REVENUE = """
SELECT brand_name AS brand, sum(price::HUGEINT * sold_count)::DECIMAL(38, 0) AS total_revenue,
    avg(discount_percent) AS avg_discount_percent
FROM flat_products WHERE price IS NOT NULL AND sold_count IS NOT NULL GROUP BY ALL"""

_REPORTS = {
    "oos_rate": OOS_RATE,
    "price_band_demand": PRICE_BAND_DEMAND,
    "category_count": CATEGORY_COUNT,
    "category_price": CATEGORY_PRICE,
    "brand_price_compare": BRAND_PRICE_COMPARE,
    "price_gap": PRICE_GAP,
    "discount_bucket": DISCOUNT_BUCKET,
    "category_scale": CATEGORY_SCALE,
    "price_range": PRICE_RANGE,
    "category_winner": CATEGORY_WINNER,
    "image_impact": IMAGE_IMPACT,
    "bcg_matrix": BCG_MATRIX,
    "top_out_of_stock": TOP_OUT_OF_STOCK,
    "inventory_capital": INVENTORY_CAPITAL,
    "brand_revenue": BRAND_REVENUE,
}

REFRESH_ALL_REPORTS = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS total_rows FROM ({report_sql})"
    for name, report_sql in _REPORTS.items()
)

DASHBOARD_CHARTS = "\nUNION ALL ".join(
    f"""SELECT '{chart}' AS chart, {label_col} AS label, '{series_col}' AS series,
        (row_number() OVER (ORDER BY {order_by}))::INT AS place, {series_col}::DOUBLE AS figure
    FROM ({_REPORTS[chart]}) QUALIFY place <= 15 OR chart <> 'brand_price_compare'"""
    for chart, label_col, order_by, series_col in (
        ("oos_rate", "category_name", "category_name", "oos_rate_percent"),
        ("price_band_demand", "price_bucket", "band_no", "total_sold_volume"),
        ("category_count", "category_name", "category_name", "total_products"),
        ("category_price", "category_name", "category_name", "avg_price"),
        ("category_price", "category_name", "category_name", "avg_market_price"),
        (
            "brand_price_compare",
            "brand_name",
            "total_sold DESC, brand_name",
            "avg_price_shop_a",
        ),
        (
            "brand_price_compare",
            "brand_name",
            "total_sold DESC, brand_name",
            "avg_price_shop_b",
        ),
    )
)
