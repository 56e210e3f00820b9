"""DuckDB reference SQL for the product matching queries."""

from shelfline.queries.shared_sql import fold_case_and_accents, slug

CROSS_SHOP_PRICES = f"""
WITH articles AS (
    SELECT source_name, {slug("name")} AS slug, count(*) AS listings, min(price) AS price
    FROM (SELECT DISTINCT * FROM flat_products WHERE price > 1) GROUP BY 1, 2)
SELECT slug, a.listings AS listings_a, b.listings AS listings_b, a.price AS price_a, b.price AS price_b,
    a.price - b.price AS price_gap, ['shop_a', 'same', 'shop_b'][2 + sign(a.price - b.price)] AS cheaper
FROM articles a JOIN articles b USING (slug)
WHERE a.source_name = 'shop_a' AND b.source_name = 'shop_b' AND slug <> ''"""

SIMILAR_LISTINGS = f"""
WITH uses AS (
    SELECT id, source_name, price, len(words) AS size, unnest(words) AS word
    FROM (SELECT *, list_distinct(regexp_extract_all({fold_case_and_accents("name")}, '[a-z0-9]+')) AS words
        FROM (SELECT DISTINCT * FROM flat_products)))
SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS similarity, a.price - b.price AS price_gap
FROM uses a JOIN uses b USING (word) WHERE a.source_name = 'shop_a' AND b.source_name = 'shop_b'
GROUP BY a.id, b.id, a.size, b.size, a.price, b.price HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""
