"""DuckDB SQL equivalents of the queries over raw crawl responses."""

from shelfline.queries.cleaning_sql import clean_catalog_sql
from shelfline.queries.shared_sql import (
    WHITESPACE_PATTERN,
    to_absolute_url,
    strip,
    normalize_whitespace_or_null,
    is_discounted,
    integer_discount_percent,
)


def _responses(kind: str) -> str:
    return f"""(SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
        make_timestamp(epoch_us(fetched_at)) AS scraped_at
    FROM (SELECT DISTINCT * FROM payloads WHERE kind = '{kind}'))"""


def _unnest_json_array(
    relation: str,
    path: str,
    item_alias: str = "item",
    pos_alias: str = "pos",
    inside: str = "doc",
) -> str:
    array_expr = f"json_extract({inside}, '$.{path}[*]')"
    return f"(SELECT *, unnest({array_expr}) AS {item_alias}, (generate_subscripts({array_expr}, 1) - 1)::INT AS {pos_alias} FROM {relation})"


def _latest_responses(kind: str) -> str:
    return f"""(SELECT * FROM {_responses(kind)} WHERE product_id IS NOT NULL AND json_type(doc, '$.data') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, payload_id DESC) = 1)"""


def _json_string(path: str, inside: str = "item") -> str:
    return f"json_extract_string({inside}, '$.{path}')"


def _json_array(path: str, inside: str = "item") -> str:
    return f"coalesce(json_extract({inside}, '$.{path}[*]'), [])"


def _json_amount(path: str, inside: str = "item") -> str:
    string_expr = _json_string(path, inside)
    return f"""CASE json_type({inside}, '$.{path}')
        WHEN 'VARCHAR' THEN try_cast(regexp_replace({string_expr}, '[^0-9]', '', 'g') AS BIGINT)
        WHEN 'DOUBLE' THEN try_cast(round_even({string_expr}::DOUBLE, 0) AS BIGINT) ELSE try_cast({string_expr} AS BIGINT) END"""


def _truncate_text(expr: str, max_length: int) -> str:
    return f"""list_transform([{normalize_whitespace_or_null(expr)}],
        lambda t: CASE WHEN length(t) > {max_length} THEN rtrim(left(t, {max_length}), ' ') || '…' ELSE t END)[1]"""


def _extract_category_key(json_col: str) -> str:
    key_exprs = (
        f"nullif(regexp_extract({_json_string(field, json_col)}, '{_CATEGORY_LINK_PATTERN}', 1), '')"
        for field in ("url", "path")
    )
    return f"coalesce({', '.join(key_exprs)})"


_CATEGORY_LINK_PATTERN = r"/danh-muc/([a-z0-9-]+-c\d+)\.html"
_TREE_ENTRIES = _unnest_json_array(
    _responses("category_tree"), "data.categoryLeft.subCate"
)
_TREE_CHILDREN = _unnest_json_array(
    _TREE_ENTRIES, "subCateItem", "child", "child_pos", inside="item"
)
_LISTING_ITEMS = _unnest_json_array(_responses("listing"), "data.products")
_COLLECTION_ITEMS = _unnest_json_array(_responses("collection_products"), "products")

DISCOVER_CATEGORIES = rf"""
WITH mentions(category_key, name, place, is_seed) AS (
    SELECT category_key, NULL, NULL, true FROM payloads WHERE kind = 'category_tree'
    UNION ALL SELECT {_extract_category_key("item")}, {_json_string("name")}, [payload_id, pos, -1], false FROM {_TREE_ENTRIES}
    UNION ALL SELECT {_extract_category_key("child")}, {_json_string("name", "child")}, [payload_id, pos, child_pos], false
    FROM {_TREE_CHILDREN})
SELECT category_key, try_cast(regexp_extract(category_key, '-c(\d+)$', 1) AS BIGINT) AS category_id,
    first(name ORDER BY place) FILTER (name <> '') AS category_name, bool_or(is_seed) AS is_seed
FROM mentions WHERE category_key <> '' GROUP BY category_key"""

CATEGORY_ANCESTORS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT {_extract_category_key("item")} AS parent, {_extract_category_key("child")} AS below FROM {_TREE_CHILDREN}
    WHERE parent <> below),
reached(ancestor_key, category_key, distance) USING KEY (ancestor_key, category_key) AS (
    SELECT parent, below, 1 FROM links
    UNION ALL
    SELECT DISTINCT step.ancestor_key, below, step.distance + 1 FROM reached step JOIN links ON parent = category_key
    WHERE below <> step.ancestor_key AND NOT EXISTS (
        FROM recurring.reached known WHERE known.ancestor_key = step.ancestor_key AND known.category_key = below))
SELECT * FROM reached"""

DISCOVER_COLLECTIONS = f"""
WITH linked AS (
    SELECT unnest(regexp_extract_all(body, '/collections/([a-z0-9-]+)', 1)) AS handle
    FROM payloads WHERE kind = 'sitemap'),
entries AS (
    SELECT {_json_string("handle")} AS handle, {_json_string("id")}::BIGINT AS id, {_json_string("title")} AS title
    FROM {_unnest_json_array(_responses("collections"), "collections")} WHERE handle <> ''
    QUALIFY row_number() OVER (PARTITION BY handle ORDER BY payload_id DESC, pos DESC) = 1)
SELECT handle, id AS collection_id, coalesce(nullif(title, ''), handle) AS collection_name
FROM (SELECT handle FROM linked UNION SELECT handle FROM entries WHERE NOT EXISTS (FROM linked))
LEFT JOIN entries USING (handle) WHERE handle NOT IN ('all', 'frontpage', 'test', 'test-nhom-qua-tang')"""

_SITEMAP_MENTIONS = " UNION ALL ".join(
    f"""SELECT '{kind}' AS link_kind, payload_id, unnest(found) AS link, generate_subscripts(found, 1) - 1 AS pos
    FROM (SELECT payload_id, regexp_extract_all(body, '{pattern}', 1) AS found FROM {_responses("sitemap")})"""
    for kind, pattern in (
        ("url", "<loc>(.*?)</loc>"),
        ("product", "/products/([a-z0-9-]+)"),
        ("collection", "/collections/([a-z0-9-]+)"),
    )
)

EXTRACT_SITEMAP_LINKS = f"""
SELECT link_kind, link, count(*) AS mentions, count(DISTINCT payload_id) AS sitemaps,
    min(payload_id) AS first_payload_id, first(pos ORDER BY payload_id, pos)::INT AS first_pos
FROM ({_SITEMAP_MENTIONS}) GROUP BY link_kind, link"""

_PAGE_COVERAGE = f"""
WITH categories AS (
    SELECT category_key, count(*) FILTER (NOT usable) AS failed_payloads,
        coalesce(first({_json_string("data.meta_data.products_total", "doc")}::BIGINT
            ORDER BY fetched_at DESC, payload_id DESC) FILTER (usable), 0) AS products_total,
        coalesce(list(page) FILTER (usable AND page IS NOT NULL), []) AS pages,
        coalesce(flatten(list(json_extract_string(doc, '$.data.products[*].id')) FILTER (usable)), []) AS ids
    FROM (SELECT *, coalesce(json_type(doc, '$.data.products') = 'ARRAY', false) AS usable FROM {_responses("listing")})
    GROUP BY category_key)"""

CRAWL_COMPLETENESS = f"""{_PAGE_COVERAGE}
SELECT category_key, products_total, try_cast(greatest(ceil(products_total / 40), 1) AS INT) AS expected_pages,
    [n::INT FOR n IN generate_series(1, if(expected_pages <= 2 ** 31 * 8 / 33, expected_pages, NULL))
        IF NOT list_contains(pages, n)] AS missing_pages,
    failed_payloads, list_unique(ids)::BIGINT AS distinct_products
FROM categories"""

MISSING_PAGE_RANGES = f"""{_PAGE_COVERAGE}
SELECT category_key, page + 1 AS first_page,
    coalesce(lead(page) OVER (PARTITION BY category_key ORDER BY page) - 1, expected) AS last_page
FROM (SELECT DISTINCT category_key, (greatest(products_total, 1) - 1) // 40 + 1 AS expected,
    unnest(pages || [0])::BIGINT AS page FROM categories)
WHERE page BETWEEN 0 AND expected
QUALIFY first_page <= last_page"""

CAP_PER_CATEGORY = f"""
SELECT category_key, (row_number() OVER (PARTITION BY category_key ORDER BY page, payload_id, pos))::INT AS place,
    page, payload_id, pos, listed_id AS product_id
FROM (SELECT *, {_json_string("id")} AS listed_id FROM {_LISTING_ITEMS}) listed
WHERE page IN (1, 2) AND NOT EXISTS (
    FROM sightings s WHERE dataset = 'shop_a_full' AND s.source = listed.source
        AND s.product_id IS NOT DISTINCT FROM listed_id)
QUALIFY place <= 25"""

INGEST_LISTINGS = f"""
SELECT payload_id, pos, {_json_string("id")} AS product_id, {normalize_whitespace_or_null(_json_string("name"))} AS name,
    {normalize_whitespace_or_null(_json_string("brand.name"))} AS brand, {normalize_whitespace_or_null(_json_string("category_name_level"))} AS category_path,
    {to_absolute_url(_json_string("image"))} AS image, price, market_price,
    coalesce({_json_string("discount_percent")}::INT, {integer_discount_percent("market_price")}) AS discount_percent,
    {is_discounted("market_price")} AS has_voucher, {_json_string("rating.average")}::DOUBLE AS rating_average,
    {_json_string("rating.total")}::BIGINT AS review_count, {_json_string("bought_count")}::BIGINT AS sold_count,
    {_json_amount("quantity")} AS stock_quantity, scraped_at
FROM (SELECT *, {_json_amount("price")} AS price, {_json_amount("market_price")} AS market_price FROM {_LISTING_ITEMS})"""

LIST_VARIANTS = f"""
SELECT payload_id, pos, variant_pos, {_json_string("id", "v")}::BIGINT AS variant_id, {_json_string("sku", "v")} AS sku,
    price, compare_at_price,
    CASE WHEN compare_at_price IS NULL THEN 0 ELSE {integer_discount_percent("compare_at_price")} END AS discount_percent,
    {is_discounted("compare_at_price")} AS has_voucher, {_json_amount("inventory_quantity", "v")} AS inventory_quantity,
    {_json_string("available", "v")}::BOOLEAN AS available, {_json_string("grams", "v")}::DOUBLE AS weight_grams
FROM (SELECT *, {_json_amount("price", "v")} AS price, nullif({_json_amount("compare_at_price", "v")}, 0) AS compare_at_price
    FROM {_unnest_json_array(_COLLECTION_ITEMS, "variants", "v", "variant_pos", inside="item")})"""

_IMAGE_SRC = "CASE json_type(i) WHEN 'VARCHAR' THEN i ->> '$' ELSE i ->> '$.src' END"

INGEST_COLLECTION_PRODUCTS = f"""
WITH variants AS ({LIST_VARIANTS}),
rolled AS (
    SELECT payload_id, pos, first(variants ORDER BY nullif(price, 0) NULLS LAST, variant_pos) AS shown,
        min(nullif(price, 0)) AS price_min, max(nullif(price, 0)) AS price_max, sum(inventory_quantity) AS stock
    FROM variants GROUP BY payload_id, pos),
items AS (
    SELECT *, {normalize_whitespace_or_null(_json_string("product_type"))} AS product_type,
        [u FOR u IN [{to_absolute_url(_IMAGE_SRC)} FOR i IN {_json_array("images")}] IF u IS NOT NULL] AS images
    FROM {_COLLECTION_ITEMS})
SELECT payload_id, pos, {_json_string("id")} AS product_id, {normalize_whitespace_or_null(_json_string("title"))} AS name, {normalize_whitespace_or_null(_json_string("vendor"))} AS brand,
    product_type, nullif(concat_ws(' / ', nullif(category_name, ''), product_type), '') AS category_path,
    CASE json_type(item, '$.tags')
        WHEN 'VARCHAR' THEN [t FOR t IN [{strip("p")} FOR p IN string_split({_json_string("tags")}, ',')] IF t <> '']
        ELSE [t ->> '$' FOR t IN {_json_array("tags")}] END AS tags,
    coalesce({to_absolute_url(_json_string("image.src"))}, images[1]) AS image, len(images)::INT AS num_images,
    shown.price, shown.compare_at_price AS market_price, shown.discount_percent, shown.has_voucher,
    price_min, price_max, {_json_amount("sole_quantity")} AS sold_count, coalesce(stock, 0)::BIGINT AS stock_quantity
FROM items LEFT JOIN rolled USING (payload_id, pos)"""

ENRICH_DETAIL = f"""
SELECT product_id, payload_id,
    [u FOR u IN [{to_absolute_url(_json_string("image", "g"))} FOR g IN {_json_array("gallery")}] IF u IS NOT NULL] AS images,
    {_json_string("comment.total")}::BIGINT AS comment_count, {_json_string("rating.average")}::DOUBLE AS rating_average,
    {_json_string("rating.total")}::BIGINT AS review_count, {normalize_whitespace_or_null(_json_string("price_detail.coupons"))} AS voucher_text,
    {normalize_whitespace_or_null(_json_string("announce.number"))} AS announce_number, {_json_amount("price_detail.final_price")} AS final_price,
    {_json_amount("quantity")} AS stock_quantity,
    list_aggregate([nullif({_json_string("name", "c")}, '') FOR c IN {_json_array("category_list")}], 'string_agg', ' / ')
        AS category_path
FROM (SELECT *, json_extract([b FOR b IN {_json_array("data.blocks", "doc")} IF {_json_string("type", "b")} = 'CommonInfo'][1],
    '$.common_data') AS item FROM {_latest_responses("detail")})"""

ENRICH_REVIEWS = f"""
WITH latest AS {_latest_responses("reviews")},
stars AS (
    SELECT product_id, {_json_string("star")}::INT AS star, last(coalesce({_json_string("count")}, '0') ORDER BY pos) AS tally
    FROM {_unnest_json_array("latest", "data.rating.stars")} WHERE star IS NOT NULL GROUP BY 1, 2)
SELECT product_id, payload_id, {_json_string("data.total", "doc")}::BIGINT AS review_total,
    [f.tally FOR f IN filters IF f.name = 'filter_all' AND f.tally IS NOT NULL][1] AS filter_all_count,
    [f.tally FOR f IN filters IF f.name = 'filter_has_image'][-1] AS comment_with_image_count,
    (SELECT string_agg(star || ':' || tally, ',' ORDER BY star DESC) FROM stars WHERE stars.product_id = r.product_id)
        AS star_breakdown,
    [{_json_string("rating.star", "k")}::INT FOR k IN kept] AS review_stars,
    [{_truncate_text(_json_string("content", "k"), 500)} FOR k IN kept] AS review_texts,
    [{_truncate_text(_json_string("answer_rating", "k"), 300)} FOR k IN kept] AS review_replies
FROM (SELECT *, {_json_array("data.reviews", "doc")}[:5] AS kept,
    [struct_pack(name := {_json_string("key", "f")}, tally := {_json_string("count", "f")}::BIGINT)
        FOR f IN {_json_array("data.rating.filter", "doc")}] AS filters FROM latest) r"""

ENRICH_COMMENTS = f"""
SELECT product_id, payload_id, {_json_string("data.meta_data.comments_total", "doc")}::BIGINT AS comment_count,
    [{_truncate_text(_json_string("content", "k"), 500)} FOR k IN kept] AS comment_texts,
    [{normalize_whitespace_or_null(_json_string("user.fullname", "k"))} FOR k IN kept] AS comment_users,
    [len(a)::INT FOR a IN answers] AS reply_counts, flatten(answers) AS replies
FROM (SELECT *, [[r FOR r IN [{_truncate_text(_json_string("content", "s"), 300)} FOR s IN {_json_array("sub_comments", "k")}]
        IF r IS NOT NULL] FOR k IN kept] AS answers
    FROM (SELECT *, {_json_array("data.comments", "doc")}[:5] AS kept FROM {_latest_responses("comments")}))"""

_DEDUPE_BY_PRODUCT_ID = (
    "QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY payload_id, pos) = 1"
)
_DEEP_PRODUCTS = f"""
SELECT product_id, name, brand, coalesce(l.category_path, d.category_path) AS category_path,
    coalesce(l.image, d.images[1]) AS image, greatest(len(d.images), (l.image IS NOT NULL)::INT)::INT AS num_images,
    coalesce(price, final_price) AS price, market_price, discount_percent, voucher_text,
    coalesce(d.rating_average, l.rating_average) AS rating_average,
    coalesce(review_total, d.review_count, l.review_count, filter_all_count) AS review_count,
    coalesce(c.comment_count, d.comment_count) AS comment_count, comment_with_image_count, star_breakdown,
    coalesce(len(review_texts), 0)::INT AS num_reviews, coalesce(len(comment_texts), 0)::INT AS num_comments,
    sold_count, coalesce(l.stock_quantity, d.stock_quantity) AS stock_quantity, scraped_at,
    [l.payload_id, pos] AS row_no
FROM (FROM ({INGEST_LISTINGS}) {_DEDUPE_BY_PRODUCT_ID}) l LEFT JOIN ({ENRICH_DETAIL}) d USING (product_id)
LEFT JOIN ({ENRICH_REVIEWS}) USING (product_id) LEFT JOIN ({ENRICH_COMMENTS}) c USING (product_id)"""

INGEST_DEEP_PRODUCTS = f"SELECT * EXCLUDE (row_no) FROM ({_DEEP_PRODUCTS})"

PAYLOADS_TO_CLEAN_CATALOG = clean_catalog_sql(f"""
SELECT * REPLACE (num_images::BIGINT AS num_images), scraped_at AS instant FROM (
    SELECT 'shop_a' AS source, * FROM ({_DEEP_PRODUCTS})
    UNION ALL BY NAME
    SELECT 'shop_b' AS source, p.*, [payload_id, pos] AS row_no, category_name AS crawl_category_name, scraped_at
    FROM (FROM ({INGEST_COLLECTION_PRODUCTS}) {_DEDUPE_BY_PRODUCT_ID}) p
    JOIN {_responses("collection_products")} USING (payload_id))""")

RUN_CRAWL_JOB = f"""
WITH discovered(kind, category_key, discovered_name) AS MATERIALIZED (
    SELECT 'listing', category_key, category_name FROM ({DISCOVER_CATEGORIES})
    UNION ALL SELECT 'collection_products', handle, collection_name FROM ({DISCOVER_COLLECTIONS})),
chosen AS MATERIALIZED (
    SELECT DISTINCT * FROM payloads JOIN discovered USING (kind, category_key)
    UNION ALL BY NAME FROM payloads WHERE kind IN ('detail', 'reviews', 'comments')),
records AS (
    WITH payloads AS (FROM chosen)
    SELECT 'shop_a' AS source, *, row_no[1] AS payload_id FROM ({_DEEP_PRODUCTS})
    UNION ALL BY NAME
    SELECT 'shop_b' AS source, *, 0 AS num_reviews, 0 AS num_comments
    FROM ({INGEST_COLLECTION_PRODUCTS}) {_DEDUPE_BY_PRODUCT_ID})
SELECT r.source, r.product_id, category_key AS crawl_category_key, discovered_name AS crawl_category_name, name, brand,
    category_path, num_images, price, market_price, discount_percent, rating_average, num_reviews, num_comments,
    sold_count, stock_quantity, make_timestamp(epoch_us(fetched_at)) AS scraped_at
FROM records r JOIN chosen USING (payload_id)"""

CATEGORY_ROLLUP = f"""
WITH listed AS MATERIALIZED (
    FROM ({INGEST_LISTINGS}) JOIN (SELECT DISTINCT payload_id, category_key FROM payloads) USING (payload_id)
    WHERE product_id IS NOT NULL),
ancestors AS MATERIALIZED ({CATEGORY_ANCESTORS}),
newest AS (
    SELECT product_id, price, sold_count, stock_quantity FROM listed
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, payload_id DESC, pos DESC) = 1),
filed AS (SELECT DISTINCT category_key, product_id FROM listed WHERE category_key <> ''),
members AS (
    FROM filed UNION SELECT ancestor_key, product_id FROM filed JOIN ancestors USING (category_key)
    UNION SELECT unnest([category_key, ancestor_key]), NULL FROM ancestors)
SELECT category_key, (SELECT count(*) FROM filed WHERE filed.category_key = members.category_key) AS own_products,
    count(product_id) AS total_products, coalesce(sum(sold_count), 0)::BIGINT AS total_sold,
    coalesce(sum(price::HUGEINT * sold_count), 0)::DECIMAL(38, 0) AS total_revenue,
    count(*) FILTER (stock_quantity = 0) AS total_oos
FROM members LEFT JOIN newest USING (product_id) GROUP BY category_key"""

COLLECT_FEEDBACK = f"""
WITH occurrences AS (
    SELECT *, {normalize_whitespace_or_null(_json_string("user_fullname"))} AS author, {_json_string("rating.star")}::INT AS star,
        {_json_string("is_bought")}::BOOLEAN AS is_bought, [{normalize_whitespace_or_null(_json_string("answer_rating"))}] AS answers
    FROM {_unnest_json_array(_responses("reviews"), "data.reviews")}
    UNION ALL BY NAME
    SELECT *, {normalize_whitespace_or_null(_json_string("user.fullname"))} AS author, {_json_string("like_count")}::BIGINT AS like_count,
        [{normalize_whitespace_or_null(_json_string("content", "s"))} FOR s IN {_json_array("sub_comments")}] AS answers
    FROM {_unnest_json_array(_responses("comments"), "data.comments")})
SELECT kind, product_id, author, {_json_string("created_at")}::BIGINT AS created_at, {normalize_whitespace_or_null(_json_string("content"))} AS content,
    star, is_bought, like_count, [a FOR a IN answers IF a IS NOT NULL] AS replies,
    min(scraped_at) OVER entry AS first_seen, scraped_at AS last_seen
FROM occurrences WHERE product_id IS NOT NULL AND json_type(item) = 'OBJECT'
WINDOW entry AS (PARTITION BY kind, product_id, author, created_at, content)
QUALIFY row_number() OVER (entry ORDER BY scraped_at DESC, payload_id DESC, pos DESC) = 1"""

REVIEW_TRENDS = f"""
WITH reviews AS (
    SELECT product_id, replies, if(star BETWEEN 1 AND 5, star, NULL) AS rating,
        DATE '1970-01-01' + (if(created_at BETWEEN 0 AND 253402300799, created_at, NULL) // 86400)::INT AS written
    FROM ({COLLECT_FEEDBACK}) WHERE kind = 'reviews')
SELECT product_id, date_trunc('month', written)::DATE AS month, count(*) AS reviews,
    round_even(100 * sum(rating) / count(rating), 0) / 100 AS avg_stars, count(*) FILTER (rating <= 2) AS complaints,
    count(*) FILTER (rating <= 2 AND len(replies) = 0) AS unanswered_complaints
FROM reviews GROUP BY ALL"""

SCAN_PAGE_MARKERS = f"""
SELECT payload_id,
    [len(string_split(lower(html), marker))::INT - 1
        FOR marker IN ['rating', 'review', 'star', 'sao', 'đánh giá', 'vote', 'đã bán', 'aggregaterating']]
        AS marker_counts,
    regexp_extract_all(html, 'Đã bán{WHITESPACE_PATTERN}*([0-9.,]+)', 1) AS sold_values
FROM (SELECT DISTINCT payload_id, coalesce(body, '') AS html FROM payloads WHERE kind = 'product_page')"""
