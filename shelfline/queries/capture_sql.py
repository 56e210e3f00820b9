"""DuckDB reference SQL for the capture log queries."""

_URL_PREFIX_PATTERN = "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"


def _truncate_sql(column: str, max_chars: int) -> str:
    return f"CASE WHEN length({column}) > {max_chars} THEN left({column}, {max_chars}) || '...[truncated]' ELSE {column} END"


FILTER_CAPTURE_LOG = rf"""
WITH located AS (
    SELECT *, lower(regexp_extract(CASE WHEN regexp_matches(url, '{_URL_PREFIX_PATTERN}') THEN url ELSE coalesce(page_url, '') END,
        '{_URL_PREFIX_PATTERN}([^/?#]*)', 1)) AS authority
    FROM capture_log WHERE url <> '')
SELECT record_id, CASE WHEN method <> '' THEN upper(method) ELSE 'GET' END AS method, url,
    {_truncate_sql("request_body", 200000)} AS request_body,
    CASE WHEN coalesce(content_type, '') = '' OR regexp_matches(lower(content_type),
            'json|text|xml|javascript|csv|html|x-www-form-urlencoded|graphql|plain')
        THEN {_truncate_sql("response_body", 2000000)} ELSE '[skipped ' || content_type || ']' END AS response_body
FROM located
WHERE NOT regexp_matches(split_part(split_part(authority, '@', -1), ':', 1), '(^|\.)(tracker|ads)\.example$')"""

ENDPOINT_PROFILE = f"""
WITH split AS (
    SELECT *, regexp_extract(coalesce(url, ''), '^(?:{_URL_PREFIX_PATTERN}([^/?#]*))?([^?#]*)', ['host', 'path']) AS address
    FROM capture_log)
SELECT address.host || array_to_string([CASE WHEN regexp_full_match(step, '[0-9]+') THEN '{{id}}' ELSE step END
        FOR step IN string_split(address.path, '/')], '/') AS endpoint,
    count(*) AS calls, (coalesce(sum(length(response_body)), 0) // count(*))::BIGINT AS avg_body_chars,
    first(method ORDER BY record_id) AS method, first(status ORDER BY record_id) AS status,
    first(content_type ORDER BY record_id) AS content_type
FROM split GROUP BY 1"""

EXTRACT_JSON_PATHS = """
SELECT record_id, (doc ->> '$.data.meta_data.products_total')::BIGINT AS products_total,
    doc ->> '$.data.products[0].id' AS first_id, doc ->> '$.data.products[0].name' AS first_name,
    doc ->> '$.data.products[0].brand.name' AS first_brand, left(response_body, 2000) AS body_start
FROM (SELECT *, CASE WHEN json_valid(response_body) THEN response_body::JSON END AS doc FROM capture_log)
WHERE contains(url, '/main/products')"""

READ_CAPTURE_EXPORTS = """
SELECT export_name, (row_number() OVER (PARTITION BY export_name ORDER BY record_id) - 1)::INT AS pos,
    count(*) OVER (PARTITION BY export_name) AS total, call_type, method, url, status, content_type, page_url,
    length(request_body) AS request_chars, length(response_body) AS response_chars, epoch_ms(ts) AS captured_at
FROM capture_log"""
