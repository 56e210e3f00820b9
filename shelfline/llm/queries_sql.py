"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

URL_VERDICTS = """
WITH canonical AS (
    SELECT page_id, parts.path,
        translate(parts.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM (SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages)),
sites(site, prefix, ruling) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
judged AS (
    SELECT page_id, host, path, site || prefix AS rule, ruling,
        CASE WHEN site IS NOT NULL THEN NULL
            WHEN regexp_matches(host, '(^|[.-])(casino|bets|poker)[.-]') THEN 'gambling'
            WHEN regexp_matches(host, '(^|[.-])(adult|porn|xxx)[.-]') THEN 'adult'
            WHEN regexp_matches(host, '(^|[.-])(spam|pills|warez)[.-]') THEN 'spam'
            WHEN regexp_matches(host, '(^|[.-])(ads|adserver)[.-]') THEN 'advertising' END AS unwanted_host
    FROM canonical LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1)
SELECT page_id, host, path, rule, coalesce(ruling, if(unwanted_host IS NULL, 'allow', 'block')) AS verdict,
    unwanted_host
FROM judged"""

QUALITY_VERDICTS = r"""
WITH docs AS (
    SELECT doc_id, source, text, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        translate(array_to_string(words, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789', 'abcdefghijklmnopqrstuvwxyz000000000') AS normal
    FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE len(words) > 0),
per_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (frequent) AS removed_lines,
        sum(len(words)) FILTER (frequent) AS removed_words
    FROM (SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal) AS texts,
        texts > 5 AS frequent FROM lines)
    GROUP BY doc_id),
repeats AS (
    SELECT doc_id, start FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
            unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase FROM docs)
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
per_repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeats) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(removed_words, 0) <= n_words AS kept,
    coalesce(removed_lines, 0) AS n_removed_lines, coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM docs LEFT JOIN per_lines USING (doc_id) LEFT JOIN per_repeats USING (doc_id)"""
