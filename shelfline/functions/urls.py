"""Regex-based URL parsing, since recorded URLs are often too malformed for a standard URL parser."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    concat,
    lower,
    regexp_extract,
    regexp_replace,
    transform,
    when,
)

from shelfline.functions.arrays import null_to_empty_array
from shelfline.functions.text import empty_to_null, null_to_empty, strip

_URL_PREFIX_PATTERN = "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"
_HOST_PATTERN = _URL_PREFIX_PATTERN + r"(?:[^/?#]*@)?(\[[^/?#\]]*\]|[^:/?#]*)"

# Shop-specific patterns for category links, the id within a category key, and product and collection links.
_CATEGORY_LINK_PATTERN = r"/danh-muc/([a-z0-9-]+-c[0-9]+)\.html"
_CATEGORY_ID_PATTERN = r"-c([0-9]+)\z"
PRODUCT_LINK_PATTERN = "/products/([a-z0-9-]+)"
COLLECTION_LINK_PATTERN = "/collections/([a-z0-9-]+)"


def absolute_url(url: Column | str) -> Column:
    """Trim a URL and prepend 'https:' if it is protocol-relative; null if it is empty."""
    return empty_to_null(regexp_replace(strip(url), "^//", "https://"))


def to_absolute_urls(urls: Column) -> Column:
    """Apply `absolute_url` to an array of URLs and drop null or empty entries. Never returns null."""
    return null_to_empty_array(array_compact(transform(urls, absolute_url)))


def category_key(url: Column | str) -> Column:
    """Extract the key, such as 'son-moi-c24', from a category URL; null for other URLs."""
    return empty_to_null(regexp_extract(url, _CATEGORY_LINK_PATTERN, 1))


def category_id(key: Column | str) -> Column:
    """Extract the trailing numeric id from a category key; null if there is none."""
    return empty_to_null(regexp_extract(key, _CATEGORY_ID_PATTERN, 1)).try_cast("long")


def host(url: Column) -> Column:
    """Extract the lowercase host without user info or port; null for a relative URL."""
    return when(
        url.rlike(_URL_PREFIX_PATTERN), lower(regexp_extract(url, _HOST_PATTERN, 1))
    )


def endpoint(url: Column | str) -> Column:
    """Return the host and path, replacing each numeric path segment with '{id}'."""
    base_url = regexp_extract(null_to_empty(url), "^[^?#]*", 0)
    authority_pattern = _URL_PREFIX_PATTERN + "([^/]*)"
    path = regexp_replace(
        regexp_replace(base_url, authority_pattern, ""),
        "(?<![^/])[0-9]++(?![^/])",
        "{id}",
    )
    return concat(regexp_extract(base_url, authority_pattern, 1), path)
