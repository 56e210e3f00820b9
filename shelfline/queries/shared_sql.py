"""Builders for DuckDB SQL fragments shared by the `*_sql` modules."""

WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,6}))?)?"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$"
)


def strip(expr: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace(expr: str) -> str:
    """Trim and collapse whitespace to single spaces, converting null to an empty string."""
    return f"trim(regexp_replace(coalesce({expr}, ''), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def normalize_whitespace_or_null(expr: str) -> str:
    """Trim and collapse whitespace to single spaces, converting an empty result to null."""
    return f"nullif({normalize_whitespace(expr)}, '')"


def fold_case_and_accents(expr: str) -> str:
    """Convert to lowercase and strip accents."""
    return f"replace(strip_accents(lower({expr})), 'đ', 'd')"


def slug(expr: str) -> str:
    """Convert to a lowercase, unaccented, hyphen-separated slug."""
    return f"trim(regexp_replace({fold_case_and_accents(expr)}, '[^a-z0-9]+', '-', 'g'), '-')"


def divide_half_even(dividend: str, divisor: str, scale: int) -> str:
    """Divide two integers exactly, rounding half-even to `scale` decimal places."""
    numerator = f"abs(({dividend})::HUGEINT * {10**scale})"
    denominator = f"nullif(abs(({divisor})::HUGEINT), 0)"
    should_round_up = f"2 * ({numerator} % {denominator}) + ({numerator} // {denominator}) % 2 > {denominator}"
    return f"(sign({dividend}) * sign({divisor}) * ({numerator} // {denominator} + ({should_round_up})::INT))::DOUBLE / {10**scale}"


def mean(expr: str) -> str:
    """Compute the exact mean, rounded half-even to two decimal places."""
    return divide_half_even(f"sum({expr})", f"count({expr})", 2)


def rounded_mean(expr: str) -> str:
    """Compute the mean rounded to the nearest integer, with ties toward positive infinity."""
    return f"floor(avg({expr}) + 0.5)::BIGINT"


def shop_comparison(flat_products_sql: str) -> str:
    """Aggregate product, sales, stock and price metrics per category for each of the two shops."""
    return f"""
    SELECT source_name, category_name, count(*) AS total_products, sum(sold_count)::BIGINT AS total_sold,
        count(*) FILTER (stock_quantity = 0) AS total_oos, {rounded_mean("market_price - price")} AS avg_price_gap,
        min(price) FILTER (price > 0) AS min_price, max(price) FILTER (price > 0) AS max_price,
        {rounded_mean("CASE WHEN price > 0 THEN price END")} AS avg_price
    FROM ({flat_products_sql}) WHERE source_name IN ('shop_a', 'shop_b') GROUP BY 1, 2"""


def instant(expr: str) -> str:
    """Parse an ISO 8601 string into a UTC timestamp, or null if it is invalid."""
    parts = f"regexp_extract({normalize_whitespace(expr)}, '{_ISO_TIMESTAMP_PATTERN}', ['day', 'h', 'm', 's', 'f', 'sign', 'oh', 'om'])"
    return f"""list_transform([{parts}], lambda t: CASE WHEN t.day >= '0001' THEN
        try_cast(t.day AS DATE)::TIMESTAMP + to_hours(('0' || t.h)::INT) + to_minutes(('0' || t.m)::INT)
        + to_seconds(('0' || t.s)::INT) + to_microseconds(rpad(t.f, 6, '0')::INT)
        - to_minutes((t.sign || '1')::INT * (('0' || t.oh)::INT * 60 + ('0' || t.om)::INT)) END)[1]"""


def to_absolute_url(expr: str) -> str:
    """Trim a URL and add `https:` if it is protocol-relative, converting an empty result to null."""
    return f"nullif(regexp_replace({strip(expr)}, '^//', 'https://'), '')"


def integer_discount_percent(list_price: str) -> str:
    """Compute the discount of `price` from the list price as an integer percentage."""
    return f"""CASE WHEN coalesce(price, 0) = 0 OR coalesce({list_price}, 0) = 0 THEN NULL
        WHEN price >= {list_price} THEN 0 WHEN price < 0 OR {list_price} < 0 THEN NULL
        ELSE {divide_half_even(f"100 * ({list_price}::HUGEINT - price)", list_price, 0)} END::INT"""


def is_discounted(list_price: str) -> str:
    """Check whether `price` is positive and below the list price."""
    return f"CASE WHEN price IS NOT NULL AND {list_price} IS NOT NULL THEN {list_price} > price AND price > 0 END"
