"""DuckDB SQL reference implementations of the warehouse queries."""

from shelfline.queries.shared_sql import (
    fold_case_and_accents,
    instant,
    shop_comparison,
    normalize_whitespace,
    strip,
)
from shelfline.schemas import (
    CATALOG,
    DIMENSIONS,
    EDITABLE_FIELDS,
    MEASURES,
    STAR_SCHEMAS,
    STRING,
)


def _join_dimension_names(join_type: str) -> str:
    joins = " ".join(
        f"{join_type} {dim.table} ON {dim.table}.id = p.{dim.key}" for dim in DIMENSIONS
    )
    return (
        f"(SELECT p.*, source_name, category_name, brand_name FROM products p {joins})"
    )


def accepted_edits(edit_kind: str) -> str:
    """Build a subquery for the `edit_kind` edits that pass all constraints, nulling fields not in `set_columns`."""
    masked_fields = ", ".join(
        f"CASE WHEN list_contains(set_columns, '{name}') THEN {name} END AS {name}"
        for name in EDITABLE_FIELDS
    )
    foreign_keys_exist = " AND ".join(
        f"({dim.key} IS NULL OR {dim.key} IN (SELECT id FROM {dim.table}))"
        for dim in DIMENSIONS
    )
    return f"""(
    FROM (SELECT DISTINCT * REPLACE ({masked_fields}) FROM row_edits WHERE target_table = 'products' AND edit_kind = '{edit_kind}')
    WHERE len([c FOR c IN coalesce(set_columns, []) IF c IS NULL OR c NOT IN {tuple(EDITABLE_FIELDS)}]) = 0 AND {foreign_keys_exist}
        AND coalesce(length(name), 0) <= 500 AND coalesce(length(scraped_at), 0) <= 50)"""


def _fill_default(column: str) -> str:
    return (
        strip(f"coalesce({column}, 'Unknown')")
        if CATALOG[column].dataType == STRING
        else f"coalesce({column}, 0)"
    )


FILL_LOAD_DEFAULTS = f"""
FROM (SELECT {", ".join(f"{_fill_default(name)} AS {name}" for name in CATALOG.names)} FROM staging_products)
WHERE '' NOT IN (source, category, brand)"""

BUILD_DIMENSIONS = "\nUNION ALL ".join(
    f"""SELECT '{dim.table}' AS table_name, row_number() OVER (ORDER BY name)
        + coalesce(greatest((SELECT max(id) FROM {dim.table}), (SELECT max({dim.key}) FROM products)), 0) AS id, name
    FROM (SELECT {dim.catalog_column} AS name FROM ({FILL_LOAD_DEFAULTS})
        EXCEPT SELECT {dim.name} FROM {dim.table})""" for dim in DIMENSIONS
)

PUBLISH_WAREHOUSE_FILES = f"""
SELECT id, name, source_id, brand_id, source_name, category_name, brand_name, {", ".join(MEASURES)}, category_id
FROM {_join_dimension_names("JOIN")}"""

_DIMENSION_COUNTS = " UNION ALL ".join(
    f"SELECT '{dim.table}' AS table_name, count(*) AS total_rows FROM {dim.table}"
    for dim in DIMENSIONS
)

TABLE_ROW_COUNTS = (
    f"{_DIMENSION_COUNTS} UNION ALL SELECT 'products', count(*) FROM products"
)

PUBLISH_MANAGED_TABLES = f"""
{_DIMENSION_COUNTS} UNION ALL SELECT 'final_products', count(*) FROM products
UNION ALL SELECT 'flat_products_for_mapreduce', count(*) FROM {_join_dimension_names("JOIN")}"""

REGISTER_EXTERNAL_TABLES = f"""
SELECT 'products' AS table_name, category_id, count(*) AS total_rows FROM products GROUP BY category_id
UNION ALL BY NAME ({_DIMENSION_COUNTS})"""

DATABASE_ROUND_TRIP = f"SELECT * FROM {_join_dimension_names('LEFT JOIN')}"

BROWSE_PRODUCTS = f"""
SELECT id, row_number() OVER (ORDER BY id DESC) AS place, source_name, category_name, brand_name,
    name, price, stock_quantity, scraped_at
FROM {_join_dimension_names("LEFT JOIN")}"""

SEARCH_PRODUCTS = f"""
WITH listed AS {_join_dimension_names("LEFT JOIN")}
SELECT 1 AS search_no, id, name AS found_text FROM listed WHERE contains(lower(name), 'dưỡng')
UNION ALL SELECT 2, id, brand_name FROM listed WHERE contains(lower(brand_name), ', ltd')
UNION ALL SELECT 3, id, price::TEXT FROM listed WHERE contains(price::TEXT, '99')
UNION ALL SELECT 4, id, name FROM listed WHERE contains(lower(name), 'ml)')
UNION ALL SELECT 5, id, category_name FROM listed"""

CHECK_CONSTRAINTS = "\nUNION ALL ".join(
    [
        *(
            f"""SELECT '{table}' AS table_name, id, 'duplicate_id' AS violation, 'id' AS column_name
            FROM {table} GROUP BY id HAVING count(*) > 1"""
            for table in (
                "sources",
                "categories",
                "brands",
                "products",
                "flat_products",
            )
        ),
        *(
            f"""SELECT '{dim.table}', id, 'duplicate_name', '{dim.name}' FROM {dim.table}
                QUALIFY count({dim.name}) OVER (PARTITION BY {dim.name}) > 1
            UNION ALL SELECT '{dim.table}', id, 'too_long', '{dim.name}' FROM {dim.table}
                WHERE length({dim.name}) > {dim.max_length}
            UNION ALL SELECT 'products', id, 'orphan_key', '{dim.key}' FROM products
                WHERE {dim.key} IS NOT NULL AND {dim.key} NOT IN (SELECT id FROM {dim.table})"""
            for dim in DIMENSIONS
        ),
        "SELECT 'products', id, 'too_long', 'name' FROM products WHERE length(name) > 500",
        "SELECT 'products', id, 'too_long', 'scraped_at' FROM products WHERE length(scraped_at) > 50",
    ]
)

INSERT_PRODUCTS = f"""
SELECT *, NULL::BIGINT AS edit_id FROM products
UNION ALL SELECT (SELECT coalesce(max(id), 0) FROM products) + row_number() OVER (ORDER BY edit_id),
    {", ".join(EDITABLE_FIELDS)}, edit_id
FROM {accepted_edits("insert")}"""

_LATEST_VALUES = ", ".join(
    f"""coalesce(last([e.{name}] ORDER BY edit_id) FILTER (list_contains(set_columns, '{name}')),
        first([p.{name}]))[1] AS {name}"""
    for name in EDITABLE_FIELDS
)

UPDATE_PRODUCTS = f"""
SELECT id, {_LATEST_VALUES}, count(edit_id) AS edits_applied
FROM products p LEFT JOIN {accepted_edits("update")} e ON record_id = id AND len(set_columns) > 0 GROUP BY id"""

# The fact table after all inserts, updates and deletes. Ids of inserted rows are not stable, so they are omitted.
EDITED_PRODUCTS = f"""
SELECT id AS old_id, NULL AS edit_id, * EXCLUDE (id, edits_applied) FROM ({UPDATE_PRODUCTS})
ANTI JOIN row_edits ON record_id = id AND edit_kind = 'delete' AND target_table = 'products'
UNION ALL SELECT NULL, edit_id, {", ".join(EDITABLE_FIELDS)} FROM {accepted_edits("insert")}"""

_DELETE_REQUESTS = " UNION ALL ".join(
    f"""SELECT edit_id, target_table, {dim.key} AS target_id,
        EXISTS (FROM {dim.table} d WHERE d.id = e.{dim.key}) AS is_known,
        EXISTS (FROM lifetimes p WHERE p.{dim.key} = e.{dim.key} AND coalesce(gone_at > e.edit_id, true)) AS is_used
    FROM deletes e WHERE target_table = '{dim.table}'""" for dim in DIMENSIONS
)

DELETE_ROWS = f"""
WITH deletes AS (SELECT DISTINCT * FROM row_edits WHERE edit_kind = 'delete'),
lifetimes AS (
    SELECT p.*, (SELECT min(edit_id) FROM deletes WHERE target_table = 'products' AND record_id = p.id) AS gone_at
    FROM products p),
requests AS ({_DELETE_REQUESTS}
    UNION ALL SELECT edit_id, target_table, record_id, EXISTS (FROM products WHERE id = record_id), false
    FROM deletes WHERE target_table = 'products')
SELECT edit_id, target_table, target_id,
    CASE WHEN NOT is_known THEN 'not_found' WHEN is_used THEN 'refused'
        WHEN edit_id = min(edit_id) OVER (PARTITION BY target_table, target_id, is_used) THEN 'deleted'
        ELSE 'not_found' END AS outcome
FROM requests"""

_REMAINING_TABLE_CTES = ", ".join(
    f"{table} AS (FROM old_{table} ANTI JOIN gone ON target_table = '{table}' AND target_id = id)"
    for table in STAR_SCHEMAS
)


def with_edits_applied(query: str) -> str:
    """Wrap `query` so that it runs against the star schema after all edits.

    Each stage uses CTEs to shadow the table names with the previous stage's output.
    """
    return f"""
WITH inserted AS MATERIALIZED (SELECT * EXCLUDE (edit_id) FROM ({INSERT_PRODUCTS})),
old_products AS MATERIALIZED (
    WITH products AS (FROM inserted) SELECT * EXCLUDE (edits_applied) FROM ({UPDATE_PRODUCTS})),
{", ".join(f"old_{dim.table} AS MATERIALIZED (FROM {dim.table})" for dim in DIMENSIONS)},
gone AS MATERIALIZED (WITH products AS (FROM old_products) FROM ({DELETE_ROWS}) WHERE outcome = 'deleted')
FROM (WITH {_REMAINING_TABLE_CTES} {query})"""


EDITS_TO_REPORTS = shop_comparison(with_edits_applied(PUBLISH_WAREHOUSE_FILES))

_DEDUPE_BY_NAME = f"""WHERE source_name IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_name, name
        ORDER BY {instant("scraped_at")} DESC, price, stock_quantity DESC, sold_count DESC, id) = 1"""
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN o.id IS NOT NULL AND n.id IS NOT NULL AND o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in (
        "category_name",
        "brand_name",
        "num_images",
        "price",
        "market_price",
        "sold_count",
        "stock_quantity",
    )
)

CATALOG_CHANGES = f"""
SELECT source_name, name, CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed'
    WHEN changed_fields = [] THEN 'unchanged' ELSE 'changed' END AS status, * EXCLUDE (source_name, name)
FROM (
    SELECT source_name, name, [f FOR f IN [{_CHANGED_COLUMNS}] IF f IS NOT NULL] AS changed_fields,
        o.id AS old_id, n.id AS new_id, o.price AS old_price, n.price AS new_price
    FROM (FROM flat_products {_DEDUPE_BY_NAME}) o
    FULL JOIN (FROM ({PUBLISH_WAREHOUSE_FILES}) {_DEDUPE_BY_NAME}) n USING (source_name, name))"""

MERGE_BRAND_SPELLINGS = f"""
WITH keyed AS (
    SELECT *, CASE WHEN brand_name IS NOT NULL THEN {fold_case_and_accents(normalize_whitespace("brand_name"))} END AS match_key,
        (SELECT count(*) FROM products WHERE brand_id = brands.id) AS own_products
    FROM brands)
SELECT id AS brand_id, match_key, min(id) OVER family AS merged_id,
    first_value(brand_name) OVER (family ORDER BY id) AS merged_name,
    own_products, (sum(own_products) OVER family)::BIGINT AS merged_products
FROM keyed WINDOW family AS (PARTITION BY match_key, CASE WHEN coalesce(match_key, '') = '' THEN id END)"""
