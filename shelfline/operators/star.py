"""Build the star schema from a clean catalog, upsert newer catalogs into it and query denormalized views.

A `StarSchema` maps the table names 'sources', 'categories', 'brands' and 'products' to their DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    contains,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline import schemas
from shelfline.functions.text import WHITE_SPACE, fold, strip
from shelfline.operators.cleaning import dedupe_latest, parse_event_times
from shelfline.scaling.joins import skew_safe_join, union_all, null_safe_anti_join
from shelfline.scaling.ordering import (
    first_per_key,
    range_partition,
    add_running_aggregates,
    add_row_numbers,
)
from shelfline.scaling.workspace import materialize
from shelfline.schemas import DIMENSIONS, Dimension

StarSchema = Mapping[str, DataFrame]

MISSING_TEXT = "Unknown"


def fill_load_defaults(catalog: DataFrame) -> DataFrame:
    """Fill nulls with defaults, trim strings, and drop rows with a blank source, category or brand."""
    filled_columns = {
        name: (
            strip(coalesce(name, lit(MISSING_TEXT)))
            if data_type == schemas.STRING
            else zeroifnull(name)
        )
        for name, data_type in schemas.get_field_types(schemas.CATALOG).items()
    }
    return catalog.filter(has_dimension_values()).withColumns(filled_columns)


def has_dimension_values() -> Column:
    """Check that a row's source, category and brand are not blank. Nulls pass because they get a default name."""
    return ~least(
        *(length(strip(dimension.catalog_column)) for dimension in DIMENSIONS)
    ).eqNullSafe(0)


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to a matching key that ignores case, accents and surrounding whitespace."""
    return fold(strip(name))


def unify_spellings(
    catalog: DataFrame, existing: StarSchema | None = None, staging: str | None = None
) -> DataFrame:
    """Canonicalize source, category and brand names to the most frequent spelling per `normalize_name` key.

    Ties are broken by sort order. Spellings in the `existing` dimensions are preserved and take precedence. Keys are
    computed once per distinct name, and only the names that change are joined back.
    """
    names = [_catalog_dimension_names(catalog).withColumn("known", lit(False))]
    names += (
        [_existing_dimension_names(existing).dropna().withColumn("known", lit(True))]
        if existing
        else []
    )
    counts = (
        union_all(names)
        .groupBy("table", "name")
        .agg(count("*").alias("count"), F.max("known").alias("known"))
    )
    counts = materialize(counts.withColumn("key", normalize_name("name")), staging)
    canonical = first_per_key(
        counts, ["table", "key"], [desc("known"), desc("count"), "name"]
    )
    with_canonical = counts.join(
        canonical.select("table", "key", col("name").alias("usual")), ["table", "key"]
    )
    replacements = materialize(
        with_canonical.filter(~col("known") & (col("name") != col("usual"))), staging
    )
    for dim in DIMENSIONS:
        column, in_dimension = dim.catalog_column, col("table") == dim.table
        lookup, key_counts = (
            df.filter(in_dimension).withColumnRenamed("name", column)
            for df in (replacements, counts)
        )
        joined = skew_safe_join(
            catalog, lookup.select(column, "usual"), [column], counts=key_counts
        )
        catalog = joined.withColumn(column, coalesce("usual", column)).select(
            *catalog.columns
        )
    return catalog


def build_star(
    catalog: DataFrame,
    merge_spellings: bool = False,
    staging: str | None = None,
    keep: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build the dimension and fact tables from a catalog with load defaults applied. `keep` adds extra fact columns."""
    if merge_spellings:
        catalog = unify_spellings(catalog, staging=staging)
    dimensions = build_dimensions(catalog, staging=staging)
    return dimensions | {"products": build_fact(catalog, dimensions, staging, keep)}


def get_max_id(table: DataFrame) -> int:
    """Return the table's maximum `id`, or 0 if it is empty."""
    return table.agg(zeroifnull(F.max("id"))).first()[0]


def build_dimensions(
    catalog: DataFrame, existing: StarSchema | None = None, staging: str | None = None
) -> dict[str, DataFrame]:
    """Build dimension rows for catalog names that are missing from the `existing` dimensions.

    All three dimensions are built in one pass, with surrogate keys assigned in name order. New keys start above every
    key in use, including orphaned foreign keys, so that orphaned products are never linked to a new dimension row.
    """
    names = _catalog_dimension_names(catalog).distinct()
    if existing:
        names = names.join(
            _existing_dimension_names(existing), ["table", "name"], "anti"
        )
    max_keys = _get_max_keys(existing) if existing else {}
    partitioned = range_partition(names, ["table", "name"], staging)
    numbered = materialize(
        add_running_aggregates(partitioned, ["table"], {"names_before": lit(1)}),
        staging,
    )

    def build_dimension(dimension: Dimension) -> DataFrame:
        first_id = (max_keys.get(dimension.key) or 0) + 1
        return numbered.filter(col("table") == dimension.table).select(
            (first_id + col("names_before")).alias("id"),
            col("name").alias(dimension.name),
        )

    return {dimension.table: build_dimension(dimension) for dimension in DIMENSIONS}


def _catalog_dimension_names(catalog: DataFrame) -> DataFrame:
    entries = array(
        *(
            struct(lit(dim.table), col(dim.catalog_column).alias("name"))
            for dim in DIMENSIONS
        )
    )
    return catalog.select(inline(entries).alias("table", "name"))


def _existing_dimension_names(star: StarSchema) -> DataFrame:
    return union_all(
        star[dim.table].select(lit(dim.table), dim.name).toDF("table", "name")
        for dim in DIMENSIONS
    )


def _get_max_keys(star: StarSchema) -> dict[str, int | None]:
    ids = (star[dim.table].select(col("id").alias(dim.key)) for dim in DIMENSIONS)
    max_aggs = (F.max(dim.key).alias(dim.key) for dim in DIMENSIONS)
    return union_all([star["products"], *ids]).agg(*max_aggs).first().asDict()


def join_dimension_keys(catalog: DataFrame, dimensions: StarSchema) -> DataFrame:
    """Add the source, category and brand keys to a catalog. Duplicate dimension names resolve to the lowest id."""
    for dim in DIMENSIONS:
        ids = (
            dimensions[dim.table]
            .groupBy(dim.name)
            .min("id")
            .toDF(dim.catalog_column, dim.key)
        )
        catalog = skew_safe_join(catalog, ids, [dim.catalog_column], "inner")
    return catalog


def build_fact(
    catalog: DataFrame,
    dimensions: StarSchema,
    staging: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the fact table with one row per catalog row and ids starting at 1."""
    facts = join_dimension_keys(catalog, dimensions).select(
        *schemas.EDITABLE_FIELDS, *keep
    )
    return add_row_numbers(facts, "id", staging=staging).select(
        *schemas.FACT.names, *keep
    )


def join_dimension_names(
    facts: DataFrame,
    star: StarSchema,
    how: str = "left",
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Look up the dimension name for each foreign key. An inner join drops facts with a null or unmatched key."""
    for dimension in dimensions:
        names = star[dimension.table].select(
            col("id").alias(dimension.key), dimension.name
        )
        facts = skew_safe_join(facts, names, [dimension.key], how)
    return facts


def with_orphan_keys(df: DataFrame, star: StarSchema) -> DataFrame:
    """Add `orphan_keys`: the names of the row's non-null foreign key columns with no match in their dimension."""
    joined = df
    for dim in DIMENSIONS:
        ids = star[dim.table].select("id", lit(True)).toDF(dim.key, f"_in_{dim.table}")
        joined = skew_safe_join(joined, ids, [dim.key])
    orphans = (
        when(isnotnull(dim.key) & isnull(f"_in_{dim.table}"), dim.key)
        for dim in DIMENSIONS
    )
    return joined.select(
        *df.columns, array_compact(array(*orphans)).alias("orphan_keys")
    )


def denormalize(
    star: StarSchema, columns: Sequence[str] = schemas.FLAT_LAYOUTS[17]
) -> DataFrame:
    """Build the flat table by inner joining products to all three dimensions."""
    return join_dimension_names(star["products"], star, "inner").select(*columns)


def browse_products(star: StarSchema) -> DataFrame:
    """Return all products with dimension names instead of keys, numbered (`place`) by descending id for pagination."""
    display_cols = ("name", "price", "stock_quantity", "scraped_at")
    products = star["products"].select(
        "id", *(dimension.key for dimension in DIMENSIONS), *display_cols
    )
    numbered = join_dimension_names(
        add_row_numbers(products, "place", [desc("id")]), star
    )
    return numbered.select(
        "id", "place", *(dimension.name for dimension in DIMENSIONS), *display_cols
    )


def search_rows(df: DataFrame, searches: Sequence[tuple[str, str]]) -> DataFrame:
    """Run (column, term) searches in one pass, adding `search_no` and `found_text` to each matching row.

    Terms match as case-insensitive literal substrings. A blank term matches every row; other terms never match null.
    """

    def build_match(search_no: int, column: str, term: str) -> Column:
        text = col(column).cast("string")
        is_match = (
            contains(lower(text), lower(lit(term)))
            if term.strip(WHITE_SPACE)
            else lit(True)
        )
        return when(
            is_match,
            struct(lit(search_no).alias("search_no"), text.alias("found_text")),
        )

    matches = array(
        *(
            build_match(search_no, *search)
            for search_no, search in enumerate(searches, start=1)
        )
    )
    return df.select("*", inline(matches)).dropna(subset="search_no")


def get_latest_per_name(catalog: DataFrame) -> DataFrame:
    """Return a prepared catalog's latest row per shop and name, with its `instant`. A row hash makes ties deterministic."""
    with_tiebreaker = parse_event_times(catalog).withColumn(
        "row_no", xxhash64(*schemas.CATALOG.names)
    )
    return dedupe_latest(with_tiebreaker).select(*schemas.CATALOG.names, "instant")


def upsert_products(
    star: StarSchema, incoming: DataFrame, staging: str | None = None
) -> DataFrame:
    """Upsert `get_latest_per_name` rows into the fact table and return it with each row's `outcome`.

    A product with the same shop and name is 'updated' if the incoming row is strictly newer, and 'kept' otherwise.
    Unmatched rows are 'inserted' with ids above the current maximum. The dimensions must already contain the
    incoming names.
    """
    keyed = materialize(
        join_dimension_keys(incoming, star).withColumnRenamed("source", "source_name"),
        staging,
    )
    join_keys = ["source_name", "name"]
    products = join_dimension_names(
        star["products"], star, dimensions=[schemas.SOURCES]
    )

    update_cols = [
        name for name in schemas.EDITABLE_FIELDS if name not in ("source_id", "name")
    ]
    updates = keyed.select(*join_keys, struct("instant", *update_cols).alias("offer"))
    is_newer = isnotnull("offer.instant") & coalesce(
        col("offer.instant") > col("instant"), lit(True)
    )
    joined = parse_event_times(skew_safe_join(products, updates, join_keys)).withColumn(
        "newer", is_newer
    )
    values = {
        name: when(col("newer"), col(f"offer.{name}")).otherwise(col(name))
        for name in update_cols
    }
    merged = joined.withColumns(
        values | {"outcome": when(col("newer"), "updated").otherwise("kept")}
    )

    unmatched = add_row_numbers(
        null_safe_anti_join(keyed, products, join_keys).select(
            *schemas.EDITABLE_FIELDS
        ),
        "id",
        staging=staging,
    )
    inserted = unmatched.withColumns(
        {"id": col("id") + get_max_id(star["products"]), "outcome": lit("inserted")}
    )
    return union_all(
        df.select(*schemas.FACT.names, "outcome") for df in (merged, inserted)
    )
