"""Queries that load, publish, browse and modify the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date, when

from shelfline import schemas
from shelfline.functions.times import utc_week_start
from shelfline.operators import quality, star, trends
from shelfline.plans import maintenance, report_upkeep, reporting, warehouse
from shelfline.plans.results import reconcile_counts
from shelfline.scaling.joins import union_all
from shelfline.scaling.workspace import new_temp_path, make_unique_name
from shelfline.sources.jdbc import embedded_database
from shelfline.sources.parquet import read_star, read_table

# (column, search term) pairs that mimic user input: accents, punctuation, a numeric column and a blank term.
SEARCHES = (
    ("name", "DƯỠNG"),
    ("brand_name", ", ltd"),
    ("price", "99"),
    ("name", "ML)"),
    ("category_name", " "),
)

_KEYS = [dimension.key for dimension in schemas.DIMENSIONS]
_NAMES = [dimension.name for dimension in schemas.DIMENSIONS]


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged catalog into a new star schema and return the fact rows with their dimension names."""
    catalog_df = read_table(spark, data_dir, "staging_products")
    fact_df = warehouse.load_star_schema(
        spark, catalog_df, new_temp_path(spark, "star")
    ).rows
    return fact_df.select("id", *_KEYS, *_NAMES, "name", *schemas.MEASURES)


def fill_load_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the staged catalog for loading: fill nulls, trim strings and drop rows with a blank dimension name."""
    return star.fill_load_defaults(read_table(spark, data_dir, "staging_products"))


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged dimension names that are not in the warehouse yet, with the ids they would be assigned."""
    dimensions = star.build_dimensions(
        fill_load_defaults(spark, data_dir), read_star(spark, data_dir)
    )
    labelled_dfs = (df.select(lit(table), "*") for table, df in dimensions.items())
    return union_all(df.toDF("table_name", "id", "name") for df in labelled_dfs)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table in the star schema."""
    return quality.table_row_counts(read_star(spark, data_dir))


def publish_warehouse_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse as files and return the denormalized table read back from them."""
    return warehouse.publish_warehouse_files(
        spark, data_dir, new_temp_path(spark, "warehouse")
    ).rows


def publish_managed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse as managed tables in a new database and return their row counts."""
    location = new_temp_path(spark, "database")
    return warehouse.publish_managed_tables(
        spark, data_dir, make_unique_name("warehouse"), location
    ).rows


def register_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema to files, register them as external tables and return the row count per partition."""
    base_path = new_temp_path(spark, "warehouse")
    warehouse.write_tables(
        read_star(spark, data_dir), base_path, partitioned=("products",)
    )
    return warehouse.register_external_tables(
        spark, base_path, make_unique_name("external")
    ).rows


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema into an embedded database twice, extract it and return the facts with dimension names."""
    with embedded_database(spark) as database:
        warehouse.load_database(spark, data_dir, database)
        written_counts = warehouse.load_database(spark, data_dir, database).summary
        fact_df, read_counts = warehouse.extract_database(
            spark, database, new_temp_path(spark, "extract")
        )
    for table in schemas.STAR_SCHEMAS:
        reconcile_counts(written=written_counts[table], read=read_counts[table])
    return fact_df.select(*schemas.FACT.names, *_NAMES)


def browse_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with dimension names in place of foreign keys, ranked by descending id."""
    return star.browse_products(read_star(spark, data_dir))


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that match each entry in `SEARCHES`."""
    tables = read_star(spark, data_dir)
    products_df = star.join_dimension_names(
        tables["products"], tables, dimensions=[schemas.CATEGORIES, schemas.BRANDS]
    )
    return star.search_rows(products_df, SEARCHES).select(
        "search_no", "id", "found_text"
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the warehouse's key, uniqueness and length constraints."""
    flat_df = read_table(spark, data_dir, warehouse.FLAT_TABLE)
    return quality.check_constraints(
        read_star(spark, data_dir) | {warehouse.FLAT_TABLE: flat_df}
    )


def insert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested inserts and return all products."""
    return maintenance.insert_products(
        spark,
        _read_row_edits(spark, data_dir),
        new_temp_path(spark, "warehouse"),
        data_dir,
    ).rows


def update_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested updates and return all products."""
    return maintenance.update_products(
        spark,
        _read_row_edits(spark, data_dir),
        new_temp_path(spark, "warehouse"),
        data_dir,
    ).rows


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested deletes and return the outcome of each."""
    return maintenance.delete_rows(
        spark,
        _read_row_edits(spark, data_dir),
        new_temp_path(spark, "warehouse"),
        data_dir,
    ).rows


def edits_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all requested edits, publish the warehouse and return a per-category comparison of the two shops."""
    output_dir = new_temp_path(spark, "edited")
    return reporting.edits_to_reports(
        spark,
        _read_row_edits(spark, data_dir),
        f"{output_dir}/warehouse",
        output_dir,
        data_dir,
    ).rows


def maintain_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested edits in weekly batches and return all metrics of the nine core reports after each batch."""
    warehouse_dir = new_temp_path(spark, "warehouse")
    edit_week = unix_date(utc_week_start("edited_at"))
    edits_df = _read_row_edits(spark, data_dir)
    snapshots = []
    for week_start in sorted(
        day for (day,) in edits_df.select(edit_week).distinct().collect()
    ) or [None]:
        metrics_df = report_upkeep.maintain_reports(
            spark, edits_df.filter(edit_week == week_start), warehouse_dir, data_dir
        ).rows
        snapshots.append(
            metrics_df.select(
                date_from_unix_date(lit(week_start)).alias("week_start"), "*"
            )
        )
    return union_all(snapshots).dropna(subset="week_start")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the warehouse against the earlier `flat_products` snapshot to find added, removed and changed products."""
    previous_df = read_table(spark, data_dir, warehouse.FLAT_TABLE)
    return trends.catalog_changes(
        previous_df, star.denormalize(read_star(spark, data_dir))
    )


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged catalog and return all products, each marked as kept, updated or inserted."""
    catalog_df = read_table(spark, data_dir, "staging_products")
    products_df = maintenance.upsert_catalog(
        spark, catalog_df, new_temp_path(spark, "warehouse"), data_dir
    ).rows
    old_id = when(col("outcome") != "inserted", col("id")).alias("old_id")
    return products_df.select(
        old_id,
        "source_name",
        "name",
        "id",
        "price",
        "stock_quantity",
        "sold_count",
        "outcome",
    )


def merge_brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge spelling variants of each brand and return the mapping from original to canonical brand."""
    return maintenance.merge_brand_spellings(
        spark, new_temp_path(spark, "warehouse"), data_dir
    ).rows


def _read_row_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "row_edits")
