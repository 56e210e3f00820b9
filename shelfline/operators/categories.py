"""Map each shop's category paths and product types to a shared taxonomy using a rules table.

The lowest matching `rule_id` wins. A rule's `term` depends on its `rule_kind`: `root`, a top-level category of the
first shop; `keyword`, a substring of the folded product type, which must not also contain `unless_term`; `whole`, the
entire folded product type; `slug`, a collection slug; `service`, a category of services rather than goods.

The rules table can be any size. It is joined to the distinct labels only, and the result is joined back to the rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    contains,
    flatten,
    greatest,
    inline,
    isnotnull,
    left,
    lit,
    sequence,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from shelfline import shops
from shelfline.functions.text import empty_to_null, fold, null_to_empty, slug, squeeze
from shelfline.scaling.joins import skew_safe_join
from shelfline.scaling.workspace import materialize

FALLBACK_CATEGORY = "Khác"
# A keyword's join key is its longest prefix with one of these lengths. The full keyword is checked after the join.
_NGRAM_LENGTHS = (0, 1, 3, 8)


def flag_services(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `is_service`, which is true if the row's `category` is a service category."""
    services = (
        rules.filter(col("rule_kind") == "service")
        .select(col("term").alias("category"))
        .distinct()
    )
    flagged = skew_safe_join(
        df, services.withColumn("is_service", lit(True)), ["category"]
    )
    return flagged.select(*df.columns, isnotnull("is_service").alias("is_service"))


def classify_product_type(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `rule_id` and `category` based on `product_type` alone. Both are null if no rule matches."""
    labelled = df.withColumn("_label", struct("product_type"))
    label_lookup = materialize(
        _join_best_rule(
            labelled.groupBy("_label").count(), rules, _product_type_lookup_keys()
        )
    )
    classified = skew_safe_join(
        labelled, label_lookup.drop("count"), ["_label"], counts=label_lookup
    )
    return classified.select(*df.columns, "rule.rule_id", "rule.category")


def map_categories(
    df: DataFrame, rules: DataFrame, tree_shop: str = shops.SHOP_A
) -> DataFrame:
    """Add the `root` of each row's category path, the matching `rule_id`, `category` and `is_service`.

    The shop with a category tree is mapped by the root of its path. Other shops are mapped by product type, falling
    back to the collection. If no rule matches, the root is used as the category.
    """
    first_segment = substring_index("category_path", "/", 1).alias("first_step")
    labelled = df.withColumn(
        "_label", struct("source", first_segment, "product_type", "crawl_category_name")
    )
    root = squeeze(null_to_empty("_label.first_step"))
    collection = coalesce(empty_to_null(root), "_label.crawl_category_name")
    distinct_labels = (
        labelled.groupBy("_label").count().withColumn("slug", slug(fold(collection)))
    )

    has_tree = squeeze(null_to_empty("_label.source")) == tree_shop
    non_tree_keys = array_append(
        _product_type_lookup_keys(), _build_lookup_key("slug", col("slug"))
    )
    matched = _join_best_rule(
        distinct_labels,
        rules,
        when(has_tree, array(_build_lookup_key("root", root))).otherwise(non_tree_keys),
    )
    category = coalesce(
        "rule.category", empty_to_null(root), lit(FALLBACK_CATEGORY)
    ).alias("category")
    classified = matched.select(
        "_label", "count", root.alias("root"), "rule.rule_id", category
    )
    label_lookup = materialize(flag_services(classified, rules))
    return skew_safe_join(
        labelled, label_lookup.drop("count"), ["_label"], counts=label_lookup
    ).drop("_label")


def _build_lookup_key(rule_kind: str, text: Column) -> Column:
    return struct(lit(rule_kind).alias("rule_kind"), text.alias("probe"))


def _product_type_lookup_keys() -> Column:
    """Return join keys for the folded product type and its n-grams, which turn keyword search into an equi-join."""
    folded_type = col("folded_type")

    def ngrams_at(start: Column) -> Column:
        return array(
            *(substr(folded_type, start, lit(length)) for length in _NGRAM_LENGTHS)
        )

    ngrams = array_distinct(
        flatten(transform(sequence(lit(1), F.length(folded_type) + 1), ngrams_at))
    )
    return array_append(
        transform(ngrams, lambda ngram: _build_lookup_key("keyword", ngram)),
        _build_lookup_key("whole", folded_type),
    )


def _join_best_rule(
    labels: DataFrame, rules: DataFrame, lookup_keys: Column
) -> DataFrame:
    """Return each `_label` and its `count` with the first `rule` matching its lookup keys. Slug rules rank last."""
    is_keyword = col("rule_kind") == "keyword"
    folded_type = col("folded_type")
    prefix_length = greatest(
        *(when(F.length("term") >= length, length) for length in _NGRAM_LENGTHS)
    )
    join_key = when(is_keyword, left("term", prefix_length)).otherwise(col("term"))
    exploded = labels.withColumn(
        "folded_type", fold(squeeze("_label.product_type"))
    ).select("*", inline(lookup_keys))
    candidates = skew_safe_join(
        exploded, rules.withColumn("probe", join_key), ["rule_kind", "probe"]
    )

    has_keyword = contains(folded_type, col("term")) & ~contains(
        folded_type, col("unless_term")
    ).eqNullSafe(True)
    rule = struct(
        (col("rule_kind") == "slug").alias("last_resort"), "rule_id", "category"
    )
    matching_rule = when(isnotnull("rule_id") & (~is_keyword | has_keyword), rule)
    return candidates.groupBy("_label", "count").agg(F.min(matching_rule).alias("rule"))
