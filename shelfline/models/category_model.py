"""Predict categories from product names for products that the hand-written rules leave uncategorized."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, concat, get, lit, transform, when

from shelfline.functions.text import fold, null_to_empty, words
from shelfline.operators.categories import FALLBACK_CATEGORY

HOLDOUT_MODULUS = 5
# Default number of hashed features, which also caps the number of model weights per category.
NUM_FEATURES = 1 << 14


def assign_splits(flat_df: DataFrame) -> DataFrame:
    """Return distinct products with their name `terms` and split (`role`): 'training', 'held_out' or 'unlabelled'."""
    split = (
        when(null_to_empty("category_name").isin("", FALLBACK_CATEGORY), "unlabelled")
        .when(col("id") % HOLDOUT_MODULUS == 0, "held_out")
        .otherwise("training")
    )
    return with_terms(
        flat_df.select("id", split.alias("role"), "category_name", "name").distinct()
    )


def with_terms(products: DataFrame) -> DataFrame:
    """Add the model input `terms`: the accent-folded unigrams and bigrams of `name`.

    Vietnamese separates syllables with spaces, so it often takes a bigram to identify a product type.
    """
    bigrams = transform(
        "terms", lambda word, index: concat(word, lit(" "), get("terms", index + 1))
    )
    tokenized = products.withColumn("terms", words(fold("name")))
    return tokenized.withColumn("terms", concat("terms", array_compact(bigrams)))


def train(training_df: DataFrame, num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit a naive Bayes model that predicts `category_name` from `terms`. Naive Bayes needs only one aggregation."""
    label_indexer = StringIndexer(inputCol="category_name", outputCol="label").fit(
        training_df
    )
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(modelType="complement"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(training_df))


def predict(model: PipelineModel, products: DataFrame) -> DataFrame:
    """Add `predicted_category` to `products`, which must have a `terms` column."""
    return model.transform(products).select(*products.columns, "predicted_category")
