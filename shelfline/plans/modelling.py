"""Jobs that train a model on the flat table, save it and apply the saved model."""

from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from shelfline import filesystem
from shelfline.models import category_model
from shelfline.models.samples import select_valid_products
from shelfline.models.segments import SegmentationModel, fit_segments
from shelfline.plans.results import JobResult, finish_job
from shelfline.scaling.workspace import materialize, staging_folder
from shelfline.sources.inputs import TableInput, load_flat
from shelfline.sources.parquet import write_parquet


def predict_category(
    spark: SparkSession,
    flat: TableInput,
    output: str,
    features: int = category_model.NUM_FEATURES,
) -> JobResult:
    """Train a classifier on product names, predict categories for unlabelled products, and report held-out accuracy."""
    is_training = col("role") == "training"
    with staging_folder(spark) as staging:
        products = materialize(
            category_model.assign_splits(load_flat(spark, flat)), staging
        )
        training_df = products.filter(is_training)
        scoring_df = products.filter(~is_training)
        if training_df.isEmpty():
            predicted = scoring_df.withColumn(
                "predicted_category", lit(None).cast("string")
            )
        else:
            category_model.train(training_df, features).write().overwrite().save(
                f"{output}/model"
            )
            predicted = category_model.predict(
                PipelineModel.load(f"{output}/model"), scoring_df
            )
        predictions = write_parquet(
            predicted.drop("name", "terms"), f"{output}/predictions"
        )
    is_correct = (col("predicted_category") == col("category_name")).cast("int")
    held_out_rows, accuracy = (
        predictions.filter(col("role") == "held_out")
        .agg(F.count("*"), avg(is_correct))
        .first()
    )
    return finish_job(
        predictions, output, held_out_rows=held_out_rows, accuracy=accuracy
    )


def segment_products(
    spark: SparkSession, flat: TableInput, output: str, count: int = 4
) -> JobResult:
    """Learn product segments from price, discount and sales, and store them in `segmentation.json`."""
    products = write_parquet(
        select_valid_products(load_flat(spark, flat)), f"{output}/products"
    )
    model = fit_segments(products, count)
    filesystem.write_json(spark, f"{output}/segmentation.json", asdict(model))
    return finish_job(
        products.withColumn("segment", model.segment()),
        output,
        segment_sizes=model.sizes,
    )


def assign_segments(
    spark: SparkSession, flat: TableInput, segmentation: str
) -> JobResult:
    """Place further products in the segments of a stored `segmentation.json`."""
    model = SegmentationModel(**filesystem.read_json(spark, segmentation))
    return JobResult(
        select_valid_products(load_flat(spark, flat)).withColumn(
            "segment", model.segment()
        ),
        {},
    )
