"""Estimate the price elasticity of units sold per category, controlling for discount and image count.

    ln(1 + sold_count) = intercept + elasticity * ln(price) + discount_effect * discount + image_effect * images

Least squares needs only each category's means and covariances. A single aggregation computes them for all
categories, and the 3x3 system is then solved within each result row.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    log,
    log1p,
    nullifzero,
    sqrt,
    stddev_pop,
    when,
)

from shelfline.models.samples import select_valid_products

# Maps each feature column to its coefficient column.
_FEATURE_TO_COEFFICIENT = {
    "log_price": "elasticity",
    "discount": "discount_effect",
    "images": "image_effect",
}
_TARGET_COLUMN = "sales"
# If their correlation matrix has a smaller determinant, the features are collinear up to floating-point error.
_MIN_DETERMINANT = 1e-12


def fit_price_elasticity(flat_df: DataFrame, min_products: int = 30) -> DataFrame:
    """Return the regression coefficients and RMSE per category, or nulls where there is no unique solution."""
    observations = select_valid_products(
        flat_df, "category_name", "num_images"
    ).dropna()
    variables = {
        "log_price": log("price"),
        "discount": col("discount_percent"),
        "images": col("num_images").cast("double"),
        _TARGET_COLUMN: log1p("sold_count"),
    }
    moments = (
        observations.withColumns(variables)
        .groupBy("category_name")
        .agg(
            count("*").alias("num_products"),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *(_stddev_or_zero(name).alias(f"spread_{name}") for name in variables),
            *(
                covar_pop(left, right).alias(_covariance_name(left, right))
                for left, right in combinations(variables, 2)
            ),
        )
        .filter(col("num_products") >= min_products)
    )
    mean_effect = sum(
        col(coef) * col(f"mean_{name}")
        for name, coef in _FEATURE_TO_COEFFICIENT.items()
    )
    explained_variance = sum(
        col(coef) * col(_covariance_name(name, _TARGET_COLUMN))
        for name, coef in _FEATURE_TO_COEFFICIENT.items()
    )
    return _solve_coefficients(moments).select(
        "category_name",
        "num_products",
        (col(f"mean_{_TARGET_COLUMN}") - mean_effect).alias("intercept"),
        *_FEATURE_TO_COEFFICIENT.values(),
        sqrt(F.abs(F.pow(f"spread_{_TARGET_COLUMN}", 2) - explained_variance)).alias(
            "rmse"
        ),
    )


def _stddev_or_zero(column: str) -> Column:
    """Return the stddev, or 0 if min equals max, since merging partial variances introduces rounding error."""
    return when(F.min(column) < F.max(column), stddev_pop(column)).otherwise(0.0)


def _covariance_name(left: str, right: str) -> str:
    return "_with_".join(sorted((left, right)))


def _solve_coefficients(moments: DataFrame) -> DataFrame:
    """Solve the normal equations by Cramer's rule, with the features scaled to unit variance."""
    stddev = {name: nullifzero(f"spread_{name}") for name in _FEATURE_TO_COEFFICIENT}
    scaled = moments.withColumns(
        {
            f"r_{_covariance_name(a, b)}": col(_covariance_name(a, b))
            / stddev[a]
            / stddev[b]
            for a, b in combinations(_FEATURE_TO_COEFFICIENT, 2)
        }
        | {
            f"y_{name}": col(_covariance_name(name, _TARGET_COLUMN)) / stddev[name]
            for name in _FEATURE_TO_COEFFICIENT
        }
    )
    coefficients = {}
    for feature, coef in _FEATURE_TO_COEFFICIENT.items():
        second, third = (name for name in _FEATURE_TO_COEFFICIENT if name != feature)
        r12, r13, r23 = (
            col(f"r_{_covariance_name(*pair)}")
            for pair in combinations((feature, second, third), 2)
        )
        cofactors = (1 - r23 * r23, r13 * r23 - r12, r12 * r23 - r13)
        determinant = cofactors[0] + r12 * cofactors[1] + r13 * cofactors[2]
        numerator = sum(
            cofactor * col(f"y_{name}")
            for cofactor, name in zip(cofactors, (feature, second, third))
        )
        coefficients[coef] = when(
            determinant > _MIN_DETERMINANT, numerator / determinant / stddev[feature]
        )
    return scaled.withColumns(coefficients)
