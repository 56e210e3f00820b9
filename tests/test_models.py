import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from shelfline.models.elasticity import fit_price_elasticity
from shelfline.plans import modelling
from shelfline.queries import analysis
from shelfline.schemas import FLAT
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.plain_python import deduplicate_by

UNLABELLED_CATEGORIES = (None, "", "Khác")


def load_plausible_products(data_dir: str) -> list[dict]:
    return [
        row
        for row in deduplicate_by(read_table_rows(data_dir, "flat_products"), "id")
        if None not in (row["price"], row["sold_count"], row["discount_percent"])
        if row["price"] > 1
        and row["sold_count"] >= 0
        and np.isfinite(row["discount_percent"])
    ]


def test_elasticity_matches_numpy_least_squares(spark, data_dir):
    samples_by_category = defaultdict(list)
    for row in load_plausible_products(data_dir):
        if None not in (row["category_name"], row["num_images"]):
            features = (
                1,
                np.log(row["price"]),
                row["discount_percent"],
                row["num_images"],
            )
            samples_by_category[row["category_name"]].append(
                (*features, np.log1p(row["sold_count"]))
            )

    fits = collect_sorted_tuples(analysis.fit_price_elasticity(spark, data_dir))
    eligible_categories = {
        (name, len(rows))
        for name, rows in samples_by_category.items()
        if len(rows) >= 30
    }
    assert eligible_categories and {row[:2] for row in fits} == eligible_categories
    for name, _, *estimates in fits:
        features = np.array(samples_by_category[name])[:, :4]
        target = np.array(samples_by_category[name])[:, 4]
        coefficients = np.linalg.lstsq(features, target)[0]
        rmse = np.sqrt(np.mean((target - features @ coefficients) ** 2))
        assert estimates == pytest.approx([*coefficients, rmse], rel=1e-9)


def test_elasticity_is_null_only_for_collinear_features(make):
    row_factories = {
        "constant price": lambda n: {
            "price": 199_999,
            "discount_percent": n % 7 / 3,
            "sold_count": n,
        },
        "dependent": lambda n: {
            "price": 100 + n,
            "discount_percent": n % 5 * 3.3 + 0.1,
            "sold_count": n,
        },
        "flat sales": lambda n: {
            "price": 100 + n,
            "discount_percent": n % 7 / 3,
            "sold_count": 0,
        },
        "perfect": lambda n: {
            "price": 100 + n,
            "discount_percent": n % 7 / 3,
            "sold_count": (100 + n) ** 2 - 1,
        },
    }
    rows = [
        dict(factory(n), category_name=name, num_images=n % 5)
        for name, factory in row_factories.items()
        for n in range(30)
    ]
    flat_df = make(FLAT, *({"id": n} | row for n, row in enumerate(rows))).repartition(
        7
    )
    fits = {
        row[0]: row[2:] for row in collect_sorted_tuples(fit_price_elasticity(flat_df))
    }
    assert fits["constant price"] == fits["dependent"] == (None,) * 5
    assert fits["flat sales"] == (0, 0, 0, 0, 0)
    assert fits["perfect"] == pytest.approx((0, 2, 0, 0, 0), abs=1e-7)


def test_constant_feature_is_detected_despite_rounding_in_partial_sums(at_scale, make):
    rng = random.Random(7)
    rows = [
        {
            "category_name": str(category),
            "price": rng.randint(2, 10**6),
            "discount_percent": rng.random() * 50,
        }
        | {"sold_count": rng.randint(0, 999), "num_images": rng.randint(0, 9)}
        | (
            {"price": 99_000 + category}
            if category % 2
            else {"discount_percent": category / 7}
        )
        for category in range(200)
        for _ in range(rng.randint(40, 400))
    ]
    fits = fit_price_elasticity(
        make(FLAT, *(row | {"id": n} for n, row in enumerate(rows)))
    )
    assert (
        collect_sorted_tuples(fits.drop("category_name", "num_products"))
        == [(None,) * 5] * 200
    )


def test_tight_clusters_are_fitted_on_few_grid_cells(spark, make, out, monkeypatch):
    cell_counts, original_fit = [], KMeans.fit
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda estimator, cells: cell_counts.append(cells.count())
        or original_fit(estimator, cells),
    )
    rows = [
        {
            "id": n,
            "price": 10 ** (7 + n % 4) + n,
            "discount_percent": 0.0,
            "sold_count": 1,
        }
        for n in range(4000)
    ]
    products, _ = modelling.segment_products(spark, make(FLAT, *rows), out)
    assert (
        len(
            {
                (product_id % 4, segment)
                for product_id, segment in collect_sorted_tuples(
                    products, "id", "segment"
                )
            }
        )
        == 4
    )
    assert max(cell_counts) < 200


def test_category_prediction_beats_majority_class_baseline(spark, sample_dir):
    rows = deduplicate_by(read_table_rows(sample_dir, "flat_products"), "id")
    train_labels = [
        row["category_name"]
        for row in rows
        if row["id"] % 5 and row["category_name"] not in UNLABELLED_CATEGORIES
    ]
    held_out = [
        row
        for row in collect_dicts(analysis.predict_category(spark, sample_dir))
        if row["role"] == "held_out"
    ]
    baseline_accuracy = np.mean(
        [
            row["category_name"] == Counter(train_labels).most_common(1)[0][0]
            for row in held_out
        ]
    )
    assert (
        np.mean([row["category_name"] == row["predicted_category"] for row in held_out])
        >= baseline_accuracy + 0.3
    )


def test_unlabelled_and_held_out_products_get_a_training_label(spark, odd_dir):
    rows = deduplicate_by(read_table_rows(odd_dir, "flat_products"), "id")
    unlabelled = [row for row in rows if row["category_name"] in UNLABELLED_CATEGORIES]
    held_out = [row for row in rows if row not in unlabelled and row["id"] % 5 == 0]
    train_labels = {
        row["category_name"]
        for row in rows
        if row not in unlabelled and row not in held_out
    }

    predictions = collect_sorted_tuples(analysis.predict_category(spark, odd_dir))
    roles = [(row, "unlabelled") for row in unlabelled] + [
        (row, "held_out") for row in held_out
    ]
    assert_same_rows(
        [row[:3] for row in predictions],
        [(row["id"], role, row["category_name"]) for row, role in roles],
    )
    assert {row[3] for row in predictions} <= train_labels
    names = {row["id"]: row["name"] or "" for row in rows}
    assert len({(names[row[0]], row[3]) for row in predictions}) == len(
        {names[row[0]] for row in predictions}
    )


def test_held_out_labels_do_not_leak_into_training(spark, make, out):
    rows = [
        {"id": n, "name": "son môi", "category_name": "Môi" if n == 1 else "Held Out"}
        for n in (1, 5, 10, 15)
    ]
    predictions, summary = modelling.predict_category(spark, make(FLAT, *rows), out)
    assert collect_sorted_tuples(predictions, "predicted_category") == [("Môi",)] * 3
    assert summary == {"held_out_rows": 3, "accuracy": 0}
    assert Path(out, "model").is_dir()


def test_predictions_are_null_without_training_rows(spark, make, out):
    flat_df = make(FLAT, {"id": 5, "category_name": "Môi"}, {"id": 6})
    predictions, _ = modelling.predict_category(spark, flat_df, out)
    assert collect_sorted_tuples(predictions, "id", "predicted_category") == [
        (5, None),
        (6, None),
    ]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_kmeans_cost(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < 4:
        min_distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_distances / min_distances.sum())]
        )
    while not np.array_equal(
        centroids,
        new_centroids := compute_centroids(
            points, squared_distances(points, centroids).argmin(axis=1)
        ),
    ):
        centroids = new_centroids
    return squared_distances(points, centroids).min(axis=1).sum()


def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(spark, data_dir):
    rows = collect_sorted_tuples(analysis.segment_products(spark, data_dir))
    expected = [
        (row["id"], row["price"], row["discount_percent"], row["sold_count"])
        for row in load_plausible_products(data_dir)
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    features = np.array(
        [
            (np.log(price), discount, np.log1p(sold))
            for _, price, discount, sold, _ in rows
        ]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in rows]) - 1
    assert set(labels) == {0, 1, 2, 3}
    distances = squared_distances(points, compute_centroids(points, labels))
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    best_cost = min(compute_kmeans_cost(points, seed) for seed in range(10))
    assert distances[np.arange(len(rows)), labels].sum() <= 1.15 * best_cost


@pytest.mark.parametrize(
    "prices", [[50], [50, 90], [50, 90, 70], [1000, 1001, 1002, 10**9], [5, 6, 7, 8, 9]]
)
def test_segment_count_is_min_of_k_and_distinct_points(spark, make, out, prices):
    rows = [
        {"price": price, "discount_percent": 0.1, "sold_count": 3}
        for price in prices + prices[:1] * 40
    ]
    flat_df = make(FLAT, *({"id": n} | row for n, row in enumerate(rows)))
    segments = set(
        collect_sorted_tuples(
            modelling.segment_products(spark, flat_df, out).rows, "price", "segment"
        )
    )
    assert len(segments) == len(prices)
    assert {segment for _, segment in segments} == set(
        range(1, min(len(prices), 4) + 1)
    )


def test_saved_segmentation_reproduces_training_assignments(spark, make, out):
    rng = random.Random(3)
    rows = [
        {
            "price": rng.randint(2, 999),
            "discount_percent": rng.random(),
            "sold_count": n,
        }
        for n in range(90)
    ]
    flat_df = make(FLAT, *({"id": n} | row for n, row in enumerate(rows)))
    train_assignments = collect_sorted_tuples(
        modelling.segment_products(spark, flat_df, out).rows
    )
    assert (
        collect_sorted_tuples(
            modelling.assign_segments(spark, flat_df, f"{out}/segmentation.json").rows
        )
        == train_assignments
    )
    saved_model = json.loads(Path(out, "segmentation.json").read_text())
    assert dict(enumerate(saved_model["sizes"], start=1)) == Counter(
        row[-1] for row in train_assignments
    )
