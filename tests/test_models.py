"""Tests for model accuracy on held-out data, absence of data leakage, and edge-case handling."""

from collections import Counter, defaultdict
from copy import deepcopy
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from reelmart import first_export, models
from reelmart.models.recommendations import (
    CATALOGUE,
    CATALOGUE_POPULARITY_WEIGHT,
    AFFINITY_PRIOR,
    get_customer_interactions,
)
from reelmart.plans.check_sql import STORE_RENTALS_CTE
from reelmart.sources.operational import Source
from tests.support.plans import assert_scalable, get_physical_plan, plans_of_writes
from tests.support.small_shop import DRAMA, HEIST, make_rows
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    run_sql,
    collect_tuples,
    write_tables,
)

CUTOFF = datetime(2023, 7, 1)
FORECAST_START = date(2023, 12, 4)


@pytest.mark.parametrize("name", sorted(set(models.__all__) - {"score_late_return"}))
def test_empty_input_returns_no_rows(spark, empty, name):
    with plans_of_writes() as plans:
        date_kwargs = (
            {"cutoff": first_export.MIDDLE_OF_2023}
            if name == "predict_late_return"
            else {}
        )
    result_df = getattr(models, name)(spark, empty, **date_kwargs)
    assert_scalable(*plans, get_physical_plan(result_df))
    assert result_df.isEmpty()


def test_late_return_model_meets_auc_threshold(spark, large_sample):
    query = f"""
        SELECT rental_id, return_date >= rental_date + INTERVAL 96 HOUR
        FROM rental WHERE rental_date >= '{CUTOFF}'"""
    labels = dict(collect_tuples(run_sql(large_sample, query)))
    scores = dict(collect_tuples(first_export.predict_late_return(spark, large_sample)))
    assert scores.keys() == labels.keys()
    late_scores, on_time_scores = (
        np.sort([scores[key] for key in scores if labels[key] is label])
        for label in (True, False)
    )
    area_under_curve = np.searchsorted(on_time_scores, late_scores).mean() / len(
        on_time_scores
    )
    assert area_under_curve >= 0.70


def test_saved_late_return_model_reproduces_scores_without_temporal_leakage(
    spark, awkward, awkward_rows, tmp_path, target
):
    scores = to_multiset(first_export.predict_late_return(spark, awkward, target))
    assert all(0 < probability < 1 for _, probability in scores)
    assert (
        to_multiset(
            models.score_late_return(
                spark, awkward, target, first_export.MIDDLE_OF_2023
            )
        )
        == scores
    )
    masked_tables = deepcopy(awkward_rows)
    for rental in masked_tables["rental"]:
        rental["last_update"] = CUTOFF
        if rental["return_date"] and rental["return_date"] >= CUTOFF:
            rental["return_date"] = None
    assert (
        to_multiset(
            first_export.predict_late_return(
                spark, write_tables(tmp_path / "altered", **masked_tables)
            )
        )
        == scores
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_prediction_meets_accuracy_threshold(spark, data_dir, scale):
    query = "SELECT film_id, if(len(categories) = 1, categories[1].category_id, NULL) FROM film"
    labels = dict(collect_tuples(run_sql(data_dir / scale, query)))
    predictions = collect_tuples(models.predict_film_category(spark, data_dir / scale))
    assert sorted(film for film, *_ in predictions) == sorted(labels)
    assert all(
        category in set(labels.values()) and 0 < confidence <= 1
        for _, category, confidence in predictions
    )
    assert (
        np.mean(
            [
                category == labels[film]
                for film, category, _ in predictions
                if labels[film] is not None
            ]
        )
        >= 0.65
    )


def test_category_prediction_has_no_label_leakage(spark, tmp_path):
    def predict_categories(name, *films):
        source = write_tables(
            tmp_path / name, film=make_rows("film_id description categories", *films)
        )
        return sorted(to_multiset(models.predict_film_category(spark, source)))

    other_films = (
        (2, "VAULT getaway", [HEIST]),
        (3, "letters ransom", [DRAMA]),
        (4, None, None),
    )
    label_variants = {
        "heist": [HEIST],
        "drama": [DRAMA],
        "unique": [{"category_id": 9}],
        "none": [],
    }
    predictions = {
        predict_categories(name, (1, "vault getaway ransom", label), *other_films)[0]
        for name, label in label_variants.items()
    }
    assert [category for _, category, _ in predictions] == [HEIST["category_id"]]
    assert predict_categories("alone", (1, "vault", [HEIST]), (2, "", None)) == [
        (1, None, None),
        (2, 1, 1.0),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, scale):
    query = f"WITH {STORE_RENTALS_CTE} SELECT store_id, rental_date::DATE FROM lent"
    daily_counts = to_multiset(run_sql(data_dir / scale, query))
    forecast = collect_tuples(
        first_export.forecast_store_rentals(spark, data_dir / scale)
    )
    predicted = np.array([rentals for *_, rentals in forecast])
    actual = np.array([daily_counts[store, day] for store, day, _ in forecast])
    baseline = np.array(
        [
            daily_counts[
                store, FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7)
            ]
            for store, day, _ in forecast
        ]
    )
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert np.linalg.norm(predicted - actual) <= 0.9 * np.linalg.norm(baseline - actual)


def test_forecast_reproduces_weekly_seasonality_without_temporal_leakage(
    spark, tmp_path
):
    saturdays = [
        datetime(2023, 12, 2, 15) - timedelta(weeks=week) for week in range(-3, 120)
    ]
    timestamps = [*saturdays, *saturdays, None, *[datetime(2023, 12, 4)] * 50]
    source = write_tables(
        tmp_path,
        store=make_rows("store_id", (1,), (2,)),
        staff=make_rows("staff_id store_id", (1, 1)),
        rental=make_rows(
            "rental_id staff_id rental_date",
            *((rental_id, 1, ts) for rental_id, ts in enumerate(timestamps)),
        ),
    )
    forecast = collect_tuples(first_export.forecast_store_rentals(spark, source))
    assert len(forecast) == 2 * 28
    for store, day, rentals in forecast:
        assert rentals == pytest.approx(
            2 if store == 1 and day.isoweekday() == 6 else 0
        )


def get_films_by_customer(source, comparison_op):
    query = f"""
        SELECT customer_id, list(DISTINCT film_id)
        FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
        WHERE customer_id IS NOT NULL AND rental_date {comparison_op} '{CUTOFF}' GROUP BY ALL"""
    return {
        customer: set(films)
        for customer, films in collect_tuples(run_sql(source, query))
    }


def test_recommendations_beat_popularity_baseline(spark, large_sample):
    seen = get_films_by_customer(large_sample, "<")
    held_out = get_films_by_customer(large_sample, ">=")
    recommendations = defaultdict(set)
    for customer, _, film, _ in collect_tuples(
        first_export.recommend_films(spark, large_sample)
    ):
        recommendations[customer].add(film)
    assert recommendations.keys() == seen.keys()
    assert all(
        len(films - seen[customer]) == 10 for customer, films in recommendations.items()
    )
    renter_counts = Counter(film for films in seen.values() for film in films)
    films_by_popularity = sorted(
        renter_counts, key=lambda film: (-renter_counts[film], film)
    )

    def recommend_popular_unseen(customer):
        return [
            film
            for film in films_by_popularity[: len(seen[customer]) + 10]
            if film not in seen[customer]
        ][:10]

    def count_hits(recommend):
        return sum(
            not held_out[customer].isdisjoint(recommend(customer))
            for customer in seen.keys() & held_out.keys()
        )

    assert count_hits(recommendations.get) > count_hits(recommend_popular_unseen)


@pytest.mark.parametrize("places", [2, 10])
def test_recommendations_match_brute_force_scoring(spark, awkward, places):
    interactions = collect_tuples(
        get_customer_interactions(Source(spark, awkward), CUTOFF).select(
            "customer_id", "shelf", "film_id"
        )
    )
    customer_group_counts = Counter(row[:2] for row in interactions)
    renter_counts = Counter(row[1:] for row in interactions)
    group_totals = Counter(group for _, group, _ in interactions)

    def score(customer, film):
        weights = {
            group: (CATALOGUE_POPULARITY_WEIGHT if group == CATALOGUE else 1)
            * customer_group_counts[customer, group]
            for group in group_totals
        }
        return max(
            weight / (group_totals[group] + AFFINITY_PRIOR) * renter_counts[group, film]
            for group, weight in weights.items()
        )

    seen = get_films_by_customer(awkward, "<")
    expected = []
    for customer in sorted(seen):
        ranked = sorted(
            (-score(customer, film), film)
            for film in set().union(*seen.values()) - seen[customer]
        )
        expected += [
            (customer, rank, film, -negated_score)
            for rank, (negated_score, film) in enumerate(ranked[:places], 1)
        ]
    assert (
        sorted(
            collect_tuples(first_export.recommend_films(spark, awkward, places=places))
        )
        == expected
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_dir, scale):
    table = np.array(
        collect_tuples(first_export.customer_segments(spark, data_dir / scale)),
        dtype=float,
    )
    features, segments = np.log1p(table[:, 1:4]), table[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_centroid == segments) >= 0.95
    assert (
        np.square(features - centroids[segments]).sum()
        <= 0.35 * np.square(features).sum()
    )


@pytest.mark.parametrize("tables", ["awkward", "shop"])
def test_segment_rfm_features_match_reference_sql(spark, request, tables):
    source = request.getfixturevalue(tables)
    query = """
        SELECT customer_id, count(*) AS rentals,
               greatest(DATE '2024-01-01' - max(rental_date)::DATE, 0)::INT AS idle_days,
               (SELECT greatest(sum(amount), 0)::DECIMAL(18,2)
                FROM payment p WHERE p.customer_id = r.customer_id) AS paid
        FROM rental r WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL GROUP BY customer_id"""
    segments_df = first_export.customer_segments(spark, source)
    assert_matches_sql(
        segments_df.filter("segment BETWEEN 0 AND 4").drop("segment"), source, query
    )
