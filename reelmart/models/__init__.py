"""Predictive models trained on the rental history. Training and scoring both run as Spark jobs."""

from reelmart.models.film_category import predict_film_category
from reelmart.models.forecast import forecast_store_rentals
from reelmart.models.late_return import predict_late_return, score_late_return
from reelmart.models.recommendations import recommend_films
from reelmart.models.segments import customer_segments

__all__ = [
    "predict_late_return",
    "score_late_return",
    "predict_film_category",
    "forecast_store_rentals",
    "recommend_films",
    "customer_segments",
]
