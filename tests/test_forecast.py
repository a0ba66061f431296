"""Forecasts of later ratings."""

from datetime import date

import pytest

from conftest import data_dir
from quarry.operators.forecast import RatingModel, split_by_date
from quarry.plans import ratings

COLUMNS = "item_id string, user_id string, rating double, rated_on date"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_movie_means(spark, scale):
    known, later = split_by_date(ratings.current_ratings_upsert(spark, data_dir(scale)))
    model = RatingModel(known)
    predicted = model.predict(later)
    error, error_of_means = model.errors(predicted)
    assert error <= 0.96 * error_of_means
    rows = ratings.rating_forecast(spark, data_dir(scale))
    assert rows.columns == ["item_id", "user_id", "rating", "prediction"]
    assert rows.count() == later.count() == rows.where("prediction BETWEEN 1 AND 5").count()


def test_later_ratings_do_not_matter(spark):
    day = [date(2006, 1, 1), date(2008, 1, 1)]
    old = [("m", "u", 5.0, day[0]), ("m", "v", 3.0, day[0]), ("n", "u", 4.0, day[0]), ("n", "v", 1.0, None)]
    forecasts = []
    for rating in (1.0, 5.0):
        later = [("m", "w", rating, day[1]), ("new", "u", rating, day[1]), ("new", "w", rating, day[1])]
        known, asked = split_by_date(spark.createDataFrame(old + later, COLUMNS))
        forecasts.append({(r.item_id, r.user_id): r.prediction for r in RatingModel(known).predict(asked).collect()})
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) == 3
    assert forecasts[0]["new", "w"] == 4.0 < forecasts[0]["new", "u"]


def test_nothing_known(spark):
    known, later = split_by_date(spark.createDataFrame([("m", "u", 5.0, date(2008, 1, 1))], COLUMNS))
    model = RatingModel(known)
    assert model.predict(later).count() == 0 and model.errors(model.predict(later)) is None
