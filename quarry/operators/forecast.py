"""Forecasts of ratings from how users and movies were rated before."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Ratings dated before this day are known.
CUTOFF = date(2007, 1, 1)
#: Times that the deviations of movies and users are fitted to each other.
PASSES = 3
#: Average ratings that each movie and user is taken to have on top of its own.
PRIOR_RATINGS = 5


def split_by_date(ratings: DataFrame, cutoff: date = CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Current ratings before ``cutoff``, and those from then on; ratings without a date are in neither."""
    return ratings.where(F.col("rated_on") < F.lit(cutoff)), ratings.where(F.col("rated_on") >= F.lit(cutoff))


def _deviations(known: DataFrame, key: str, rest: Column, name: str) -> DataFrame:
    """The mean of ``rest`` for each value of ``key``, drawn towards 0 where there are few ratings."""
    return known.groupBy(key).agg((F.sum(rest) / (F.count(F.lit(1)) + PRIOR_RATINGS)).alias(name))


class RatingModel:
    """How much each movie and each user deviates from the mean rating.

    The two are fitted in turn, each to what the other leaves unexplained, so that
    a movie is not taken for a good one because generous users rated it.  Every
    pass is two aggregates, whose results hold one row per movie or user.
    """

    def __init__(self, known: DataFrame, passes: int = PASSES):
        known = cut_lineage(known.select("item_id", "user_id", "rating"))
        self.mean, self.lowest, self.highest = known.agg(F.avg("rating"), F.min("rating"), F.max("rating")).first()
        self.item_means = known.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
        above = F.col("rating") - F.lit(self.mean)
        self.items = cut_lineage(_deviations(known, "item_id", above, "of_item"))
        for n in range(passes):
            if n:
                rest = above - F.col("of_user")
                self.items = cut_lineage(_deviations(known.join(self.users, "user_id"), "item_id", rest, "of_item"))
            rest = above - F.col("of_item")
            self.users = cut_lineage(_deviations(known.join(self.items, "item_id"), "user_id", rest, "of_user"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with a ``prediction`` within the range of the known ratings.

        A movie or user without known ratings counts as an average one.  Without any
        known rating there is nothing to predict from, and the result is empty.
        """
        if self.mean is None:
            return pairs.where(F.lit(False)).withColumn("prediction", F.lit(None).cast("double"))
        known = pairs.join(self.items, "item_id", "left").join(self.users, "user_id", "left")
        guess = F.lit(self.mean) + F.coalesce("of_item", F.lit(0.0)) + F.coalesce("of_user", F.lit(0.0))
        guess = F.least(F.greatest(guess, F.lit(self.lowest)), F.lit(self.highest))
        return known.select(*pairs.columns, guess.alias("prediction"))

    def errors(self, predicted: DataFrame) -> tuple[float, float] | None:
        """Root mean squared errors of the predictions and of each movie's mean known rating; None without rows."""
        mean = F.coalesce("item_mean", F.lit(self.mean).cast("double"))
        squares = [F.avg(F.pow(F.col("rating") - guess, 2)) for guess in (F.col("prediction"), mean)]
        model, means = predicted.join(self.item_means, "item_id", "left").agg(*squares).first()
        return None if model is None else (math.sqrt(model), math.sqrt(means))
