"""Canopy and k-means jobs over the rating lines.

The pipeline is: parse and clean the ratings, choose canopy centres greedily,
assign items to canopies, seed one cluster per centre, run six k-means rounds
over all items, and assign the items once more.  Each function takes a
session and the folder holding ``rating_lines.parquet`` and returns a
DataFrame; ``state_dir`` arguments name a folder where centroids are saved
after every round so a stopped run resumes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ratings import item_id
from quarry.operators import canopy, kmeans, placement, ratings
from quarry.operators.ratings import item_vectors
from quarry.operators.recommendations import recommend_items
from quarry.plans.ratings import clean_ratings
from quarry.session import cut_lineage, require_checkpoint_dir
from quarry.sources.tables import rating_lines


@dataclass
class CanopyModel:
    """Clean ratings, centres and canopy membership of one rating corpus."""

    clean: DataFrame
    centres: DataFrame
    membership: DataFrame


def canopy_model(spark: SparkSession, tables_dir: str) -> CanopyModel:
    """Clean ratings (persisted), checkpointed centres and membership."""
    clean = clean_ratings(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    centres = cut_lineage(canopy.canopy_centers(clean))
    membership = cut_lineage(canopy.canopy_membership(clean, centres))
    return CanopyModel(clean, centres, membership)


def saved_model(saved: DataFrame) -> CanopyModel:
    """The model from a table that an earlier run saved, without the raw rating lines.

    ``saved`` holds either clean ratings, one row per item and user, or item
    vectors with their canopy lists and centre flags, as canopy clustering
    writes them.  With vectors, canopies are taken as they are.
    """
    if "canopies" not in saved.columns:
        centres = cut_lineage(canopy.canopy_centers(saved))
        return CanopyModel(saved, centres, cut_lineage(canopy.canopy_membership(saved, centres)))
    return CanopyModel(
        saved.select("item_id", F.explode("ratings").alias("user_id", "rating")),
        saved.where("is_center").select("item_id"),
        saved.select("item_id", F.explode("canopies").alias("canopy_id")),
    )


def cluster_saved(saved: DataFrame, rounds: int = kmeans.ROUNDS, state_dir: str | None = None) -> DataFrame:
    """Final clusters with their sorted members, from a table that :func:`saved_model` takes."""
    model = saved_model(saved)
    space = _space(model)
    centroids, _ = kmeans.kmeans(space, kmeans.seed_centroids(space, model.centres), rounds, state_dir=state_dir)
    return kmeans.cluster_members(kmeans.assign(space, centroids))


def vectors_with_canopies(model: CanopyModel) -> DataFrame:
    """Item vectors with their canopy lists and centre flags, for :func:`saved_model`."""
    lists = canopy.canopy_clustering(model.clean, model.centres, model.membership)
    return item_vectors(model.clean).join(lists, "item_id")


def cluster_saved_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final clusters from saved item vectors and canopies, which are written first."""
    return cluster_saved(cut_lineage(vectors_with_canopies(canopy_model(spark, tables_dir))))


def _space(model: CanopyModel) -> kmeans.ItemSpace:
    return kmeans.item_space(model.clean, model.membership)


def canopy_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canopy centres chosen greedily in item id order."""
    clean = clean_ratings(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return canopy.canopy_centers(clean)


def canopy_centers_two_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres chosen per block of items, then among the block winners."""
    clean = clean_ratings(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return canopy.canopy_centers_two_level(clean)


def canopy_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (item, canopy) pair with the item weakly associated with the centre."""
    return canopy_model(spark, tables_dir).membership


def canopy_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated item with its centre flag and sorted canopy list."""
    m = canopy_model(spark, tables_dir)
    return canopy.canopy_clustering(m.clean, m.centres, m.membership)


def canopy_center_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each centre with the centres it is weakly associated with."""
    m = canopy_model(spark, tables_dir)
    return canopy.center_lists(m.centres, m.membership)


def canopy_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members and exclusive members of every canopy."""
    m = canopy_model(spark, tables_dir)
    return canopy.canopy_sizes(m.centres, m.membership)


def canopy_candidate_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared distances between items and the centres they share a canopy with."""
    m = canopy_model(spark, tables_dir)
    space = _space(m)
    seeds = kmeans.seed_centroids(space, m.centres)
    return kmeans.candidate_distances(space, seeds).withColumnRenamed("cluster_id", "center_id")


def kmeans_first_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item's cluster and distance in the first round."""
    m = canopy_model(spark, tables_dir)
    space = _space(m)
    return kmeans.assign(space, kmeans.seed_centroids(space, m.centres))


def kmeans_first_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids after the first round, as per-user means with the cluster weight."""
    m = canopy_model(spark, tables_dir)
    space = _space(m)
    centroids, _ = kmeans.kmeans(space, kmeans.seed_centroids(space, m.centres), rounds=1)
    return centroids.means()


def _final(spark: SparkSession, tables_dir: str, state_dir: str | None = None, keep: bool = False):
    m = canopy_model(spark, tables_dir)
    space = _space(m)
    seeds = kmeans.seed_centroids(space, m.centres)
    centroids, history = kmeans.kmeans(space, seeds, kmeans.ROUNDS, state_dir, keep)
    final = cut_lineage(kmeans.assign(space, centroids))
    return space, centroids, history, final


def cluster_items_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters with the legacy behaviour: centroids fed back as points
    after the first round, one-sided seed lists and round-suffixed labels."""
    m = canopy_model(spark, tables_dir)
    space = _space(m)
    centroids = kmeans.compat_kmeans(space, kmeans.seed_centroids(space, m.centres))
    final = kmeans.assign(space, centroids)
    return kmeans.cluster_members(kmeans.compat_labels(final))


def kmeans_centroids(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Centroids after six rounds over the items."""
    return _final(spark, tables_dir, state_dir)[1].means()


def cluster_items(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Final clusters with their sorted members."""
    return kmeans.cluster_members(_final(spark, tables_dir, state_dir)[3])


def item_cluster_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item's final cluster and its distance to that centroid."""
    return _final(spark, tables_dir)[3]


def cluster_canopies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and canopy list of every cluster that survives the last round."""
    return _final(spark, tables_dir)[1].summary()


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total squared error of the final clustering."""
    return kmeans.clustering_cost(_final(spark, tables_dir)[3])


def kmeans_round_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items changing cluster from each round to the next (round 6 is the final assignment)."""
    _, _, history, final = _final(spark, tables_dir, keep=True)
    return kmeans.round_changes(history + [final])


def kmeans_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds until no item changes cluster; every item's final cluster."""
    m = canopy_model(spark, tables_dir)
    space = _space(m)
    final, rounds = kmeans.kmeans_until_stable(space, kmeans.seed_centroids(space, m.centres))
    return final.select("item_id", "cluster_id", F.lit(rounds).cast("bigint").alias("rounds"))


def cluster_rating_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known ratings next to their prediction from the other members of the item's cluster."""
    space, _, _, final = _final(spark, tables_dir)
    return kmeans.rating_predictions(space, final)


def movie_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` unrated movies for every rater, from the final clusters of the movies they rated well."""
    return recommend_from(canopy_model(spark, tables_dir), k)


def recommend_from(model: CanopyModel, k: int = 10, rounds: int = kmeans.ROUNDS) -> DataFrame:
    """The recommendations of :func:`movie_recommendations` for the ratings of a model."""
    space = _space(model)
    centroids, _ = kmeans.kmeans(space, kmeans.seed_centroids(space, model.centres), rounds)
    return recommend_items(model.clean, cut_lineage(kmeans.assign(space, centroids)), k)


# Movies whose files are all this young or younger are new.
NEW_SINCE = datetime(2008, 1, 25, tzinfo=timezone.utc)


def split_by_age(lines: DataFrame, since: datetime = NEW_SINCE) -> tuple[DataFrame, DataFrame]:
    """Clean ratings of the old movies and of the new ones, which have no file from before ``since``."""
    if dict(lines.dtypes)["file_modified"] == "timestamp_ntz":
        start = F.lit(since.astimezone(timezone.utc).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    else:
        start = F.timestamp_micros(F.lit(int(since.timestamp() * 1_000_000)))
    movie = item_id(F.col("file_name"))
    old = cut_lineage(lines.where(F.col("file_modified") < start).select(movie.alias("item_id")).distinct())
    clean = cut_lineage(ratings.clean_ratings(ratings.parse_ratings(lines)))
    return clean.join(old, "item_id", "left_semi"), clean.join(old, "item_id", "left_anti")


def save_cluster_model(clean: DataFrame, folder: str, rounds: int = kmeans.ROUNDS) -> None:
    """Clusters the items of ``clean`` and saves what is needed to place others in ``folder``."""
    m = saved_model(clean)
    space = _space(m)
    centroids, _ = kmeans.kmeans(space, kmeans.seed_centroids(space, m.centres), rounds)
    placement.save_model(m.clean, m.centres, centroids, folder)


def new_movie_clusters(
    spark: SparkSession, tables_dir: str, since: datetime = NEW_SINCE, model_dir: str | None = None
) -> DataFrame:
    """The cluster of every movie that is new since then, among the clusters of the older ones.

    With ``model_dir`` the movies are placed in the model saved there.  Without it,
    the older movies are clustered and their model is saved first.
    """
    old, new = split_by_age(rating_lines(spark, tables_dir), since)
    if not model_dir:
        model_dir = f"{require_checkpoint_dir(spark).rstrip('/')}/models/{uuid.uuid4().hex}"
        save_cluster_model(old, model_dir)
    return placement.place_items(spark, model_dir, new)
