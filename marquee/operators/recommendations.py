"""Titles recommended to movie customers from what customers with shared titles book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .dimensions import movie_rows

#: Pairs of similar titles that may be sent to every executor (about 50 bytes each).
BROADCAST_PAIRS = 1_000_000
#: Titles of customers that one task scores; each of them brings in all titles that are similar to it.
TASK_TITLES = 10_000


def customer_titles(bronze: DataFrame) -> DataFrame:
    """(customer_id, movie_id): each title a customer has booked, once."""
    return movie_rows(bronze).where("customer_id != ''").select("customer_id", "movie_id").distinct()


def numbered_titles(titles: DataFrame) -> DataFrame:
    """(movie_id, title, customers): a number for each title, in the order of titles, and how many customers have it.

    Store the result before use: numbers may differ from run to run.
    """
    size = titles.groupBy("movie_id").agg(F.count("*").alias("customers"))
    return size.orderBy("movie_id").select("movie_id", F.monotonically_increasing_id().alias("title"), "customers")


def title_similarity(owned: DataFrame, numbers: DataFrame) -> DataFrame:
    """(title, other, similarity) of titles that share a customer; ``owned`` has customer_id and title.

    Similarity is the number of customers who have both, by the root of the
    product of both titles' customers. Each pair is counted once, within the
    tasks before the shuffle, and then read in both directions.
    """
    left, right = owned.withColumnRenamed("title", "a"), owned.withColumnRenamed("title", "b")
    both = left.join(right, "customer_id").where("a < b").groupBy("a", "b").agg(F.count("*").alias("both"))
    rated = (
        both.join(numbers.select(F.col("title").alias("a"), F.col("customers").alias("n_a")), "a")
        .join(numbers.select(F.col("title").alias("b"), F.col("customers").alias("n_b")), "b")
        .select("a", "b", (F.col("both") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("similarity"))
    )
    directions = F.array(F.struct(F.col("a").alias("title"), F.col("b").alias("other")), F.struct(F.col("b").alias("title"), F.col("a").alias("other")))
    return rated.select(F.inline(directions), "similarity")


def recommend_movies(owned: DataFrame, similarity: DataFrame, numbers: DataFrame, k: int) -> DataFrame:
    """The ``k`` titles that are most similar to a customer's own, for every customer with a title.

    All three tables are read several times, so store them. A score sums a
    title's similarities to the customer's titles; equal scores are ranked by
    title. Customers who share nothing with others get none.

    A customer's titles are brought together before they meet the similar
    ones, so the many candidates are scored and ranked where they arise.
    """
    # A title is paired with itself, without a similarity, to mark what the customer has.
    itself = numbers.select("title", F.col("title").alias("other"), F.lit(None).cast("double").alias("similarity"))
    pairs = similarity.unionByName(itself)
    tasks = owned.count() // TASK_TITLES + 1
    if similarity.count() <= BROADCAST_PAIRS:
        candidates = owned.repartition(tasks, "customer_id").join(F.broadcast(pairs), "title")
    else:
        candidates = owned.join(pairs, "title").select("customer_id", "other", "similarity").repartition(tasks, "customer_id")
    scores = candidates.groupBy("customer_id", "other").agg(
        F.round(F.sum("similarity"), 6).alias("score"), F.count_if(F.col("similarity").isNull()).alias("has")
    )
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "other")
    ranked = scores.where("has = 0 and score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    named = ranked.join(numbers.select(F.col("title").alias("other"), "movie_id"), "other")
    return named.select("customer_id", "rank", "movie_id", "score")
