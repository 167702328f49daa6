"""Song recommendations learned from what all listeners play.

Matrix factors describe each listener's taste, and listeners of like taste form groups.
Songs are ranked once per group, by its own plays and a share of everyone's. A listener
takes the first songs of their group's ranking that they have not played. If they have
played ``n`` songs, these are among its first ``n + top``, so only as many candidates
are looked at as there are plays to learn from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimweave.functions import digits_to_int
from dimweave.operators.ordering import serial_key
from dimweave.plans.music import plays
from dimweave.workspace import materialize

#: How often listeners are halved into groups of like taste, and the numbers that describe a taste.
HALVINGS, FACTORS = 3, 8
#: Weight of everyone's plays of a song beside those of the group, per listener.
SHARED = 1.0


def taste_groups(heard: DataFrame, halvings: int = HALVINGS, factors: int = FACTORS, seed: int = 7) -> DataFrame:
    """``user_id, group``: listeners grouped by the songs in ``heard`` (``user_id, song, artist, n``)."""
    # Songs are told apart by a 32-bit hash here; two that share one only blur the factors a little.
    ratings = heard.select("user_id", F.hash("song", "artist").alias("item"), F.log1p("n").cast("float").alias("rating"))
    model = ALS(
        userCol="user_id", itemCol="item", ratingCol="rating", implicitPrefs=True, rank=factors, maxIter=5, alpha=10.0, seed=seed
    ).fit(ratings)
    tastes = materialize(model.userFactors.select(F.col("id").alias("user_id"), "features"), "tastes")
    # Direction is taste; length is only how much someone listens.
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    factor = lambda i: F.when(length > 0, F.col("features")[i] / length).otherwise(0.0)
    tastes = tastes.select("user_id", *(factor(i).alias(f"f{i}") for i in range(factors)))
    spread = tastes.agg(*(F.avg(f"f{i}") for i in range(factors)), *(F.coalesce(F.variance(f"f{i}"), F.lit(0.0)) for i in range(factors))).first()
    # The factors that tell most listeners apart halve them one after the other.
    telling = sorted(range(factors), key=lambda i: -spread[factors + i])[:halvings]
    bits = (F.when(F.col(f"f{i}") > spread[i], 1 << bit).otherwise(0) for bit, i in enumerate(telling))
    return tastes.select("user_id", sum(bits, F.lit(0)).alias("group"))


def rank_songs(heard: DataFrame, members: DataFrame, shared: float = SHARED) -> DataFrame:
    """``group, rank, song, artist``: all songs ranked for every group, from 1."""
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    everyone = heard.groupBy("song", "artist").agg(F.count("*").alias("all"))
    own = heard.join(members, "user_id").groupBy("group", "song", "artist").agg(F.count("*").alias("own"))
    # One row per song and group: the number of groups is fixed.
    listed = everyone.withColumn("group", F.explode(F.lit([row["group"] for row in sizes.select("group").collect()])))
    scored = listed.join(own, ["group", "song", "artist"], "left").join(F.broadcast(sizes), "group")
    share = F.coalesce("own", F.lit(0)) / F.col("size") + shared * F.col("all") / F.lit(members.count())
    numbered = serial_key(scored.withColumn("order", -share), "place", ["group", "order", "song", "artist"])
    numbered = materialize(numbered.select("group", "place", "song", "artist"), "ranked-songs")
    first = F.broadcast(numbered.groupBy("group").agg(F.min("place").alias("first")))
    return numbered.join(first, "group").select("group", (F.col("place") - F.col("first") + 1).alias("rank"), "song", "artist")


def recommend_songs(log: DataFrame, before: dt.datetime, top: int = 10, halvings: int = HALVINGS) -> DataFrame:
    """``user_id, rank, song, artist``: the ``top`` best songs that each listener has not played.

    Learns from plays before ``before`` (UTC) only. A listener who has played nearly
    all songs gets those that are left. Plays without a song, an artist or a numeric
    user are ignored.
    """
    limit = int(before.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    known = plays(log).where(F.col("ts") < limit).withColumn("user_id", digits_to_int("userId"))
    known = known.where("user_id IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL")
    heard = materialize(known.groupBy("user_id", "song", "artist").agg(F.count("*").alias("n")), "heard-songs")
    listeners = heard.groupBy("user_id").agg(F.count("*").alias("songs"))
    if listeners.isEmpty():
        return heard.select("user_id", F.lit(0).alias("rank"), "song", "artist")
    members = materialize(taste_groups(heard, halvings), "taste-groups")
    ranking = rank_songs(heard, members)
    wanted = listeners.join(members, "user_id").withColumn("rank", F.explode(F.sequence(F.lit(1).cast("long"), F.col("songs") + top)))
    candidates = wanted.join(ranking, ["group", "rank"]).join(heard, ["user_id", "song", "artist"], "left_anti")
    best = F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    return candidates.withColumn("rank", best).where(F.col("rank") <= top).select("user_id", "rank", "song", "artist")
