"""Geocode posts without a geotag by inferring coordinates for authors' profile locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.posts import is_located, latitude, longitude
from postpulse.functions.text import clean
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.joins import join_evenly
from postpulse.operators.ordering import Materializer, exact_medians
from postpulse.scratch import Scratch, materialize
from postpulse.sinks.tables import VersionedTable

MIN_AUTHORS = 3

_AXES = ("latitude", "longitude")


def geocode(
    posts: DataFrame, places: VersionedTable, min_authors: int = MIN_AUTHORS
) -> DataFrame:
    """Overwrite the `places` table, and return each post's `place`, coordinates and `basis`.

    A place is the profile location up to its first comma, cleaned and trimmed. It is resolved once
    `min_authors` of its authors have geotagged posts. Its coordinates are the median of per-author
    medians, which is robust to prolific authors and travellers. `basis` is `point` if the post has
    valid coordinates of its own, otherwise `profile` if its place is resolved, otherwise `none`.
    """
    place_name = F.trim(clean(F.substring_index("user.location", ",", 1)))
    point = F.when(
        is_located(), F.struct(latitude().alias(_AXES[0]), longitude().alias(_AXES[1]))
    )
    deduplicated = deduplicate_posts(posts, "user_id", place=place_name, point=point)
    post_places = materialize(
        deduplicated.withColumn("place", F.nullif("place", F.lit("")))
    )
    with Scratch() as scratch:
        positions = _positions(post_places, scratch.materialize)
        places.replace(positions.filter(F.col("authors") >= min_authors))
    place_lookup = places.read().select("place", F.struct(*_AXES).alias("profile"))
    basis = F.when(F.isnotnull("point"), "point").when(
        F.isnotnull("profile"), "profile"
    )
    coordinates = [F.coalesce("point", "profile")[axis].alias(axis) for axis in _AXES]
    return join_evenly(post_places, place_lookup, ["place"], "left").select(
        "id", "place", basis.otherwise("none").alias("basis"), *coordinates
    )


def _positions(post_places: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each place's `latitude`, `longitude` and number of `authors` with geotagged posts."""
    points = post_places.dropna().select("place", "user_id", "point.*")
    unpivoted = points.unpivot(["place", "user_id"], list(_AXES), "axis", "value")
    per_author = materializer(
        exact_medians(unpivoted, ["place", "axis", "user_id"], materializer)
    )
    author_counts = (
        per_author.filter(F.col("axis") == _AXES[0]).groupBy("place").count()
    )
    per_axis = exact_medians(per_author, ["place", "axis"], materializer)
    positions = per_axis.groupBy("place").pivot("axis", list(_AXES)).max("value")
    return positions.join(author_counts.toDF("place", "authors"), "place")
