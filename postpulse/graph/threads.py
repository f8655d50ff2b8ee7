"""Reconstruct conversation threads from reply links.

An Euler tour of a thread enters each post, visits its replies and then exits the post. Each step
has a single predecessor, so the tour is a linked list whose prefix sums give a post's position,
depth and descendant count. This takes a logarithmic number of iterations regardless of thread
depth, and has no hot keys regardless of how many replies a post has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.graph.algorithms import find_roots
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.joins import with_join_hint
from postpulse.operators.ordering import Timeline
from postpulse.operators.words import score_texts
from postpulse.scratch import Scratch, materialize


def build_threads(
    posts: DataFrame, links: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return each post that has a parent or a reply, with its thread position and reaction score.

    A post's parent is the target of its `reply` link, if that is a collected post with a smaller
    id. `position` follows a preorder traversal, with replies ordered by id.
    `reaction_score` is the mean score of all the post's `descendants`.
    """
    with Scratch() as scratch:
        thread_posts = scratch.materialize(
            _get_thread_posts(posts, links, dictionary, scratch)
        )
        tour = find_roots(
            _build_euler_tour(thread_posts), scratch, ["entered", "score"]
        )

        def value_at(is_exit: bool, column: str) -> Column:
            return F.max(F.when(F.col("node.leaving") == is_exit, F.col(column)))

        descendant_count = value_at(True, "entered") - value_at(False, "entered")
        descendant_score = value_at(True, "score") - value_at(False, "score")
        metrics = tour.groupBy("node.id", F.col("root.id").alias("root_id")).agg(
            # Depth is entries minus exits, and every step so far is one or the other.
            (2 * value_at(False, "entered") - value_at(False, "depth"))
            .cast("int")
            .alias("depth"),
            value_at(False, "entered").alias("position"),
            descendant_count.alias("descendants"),
            F.try_divide(descendant_score, descendant_count).alias("reaction_score"),
        )
        columns = "id root_id parent_id depth position descendants score reaction_score".split()
        return materialize(thread_posts.join(metrics, "id").select(columns))


def _get_thread_posts(
    posts: DataFrame, links: DataFrame, dictionary: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return thread posts with `score`, `parent_id`, previous sibling `elder` and `last_child`."""
    ids = scratch.materialize(posts.select("id").distinct())
    replies = scratch.materialize(
        links.filter(
            (F.col("kind") == "reply") & (F.col("target_id") < F.col("post_id"))
        )
        .select(F.col("post_id").alias("id"), F.col("target_id").alias("parent_id"))
        .join(ids, "id", "left_semi")
        .join(ids.toDF("parent_id"), "parent_id", "left_semi")
    )
    siblings = Timeline.of(replies, ["parent_id"], ["id"], scratch.materialize)
    last_children = (
        replies.groupBy("parent_id").agg(F.max("id")).toDF("id", "last_child")
    )
    linked = siblings.with_previous("elder", F.col("id")).rows.join(
        last_children, "id", "full"
    )
    nodes = scratch.materialize(linked)
    deliveries = posts.join(with_join_hint(nodes.select("id")), "id", "left_semi")
    scores = score_texts(deduplicate_posts(deliveries, "text"), dictionary)
    return nodes.join(scores.select("id", "score"), "id")


def _build_euler_tour(thread_posts: DataFrame) -> DataFrame:
    """Return an entry and an exit `node` per post, each with its preceding step as `parent`."""

    def step(id_column: str, is_exit: bool) -> Column:
        node = F.struct(F.col(id_column).alias("id"), F.lit(is_exit).alias("leaving"))
        return F.when(F.isnotnull(id_column), node)

    entry_edge = step("id", False), F.coalesce(
        step("elder", True), step("parent_id", False)
    )
    exit_edge = step("id", True), F.coalesce(
        step("last_child", True), step("id", False)
    )
    steps = thread_posts.select(*entry_edge, F.lit(1).cast("bigint"), "score").union(
        thread_posts.select(*exit_edge, F.lit(0), F.lit(0))
    )
    return steps.toDF("node", "parent", "entered", "score")
