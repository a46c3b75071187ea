"""Find song mentions in reviews.

Review texts and titles are tokenized into whole words and single non-word characters. A match can
only start at a token equal to the title's first token, so an equi-join finds all candidate positions
and the cost scales with the amount of text rather than with texts times titles.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    get,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    translate,
)

from stagedoor.functions.values import is_non_empty
from stagedoor.operators.sizing import broadcast_if_small
from stagedoor.stores.reviews import get_latest_reviews

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def find_song_mentions(
    reviews: DataFrame, songs: DataFrame, performances: DataFrame
) -> DataFrame:
    """Return the mention count, first position and played flag for each song in each review's latest version.

    Titles match literally, ignoring ASCII case, and must not be adjacent to a letter or digit. Matches
    nested in a longer title's match are dropped. A match counts for every song that shares the title.
    """
    titles = songs.filter(is_non_empty("song")).groupBy(
        _tokenize("song").alias("title")
    )
    titles = titles.agg(collect_set("songid").alias("song_ids"))
    texts = get_latest_reviews(reviews).selectExpr(
        "reviewid review_id", "uid distinct_id", "showid show_id", "review_text"
    )

    mentions = _drop_nested_occurrences(
        _find_title_occurrences(texts, titles)
    ).withColumn("song_id", explode("song_ids"))
    mention_counts = mentions.groupBy("review_id", "song_id").agg(
        count("*").alias("mentions"), F.min("at").alias("at")
    )
    per_review = mention_counts.groupBy("review_id").agg(
        collect_list(struct("song_id", "mentions", "at")).alias("songs")
    )
    matched_reviews = texts.join(per_review, "review_id").withColumn(
        "pieces", _tokenize("review_text")
    )
    first_at = (
        (length(array_join(F.slice("pieces", 1, col("at")), "")) + 1)
        .cast("bigint")
        .alias("first_at")
    )
    output_columns = ["review_id", "song_id", "distinct_id", "show_id", "mentions"]
    with_positions = matched_reviews.select("*", inline("songs")).select(
        *output_columns, first_at
    )

    setlists = performances.selectExpr(
        "showid AS show_id", "songid AS song_id", "true AS played"
    ).distinct()
    with_played_flag = with_positions.join(
        broadcast_if_small(setlists), ["show_id", "song_id"], "left"
    )
    return with_played_flag.select(
        *output_columns, "first_at", col("played").isNotNull().alias("played")
    )


def _tokenize(column_name: str) -> Column:
    lowercased = translate(column_name, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(f"(?s){_WORD_PATTERN}|."), 0)


def _find_title_occurrences(texts: DataFrame, titles: DataFrame) -> DataFrame:
    """Return each title match in a review with its token offsets: ``at`` (inclusive) and ``end`` (exclusive)."""
    max_title_length = titles.agg(F.max(size("title"))).first()[0] or 0
    tokenized = texts.select("review_id", _tokenize("review_text").alias("pieces"))
    # Keep only a bounded context around each token, so rows stay small regardless of review length.
    tokens = tokenized.select(
        "review_id", "pieces", posexplode_outer("pieces").alias("at", "piece")
    ).selectExpr(
        "review_id",
        "at",
        "piece",
        "get(pieces, at - 1) AS before",
        f"slice(pieces, at + 1, {max_title_length + 1}) AS ahead",
    )
    candidates = tokens.join(
        broadcast_if_small(titles), col("piece") == col("title")[0]
    )
    title_length = size("title")
    adjacent_tokens = concat_ws("", "before", get("ahead", title_length))
    matches = candidates.filter(
        (F.slice("ahead", 1, title_length) == col("title"))
        & ~adjacent_tokens.rlike(_WORD_PATTERN)
    )
    return matches.select(
        "review_id", "at", (col("at") + title_length).alias("end"), "song_ids"
    )


def _drop_nested_occurrences(occurrences: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("review_id")
        .orderBy("at", desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_previous_end = coalesce(F.max("end").over(preceding_window), lit(0))
    return occurrences.withColumn("reached", max_previous_end).filter(
        col("reached") < col("end")
    )
