"""Next-song prediction from historical setlists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    desc,
    get,
    lead,
    lit,
    sort_array,
    struct,
)

from stagedoor.functions.values import is_non_empty
from stagedoor.storage.scratch import materialize

# The band's habits drift over time, so song transition weights decay exponentially with this half-life.
HALF_LIFE_DAYS = 3650


def predict_next_songs(
    performances: DataFrame, trained_before: date = date(2020, 1, 1)
) -> DataFrame:
    """Predict the next song for every slot except the last in each show on or after ``trained_before``.

    The prediction is the current song's highest-weighted successor that has not yet been played in
    the show. If there is none, it falls back to the most played song in the training set.
    """
    slots = materialize(_slots(performances))
    train_df = slots.filter(col("show_date") < trained_before)
    play_counts = train_df.groupBy("song_id").agg(count("*").alias("plays"))
    most_played_song = (
        play_counts.orderBy(desc("plays"), "song_id")
        .limit(1)
        .select("song_id")
        .scalar()
    )

    decay = F.pow(lit(0.5), datediff(lit(trained_before), "show_date") / HALF_LIFE_DAYS)
    transitions = train_df.groupBy("song_id", "next_song_id").agg(
        F.round(F.sum(decay), 9).alias("weight")
    )
    sort_key = struct(
        (-col("weight")).alias("weight"), (-col("plays")).alias("plays"), "next_song_id"
    )
    successors = (
        transitions.join(
            play_counts.withColumnRenamed("song_id", "next_song_id"), "next_song_id"
        )
        .groupBy("song_id")
        .agg(sort_array(collect_list(sort_key))["next_song_id"].alias("successors"))
    )

    played_songs = collect_set("song_id").over(
        Window.partitionBy("show_id").orderBy("position")
    )
    test_df = slots.filter(col("show_date") >= trained_before)
    slots_to_predict = test_df.withColumn("played", played_songs).filter(
        "next_song_id IS NOT NULL"
    )
    prediction = coalesce(
        get(array_except("successors", "played"), 0), most_played_song
    )
    return slots_to_predict.join(successors, "song_id", "left").select(
        "show_id",
        "position",
        "song_id",
        "next_song_id",
        prediction.alias("predicted_song_id"),
    )


def _slots(performances: DataFrame) -> DataFrame:
    """Deduplicate to one song per show and position, adding the next song and the show's earliest date."""
    valid_df = performances.filter(is_non_empty("songid")).dropna(
        subset=["position", "showdate"]
    )
    slots = valid_df.groupBy(col("showid").alias("show_id"), "position").agg(
        F.min("songid").alias("song_id"), F.min("showdate").alias("show_date")
    )
    window = Window.partitionBy("show_id")
    return slots.withColumns(
        {
            "show_date": F.min("show_date").over(window),
            "next_song_id": lead("song_id").over(window.orderBy("position")),
        }
    )
