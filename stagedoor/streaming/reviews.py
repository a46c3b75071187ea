"""Weekly review metrics, updated incrementally from reviews that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, try_divide

from stagedoor.storage.buckets import BUCKET_ROWS
from stagedoor.storage.scratch import materialize
from stagedoor.streaming.tables import StreamTable, catch_up, deduplicate_stream

_WEEK_KEY = ["show_id", "week_start"]
_SUM_COLUMNS = ["postings", "rated", "rating_sum"]
_SCHEMA = (
    "show_id string, week_start date, postings bigint, rated bigint, rating_sum double"
)


class ReviewWeeks:
    """Tracks posting count and mean rating per show and week (starting Monday). Duplicates count once; edits count again."""

    def __init__(self, spark: SparkSession, root: str, bucket_rows: int = BUCKET_ROWS):
        self._weeks = StreamTable(
            spark,
            root,
            _SCHEMA,
            key=_WEEK_KEY,
            bucket_by="week_start",
            bucket_rows=bucket_rows,
        )

    def catch_up(self, reviews: DataFrame) -> None:
        postings = reviews.select("reviewid", "showid", "posted_at", "score").filter(
            "posted_at IS NOT NULL"
        )
        catch_up(deduplicate_stream(postings), self._weeks.root, self._handle)

    def rows(self) -> DataFrame:
        return (
            self._weeks.rows()
            .withColumn("mean_rating", try_divide("rating_sum", "rated"))
            .drop("rating_sum")
        )

    def _handle(self, postings: DataFrame, batch_id: int) -> None:
        week_start = trunc(col("posted_at").cast("date"), "week").alias("week_start")
        batch_totals = materialize(
            postings.groupBy(col("showid").alias("show_id"), week_start).agg(
                count("*").alias("postings"),
                count("score").alias("rated"),
                F.sum(col("score").cast("double")).alias("rating_sum"),
            )
        )
        combined = self._weeks.rows_matching(
            batch_totals.select(*_WEEK_KEY)
        ).unionByName(batch_totals)
        self._weeks.write(
            combined.groupBy(*_WEEK_KEY).agg(
                *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
            ),
            batch_id,
        )
