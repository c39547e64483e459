"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import count_where, percent
from orderlens.functions.text import folded


def review_complaint_words(reviews: DataFrame, below_score: int = 3) -> DataFrame:
    """Every word of the comments with the share of low-scored and of other reviews that contain it.

    Words are runs of letters and digits in any script, without case and
    accents; a review counts once per word.  Reviews without a word are left
    out of both shares.
    """
    comment = folded(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    words = F.array_distinct(F.regexp_extract_all(comment, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)))
    low = F.col("review_score") < below_score
    # the empty word stands for the review itself, so one count serves words and totals
    counts = (reviews.select(low.alias("low"), words.alias("words")).where(F.size("words") > 0)
              .select("low", F.explode(F.array_append("words", F.lit(""))).alias("word"))
              .groupBy("word").agg(count_where(F.col("low")).alias("low_reviews"),
                                   count_where(~F.col("low")).alias("other_reviews")))
    totals = counts.where("word = ''").select(F.col("low_reviews").alias("all_low"), F.col("other_reviews").alias("all_other"))
    return counts.where("word <> ''").join(F.broadcast(totals)).select(
        "word", "low_reviews", "other_reviews", percent(F.col("low_reviews"), F.col("all_low")).alias("low_rate"),
        percent(F.col("other_reviews"), F.col("all_other")).alias("other_rate"))
