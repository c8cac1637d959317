"""The words that mark bad reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.sql import DISTINCT_TABLES
from mercata.sources.tables import Marketplace

#: A letter with all letters and combining marks that directly follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"
LOW_SCORE = 2


def low_review_words(t: Marketplace) -> DataFrame:
    """Every word of the reviews, how many reviews and how many low ones have it, and how much more often low ones do than by chance.

    A review counts once for each of its words. Title and message are read apart, so that no word spans both.
    """
    reviews = t.review_rows("review_score", "review_comment_title", "review_comment_message")
    found = [F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD), F.lit(0)) for c in ("review_comment_title", "review_comment_message")]
    words = F.array_distinct(F.transform(F.concat(*found), F.lower))
    reviews = reviews.select((F.col("review_score") <= LOW_SCORE).cast("int").alias("low"), words.alias("words")).where(F.size("words") > 0)
    whole = reviews.agg(F.count(F.lit(1)).alias("all_reviews"), F.sum("low").alias("all_low"))
    counts = reviews.select("low", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low_reviews"))
    usual = F.try_divide(F.col("all_low").cast("double"), F.col("all_reviews"))
    return counts.join(F.broadcast(whole)).select("word", "reviews", "low_reviews", F.try_divide(F.col("low_reviews") / F.col("reviews"), usual).alias("lift"))


LOW_REVIEW_WORDS_SQL = rf"""
WITH {DISTINCT_TABLES},
w AS (SELECT (review_score <= 2)::INT AS low, list_distinct(list_transform(list_concat(
          regexp_extract_all(coalesce(review_comment_title, ''), '\p{{L}}[\p{{L}}\p{{M}}]*'),
          regexp_extract_all(coalesce(review_comment_message, ''), '\p{{L}}[\p{{L}}\p{{M}}]*')), lambda x: lower(x))) AS words FROM r),
n AS (SELECT count(*) AS n, sum(low) AS l FROM w WHERE len(words) > 0),
g AS (SELECT word, count(*) AS reviews, sum(low)::BIGINT AS low_reviews FROM (SELECT low, unnest(words) AS word FROM w) GROUP BY 1)
SELECT word, reviews, low_reviews, CASE WHEN l > 0 THEN (low_reviews::DOUBLE / reviews) / (l::DOUBLE / n) END AS lift FROM g, n
"""
