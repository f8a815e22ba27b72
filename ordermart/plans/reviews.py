"""Review reports: trailing 90-day seller ratings, answer times and unanswered reviews
per month, the most used words per sentiment bucket, and comments used more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.metrics import count_if, ratio
from ordermart.functions.parsing import month_of
from ordermart.operators.quantiles import lower_median_position, values_at_positions
from ordermart.operators.ranking import top_k_per_group
from ordermart.plans.silver import silver_reviews
from ordermart.session import tune
from ordermart.sources.raw import Sources

# Words are runs of Unicode letters; shorter words are dropped.
NON_LETTERS = r"[^\p{L}]+"
MIN_WORD_LENGTH = 3
# Runs of any Unicode white space, line breaks included.
WHITE_SPACE = r"(?U)\s+"


def seller_rolling_rating(lines: DataFrame, reviews: DataFrame, days: int = 90) -> DataFrame:
    """Each seller's mean score over the trailing ``days`` days, for each day with a review.

    Reviews are first reduced to one row per (seller, day); the range window
    then spans at most ``days`` rows per seller and day.
    """
    pairs = lines.select("order_id", "seller_id").distinct()
    scored = reviews.where(F.col("review_creation_date").isNotNull() & F.col("review_score").isNotNull()).select(
        "order_id", F.to_date("review_creation_date").alias("day"), "review_score"
    )
    daily = scored.join(pairs, "order_id", "inner").groupBy("seller_id", "day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("review_score").alias("_s")
    )
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("seller_id").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.select(
        "seller_id",
        "day",
        F.sum("_n").over(w).alias("reviews_90d"),
        ratio(F.sum("_s").over(w), F.sum("_n").over(w)).alias("avg_score_90d"),
    )


def review_response_time_by_month(reviews: DataFrame) -> DataFrame:
    dated = reviews.where(F.col("review_creation_date").isNotNull()).withColumn(
        "month", month_of("review_creation_date")
    )
    hours = F.col("response_time_hours")
    totals = dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(hours).alias("answered"),
        count_if((hours >= 0) & (hours < 24)).alias("within_24h"),
        count_if(hours < 0).alias("negative_hours"),
        count_if(F.col("has_comment")).alias("commented"),
    )
    medians = values_at_positions(
        dated, ["month"], "response_time_hours", {"median_hours": lower_median_position}
    )
    return totals.join(medians, "month", "left").select(
        "month", "reviews", "answered", "within_24h", "negative_hours", "median_hours", "commented"
    )


def review_words(reviews: DataFrame) -> DataFrame:
    """Distinct words of each review message, with its sentiment bucket."""
    rows = reviews.where(F.col("sentiment_bucket").isNotNull() & F.col("review_comment_message").isNotNull())
    words = F.array_distinct(
        F.filter(
            F.split(F.lower("review_comment_message"), NON_LETTERS),
            lambda w: F.char_length(w) >= MIN_WORD_LENGTH,
        )
    )
    return rows.select("sentiment_bucket", F.explode(words).alias("word"))


def review_keywords_by_sentiment(reviews: DataFrame, k: int = 20) -> DataFrame:
    counts = review_words(reviews).groupBy("sentiment_bucket", "word").agg(F.count(F.lit(1)).alias("reviews"))
    return top_k_per_group(
        counts,
        ["sentiment_bucket"],
        [F.col("reviews").desc(), F.col("word").asc()],
        k,
        "word_rank",
    )


def review_answer_backlog(reviews: DataFrame) -> DataFrame:
    """Reviews open at the end of each day, summed up per month of the creation dates' range.

    Each review adds one on its day of creation and takes one away on its day of answer. The
    running sum goes over days, whose number doesn't depend on that of the reviews.
    """
    created, answered = F.to_date("review_creation_date"), F.to_date("review_answer_timestamp")
    opened = F.struct(created.alias("day"), F.lit(1).alias("created"), F.lit(1).alias("change"))
    closing_day = F.when(answered.isNotNull(), F.greatest(created, answered))
    closed = F.struct(closing_day.alias("day"), F.lit(0).alias("created"), F.lit(-1).alias("change"))
    daily = (
        reviews.where(created.isNotNull())
        .select(F.inline(F.array(opened, closed)))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("created").alias("created"), F.sum("change").alias("change"))
    )
    days = daily.where("created > 0").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = days.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("day"))
    open_now = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day"))
    return (
        calendar.join(daily, "day", "left")
        .withColumn("_open", open_now)
        .groupBy(month_of("day").alias("month"))
        .agg(
            F.sum(F.coalesce("created", F.lit(0))).alias("created"),
            F.avg("_open").alias("avg_open"),
            F.max("_open").alias("max_open"),
            F.max_by("_open", "day").alias("open_at_end"),
        )
    )


def repeated_review_comments(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Comments that occur in at least two reviews, however their case and white space differ."""
    comment = F.trim(F.regexp_replace(F.lower("review_comment_message"), WHITE_SPACE, " "))
    written = reviews.select(comment.alias("comment"), "review_id", "order_id", "review_score").where("comment != ''")
    repeated = (
        written.groupBy("comment")
        .agg(
            F.count_distinct("review_id").alias("reviews"),
            F.count_distinct("order_id").alias("orders"),
            F.avg("review_score").alias("avg_score"),
        )
        .where("reviews >= 2")
    )
    sellers = (
        written.select("comment", "order_id")
        .distinct()
        .join(lines.select("order_id", "seller_id").distinct(), "order_id")
        .groupBy("comment")
        .agg(F.count_distinct("seller_id").alias("sellers"))
    )
    return repeated.join(sellers, "comment", "left").select(
        "comment", "reviews", "orders", F.coalesce("sellers", F.lit(0)).alias("sellers"), "avg_score"
    )


def seller_rolling_90d_rating_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return seller_rolling_rating(src.order_lines, silver_reviews(src.order_reviews))


def review_response_time_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return review_response_time_by_month(silver_reviews(Sources(tune(spark), root).order_reviews))


def review_keywords_by_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return review_keywords_by_sentiment(silver_reviews(Sources(tune(spark), root).order_reviews))


def review_answer_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return review_answer_backlog(silver_reviews(Sources(tune(spark), root).order_reviews))


def repeated_review_comments_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return repeated_review_comments(silver_reviews(src.order_reviews), src.order_lines)
