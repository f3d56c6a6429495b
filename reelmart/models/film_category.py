"""Predict each film's category from the words in its title and description.

The classifier is multinomial naive Bayes. Since the model is just a table of counts, exact leave-one-out
scoring only requires subtracting each film's own contribution from those counts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.operators.lookups import skew_aware_join
from reelmart.sources.operational import Source
from reelmart.sources.scratch import materialize, materialize_and_measure

# Smooth every category with this fraction of the catalogue-wide word counts, regardless of label. This avoids
# zero probabilities for unseen words, and keeps small categories from being penalized for missing common words.
BACKGROUND_SHARE = 0.1
# A word is common if its relative frequency is at least 1 / MAX_COMMON_WORDS, so there are at most this many.
MAX_COMMON_WORDS = 10_000


def predict_film_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict a category for every film, training on the other films that have exactly one category."""
    films = Source(spark, source_dir)["film"]
    # Each film has one score per category. Subtracting the maximum keeps exp() from overflowing in the softmax.
    film_scores = (
        _score_categories(materialize(_words(films)))
        .groupBy("film_id")
        .agg(
            F.max(F.struct("score", "category_id")).alias("best"),
            F.sort_array(F.collect_list("score")).alias("each"),
        )
    )
    predictions = film_scores.selectExpr(
        "film_id",
        "best.category_id AS predicted_category_id",
        "1 / aggregate(each, 0D, (total, score) -> total + exp(score - best.score)) AS confidence",
    )
    return films.select("film_id").join(predictions, "film_id", "left")


def _words(films: DataFrame) -> DataFrame:
    """Count term frequencies (``times``) per film, adding one empty-string word whose counts give the class priors."""
    text = F.lower(F.concat_ws(" ", "title", "description"))
    # Partition by film so that the per-film aggregations finish before the next shuffle.
    return (
        films.repartition("film_id")
        .withColumn("words", F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)")))
        .selectExpr(
            "film_id",
            "IF(size(categories) = 1, get(categories, 0).category_id, NULL) AS label",
            "size(words) AS length",
            "explode(array_append(words, '')) AS word",
        )
        .groupBy("film_id", "label", "length", "word")
        .agg(F.count("*").alias("times"))
    )


def _score_categories(words: DataFrame) -> DataFrame:
    """Compute the log probability of each film under each category, up to a per-film constant."""
    raw_counts = words.groupBy("word", F.col("label").alias("category_id")).agg(
        F.sum("times").alias("uses")
    )
    # Each window partition holds only one row per category.
    pseudocount = BACKGROUND_SHARE * F.sum("uses").over(Window.partitionBy("word"))
    counts, total_count = materialize_and_measure(
        raw_counts.withColumn("background", pseudocount),
        F.sum("uses"),
        keep=F.isnotnull("category_id"),
    )
    total_pseudocount = BACKGROUND_SHARE * (total_count or 0)
    is_prior = F.col("word") == ""
    is_own_category = F.col("label").eqNullSafe(F.col("category_id")).cast("int")
    loo_count = F.col("uses") - is_own_category * F.col("times")
    weight = F.when(is_prior, F.log(loo_count)).otherwise(
        F.col("times") * F.log1p(loo_count / F.col("background"))
    )
    partial_scores = (
        _join_word_counts(words, counts, total_pseudocount)
        .filter(loo_count > 0)
        .groupBy("film_id", "label", "length", "category_id")
        .agg(F.sum(weight).alias("evidence"))
    )
    category_totals = counts.groupBy("category_id").agg(
        F.sum(F.when(is_prior, 0).otherwise(F.col("uses"))).alias("volume")
    )
    smoothed_total = (
        F.col("volume") - is_own_category * F.col("length") + total_pseudocount
    )
    score = F.col("evidence") - F.col("length") * F.log(smoothed_total)
    return skew_aware_join(partial_scores, category_totals, ["category_id"]).withColumn(
        "score", score
    )


def _join_word_counts(
    words: DataFrame, counts: DataFrame, total_pseudocount: float
) -> DataFrame:
    """Join words to their category counts, handling common words separately to avoid skew.

    Common words account for most rows and all hot keys, but their counts are small enough to broadcast.
    """
    is_common = F.col("background") * MAX_COMMON_WORDS >= total_pseudocount
    common_counts = materialize(counts.filter(is_common))
    rare_words = words.join(
        common_counts.select("word").distinct(), "word", "left_anti"
    )
    return words.join(common_counts, "word").unionByName(
        rare_words.join(counts.filter(~is_common), "word")
    )
