"""Learned models over the catalog with Spark ML: rating regression and genre guessing.

Both split listings by row id (row_id mod 10 = 0 is held out), fit on the
training rows only, and score held-out rows with the fitted pipeline. All
feature work is Spark ML transformers or DataFrame expressions; training is
distributed by Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    Imputer,
    OneHotEncoder,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import genre_pieces

HOLDOUT_MOD = 10
WORD_BUCKETS = 1 << 13
MIN_RATING = 1.0
MAX_RATING = 10.0
# The trees keep about 2 KB for each training row, and a task reads all of its rows for each level of each tree.
ROWS_PER_TASK = 50_000


def is_holdout(row_id: str = "row_id") -> Column:
    """True for held-out rows: row id divisible by ten."""
    return F.pmod(F.col(row_id), F.lit(HOLDOUT_MOD)) == 0


def _rating_features(rows: DataFrame) -> DataFrame:
    minutes = F.regexp_extract(F.regexp_replace("duration", ",", ""), r"([0-9]+)", 1)
    pieces = F.filter(
        F.transform(genre_pieces(F.col("genre")), lambda g: F.trim(g)),
        lambda g: (g != "") & (g != "Unknown"),
    )
    return rows.select(
        "row_id",
        "rating",
        "title",
        "type",
        # Spark ML names one-hot slots after the values, and a name cannot be empty.
        F.when(F.col("certificate") == "", F.lit("(empty)")).otherwise(F.col("certificate")).alias(
            "certificate"
        ),
        F.col("year").cast("double").alias("year_f"),
        F.log1p(F.col("votes").cast("double")).alias("log_votes"),
        F.when(minutes != "", minutes.try_cast("double")).alias("minutes"),
        F.coalesce(pieces, F.array().cast("array<string>")).alias("genres"),
    )


def _title_means(train: DataFrame, prior_weight: float = 3.0) -> tuple[DataFrame, float, int]:
    """Smoothed mean training rating per title, shrunk towards the overall mean; that mean; the number of rows."""
    overall, size = train.agg(F.avg("rating"), F.count(F.lit(1))).first()
    means = train.filter(F.col("title").isNotNull()).groupBy("title").agg(
        ((F.sum("rating") + F.lit(prior_weight * overall)) / (F.count(F.lit(1)) + F.lit(prior_weight)))
        .alias("title_mean"),
        F.count(F.lit(1)).cast("double").alias("title_n"),
    )
    return means, overall, size


def predict_rating(clean: DataFrame, seed: int = 7) -> DataFrame:
    """Fit on rated training listings, predict held-out listings.

    Features: type, certificate, genre pieces, start year, log votes, minutes,
    and the title's smoothed mean rating over training rows. Output: row_id,
    rating, predicted_rating clipped to [1, 10].
    """
    rated = _rating_features(clean.filter(F.col("rating").isNotNull()))
    train_raw = rated.filter(~is_holdout())
    test_raw = rated.filter(is_holdout())
    means, overall, size = _title_means(train_raw)

    def encode(df: DataFrame) -> DataFrame:
        return df.join(means, "title", "left").withColumns(
            {
                "title_mean": F.coalesce("title_mean", F.lit(overall)),
                "title_n": F.coalesce("title_n", F.lit(0.0)),
            }
        )

    # Training rows see their title mean without themselves (leave-one-out),
    # as held-out rows do.
    loo = train_raw.join(
        train_raw.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.sum("rating").alias("_s"), F.count(F.lit(1)).alias("_n")),
        "title",
        "left",
    ).withColumns(
        {
            "title_mean": F.coalesce(
                (F.col("_s") - F.col("rating") + F.lit(3.0 * overall)) / (F.col("_n") - 1 + F.lit(3.0)),
                F.lit(overall),
            ),
            "title_n": F.coalesce(F.col("_n") - 1, F.lit(0)).cast("double"),
        }
    ).drop("_s", "_n")
    # Every step of the fit reads these rows.
    train = loo.repartition(-(-size // ROWS_PER_TASK) or 1, "row_id").checkpoint()
    test = encode(test_raw)

    stages = [
        StringIndexer(inputCols=["type", "certificate"], outputCols=["type_i", "cert_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_i", "cert_i"], outputCols=["type_v", "cert_v"], handleInvalid="keep"),
        CountVectorizer(inputCol="genres", outputCol="genre_v", minDF=1.0, binary=True),
        Imputer(
            inputCols=["year_f", "log_votes", "minutes"],
            outputCols=["year_x", "votes_x", "minutes_x"],
            strategy="median",
        ),
        VectorAssembler(
            inputCols=["type_v", "cert_v", "genre_v", "year_x", "votes_x", "minutes_x", "title_mean", "title_n"],
            outputCol="features",
            handleInvalid="keep",
        ),
        GBTRegressor(featuresCol="features", labelCol="rating", maxIter=30, maxDepth=5, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(MIN_RATING)), F.lit(MAX_RATING))
    return scored.select("row_id", "rating", clipped.alias("predicted_rating"))


def genre_labels(listings: DataFrame) -> DataFrame:
    """Per listing with a description: its genre pieces stripped, without empties and 'Unknown'."""
    pieces = F.filter(
        F.transform(F.split(F.col("genre"), ",", -1), lambda g: F.trim(g)),
        lambda g: (g != "") & (g != "Unknown"),
    )
    return listings.filter(F.col("description").isNotNull()).select(
        "row_id", "description", F.array_distinct(pieces).alias("labels")
    ).filter(F.size("labels") > 0)


def predict_genres(listings: DataFrame) -> DataFrame:
    """Fit a multinomial naive Bayes on description words; guess one genre per held-out listing.

    Features are the presence of words hashed to ``WORD_BUCKETS`` buckets: every
    word counts, and the model (genres x buckets) has the same size whatever
    the data. Training rows are
    (description, label) pairs, one per label of a training listing;
    held-out listings are scored from their description only.
    """
    labelled = genre_labels(listings)
    train = labelled.filter(~is_holdout()).select(
        "row_id", "description", F.explode("labels").alias("label")
    )
    test = labelled.filter(is_holdout()).select("row_id", "description")
    indexer = StringIndexer(inputCol="label", outputCol="label_i").fit(train)
    features = Pipeline(
        stages=[
            RegexTokenizer(inputCol="description", outputCol="tokens", pattern="[^a-z]+", toLowercase=True),
            StopWordsRemover(inputCol="tokens", outputCol="words"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True),
        ]
    ).fit(train)
    model = NaiveBayes(featuresCol="features", labelCol="label_i", modelType="multinomial", smoothing=1.0).fit(
        indexer.transform(features.transform(train))
    )
    scored = model.transform(features.transform(test))
    names = F.array(*[F.lit(x) for x in indexer.labels])
    return scored.select("row_id", names[F.col("prediction").cast("int")].alias("predicted_genre"))
