"""A relatedness model for entity-term pairs, learned from curated labels.

Features come from the corpus: the exact TF-IDF cosine similarity of the
two terms, how many documents they share, and whether either term has no
usable vector. A logistic regression (Spark ML, trained on executors) is fit
on the labelled pairs of the training fold; pairs whose hash falls in the
held-out fold are scored but never trained on, so the held-out accuracy is
an honest estimate. Every labelled pair is kept and scored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsim.operators.serving import label_pair_similarity
from termsim.sources.shared import stored

HELD_OUT_FOLDS = 5


def pair_features(pairs: DataFrame) -> DataFrame:
    """Model inputs from ``label_pair_similarity`` rows."""
    return pairs.select(
        "*",
        F.coalesce(F.col("similarity"), F.lit(0.0)).alias("f_similarity"),
        F.log1p(F.col("shared_docs").cast("double")).alias("f_log_shared"),
        F.col("similarity").isNull().cast("double").alias("f_no_vector"),
        F.when(
            F.pmod(F.xxhash64("term_a", "term_b"), F.lit(HELD_OUT_FOLDS)) == 0, F.lit("test")
        )
        .otherwise(F.lit("train"))
        .alias("split"),
    )


def relatedness_classifier(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled pair with its features, fold, predicted probability and class."""
    # Fitting and scoring both read the pairs, which take a pass over the corpus.
    feats = pair_features(stored(label_pair_similarity(lines, labels), "labelled-pairs"))
    assembler = VectorAssembler(
        inputCols=["f_similarity", "f_log_shared", "f_no_vector"], outputCol="features"
    )
    data = assembler.transform(feats).withColumn(
        "label", F.col("verdict").cast("double")
    )
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull())
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(data)
    return scored.select(
        "term_a",
        "term_b",
        "verdict",
        "similarity",
        "shared_docs",
        "split",
        vector_to_array("probability")[1].alias("p_related"),
        (F.col("prediction") == 1.0).alias("predicted_related"),
    )
