"""Predict a product's category from its name.

A multinomial naive Bayes model (Spark ML) is trained on the products whose
category is known. Features are the words and adjacent word pairs of the name
after outer white space is removed and case folded, hashed into a fixed-size
vector; training is one distributed aggregation per category, and prediction is
a per-row map, so both scale with the product table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.text import normalized_name
from ledgerworks.plans.common import Ledger

FEATURES = 1 << 16
SMOOTHING = 0.5


def _prepared(products: DataFrame) -> DataFrame:
    return products.select("product_id", "category", normalized_name("product_name").alias("name_key"))


def train_category_model(products: DataFrame) -> PipelineModel:
    """Fit the name-to-category model on products with a known category."""
    labelled = _prepared(products).where(F.col("category").isNotNull())
    stages = [
        StringIndexer(inputCol="category", outputCol="label"),
        RegexTokenizer(inputCol="name_key", outputCol="words", pattern=r"\s+", toLowercase=False),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="word_tf", numFeatures=FEATURES),
        HashingTF(inputCol="pairs", outputCol="pair_tf", numFeatures=FEATURES),
        VectorAssembler(inputCols=["word_tf", "pair_tf"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=SMOOTHING,
                   modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(labelled)


def infer_missing_category(products: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """One row per stored product: whether its category is known and the predicted one."""
    model = model or train_category_model(products)
    labels = model.stages[0].labelsArray[0]
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    # The label indexer only runs on training data; scoring needs the features alone.
    feature_model = PipelineModel(stages=model.stages[1:])
    scored = to_name.transform(feature_model.transform(_prepared(products)))
    return scored.select("product_id", F.col("category").isNotNull().alias("labelled"),
                         "predicted_category")


def infer_missing_category_job(spark: SparkSession, root: str) -> DataFrame:
    return infer_missing_category(Ledger(spark, root).products)
