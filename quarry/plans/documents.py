"""Document quality classification with and without topic features from the text.

Text is tokenised and its words are counted by hash, so that none is left out
however large the vocabulary; a 10-topic LDA model is fitted
on the training documents only; two logistic models (metadata only, and
metadata plus topic weights) share one repeatable split by document id.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.evaluate import roc_auc, roc_points
from quarry.ml.splits import train_test_split
from quarry.session import materialize
from quarry.sources import load_table


def metadata_features(docs: DataFrame, langs: list[str], sources: list[str]) -> DataFrame:
    """0/1 flags for language and source, and ln(1 + characters)."""
    flags = {f"lang_{v}": (F.col("lang") == v).cast("double") for v in langs}
    flags.update({f"source_{v}": (F.col("source") == v).cast("double") for v in sources})
    flags["log_chars"] = F.log1p(F.col("n_chars").cast("double"))
    return docs.withColumns({k: F.coalesce(v, F.lit(0.0)) for k, v in flags.items()})


def _evaluate(model_name: str, fitted, test: DataFrame) -> DataFrame:
    scored = fitted.transform(test).withColumn("_p1", vector_to_array("probability")[1])
    pts = roc_points(scored, F.col("label") == 1, "_p1")
    auc = roc_auc(pts).select("auc").scalar()
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")) \
        .select(F.lit(model_name).alias("model"), "test_rows", "accuracy", auc.alias("auc"))


def topic_classifier(documents: DataFrame, labels: DataFrame, topics: int = 10, seed: int = 42,
                     test_size: float = 0.2) -> DataFrame:
    """Test rows, accuracy and AUC of the metadata model and the metadata-plus-topics model."""
    docs = documents.join(labels.select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id")
    docs = docs.where(F.col("label").isNotNull())
    langs = sorted(r[0] for r in docs.select("lang").where(F.col("lang").isNotNull()).distinct().collect())
    sources = sorted(r[0] for r in docs.select("source").where(F.col("source").isNotNull()).distinct().collect())
    docs = metadata_features(docs, langs, sources)
    meta_cols = [f"lang_{v}" for v in langs] + [f"source_{v}" for v in sources] + ["log_chars"]
    split = materialize(train_test_split(docs, "doc_id", test_size, seed))
    train, test = split.where("side = 'train'"), split.where("side = 'test'")
    text = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_counts", numFeatures=2**18),
        LDA(k=topics, maxIter=20, seed=seed, featuresCol="_counts", topicDistributionCol="topics",
            optimizer="online", subsamplingRate=1.0)]).fit(train.withColumn("text", F.coalesce("text", F.lit(""))))
    with_topics = lambda df: text.transform(df.withColumn("text", F.coalesce("text", F.lit(""))))
    out = None
    for name, cols in (("metadata", meta_cols), ("metadata_topics", meta_cols + ["topics"])):
        pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"),
                                LogisticRegression(featuresCol="features", labelCol="label", maxIter=200)])
        fitted = pipe.fit(with_topics(train))
        res = _evaluate(name, fitted, with_topics(test))
        out = res if out is None else out.unionByName(res)
    return out


def topic_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_classifier(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
