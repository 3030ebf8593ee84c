"""Text classification by token counts: multinomial naive Bayes over hashed buckets."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import bucket_index

SCORE_DIGITS = 6


def _with_buckets(docs: DataFrame, tokens_col: str, num_features: int) -> DataFrame:
    names = F.transform(tokens_col, lambda t: bucket_index(t, num_features).cast("string"))
    return docs.withColumn("_buckets", names)


def fit_classifier(docs: DataFrame, tokens_col: str, group_col: str, num_features: int) -> PipelineModel:
    """Learn to tell the groups of ``docs`` apart by how often each bucket of tokens occurs.

    Every row trains, also those without tokens. Counts are raised by one, so that no group
    is ruled out by a token it lacks. The model holds one number per group and bucket.
    """
    buckets = [str(k) for k in range(num_features)]
    counter = CountVectorizerModel.from_vocabulary(buckets, inputCol="_buckets", outputCol="_counts")
    counted = counter.transform(_with_buckets(docs, tokens_col, num_features).select("_buckets", group_col))
    indexer = StringIndexer(inputCol=group_col, outputCol="_label", stringOrderType="alphabetAsc").fit(counted)
    bayes = NaiveBayes(
        featuresCol="_counts", labelCol="_label", predictionCol="_best", rawPredictionCol="_scores",
        probabilityCol="_shares", smoothing=1.0,
    ).fit(indexer.transform(counted))
    return PipelineModel([counter, bayes, IndexToString(inputCol="_best", outputCol="_group", labels=indexer.labels)])


def classify(docs: DataFrame, tokens_col: str, model: PipelineModel) -> DataFrame:
    """Add ``group``, the one with the greatest log score, and that ``score``.

    Scores are compared after rounding to ``SCORE_DIGITS`` digits; ties go to the group that
    sorts first. Rows without tokens get the group with the most training rows.
    """
    counter, groups = model.stages[0], model.stages[-1].getLabels()
    scored = model.transform(_with_buckets(docs, tokens_col, len(counter.vocabulary)))
    scored = scored.withColumn("_scores", vector_to_array("_scores"))
    rounded = F.transform("_scores", lambda s: F.round(s, SCORE_DIGITS))
    best = F.array_position(rounded, F.array_max(rounded)).cast("int")
    return scored.select(
        *docs.columns,
        F.element_at(F.array(*map(F.lit, groups)), best).alias("group"),
        F.element_at("_scores", best).alias("score"),
    )
