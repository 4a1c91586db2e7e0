"""Learned fills for missing press fields: a region tagger and a medium imputer.

Both are Spark ML pipelines trained on the articles whose field is known and
applied to the articles where it is missing.  Features are the headline's
words (hashed term frequencies), the outlet (one-hot) and the log of the
audience figures.  A held-out fifth of the known articles measures accuracy,
which is reported on every prediction row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.numeric import nan_to_null
from civitally.functions.text import headline_key
from civitally.plans import press
from civitally.session import checkpoint_root

# Regions a model may predict ('Unknown' is the absence of a region, not a class).
PREDICTED_REGIONS = ["International", "National", "Regional", "Local"]
HOLDOUT_FRACTION = 0.2
SEED = 7


def _features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "_text": F.coalesce(headline_key("news_headline"), F.lit("")),
        "_reach": F.log1p(F.greatest(F.coalesce(nan_to_null("audience_reach"), F.lit(0.0)), F.lit(0.0))),
        "_uv": F.log1p(F.greatest(F.coalesce(nan_to_null("uv"), F.lit(0.0)), F.lit(0.0))),
    })


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 12),
        StringIndexer(inputCol="outlet", outputCol="_outlet_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_outlet_idx"], outputCols=["_outlet_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_tf", "_outlet_vec", "_reach", "_uv"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                           probabilityCol="_prob", maxIter=30, regParam=0.01, elasticNetParam=0.0),
    ])


def train_and_fill(known: DataFrame, unknown: DataFrame, labels_col: str, out_col: str) -> DataFrame:
    """Fit on 80% of ``known``, measure accuracy on the held-out rest, and predict ``unknown``.

    ``labels_col`` lists the values of each article.  Fitting takes the article
    once with each of them; a held-out prediction is right if it is any of them.
    The labelled rows are checkpointed once, so the several passes of fitting
    read them instead of recomputing the article de-duplication.
    """
    checkpoint_root(known.sparkSession)
    known = _features(known).select("outlet", "_text", "_reach", "_uv", labels_col).checkpoint()
    each_label = lambda df: df.withColumn("_value", F.explode(labels_col))
    # indexed before the split, so a class with a single row cannot be unknown to either part
    classes = StringIndexer(inputCol="_value", outputCol="_label", stringOrderType="alphabetAsc").fit(each_label(known))
    # whole articles are split, so none is on both sides
    train, held = known.randomSplit([1 - HOLDOUT_FRACTION, HOLDOUT_FRACTION], seed=SEED)
    model = _pipeline().fit(classes.transform(each_label(train)))
    to_text = IndexToString(inputCol="_pred", outputCol=out_col, labels=classes.labels)
    right = F.array_contains(labels_col, F.col(out_col)).cast("double")
    accuracy = to_text.transform(model.transform(held)).agg(F.avg(right)).first()[0]
    out = to_text.transform(model.transform(_features(unknown)))
    return out.withColumns({
        "probability": F.array_max(vector_to_array("_prob")),
        "holdout_accuracy": F.lit(accuracy).cast("double"),
    })


def region_tagger(arts: DataFrame) -> DataFrame:
    """Predict a region for articles whose tags are missing or carry no region."""
    regions = F.filter(F.transform(F.split("custom_tags", ";"), lambda x: F.trim(x)),
                       lambda x: x.isin(*PREDICTED_REGIONS))
    tagged = arts.withColumn("_regions", F.coalesce(F.array_distinct(regions), F.array().cast("array<string>")))
    known = tagged.where(F.size("_regions") > 0)
    unknown = tagged.where(F.size("_regions") == 0)
    out = train_and_fill(known, unknown, "_regions", "predicted_region")
    return out.select("article_id", "source", "outlet", "news_date", "custom_tags", "predicted_region",
                      "probability", "holdout_accuracy")


def run_press_region_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_tagger(press.read_articles(spark, data_dir))


def medium_imputer(arts: DataFrame) -> DataFrame:
    """Fill missing medium values from outlet, headline and audience figures."""
    repaired = press.repair_medium(arts).withColumn("medium", F.trim("medium"))
    known = repaired.where(F.col("medium").isNotNull()).withColumn("_mediums", F.array("medium"))
    unknown = repaired.where(F.col("medium").isNull())
    out = train_and_fill(known, unknown, "_mediums", "predicted_medium")
    return out.select("article_id", "source", "outlet", "news_date", "predicted_medium", "probability",
                      "holdout_accuracy")


def run_press_medium_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    return medium_imputer(press.read_articles(spark, data_dir))
