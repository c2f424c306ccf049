"""Will a returned item sell within a number of days? A logistic model on the item's
category, sub-category, return state and month of return.

Labels: 1 when the item sold at an age <= ``days``; 0 when it sold later or
was still on the shelf at age >= ``days``. Items still on the shelf at a
younger age have no known outcome yet and are left out of training and
evaluation, as are items of unknown status.

The model is a Spark ML pipeline (feature hasher,
logistic regression), trained with distributed L-BFGS. Items are split into
training and held-out sets by a hash of the product id and a seed, so the
split is the same on every run and every task retry.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.columns import category_key, date_lit, state_key
from shelflife.operators.spells import AS_OF, INSHELF, SOLD
from shelflife.session import cut_lineage

FEATURES = ("category_key", "sub_category_key", "state_key", "return_month")
MISSING = "(missing)"
HASH_SPAN = float(1 << 53)


def labelled_items(subjects: DataFrame, days: int = 30, as_of: str = AS_OF) -> DataFrame:
    """Items returned at least ``days`` before the cut-off: product_id, features and ``label``.

    Only the return date decides whether an item is kept, so recent items do not
    count when sold and drop out when unsold.
    """
    status, age = F.col("status"), F.col("last_age")
    label = (F.when((status == SOLD) & (age <= days), 1.0)
             .when(status.isin(SOLD, INSHELF), 0.0))
    return (subjects.filter(F.datediff(date_lit(as_of), F.col("return_date")) >= days)
            .select("product_id",
                    F.coalesce(category_key("category"), F.lit(MISSING)).alias("category_key"),
                    F.coalesce(category_key("sub_category"), F.lit(MISSING)).alias("sub_category_key"),
                    F.coalesce(state_key("state"), F.lit(MISSING)).alias("state_key"),
                    F.coalesce(F.date_format("return_date", "MM"), F.lit(MISSING)).alias("return_month"),
                    label.alias("label"))
            .filter(F.col("label").isNotNull()))


def split_items(items: DataFrame, train_fraction: float = 0.8, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of product_id: (training, held-out)."""
    share = (F.xxhash64("product_id", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(HASH_SPAN))
    marked = items.withColumn("_share", share)
    return (marked.filter(F.col("_share") < train_fraction).drop("_share"),
            marked.filter(F.col("_share") >= train_fraction).drop("_share"))


def sale_pipeline(reg_param: float = 0.001, max_iter: int = 100) -> Pipeline:
    return Pipeline(stages=[
        FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=4096),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
    ])


def fit_sale_model(train: DataFrame, reg_param: float = 0.001) -> PipelineModel:
    return sale_pipeline(reg_param).fit(train)


def evaluate(model: PipelineModel, items: DataFrame, split: str, majority: float) -> DataFrame:
    """One row of held-out style metrics for ``items`` scored by ``model``.

    ``majority`` is the training set's majority label; ``majority_accuracy``
    is the accuracy of always predicting it, the bar the model should clear.
    """
    scored = model.transform(items).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    p = F.least(F.greatest(F.col("p"), F.lit(1e-15)), F.lit(1 - 1e-15))
    label = F.col("label")
    return scored.agg(
        F.lit(split).alias("split"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(label == 1.0).alias("n_positive"),
        F.avg((F.col("prediction") == label).cast("double")).alias("accuracy"),
        F.avg((label == F.lit(majority)).cast("double")).alias("majority_accuracy"),
        F.lit(auc).alias("auc"),
        F.avg(-(label * F.log(p) + (1 - label) * F.log(1 - p))).alias("log_loss"),
    )


def sale_within_days_report(subjects: DataFrame, days: int = 30, train_fraction: float = 0.8,
                            seed: int = 17) -> DataFrame:
    """Train on one part of the labelled items; report metrics on training and held-out items."""
    train, held_out = split_items(cut_lineage(labelled_items(subjects, days)), train_fraction, seed)
    model = fit_sale_model(train)
    positive_share = train.agg(F.avg("label")).first()[0]
    majority = 1.0 if (positive_share or 0.0) >= 0.5 else 0.0
    return evaluate(model, train, "train", majority).unionByName(evaluate(model, held_out, "held_out", majority))
