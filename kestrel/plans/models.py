"""Regression jobs: wine quality from lab measurements, and sale quantity
from price and hour of day.

Splits and folds are hashes of the row key (``sample_id`` or ``item_id``), so
they are reproducible on any cluster and copies of a row never straddle the
train and test sides.  Keys and folds are never features.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.ml import regression as reg
from kestrel.operators import relational as rel
from kestrel.operators import retail
from kestrel.operators.splits import fold_index, split_label, train_test_split
from kestrel.plans.wine_stats import WINE_FEATURES, WINE_LABEL, clean_wine
from kestrel.runtime import read_table, shared_work_dir
from kestrel.sources import files, landed_text

WINE_SEED = 1234
SALES_SEED = 42
# Settings fitted at once during tuning; each fit is one small distributed
# aggregation, so several in flight keep the executors busy.
TUNING_PARALLELISM = 4
SALES_FEATURES = ("price", "hour")
SALES_LABEL = "quantity"


# ---------------------------------------------------------------- wine


def wine_model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned wine samples whose eleven measurements are all present."""
    return rel.complete_rows(clean_wine(spark, base_dir), WINE_FEATURES)


def wine_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """sample_id, the eleven measurements as one ordered array, and quality."""
    rows = wine_model_rows(spark, base_dir)
    return rows.select("sample_id", F.array(*[F.col(c) for c in WINE_FEATURES]).alias("features"), WINE_LABEL)


def wine_standardized_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each position centred on its mean and divided by its sample standard
    deviation (0 where the deviation is 0).  The 22 moments come from one
    aggregation; only they reach the driver."""
    rows = wine_model_rows(spark, base_dir)
    moments = rows.agg(
        *[F.avg(c).alias(f"m_{c}") for c in WINE_FEATURES], *[F.stddev_samp(c).alias(f"s_{c}") for c in WINE_FEATURES]
    ).first()
    scaled = []
    for c in WINE_FEATURES:
        mean, sd = moments[f"m_{c}"], moments[f"s_{c}"]
        if mean is None or sd is None or sd == 0.0:
            scaled.append(F.lit(0.0))
        else:
            scaled.append((F.col(c) - F.lit(float(mean))) / F.lit(float(sd)))
    return rows.select("sample_id", F.array(*scaled).alias("scaled"), WINE_LABEL)


def wine_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """sample_id and its side, train or test, about 80% and 20%, seed 1234."""
    return wine_model_rows(spark, base_dir).select("sample_id", split_label("sample_id", (0.8, 0.2), WINE_SEED).alias("split"))


def _wine_sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_test_split(wine_model_rows(spark, base_dir), "sample_id", (0.8, 0.2), WINE_SEED)


def wine_ridge_fit(spark: SparkSession, base_dir: str, penalty: float = 0.01) -> DataFrame:
    """Ridge weights of quality on the measurements, on the original scale."""
    model = reg.fit_linear(wine_model_rows(spark, base_dir), WINE_FEATURES, WINE_LABEL, scale=False, reg=penalty, l1_ratio=0.0)
    return reg.coefficient_rows(spark, model, WINE_FEATURES)


def wine_elastic_net_fit(spark: SparkSession, base_dir: str, penalty: float = 0.1, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic-net weights of quality on the measurements, on the original
    scale, solved to a tight tolerance."""
    model = reg.fit_linear(
        wine_model_rows(spark, base_dir), WINE_FEATURES, WINE_LABEL, scale=False, reg=penalty, l1_ratio=l1_ratio, max_iter=1000, tol=1e-12
    )
    return reg.coefficient_rows(spark, model, WINE_FEATURES)


def wine_quality_predictions(spark: SparkSession, base_dir: str, penalty: float = 0.01) -> DataFrame:
    """Test-side predictions of a scaled ridge model learnt from the training side."""
    train, test = _wine_sides(spark, base_dir)
    model = reg.fit_linear(train, WINE_FEATURES, WINE_LABEL, scale=True, reg=penalty, l1_ratio=0.0)
    return reg.predict(model, test).select("sample_id", WINE_LABEL, "prediction")


def good_wine_classifier_job(spark: SparkSession, base_dir: str, good: int = 7) -> DataFrame:
    """Per held-out sample: the probability that its quality is at least ``good``,
    learnt from the measurements of the training samples."""
    rows = wine_model_rows(spark, base_dir).dropDuplicates(["sample_id"])
    train, test = train_test_split(rows, "sample_id", (0.8, 0.2), WINE_SEED)
    labelled = train.withColumn("is_good", (F.col(WINE_LABEL) >= good).cast("double"))
    if labelled.agg(F.max("is_good")).first()[0] != 1.0:
        return test.select("sample_id", WINE_LABEL, F.lit(0.0).alias("probability"))
    model = reg.fit_classifier(labelled, WINE_FEATURES, "is_good")
    return test.select("sample_id", WINE_LABEL, reg.probability(model, WINE_FEATURES).alias("probability"))


def tune_wine_model(spark: SparkSession, base_dir: str) -> tuple[reg.Tuned, DataFrame, DataFrame]:
    """Three-fold cross-validation of the scaled regression over the nine
    penalty settings on the training side; returns (tuned, train, test)."""
    train, test = _wine_sides(spark, base_dir)
    train = train.withColumn("fold", fold_index("sample_id", 3, WINE_SEED))
    tuned = reg.cross_validate(train, WINE_FEATURES, WINE_LABEL, fold_col="fold", folds=3, parallelism=TUNING_PARALLELISM)
    return tuned, train, test


def wine_cv_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fold RMSE of each of the nine settings, the best one marked."""
    tuned, _, _ = tune_wine_model(spark, base_dir)
    rows = [(g.reg, g.l1_ratio, g.avg_rmse, g is tuned.best) for g in tuned.grid]
    schema = T.StructType(
        [
            T.StructField("reg_param", T.DoubleType(), False),
            T.StructField("elastic_net_param", T.DoubleType(), False),
            T.StructField("avg_rmse", T.DoubleType(), False),
            T.StructField("is_best", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def wine_quality_training_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune, refit the best setting on all training rows and report held-out
    RMSE and R squared with the chosen settings and side sizes."""
    tuned, train, test = tune_wine_model(spark, base_dir)
    predictions = reg.predict(tuned.model, test).select(WINE_LABEL, "prediction").persist()
    try:
        rmse = reg.evaluate(predictions, WINE_LABEL, "rmse")
        r2 = reg.evaluate(predictions, WINE_LABEL, "r2")
    finally:
        predictions.unpersist()
    row = (tuned.best.reg, tuned.best.l1_ratio, train.count(), test.count(), rmse, r2)
    schema = "best_reg_param double, best_elastic_net_param double, train_rows bigint, test_rows bigint, rmse double, r2 double"
    return spark.createDataFrame([row], schema)


def wine_model_save_reload(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Save the tuned model at ``path`` in place of any earlier one, load it back
    and score the test side with the loaded copy."""
    tuned, _, test = tune_wine_model(spark, base_dir)
    path = path or shared_work_dir(spark, "wine_model")
    reg.save_model(tuned.model, path)
    loaded = reg.load_model(path)
    return reg.predict(loaded, test).select("sample_id", WINE_LABEL, "prediction")


def scoring_model(spark: SparkSession, base_dir: str, path: str, penalty: float = 0.01) -> PipelineModel:
    """The ridge model of wine quality stored at ``path``; where there is none, it is
    fitted on all complete samples and saved first."""
    if not files.exists(spark, f"{path.rstrip('/')}/metadata/_SUCCESS"):
        rows = wine_model_rows(spark, base_dir)
        reg.save_model(reg.fit_linear(rows, WINE_FEATURES, WINE_LABEL, scale=False, reg=penalty, l1_ratio=0.0), path)
    return reg.load_model(path)


def landed_wine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed wine line with its values and, if it can't be scored, a ``reason``."""
    parsed = landed_text.parse_wine_lines(read_table(spark, base_dir, "landed_text"))
    # As generated columns the parsed values are not worked out again for each check.
    parsed = parsed.select(F.inline(F.array(F.struct("*"))))
    reason = F.when(F.col("reason").isNotNull(), F.col("reason"))
    for c in WINE_FEATURES:
        reason = reason.when(F.col(c).isNull(), F.lit(f"{c} is missing"))
    for c in ("alcohol", "ph"):
        reason = reason.when(~(F.col(c) > 0), F.lit(f"{c} is not above 0"))
    return parsed.withColumn("reason", reason)


def landed_wine_scoring_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted quality of every complete landed wine line, with or without a score
    of its own, by the model stored at ``model_path``."""
    model = scoring_model(spark, base_dir, model_path or shared_work_dir(spark, "wine_scoring_model"))
    complete = landed_wine(spark, base_dir).where("reason is null")
    return reg.predict(model, complete).select("file_path", "line_no", WINE_LABEL, "prediction")


def landed_wine_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed wine lines that the scoring job leaves out, each with its reason."""
    return landed_wine(spark, base_dir).where("reason is not null").select("file_path", "line_no", "reason")


# ---------------------------------------------------------------- sales


def sales_model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """item_id, quantity, price and hour of enriched lines, incomplete rows dropped."""
    enriched = retail.premium_enriched(read_table(spark, base_dir, "line_items"))
    return rel.complete_rows(enriched.select("item_id", SALES_LABEL, *SALES_FEATURES), (SALES_LABEL,) + SALES_FEATURES)


def sales_quantity_ols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares weights of quantity on price and hour over all complete lines."""
    model = reg.fit_linear(sales_model_rows(spark, base_dir), SALES_FEATURES, SALES_LABEL, scale=False)
    return reg.coefficient_rows(spark, model, SALES_FEATURES)


def _sales_sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_test_split(sales_model_rows(spark, base_dir), "item_id", (0.8, 0.2), SALES_SEED)


def sales_quantity_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-side lines with the prediction of the model fitted on the other lines."""
    train, test = _sales_sides(spark, base_dir)
    model = reg.fit_linear(train, SALES_FEATURES, SALES_LABEL, scale=False)
    return reg.predict(model, test).select("item_id", "price", "hour", "quantity", "prediction")


def sales_quantity_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the training side; report weights, training RMSE and R squared,
    and the side sizes (the test size counted from its predictions)."""
    train, test = _sales_sides(spark, base_dir)
    model = reg.fit_linear(train, SALES_FEATURES, SALES_LABEL, scale=False)
    lr = model.stages[-1]
    rmse, r2 = reg.training_summary(model)
    test_rows = reg.predict(model, test).count()
    row = (float(lr.coefficients[0]), float(lr.coefficients[1]), float(lr.intercept), rmse, r2, int(lr.summary.numInstances), test_rows)
    schema = "coef_price double, coef_hour double, intercept double, train_rmse double, train_r2 double, train_rows bigint, test_rows bigint"
    return spark.createDataFrame([row], schema)
