"""Linear regression pipelines on MLlib.

Features are packed with ``VectorAssembler`` (rows with a null or NaN feature
are skipped), optionally standardised with ``StandardScaler`` learnt from the
training rows only, and fitted with ``LinearRegression``.  With at most a few
thousand features MLlib solves from one pass of sufficient statistics (the
normal equations, or a local quasi-Newton solve when an L1 penalty is set),
so each fit costs one distributed aggregation, not one pass per iteration.
Only coefficients and metrics reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def assembler(features: Sequence[str], out: str = "features", invalid: str = "skip") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid=invalid)


def regression(label: str, features_col: str = "features", reg: float = 0.0, l1_ratio: float = 0.0, max_iter: int = 100, tol: float = 1e-6) -> LinearRegression:
    return LinearRegression(
        featuresCol=features_col,
        labelCol=label,
        predictionCol="prediction",
        regParam=float(reg),
        elasticNetParam=float(l1_ratio),
        maxIter=int(max_iter),
        tol=float(tol),
    )


def linear_pipeline(features: Sequence[str], label: str, scale: bool = True, **lr_args) -> tuple[Pipeline, LinearRegression]:
    """Assembly, optional standardisation (centre and divide by the sample
    deviation) and regression as one estimator, so scaling is learnt from
    whatever rows the pipeline is fitted on."""
    if scale:
        stages = [
            assembler(features, "raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        ]
    else:
        stages = [assembler(features, "features")]
    lr = regression(label, "features", **lr_args)
    return Pipeline(stages=stages + [lr]), lr


def fit_linear(df: DataFrame, features: Sequence[str], label: str, scale: bool = False, **lr_args) -> PipelineModel:
    pipeline, _ = linear_pipeline(features, label, scale=scale, **lr_args)
    return pipeline.fit(df)


def fit_elastic_net(
    df: DataFrame, features: Sequence[str], label: str, reg: float = 0.01, l1_ratio: float = 0.0, max_iter: int = 100
) -> PipelineModel:
    """Ridge (``l1_ratio`` 0), lasso (1) or mixed-penalty regression on the
    original feature scale; the penalty applies to standardised weights."""
    return fit_linear(df, features, label, scale=False, reg=reg, l1_ratio=l1_ratio, max_iter=max_iter)


def fit_classifier(df: DataFrame, features: Sequence[str], label: str, reg: float = 0.0, max_iter: int = 100) -> PipelineModel:
    """Logistic regression of a 0/1 label; MLlib standardises the features itself."""
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, maxIter=max_iter, family="binomial")
    return Pipeline(stages=[assembler(features), lr]).fit(df)


def probability(model: PipelineModel, features: Sequence[str]) -> Column:
    """The probability of label 1 by a fitted classifier, as a plain expression."""
    lr = model.stages[-1]
    margin = F.lit(float(lr.intercept))
    for name, weight in zip(features, lr.coefficients.toArray()):
        margin = margin + F.lit(float(weight)) * F.col(name)
    return 1 / (1 + F.exp(-margin))


def assemble_features(df: DataFrame, features: Sequence[str], out: str = "features", invalid: str = "skip") -> DataFrame:
    """Pack ``features`` into one vector column; ``skip`` drops rows with a
    null or NaN feature, ``error`` fails on them."""
    return assembler(features, out, invalid).transform(df)


def standardize(df: DataFrame, col: str = "features", out: str = "scaled", mean: bool = True, std: bool = True) -> DataFrame:
    """Centre a vector column and divide by each position's sample deviation,
    learnt from ``df`` itself."""
    return StandardScaler(inputCol=col, outputCol=out, withMean=mean, withStd=std).fit(df).transform(df)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``prediction``; rows the assembler skips are absent."""
    return model.transform(df)


def coefficient_rows(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """Weights and intercept as ``(term, value)`` rows."""
    lr = model.stages[-1]
    pairs = [(name, float(w)) for name, w in zip(features, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]
    schema = T.StructType([T.StructField("term", T.StringType(), False), T.StructField("value", T.DoubleType(), True)])
    return spark.createDataFrame(pairs, schema)


def training_summary(model: PipelineModel) -> tuple[float, float]:
    """RMSE and R squared on the training rows."""
    s = model.stages[-1].summary
    return float(s.rootMeanSquaredError), float(s.r2)


def evaluate(predictions: DataFrame, label: str, metric: str = "rmse") -> float:
    """One metric of ``prediction`` against ``label``, a fresh evaluator per call."""
    return float(RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName=metric).evaluate(predictions))


def evaluate_rmse(predictions: DataFrame, label: str) -> float:
    return evaluate(predictions, label, "rmse")


def evaluate_r2(predictions: DataFrame, label: str) -> float:
    return evaluate(predictions, label, "r2")


@dataclass
class GridResult:
    reg: float
    l1_ratio: float
    avg_rmse: float


@dataclass
class Tuned:
    model: PipelineModel
    grid: list[GridResult]
    best: GridResult


def cross_validate(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    fold_col: str,
    folds: int = 3,
    regs: Sequence[float] = (0.01, 0.1, 1.0),
    l1_ratios: Sequence[float] = (0.0, 0.5, 1.0),
    parallelism: int = 2,
    max_iter: int = 100,
) -> Tuned:
    """Score every (regParam, elasticNetParam) pair by mean fold RMSE, then
    refit the best setting (assembly, scaling and regression) on all rows.

    For each fold the assembler and scaler are fitted once on the other folds
    and their output cached; the settings are then fitted on it,
    ``parallelism`` at a time, and scored on the held-out fold.  Scaling is
    thus always learnt from the fitting rows only, as in a whole-pipeline
    search, with one scaler pass per fold instead of one per setting.  Folds
    come from ``fold_col``; ties go to the smaller penalty, then the smaller
    mixing ratio.
    """
    grid = [(float(r), float(a)) for r in regs for a in l1_ratios]
    totals = {g: 0.0 for g in grid}
    base = train.persist()
    try:
        for k in range(folds):
            fit_part = base.where(F.col(fold_col) != F.lit(k))
            held = base.where(F.col(fold_col) == F.lit(k))
            prep = Pipeline(
                stages=[
                    assembler(features, "raw_features"),
                    StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
                ]
            ).fit(fit_part)
            fit_scaled = prep.transform(fit_part).select("features", label).persist()
            held_scaled = prep.transform(held).select("features", label).persist()
            try:

                def score(setting):
                    model = regression(label, "features", reg=setting[0], l1_ratio=setting[1], max_iter=max_iter).fit(fit_scaled)
                    return setting, evaluate(model.transform(held_scaled), label, "rmse")

                with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                    for setting, rmse in pool.map(score, grid):
                        totals[setting] += rmse
            finally:
                fit_scaled.unpersist()
                held_scaled.unpersist()
        results = [GridResult(r, a, totals[(r, a)] / folds) for r, a in grid]
        best = min(results, key=lambda g: (g.avg_rmse, g.reg, g.l1_ratio))
        model = linear_pipeline(features, label, scale=True, reg=best.reg, l1_ratio=best.l1_ratio, max_iter=max_iter)[0].fit(base)
    finally:
        base.unpersist()
    return Tuned(model, results, best)


def cross_validate_pipeline(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    fold_col: str,
    folds: int = 3,
    regs: Sequence[float] = (0.01, 0.1, 1.0),
    l1_ratios: Sequence[float] = (0.0, 0.5, 1.0),
    parallelism: int = 2,
    max_iter: int = 100,
) -> Tuned:
    """MLlib's CrossValidator over the whole pipeline: every (regParam,
    elasticNetParam) pair is scored by mean fold RMSE, refitting assembly,
    scaling and regression for each pair and fold, then the best setting is
    refitted on all rows.  Generic but refits the scaler once per pair;
    ``cross_validate`` gives the same scores with one scaler per fold.

    Folds come from ``fold_col`` so they are reproducible; the best setting is
    the lowest mean RMSE, ties going to the smaller penalty, then the smaller
    mixing ratio.
    """
    pipeline, lr = linear_pipeline(features, label, scale=True, max_iter=max_iter)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(regs)).addGrid(lr.elasticNetParam, list(l1_ratios)).build()
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse"),
        numFolds=folds,
        foldCol=fold_col,
        parallelism=parallelism,
    )
    cached = train.persist()
    try:
        cv_model = cv.fit(cached)
        results = [
            GridResult(float(pm[lr.regParam]), float(pm[lr.elasticNetParam]), float(m))
            for pm, m in zip(grid, cv_model.avgMetrics)
        ]
        best = min(results, key=lambda r: (r.avg_rmse, r.reg, r.l1_ratio))
        chosen = cv_model.bestModel
        fitted_lr = chosen.stages[-1]
        if (fitted_lr.getRegParam(), fitted_lr.getElasticNetParam()) != (best.reg, best.l1_ratio):
            chosen = linear_pipeline(features, label, scale=True, reg=best.reg, l1_ratio=best.l1_ratio, max_iter=max_iter)[0].fit(cached)
    finally:
        cached.unpersist()
    return Tuned(chosen, results, best)


def save_model(model: PipelineModel, path: str) -> None:
    """Save, replacing whatever model is stored at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
