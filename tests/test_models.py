"""Regression jobs checked against NumPy solutions of the same objectives,
and split / fold properties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.ml import regression as reg
from kestrel.operators.splits import fold_index, split_label
from kestrel.plans import models
from kestrel.plans.wine_stats import WINE_FEATURES
from tests.conftest import data_dir


def wine_xy(spark, folder="sf0.01"):
    rows = models.wine_model_rows(spark, data_dir(folder)).select(*WINE_FEATURES, "quality", "sample_id").collect()
    x = np.array([[r[c] for c in WINE_FEATURES] for r in rows], dtype=float)
    y = np.array([r.quality for r in rows], dtype=float)
    ids = np.array([r.sample_id for r in rows])
    return x, y, ids


def ridge_closed_form(x, y, lam):
    sx, sy = x.std(axis=0), y.std()
    xc, yc = x - x.mean(axis=0), y - y.mean()
    corr = (xc.T @ xc / len(y)) / np.outer(sx, sx)
    c = (xc.T @ yc / len(y)) / sx
    b = np.linalg.solve(corr + (lam / sy) * np.eye(x.shape[1]), c)
    w = b / sx
    return w, y.mean() - w @ x.mean(axis=0)


def elastic_net_cd(x, y, lam, alpha, iters=20000):
    m, s, my, sy = x.mean(axis=0), x.std(axis=0), y.mean(), y.std()
    z, u = (x - m) / s, (y - my) / sy
    k, n = lam / sy, len(y)
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        prev = beta.copy()
        for j in range(len(beta)):
            r = u - z @ beta + z[:, j] * beta[j]
            rho = z[:, j] @ r / n
            beta[j] = np.sign(rho) * max(abs(rho) - k * alpha, 0.0) / (1.0 + k * (1 - alpha))
        if np.max(np.abs(beta - prev)) < 1e-15:
            break
    w = beta * sy / s
    return w, my - w @ m


def terms(df):
    return {r.term: r.value for r in df.collect()}


def test_ridge_matches_closed_form(spark):
    x, y, _ = wine_xy(spark)
    w, b = ridge_closed_form(x, y, 0.01)
    got = terms(models.wine_ridge_fit(spark, data_dir("sf0.01")))
    for name, want in zip(WINE_FEATURES, w):
        assert got[name] == pytest.approx(want, rel=1e-6, abs=1e-9)
    assert got["intercept"] == pytest.approx(b, rel=1e-6)


def test_elastic_net_matches_coordinate_descent(spark):
    x, y, _ = wine_xy(spark)
    w, b = elastic_net_cd(x, y, 0.1, 0.5)
    got = terms(models.wine_elastic_net_fit(spark, data_dir("sf0.01")))
    for name, want in zip(WINE_FEATURES, w):
        if want == 0.0:
            assert abs(got[name]) < 1e-6
        else:
            assert got[name] == pytest.approx(want, rel=1e-4, abs=1e-6)
    assert got["intercept"] == pytest.approx(b, rel=1e-4, abs=1e-6)


def sales_rows(spark, folder="sf0.01"):
    rows = models.sales_model_rows(spark, data_dir(folder)).collect()
    return {r.item_id: r for r in rows}, rows


def ols(rows):
    a = np.array([[1.0, r.price, r.hour] for r in rows])
    y = np.array([r.quantity for r in rows], dtype=float)
    return np.linalg.lstsq(a, y, rcond=None)[0]


def test_sales_ols_matches_numpy(spark):
    _, rows = sales_rows(spark)
    b0, b1, b2 = ols(rows)
    got = terms(models.sales_quantity_ols(spark, data_dir("sf0.01")))
    assert got == pytest.approx({"intercept": b0, "price": b1, "hour": b2}, rel=1e-6)


def test_sales_predictions_use_the_other_rows(spark):
    _, rows = sales_rows(spark)
    pred = models.sales_quantity_predictions(spark, data_dir("sf0.01")).collect()
    test_ids = {r.item_id for r in pred}
    b = ols([r for r in rows if r.item_id not in test_ids])
    assert 0.1 < len(pred) / len(rows) < 0.3
    for r in pred:
        assert r.prediction == pytest.approx(b[0] + b[1] * r.price + b[2] * r.hour, rel=1e-6)


def test_sales_model_job_laws(spark):
    r = models.sales_quantity_model_job(spark, data_dir("sf0.01")).first()
    _, rows = sales_rows(spark)
    assert r.train_rows + r.test_rows == len(rows)
    assert 0.0 <= r.train_r2 <= 1.0


def test_wine_predictions_follow_ridge_on_training_rows(spark):
    x, y, ids = wine_xy(spark)
    pred = models.wine_quality_predictions(spark, data_dir("sf0.01")).collect()
    test_ids = {r.sample_id for r in pred}
    train = np.array([i not in test_ids for i in ids])
    w, b = ridge_closed_form(x[train], y[train], 0.01)
    by_id = {i: row for i, row in zip(ids, x)}
    for r in pred:
        assert r.prediction == pytest.approx(b + by_id[r.sample_id] @ w, rel=1e-6)


def test_split_is_disjoint_complete_and_partition_free(spark):
    base = data_dir("sf0.1")
    rows = models.wine_model_rows(spark, base)
    a = {(r.sample_id, r.split) for r in rows.select("sample_id", split_label("sample_id", (0.8, 0.2), 1234).alias("split")).collect()}
    b = {(r.sample_id, r.split) for r in rows.repartition(7).select("sample_id", split_label("sample_id", (0.8, 0.2), 1234).alias("split")).collect()}
    assert a == b
    assert len({sid for sid, _ in a}) == len(a)
    out = models.wine_train_test_split(spark, base)
    assert out.count() == rows.count()
    share = out.where(F.col("split") == "train").count() / out.count()
    assert abs(share - 0.8) < 0.01


def test_folds_balanced_on_training_rows(spark):
    train = models.wine_train_test_split(spark, data_dir("sf0.1")).where(F.col("split") == "train")
    counts = {r.fold: r["count"] for r in train.groupBy(fold_index("sample_id", 3, 1234).alias("fold")).count().collect()}
    total = sum(counts.values())
    assert sorted(counts) == [0, 1, 2]
    assert all(abs(c / total - 1 / 3) < 0.01 for c in counts.values())


def test_standardized_features_have_mean_zero_sd_one(spark):
    rows = models.wine_standardized_features(spark, data_dir("sf0.01")).collect()
    m = np.array([r.scaled for r in rows])
    assert np.allclose(m.mean(axis=0), 0.0, atol=1e-9)
    assert np.allclose(m.std(axis=0, ddof=1), 1.0, atol=1e-9)


def test_cv_grid_and_training_job(spark):
    base = data_dir("sf0.01")
    grid = models.wine_cv_grid(spark, base).collect()
    assert len(grid) == 9 and sum(r.is_best for r in grid) == 1
    best = next(r for r in grid if r.is_best)
    assert best.avg_rmse == min(r.avg_rmse for r in grid)
    job = models.wine_quality_training_job(spark, base).first()
    assert (job.best_reg_param, job.best_elastic_net_param) == (best.reg_param, best.elastic_net_param)
    assert job.train_rows + job.test_rows == models.wine_model_rows(spark, base).count()
    test_q = np.array([r.quality for r in models.wine_model_save_reload(spark, base).collect()], dtype=float)
    assert job.r2 == pytest.approx(1 - job.rmse**2 / test_q.var(), rel=1e-9)
    assert job.rmse <= 1.01 * test_q.std()


def test_saved_model_predicts_like_the_original(spark, scratch):
    tuned, _, test = models.tune_wine_model(spark, data_dir("sf0.001"))
    reg.save_model(tuned.model, f"{scratch}/m")
    reg.save_model(tuned.model, f"{scratch}/m")
    loaded = reg.load_model(f"{scratch}/m")
    a = {r.sample_id: r.prediction for r in reg.predict(tuned.model, test).collect()}
    b = {r.sample_id: r.prediction for r in reg.predict(loaded, test).collect()}
    assert a.keys() == b.keys()
    assert all(b[k] == pytest.approx(a[k], rel=1e-12) for k in a)


def test_fit_and_metrics_on_exact_data(spark):
    rows = [(float(i), float((i * 7) % 5), float(1 + 2 * i - 3 * ((i * 7) % 5))) for i in range(20)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, y double")
    model = reg.fit_linear(df, ["x1", "x2"], "y")
    lr = model.stages[-1]
    assert list(lr.coefficients) == pytest.approx([2.0, -3.0], abs=1e-9)
    assert lr.intercept == pytest.approx(1.0, abs=1e-9)
    assert reg.training_summary(model)[1] == pytest.approx(1.0)
    preds = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "y double, prediction double")
    assert reg.evaluate(preds, "y", "rmse") == pytest.approx(0.57735, rel=1e-4)
    assert reg.evaluate(preds, "y", "r2") == pytest.approx(0.5)


def test_cv_grid_ridge_rows_match_numpy_folds(spark):
    base = data_dir("sf0.01")
    train = models.wine_train_test_split(spark, base).where(F.col("split") == "train").select("sample_id").distinct()
    rows = (
        models.wine_model_rows(spark, base)
        .join(train, "sample_id", "left_semi")
        .select(*WINE_FEATURES, "quality", fold_index("sample_id", 3, 1234).alias("fold"))
        .collect()
    )
    x = np.array([[r[c] for c in WINE_FEATURES] for r in rows], dtype=float)
    y = np.array([r.quality for r in rows], dtype=float)
    fold = np.array([r.fold for r in rows])
    grid = {(r.reg_param, r.elastic_net_param): r.avg_rmse for r in models.wine_cv_grid(spark, base).collect()}
    for lam in (0.01, 0.1, 1.0):
        rmses = []
        for k in range(3):
            fit, held = fold != k, fold == k
            w, b = ridge_closed_form(x[fit], y[fit], lam)
            rmses.append(np.sqrt(np.mean((x[held] @ w + b - y[held]) ** 2)))
        assert grid[(lam, 0.0)] == pytest.approx(np.mean(rmses), rel=1e-6)


def test_standardize_uses_sample_deviation(spark):
    df = reg.assemble_features(spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double"), ["x"])
    got = sorted(r.scaled[0] for r in reg.standardize(df).collect())
    assert got == pytest.approx([-1.0, 0.0, 1.0])


def test_fold_loop_and_crossvalidator_agree(spark):
    train, _ = models._wine_sides(spark, data_dir("sf0.001"))
    train = train.withColumn("fold", fold_index("sample_id", 3, 1234))
    a = reg.cross_validate(train, WINE_FEATURES, "quality", fold_col="fold", regs=(0.01, 1.0), l1_ratios=(0.0, 1.0))
    b = reg.cross_validate_pipeline(train, WINE_FEATURES, "quality", fold_col="fold", regs=(0.01, 1.0), l1_ratios=(0.0, 1.0))
    assert [(g.reg, g.l1_ratio) for g in a.grid] == [(g.reg, g.l1_ratio) for g in b.grid]
    assert [g.avg_rmse for g in a.grid] == pytest.approx([g.avg_rmse for g in b.grid], rel=1e-9)
    assert (a.best.reg, a.best.l1_ratio) == (b.best.reg, b.best.l1_ratio)
