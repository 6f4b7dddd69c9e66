"""Exploratory statistics over the raw wine measurements (``wine_samples``).

Unless stated, rows are taken uncleaned and repeats each count, as the lab
delivers them.  Each report is a single aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import relational as rel
from kestrel.operators import stats
from kestrel.plans.landing import ingest_wine_csv
from kestrel.runtime import read_table

# The eleven measurements in table order; quality is the label.
WINE_FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
WINE_LABEL = "quality"
WINE_COLUMNS = ("sample_id",) + WINE_FEATURES + (WINE_LABEL,)


def _wine(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wine_samples").select(*WINE_COLUMNS)


def clean_wine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples with a quality score and strictly positive alcohol and pH."""
    return rel.clean_measurements(_wine(spark, base_dir), label=WINE_LABEL, positive=("alcohol", "ph"))


def wine_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and mean, minimum and maximum quality."""
    return stats.summary_stats(_wine(spark, base_dir), WINE_LABEL)


def alcohol_quality_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of alcohol and quality over complete pairs."""
    return stats.correlation(_wine(spark, base_dir), "alcohol", WINE_LABEL, name="alcohol_quality_corr")


def alcohol_bin_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean quality and sample count per whole-percent alcohol bin."""
    return stats.binned_average(_wine(spark, base_dir), "alcohol", WINE_LABEL)


def acid_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples with citric acid above 0.5 and volatile acidity below 0.4, best first."""
    return rel.screen(_wine(spark, base_dir), above={"citric_acid": 0.5}, below={"volatile_acidity": 0.4}, by=WINE_LABEL)


def wine_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples per quality score, null first."""
    return rel.count_by(_wine(spark, base_dir), WINE_LABEL, "cnt")


def wine_feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness and range of every measurement and of quality."""
    return stats.column_profile(_wine(spark, base_dir), WINE_FEATURES + (WINE_LABEL,))


def wine_feature_quality_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of each measurement with quality, with the pair count."""
    return stats.correlations_with(_wine(spark, base_dir), WINE_FEATURES, WINE_LABEL)


def drift(samples: DataFrame, landed: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Per column: the present values and their mean on both sides, and the
    largest distance between the two distributions."""

    def side(df: DataFrame, name: str) -> DataFrame:
        profile = stats.column_profile(df, cols)
        return profile.select("column_name", F.col("present").alias(f"{name}_values"), F.col("mean").alias(f"{name}_mean"))

    return (
        side(samples, "sample")
        .join(side(landed, "landed"), "column_name")
        .join(stats.ks_distances(samples, landed, cols), "column_name", "left")
        .select("column_name", "sample_values", "landed_values", "sample_mean", "landed_mean", "ks_distance")
    )


def wine_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far newly landed measurements have drifted from the existing samples."""
    return drift(_wine(spark, base_dir), ingest_wine_csv(spark, base_dir), WINE_FEATURES + (WINE_LABEL,))


def wine_outlier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements more than three interquartile ranges beyond their quartiles, such
    as slips of the unit and impossible zeros."""
    return stats.far_outliers(_wine(spark, base_dir), WINE_FEATURES, "sample_id")
