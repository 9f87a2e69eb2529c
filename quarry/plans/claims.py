"""Motor claims: correlation, canonical correlation, tests and a discriminant classifier.

The policyholder traits are Female (= Gender) and Age; the vehicle traits are
foreign (0 when the make region is exactly LOCAL), engine capacity, vehicle
age and car value.  Every statistic reads the table through one moment
aggregation; per-claim results are column expressions on the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.encode import label_encode
from quarry.ml.evaluate import metric_row, roc_auc, roc_points
from quarry.ml.splits import train_test_split_count
from quarry.operators.aggregate import box_stats
from quarry.sources import load_table
from quarry.stats import multivariate as mv
from quarry.stats.moments import correlation_matrix, covariance_by_group
from quarry.stats.tests import chi_square_test, hotelling_t2, welch_t_test

X_TRAITS = ["Female", "Age"]
Y_TRAITS = ["foreign", "Engine_Capacity", "Vehicle_Age", "Car_Value"]
LDA_FEATURES = ["Female", "Age", "Engine_Capacity", "Vehicle_Age", "Car_Value", "foreign"]
CORR_VARS = ["Gender", "Age", "Engine_Capacity", "Vehicle_Age", "Car_Value", "Claim_Amount"]


def recode_claims(claims: DataFrame) -> DataFrame:
    """Add Female, foreign and the log amounts used by the analyses."""
    return claims.withColumns({
        "Female": F.col("Gender").cast("double"),
        "foreign": F.when(F.col("Vehicle_Make_Region") == "LOCAL", 0.0).otherwise(1.0),
        "log_claim_amount": F.log(F.col("Claim_Amount")),
        "log_car_value": F.log(F.col("Car_Value"))})


def claims_analysis(claims: DataFrame, holdout: int = 1000, seed: int = 42) -> DataFrame:
    """Canonical correlations, two Hotelling tests on log amounts and discriminant holdout accuracy.

    ``lda_accuracy`` is measured on ``holdout`` rows; it is NULL if fewer than that remain to fit the model.
    """
    c = recode_claims(claims)
    cc = mv.canonical_correlation(c, X_TRAITS, Y_TRAITS)
    stats = {"cc1": float(cc.corr[0]), "cc2": float(cc.corr[1])}
    for name, group in (("gender", "Female"), ("origin", "foreign")):
        h = hotelling_t2(c, ["log_claim_amount", "log_car_value"], group)
        stats.update({f"t2_{name}": h["t2"], f"f_{name}": h["f"], f"df1_{name}": h["df1"],
                      f"df2_{name}": h["df2"], f"p_{name}": h["p"]})
    stats["lda_accuracy"] = None
    if c.count() >= 2 * holdout:
        split = train_test_split_count(c, "claim_id", holdout, seed)
        model = mv.fit_linear_discriminant(split.where(F.col("side") == "train"), LDA_FEATURES,
                                           "Claim_Amount_Indicator")
        test = mv.discriminant_scores(split.where(F.col("side") == "test"), model, ["Claim_Amount_Indicator"])
        acc = metric_row(test, "Claim_Amount_Indicator", "predicted", (0, 1)).first()["accuracy"]
        stats["lda_accuracy"] = float(acc)
    return claims.sparkSession.createDataFrame(list(stats.items()), "statistic string, value double")


def _claims(spark, data_dir):
    return load_table(spark, data_dir, "claims")


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(_claims(spark, data_dir), CORR_VARS)


def covariance_matrix_job(spark, data_dir):
    return covariance_by_group(recode_claims(_claims(spark, data_dir)),
                               ["log_claim_amount", "log_car_value"], "Gender")


def chi_square_test_job(spark, data_dir):
    return chi_square_test(_claims(spark, data_dir), "Vehicle_Make_Region", "Claim_Amount_Indicator")


def t_test_job(spark, data_dir):
    return welch_t_test(_claims(spark, data_dir), "Claim_Amount", "Gender", 1, 0)


def claim_box_stats_job(spark, data_dir):
    return box_stats(_claims(spark, data_dir), "Claim_Amount", ["Claim_Amount_Indicator"])


def roc_curve_job(spark, data_dir):
    c = _claims(spark, data_dir)
    return roc_points(c, F.col("Claim_Amount_Indicator") == 1, "Car_Value")


def roc_auc_job(spark, data_dir):
    c = _claims(spark, data_dir)
    auc = roc_auc(roc_points(c, F.col("Claim_Amount_Indicator") == 1, "Car_Value"))
    counts = c.agg(F.count_if(F.col("Claim_Amount_Indicator") == 1).alias("positives"),
                   F.count_if(F.col("Claim_Amount_Indicator") != 1).alias("negatives"))
    return auc.select("auc", counts.select("positives").scalar().alias("positives"),
                      counts.select("negatives").scalar().alias("negatives"))


def label_encode_job(spark, data_dir):
    return label_encode(_claims(spark, data_dir), "Vehicle_Make_Region", "claim_id", "region_code") \
        .select("claim_id", "region_code")


def canonical_correlation_job(spark, data_dir):
    model = mv.canonical_correlation(recode_claims(_claims(spark, data_dir)), X_TRAITS, Y_TRAITS)
    return mv.canonical_weights(model, spark)


def canonical_loadings_job(spark, data_dir):
    model = mv.canonical_correlation(recode_claims(_claims(spark, data_dir)), X_TRAITS, Y_TRAITS)
    return mv.canonical_loadings(model, spark)


def canonical_scores_job(spark, data_dir):
    c = recode_claims(_claims(spark, data_dir))
    model = mv.canonical_correlation(c, X_TRAITS, Y_TRAITS)
    return mv.canonical_scores(c, model, ["claim_id"])


def linear_discriminant_job(spark, data_dir):
    c = recode_claims(_claims(spark, data_dir))
    model = mv.fit_linear_discriminant(c, LDA_FEATURES, "Claim_Amount_Indicator")
    return mv.discriminant_scores(c, model, ["claim_id"])


def claims_analysis_job(spark, data_dir):
    return claims_analysis(_claims(spark, data_dir))


SMOTE_FEATURES = ["Gender", "Age", "Engine_Capacity", "Vehicle_Age", "Car_Value", "Claim_Amount"]


def smote_job(spark, data_dir, k: int = 5, seed: int = 42):
    """Oversample the smaller claim classes to the size of the largest with SMOTE."""
    from quarry.ml.smote import smote
    return smote(_claims(spark, data_dir), "claim_id", "Claim_Amount_Indicator", SMOTE_FEATURES, k, seed)
