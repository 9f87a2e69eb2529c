"""Health screenings: profiling, feature screening and smoking classifiers.

``smoking`` is the label; rows where it is NULL are the people to score.
Model fits read the labelled rows through distributed sufficient
statistics (see ``quarry.stats.logistic``); scoring is a column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.splits import assign_folds, sample_rows, train_test_split
from quarry.operators.aggregate import density_curve, describe
from quarry.session import output_root
from quarry.sources import load_table, write_csv
from quarry.stats.information import mutual_information
from quarry.stats.logistic import fit_logistic, forward_selection, logit_summary, odds_ratios
from quarry.stats.multivariate import variance_inflation

FEATURES = ["age", "height_cm", "weight_kg", "waist_cm", "eyesight_left", "eyesight_right",
            "hearing_left", "hearing_right", "systolic", "relaxation", "fasting_blood_sugar",
            "cholesterol", "triglyceride", "hdl", "ldl", "hemoglobin", "urine_protein",
            "serum_creatinine", "ast", "alt", "gtp", "dental_caries"]
DROPPED = ["age", "gtp", "ast", "alt", "triglyceride", "eyesight_left", "eyesight_right",
           "hearing_left", "hearing_right"]
SCORING_FEATURES = [f for f in FEATURES if f not in DROPPED] + ["hearing_mean", "ast_alt", "tg_hdl"]
LABEL = "smoking"


def add_ratio_features(df: DataFrame) -> DataFrame:
    """Mean hearing, AST/ALT and triglyceride/HDL; a zero denominator gives NULL."""
    return df.withColumns({
        "hearing_mean": (F.col("hearing_left") + F.col("hearing_right")) / 2.0,
        "ast_alt": F.try_divide(F.col("ast").cast("double"), F.col("alt")),
        "tg_hdl": F.try_divide(F.col("triglyceride").cast("double"), F.col("hdl"))})


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNotNull())


def fit_scaler(df: DataFrame, cols) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column (one aggregation)."""
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def apply_scaler(df: DataFrame, scaler: dict[str, tuple[float, float]], keep=()) -> DataFrame:
    """Centre and scale with fitted values (as column expressions)."""
    return df.select(*keep, *[((F.col(c) - m) / s).alias(c) for c, (m, s) in scaler.items()])


class ScaledLogistic:
    """Scaling plus L2 logistic regression (C = 1), fitted on training rows, reused for scoring."""

    def __init__(self, features, c: float = 1.0):
        self.features = list(features)
        self.c = c

    def fit(self, train: DataFrame, label: str = LABEL) -> "ScaledLogistic":
        complete = train.dropna(subset=self.features + [label])
        self.scaler = fit_scaler(complete, self.features)
        scaled = apply_scaler(complete, self.scaler, keep=[label])
        self.fit_ = fit_logistic(scaled, self.features, label, intercept=True, l2=1.0 / self.c)
        return self

    def coefficients(self, spark) -> DataFrame:
        rows = [("intercept", float(self.fit_.coef[0]))]
        rows += [(f, float(self.fit_.coef[i + 1])) for i, f in enumerate(self.features)]
        return spark.createDataFrame(rows, "feature string, coef double")

    def probability(self, df: DataFrame) -> F.Column:
        eta = F.lit(float(self.fit_.coef[0]))
        for i, f in enumerate(self.features):
            m, s = self.scaler[f]
            eta = eta + (F.col(f) - m) / s * float(self.fit_.coef[i + 1])
        return 1.0 / (1.0 + F.exp(-eta))


def _screenings(spark, data_dir):
    return load_table(spark, data_dir, "health_screenings")


def describe_screenings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _screenings(spark, data_dir)
    return describe(df, [c for c in df.columns if c != "id"])


def density_curve_job(spark, data_dir):
    return density_curve(labelled(_screenings(spark, data_dir)), "hemoglobin", LABEL, 100)


def sample_rows_job(spark, data_dir, fraction: float = 0.1, seed: int = 42):
    return sample_rows(_screenings(spark, data_dir), "id", fraction, seed).select("id", LABEL)


def train_test_split_job(spark, data_dir, size: float = 0.33, seed: int = 42):
    return train_test_split(labelled(_screenings(spark, data_dir)), "id", size, seed).select("id", "side")


def assign_folds_job(spark, data_dir, k: int = 5, seed: int = 42):
    return assign_folds(labelled(_screenings(spark, data_dir)), "id", k, [LABEL], seed).select("id", "fold")


def variance_inflation_job(spark, data_dir):
    return variance_inflation(labelled(_screenings(spark, data_dir)), FEATURES)


def mutual_information_job(spark, data_dir):
    return mutual_information(labelled(_screenings(spark, data_dir)), FEATURES, LABEL)


def logit_summary_job(spark, data_dir):
    return logit_summary(labelled(_screenings(spark, data_dir)), FEATURES, LABEL, intercept=False)


def odds_ratios_job(spark, data_dir):
    return odds_ratios(logit_summary_job(spark, data_dir))


def forward_selection_job(spark, data_dir):
    return forward_selection(labelled(_screenings(spark, data_dir)), FEATURES, LABEL)


def logistic_classifier_job(spark, data_dir):
    df = add_ratio_features(labelled(_screenings(spark, data_dir)))
    return ScaledLogistic(SCORING_FEATURES).fit(df).coefficients(spark)


def biosignal_scoring_job(spark, data_dir, csv_path: str | None = None):
    """Fit on labelled rows, score the unlabelled ones, export id and probability as CSV."""
    df = add_ratio_features(_screenings(spark, data_dir))
    model = ScaledLogistic(SCORING_FEATURES).fit(labelled(df))
    scored = df.where(F.col(LABEL).isNull()).select(
        "id", model.probability(df).alias(LABEL))
    write_csv(scored, csv_path or f"{output_root(spark)}/exports/smoking_scores")
    return scored
