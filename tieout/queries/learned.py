"""Models trained on the migration data: triage, record linkage, risk, conversion factors and conversion rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.models import conversion_fit, linkage, risk, rules, triage
from tieout.plans.alignment import align
from tieout.queries import insurer
from tieout.sources.workspace import Workspace

_SEGMENTS = ["product_code", "currency", "channel_name", "status"]


def _is_holdout(identifier: Column) -> Column:
    """Flag ids divisible by 5 as the evaluation holdout. They are excluded from training but still scored."""
    return identifier % 5 == 0


def diff_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on analyst review labels and return a defect score for each mismatched policy version."""
    return triage.train_triage_model(
        insurer.load_keyed_policies(spark, data_dir),
        insurer.read(spark, data_dir, "diff_reviews"),
        Workspace.fresh(spark, "diff_triage_model"),
        held_out=_is_holdout(col("version_id")),
        context=["product_code"],
    ).scores


def holder_linkage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely migrated id for each legacy policyholder using only name, birth date and address."""
    birth_date = insurer.HOLDER_FORMATS["birth_date"].read(col("birthdate"))
    pair = align(
        insurer.read(spark, data_dir, "holder_new"),
        insurer.read(spark, data_dir, "holder_old").withColumn("birthdate", birth_date),
        right_map=insurer.HOLDER_MAP,
        keys=["holder_id"],
        columns=["given_name", "family_name", "birth_date", "street", "city"],
    )
    return linkage.train_linkage_model(
        pair, Workspace.fresh(spark, "holder_linkage_model"), held_out=_is_holdout
    ).scores


def mismatch_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each policy version's risk of a premium mismatch using only its legacy record."""
    return risk.train_risk_model(
        insurer.load_keyed_policies(spark, data_dir),
        "premium",
        Workspace.fresh(spark, "mismatch_risk_model"),
        attributes=[*_SEGMENTS, "premium"],
        held_out=_is_holdout(col("version_id")),
    ).scores


def premium_conversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust premium conversion factor and offset per product and currency."""
    pair = insurer.load_keyed_policies(spark, data_dir)
    return conversion_fit.fit_conversion(
        pair, "premium", by=["product_code", "currency"]
    )


def conversion_rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a small set of readable rules (condition and transformation) that explain most cell mismatches."""
    pair = insurer.load_keyed_policies(
        spark, data_dir, right_map=insurer.EDITOR_MAP, ignore=[]
    )
    return rules.discover_conversion_rules(pair, attributes=[*_SEGMENTS, "branchcode"])
