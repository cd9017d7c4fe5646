"""Reports on rejected and corrected postings, and data quality checks on the cleaned output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.requirements import degree_label
from wagelens.jobs.reports import audit_table
from wagelens.model.examples import training_rows
from wagelens.operators import audit, cleaning_reports, glyphs, outliers
from wagelens.operators.parsing import with_pay
from wagelens.plans import inputs
from wagelens.sources.tables import table_path


def quality_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Degree distribution, salary outliers, pay per degree and whether it rises, from the stored cleaned table."""
    return audit_table(
        spark,
        inputs.stored_cleaned(spark, tables).path,
        table_path(tables, "raw_postings"),
    )


def count_postings_by_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Count cleaned postings per degree code."""
    return audit.pay_by_degree(inputs.cleaned(spark, tables)).select(
        "degree_value", "n_postings"
    )


def degree_salary_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the posting count and mean and median salary per degree in the training data."""
    degree_stats = audit.pay_by_degree(training_rows(inputs.cleaned(spark, tables)))
    return degree_stats.withColumn("degree_label", degree_label(F.col("degree_value")))


def salary_outlier_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count raw postings with a monthly salary above 50,000 or below 2,000 yuan."""
    return audit.count_outliers(with_pay(inputs.raw(spark, tables)))


def degree_order_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check that salary increases from associate to bachelor's to master's degree, with supporting statistics."""
    return audit.check_degree_order(inputs.cleaned(spark, tables))


def degree_order_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Check that salary increases with degree in each city, to locate violations."""
    return audit.check_degree_order(inputs.cleaned(spark, tables), ["city_clean"])


def rejected_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the postings dropped during cleaning, each with its rejection reason."""
    return cleaning_reports.find_rejected_postings(
        inputs.raw(spark, tables).select("posting_id", "title", "salary")
    )


def filter_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count input, retained and dropped rows at each filter between raw postings and training."""
    return cleaning_reports.filter_funnel(inputs.raw(spark, tables))


def city_correction_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report per city how often the city extracted at capture was correct, too long, incorrect or missing."""
    return cleaning_reports.city_corrections(inputs.raw(spark, tables))


def salary_format_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile salary text formats, with the count and salary of the postings that pass cleaning in each."""
    return cleaning_reports.salary_forms(inputs.raw(spark, tables))


def salary_rule_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find salary strings that would parse differently if the capture repair step were applied first."""
    return cleaning_reports.salary_rule_conflicts(inputs.raw(spark, tables))


def salary_glyph_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Detect salary OCR errors that pass cleaning, using the character pattern of the card's salary line."""
    return glyphs.shape_mismatches(inputs.cleaned(spark, tables))


def infer_salary_glyph_digits(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the glyph-to-digit mapping of displayed salaries by voting across OCR results."""
    return glyphs.infer_glyph_digits(inputs.raw(spark, tables))


def salary_glyph_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Recover salaries that OCR missed or misread by decoding the card's salary line."""
    return glyphs.salary_corrections(inputs.raw(spark, tables))


def duplicate_bias_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much duplicate cards bias each city's posting count and mean salary."""
    return audit.duplicate_bias(inputs.cleaned(spark, tables))


def trim_outliers_until_stable(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a plausible salary range per city and degree by removing IQR outliers until none remain."""
    return outliers.stable_pay_bands(inputs.cleaned(spark, tables))


def city_spot_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return the last five cleaned postings with their resolved city for a manual spot check."""
    return audit.latest_postings(inputs.cleaned(spark, tables))


def review_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Sample five random cleaned postings per city for manual review."""
    return audit.review_sample(inputs.cleaned(spark, tables))
