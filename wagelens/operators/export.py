"""Format cleaned postings for human-readable export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.requirements import degree_label
from wagelens.functions.skills import get_skill_columns, skill_tags
from wagelens.operators.cleaning import in_pay_band, get_cleaning_rules
from wagelens.operators.ordering import with_rank_single_partition
from wagelens.sources.schemas import get_posting_key
from wagelens.vocabulary import CleaningRules

# The exported columns, in order, and their Chinese headers.
HEADERS = {
    "title": "职位名称",
    "city_clean": "城市",
    "degree_label": "学历标签",
    "exp_years": "经验要求(年)",
    "min_salary": "薪资下限",
    "max_salary": "薪资上限",
    "avg_salary": "平均月薪",
    "skill_tags": "技能标签",
    "raw_text": "原始描述",
}


def export_rows(cleaned: DataFrame, band: Sequence[float] | None = None) -> DataFrame:
    """Select the key and export columns, filtering on the table's pay band or a narrower ``band`` if given."""
    rules = (
        CleaningRules(pay_floor=band[0], pay_ceiling=band[1])
        if band
        else get_cleaning_rules(cleaned)
    )
    display_cols = {
        "degree_label": degree_label(F.col("degree_value")),
        "skill_tags": skill_tags(get_skill_columns(cleaned.schema)),
    }
    return (
        cleaned.filter(in_pay_band(rules))
        .withColumns(display_cols)
        .select(*get_posting_key(cleaned), *HEADERS)
    )


def with_headers(exported: DataFrame) -> DataFrame:
    """Rename the export columns to their Chinese headers and drop the key."""
    return exported.select(*HEADERS).toDF(*HEADERS.values())


def export_summary(
    cleaned: DataFrame, band: Sequence[float] | None = None
) -> DataFrame:
    """Rank degree labels by ascending mean pay, and add the export's total row count and overall mean pay."""
    exported = export_rows(cleaned, band)
    degree_totals = exported.groupBy("degree_label").agg(
        F.count("*").alias("n"), F.sum("avg_salary").alias("pay")
    )
    ranked = with_rank_single_partition(
        degree_totals.withColumn("mean_pay", F.col("pay") / F.col("n")),
        ["mean_pay", "degree_label"],
    )
    n_total, total_pay = (
        F.sum(name).over(Window.partitionBy()) for name in ("n", "pay")
    )
    overall_cols = [
        n_total.alias("n_exported"),
        F.floor(total_pay / n_total).alias("overall_mean_pay"),
    ]
    return ranked.select("degree_label", "mean_pay", "rank_no", *overall_cols)
