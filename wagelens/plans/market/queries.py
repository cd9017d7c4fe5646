"""Market salary statistics by city, district, employer, degree and experience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagelens.jobs.reports import market_overview
from wagelens.operators import market, outliers, sketches
from wagelens.plans import inputs
from wagelens.sources.tables import read_table


def market_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    """Headline numbers, city ranking, degree shares and skill premiums, from one stored cleaned table."""
    return market_overview(spark, inputs.stored_cleaned(spark, tables).path)


def market_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Compute market KPIs: posting count, mean and median salary, maximum annual salary and cities covered."""
    return market.kpis(inputs.cleaned(spark, tables))


def city_salary_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank cities with more than one posting by mean salary."""
    return market.city_ranking(inputs.cleaned(spark, tables))


def wide_city_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank cities using the user-supplied city list instead of the built-in one."""
    return market.dictionary_city_ranking(
        inputs.cleaned(spark, tables), read_table(spark, tables, "city_names")
    )


def district_salary_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the districts within each city by mean salary."""
    return market.district_ranking(inputs.cleaned(spark, tables))


def distinct_cities(spark: SparkSession, tables: str) -> DataFrame:
    """List the cities a candidate can select, flagging those the model covers."""
    return market.city_choices(inputs.cleaned(spark, tables))


def degree_share(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the distribution of postings by required degree."""
    return market.degree_share(inputs.cleaned(spark, tables))


def degree_salary_box(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics for salary by degree."""
    return outliers.degree_boxes(inputs.cleaned(spark, tables))


def salary_benchmark_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mean and median salary by city, degree and experience band, with all subtotals."""
    return market.benchmark_cube(inputs.cleaned(spark, tables))


def top_employers_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Return each city's top ten employers by posting count, with their share and salary."""
    return market.top_employers(inputs.cleaned(spark, tables))


def approx_salary_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate salary quantiles per city and overall."""
    return sketches.pay_quantiles(inputs.cleaned(spark, tables))


def frequent_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Find job titles that occur in at least 0.1% of postings, with approximate counts."""
    return sketches.frequent_titles(inputs.raw(spark, tables))
