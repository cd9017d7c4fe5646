"""Tests comparing sampled, sketch-based and iterative reports with exact results."""

from collections import Counter, defaultdict
from datetime import timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, configured, stated, collect_tuples
from wagelens.functions.text import WHITE_SPACE
from wagelens.operators import audit, sketches
from wagelens.plans import inputs
from wagelens.plans.capture.queries import approx_distinct_cards
from wagelens.plans.market.queries import approx_salary_quantiles, frequent_titles
from wagelens.plans.quality.queries import review_sample, trim_outliers_until_stable


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def group_cleaned_postings(tables, *group_cols):
    columns, rows = stated(tables, "clean_postings")
    groups = defaultdict(list)
    for row in (dict(zip(columns, row)) for row in rows):
        groups[tuple(row[name] for name in group_cols)].append(row)
    return groups


def test_outlier_trimming_matches_row_level_reference(spark, tables):
    expected = []
    for segment, rows in group_cleaned_postings(
        tables, "city_clean", "degree_value"
    ).items():
        inliers, iterations = brute_force.trim_outliers_iteratively(
            [row["avg_salary"] for row in rows]
        )
        expected.append(
            (
                *segment,
                len(rows),
                len(inliers),
                iterations,
                inliers.min(),
                inliers.max(),
                inliers.mean(),
            )
        )
    assert_same_rows(trim_outliers_until_stable(spark, tables), expected)


def test_approximate_quantile_rank_error_is_within_one_percent(spark, tables):
    groups = {
        city: rows
        for (city,), rows in group_cleaned_postings(tables, "city_clean").items()
    }
    groups |= {"all": rows for rows in group_cleaned_postings(tables).values()}
    result = collect_tuples(approx_salary_quantiles(spark, tables))
    assert {city: n for city, n, *_ in result} == {
        city: len(rows) for city, rows in groups.items()
    }
    for city, _, *estimates in result:
        salaries = np.array([row["avg_salary"] for row in groups[city]])
        assert estimates == sorted(estimates)
        for q, estimate in zip(sketches.QUANTILES.values(), estimates):
            assert (salaries < estimate).mean() <= q + 0.01 and (
                salaries <= estimate
            ).mean() >= q - 0.01


def test_approximate_distinct_card_count_is_within_five_percent(spark, tables):
    date_by_element = {
        row[0]: row[-1].astimezone(timezone.utc).date()
        for row in brute_force.input_rows(tables, "captured_elements")
    }
    cards_by_day = defaultdict(list)
    for element_id, *_, text in stated(tables, "cards_to_postings")[1]:
        cards_by_day[date_by_element[element_id]].append(text)
    result = sorted(collect_tuples(approx_distinct_cards(spark, tables)))
    seen = set()
    assert [row[0] for row in result] == sorted(cards_by_day)
    for day, n_observations, daily_distinct, cumulative_distinct in result:
        seen.update(cards_by_day[day])
        assert n_observations == len(cards_by_day[day])
        assert (daily_distinct, cumulative_distinct) == pytest.approx(
            (len(set(cards_by_day[day])), len(seen)), rel=0.05, abs=2
        )


def assert_heavy_hitters(result, counts):
    total = sum(counts.values())
    assert {title for title, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in result
    }
    for title, estimate, n_total in result:
        assert (
            n_total == total
            and counts[title] >= total / 2000
            and abs(estimate - counts[title]) <= total / 2000
        )


def test_finds_all_frequent_titles(spark, tables):
    titles = (
        (row[1] or "").strip(WHITE_SPACE).lower()
        for row in brute_force.input_rows(tables, "raw_postings")
    )
    assert_heavy_hitters(
        collect_tuples(frequent_titles(spark, tables)), Counter(filter(None, titles))
    )


def test_finds_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    title = (
        F.when(id_col % 1000 == 1, "just enough")
        .when(id_col % 2100 == 2, "too few")
        .when(id_col % 3 == 0, "hot")
    )
    postings_df = spark.range(0, 600_000, numPartitions=6).select(
        title.otherwise(id_col.cast("string")).alias("title")
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = collect_tuples(sketches.frequent_titles(postings_df))
    assert_heavy_hitters(
        result, dict(collect_tuples(postings_df.groupBy("title").count()))
    )
    assert {row[0] for row in result} == {"hot", "just enough"}


def test_review_sample_selects_five_rows_per_city_regardless_of_partitioning(
    spark, tables
):
    cities = group_cleaned_postings(tables, "city_clean")
    sample = collect_tuples(review_sample(spark, tables))
    expected = [
        (city, i + 1, len(rows))
        for (city,), rows in cities.items()
        for i in range(min(5, len(rows)))
    ]
    assert_same_rows([row[:3] for row in sample], expected)
    assert len({row[3] for row in sample}) == len(sample)
    for city, _, _, *sampled_values in sample:
        assert sampled_values in [
            [row[name] for name in ("posting_id", "salary", "avg_salary", "raw_text")]
            for row in cities[city,]
        ]
    assert_same_rows(
        audit.review_sample(inputs.cleaned(spark, tables).repartition(7)), sample
    )


def test_review_sample_is_uniform_within_city(spark):
    id_col = F.col("id")
    postings_df = spark.range(40_000).withColumns(
        {"posting_id": id_col, "city_clean": F.floor(id_col / 20)}
    )
    sample_df = audit.review_sample(
        postings_df.withColumns(
            dict.fromkeys(["salary", "avg_salary", "raw_text"], id_col)
        )
    )
    position_counts = Counter(
        posting_id % 20
        for (posting_id,) in collect_tuples(sample_df.select("posting_id"))
    )
    assert len(position_counts) == 20 and all(
        abs(n - 500) < 80 for n in position_counts.values()
    )
