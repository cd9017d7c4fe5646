"""Tests for the salary model: holdout accuracy and consistency across outputs derived from the same forest."""

import logging
import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests import brute_force
from tests.made_up import posting, make_revision, write_tables
from tests.support import (
    FAILURE_MESSAGE,
    assert_same_rows,
    with_injected_failure,
    create_input_df,
    stated,
    collect_tuples,
)
from wagelens.errors import MissingInputError, TooFewRowsError
from wagelens.functions.sampling import uniform_draw
from wagelens.functions.skills import flag_column
from wagelens.jobs import modelling
from wagelens.model import drift, effects, evaluation, prediction, trees
from wagelens.model.examples import split_name, training_rows
from wagelens.model.features import FeatureCatalog
from wagelens.model.forest import ForestSettings, SalaryModel
from wagelens.operators.cleaning import clean
from wagelens.plans import inputs
from wagelens.plans.model import queries
from wagelens.plans.model.saved import saved_model
from wagelens.plans.streams.queries import stream_predict_salaries
from wagelens.stores.cleaned import CleanedTable
from wagelens.vocabulary import DEGREE_LABELS, SKILLS, CleaningRules

SMALL_FOREST = ForestSettings(trees=10)


def reference_pandas_df(tables, name):
    columns, rows = stated(tables, name)
    return pd.DataFrame(rows, columns=columns)


def make_training_rows(spark, postings, rules=CleaningRules()):
    return training_rows(clean(create_input_df(spark, "raw_postings", postings), rules))


def predict_salaries(spark, model, profiles):
    """Return the predicted salary for each (city, degree, years, skills) profile, in input order."""
    profiles_df = create_input_df(
        spark,
        "candidate_profiles",
        [(i, *profile) for i, profile in enumerate(profiles)],
    )
    return [
        pay
        for _, pay in sorted(
            collect_tuples(
                prediction.predict(model, profiles_df).select(
                    "profile_id", "predicted_pay"
                )
            )
        )
    ]


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def accuracy(spark, tables):
    return {
        row.split_name: row
        for row in queries.train_salary_model(spark, tables).collect()
    }


@pytest.fixture(scope="module")
def model(spark, tables, accuracy):
    return saved_model(spark, tables)


@pytest.fixture(scope="module")
def scores(spark, tables, accuracy):
    scored_pdf = queries.score_training_rows(spark, tables).toPandas()
    return scored_pdf.merge(
        reference_pandas_df(tables, "training_rows"),
        on=["posting_id", "avg_salary"],
        how="outer",
        validate="1:1",
    )


def test_reported_metrics_match_reloaded_model(accuracy, scores, tables, model):
    train_pay = scores.avg_salary[scores.split_name == "train"]
    assert (model.forest.getNumTrees, model.forest.numFeatures) == (
        200,
        model.catalog.n_features,
    )
    assert scores.predicted_pay.between(train_pay.min(), train_pay.max()).all()
    assert np.allclose(scores.residual, scores.avg_salary - scores.predicted_pay)
    for name, rows in scores.groupby("split_name"):
        r2 = (
            1
            - (rows.residual**2).sum()
            / ((rows.avg_salary - rows.avg_salary.mean()) ** 2).sum()
        )
        metrics = (
            r2,
            rows.residual.abs().mean(),
            (rows.avg_salary - train_pay.mean()).abs().mean(),
        )
        assert accuracy[name][1:4] == (
            len(scores),
            len(stated(tables, "feature_catalog")[1]),
            len(rows),
        )
        assert accuracy[name][4:] == pytest.approx(metrics)


def test_forest_outperforms_mean_baseline(accuracy, tables, sample_tables):
    assert accuracy["train"].mae < accuracy["train"].baseline_mae
    # Salaries in the synthetic tables are random, so only the model trained on the sample data can generalize.
    if tables == sample_tables:
        assert (
            accuracy["test"].mae < accuracy["test"].baseline_mae
            and accuracy["test"].r2 >= 0.35
        )


def test_predictions_use_feature_vectors_in_catalog_order(spark, tables, model):
    aligned = stated(tables, "align_profiles")[1]
    indexes = range(model.catalog.n_features)
    vectors = [
        (
            profile_id,
            *unseen_flags,
            Vectors.dense(
                [years if index == 0 else index in active for index in indexes]
            ),
        )
        for profile_id, years, active, *unseen_flags in aligned
    ]
    scored_df = model.forest.transform(
        spark.createDataFrame(vectors, ["id", "city", "degree", "features"])
    ).drop("features")
    expected = [
        (*row, math.floor(row[-1]), math.floor(13 * row[-1]))
        for row in collect_tuples(scored_df)
    ]
    assert_same_rows(queries.predict_salaries(spark, tables), expected)
    assert_same_rows(
        stream_predict_salaries(spark, tables), [row[:3] + row[4:] for row in expected]
    )


def test_postings_and_profiles_with_same_features_get_same_predictions(
    spark, tables, model, scores
):
    parsed_pdf = reference_pandas_df(tables, "resolve_city")
    for name in (
        "parse_degree",
        "parse_experience",
        "parse_salary",
        "mentioned_skills",
    ):
        parsed_pdf = parsed_pdf.merge(reference_pandas_df(tables, name))
    profiles = parsed_pdf[
        ["city_clean", "degree_label", "exp_years", "mentioned"]
    ].itertuples(index=False)
    parsed_pdf["expected"] = predict_salaries(spark, model, profiles)
    parsed_pdf["unseen_city"] = ~parsed_pdf.city_clean.isin(scores.city_clean)
    joined_pdf = scores.merge(parsed_pdf, on="posting_id")
    assert (joined_pdf.predicted_pay == joined_pdf.expected).all()
    missing_salary_pdf = parsed_pdf[
        parsed_pdf.avg_salary.isna() & (parsed_pdf.degree_value > 0)
    ]
    expected = missing_salary_pdf[
        [
            "posting_id",
            "city_clean",
            "degree_value",
            "exp_years",
            "unseen_city",
            "expected",
        ]
    ]
    assert_same_rows(
        queries.estimate_missing_salaries(spark, tables),
        list(expected.itertuples(index=False)),
    )


def test_skill_uplift_matches_prediction_difference(spark, tables, model):
    profiles = brute_force.input_rows(tables, "candidate_profiles")
    skill_gaps = [
        (profile, skill)
        for profile in profiles
        for skill in SKILLS
        if skill not in (profile[4] or [])
    ]
    before = predict_salaries(spark, model, [profile[1:] for profile, _ in skill_gaps])
    after = predict_salaries(
        spark,
        model,
        [
            (*profile[1:4], [*(profile[4] or []), skill])
            for profile, skill in skill_gaps
        ],
    )
    uplifts_by_profile = defaultdict(list)
    for (profile, skill), base_pay, pay_with_skill in zip(skill_gaps, before, after):
        uplifts_by_profile[profile[0]].append(
            (skill, base_pay, pay_with_skill - base_pay)
        )
    expected = [
        (profile_id, *item, rank)
        for profile_id, items in uplifts_by_profile.items()
        for rank, item in enumerate(
            sorted(items, key=lambda item: (-item[2], item[0])), start=1
        )
    ]
    assert_same_rows(queries.profile_skill_uplift(spark, tables), expected)


def test_degree_uplift_matches_prediction_difference(spark, tables, model, scores):
    profiles = [
        row
        for row in brute_force.input_rows(tables, "candidate_profiles")
        if row[1] in set(scores.city_clean)
    ]
    pay_by_degree = pd.DataFrame(
        {
            code: predict_salaries(
                spark,
                model,
                [(row[1], DEGREE_LABELS[code], *row[3:]) for row in profiles],
            )
            for code in (1, 2, 3)
        },
        index=[row[1] for row in profiles],
    )
    expected = [
        (
            city,
            higher_degree,
            len(gains),
            gains.mean(),
            (gains <= 0).sum(),
            gains.mean() > 0,
        )
        for higher_degree in (2, 3)
        for city, gains in (
            pay_by_degree[higher_degree] - pay_by_degree[higher_degree - 1]
        ).groupby(level=0)
    ]
    assert_same_rows(queries.predicted_degree_order(spark, tables), expected)


def test_predictions_increase_with_experience_spark_skill_and_degree(
    spark, sample_tables
):
    predictions_df = queries.predict_salaries(spark, sample_tables).join(
        inputs.profiles(spark, sample_tables), "profile_id"
    )
    senior_pay, junior_pay = (
        F.expr(f"avg(predicted_pay) FILTER (WHERE exp_years {condition})")
        for condition in (">= 5", "<= 1")
    )
    assert predictions_df.select(senior_pay > junior_pay).first()[0]
    uplift = dict(
        collect_tuples(
            queries.profile_skill_uplift(spark, sample_tables)
            .groupBy("skill")
            .avg("uplift")
        )
    )
    assert uplift["Spark"] > uplift["Excel"]
    gains_by_degree = queries.predicted_degree_order(spark, sample_tables).groupBy(
        "higher_degree"
    )
    assert_same_rows(
        gains_by_degree.agg(F.expr("sum(mean_gain * n_profiles) > 0")),
        [(2, True), (3, True)],
    )


def test_segment_errors_use_test_split_residuals(spark, tables, scores):
    expected = []
    for (city, degree), rows in scores.groupby(["city_clean", "degree_value"]):
        residuals = rows.residual[rows.split_name == "test"]
        metrics = (
            (residuals.abs().mean(), residuals.mean())
            if len(residuals)
            else (None, None)
        )
        expected.append(
            (
                city,
                int(degree),
                len(rows),
                rows.avg_salary.mean(),
                len(residuals),
                *metrics,
            )
        )
    assert_same_rows(queries.model_error_by_segment(spark, tables), expected)


def test_feature_importances_cover_catalog_and_sum_to_one(
    spark, tables, model, sample_tables
):
    ranked = sorted(
        queries.feature_importance(spark, tables).collect(),
        key=lambda row: (-row.importance, row.feature_name),
    )
    assert {(row.feature_index, row.feature_name) for row in ranked} == {
        row[:2] for row in stated(tables, "feature_catalog")[1]
    }
    assert [(row.rank_no, row.in_top_ten) for row in ranked] == [
        (n, n <= 10) for n in range(1, len(ranked) + 1)
    ]
    assert (
        sum(row.importance for row in ranked) == pytest.approx(1)
        and ranked[-1].importance >= 0
    )
    assert tables != sample_tables or ranked[0].feature_name == "exp_years"


def test_split_holds_out_about_20_percent_per_group_regardless_of_partitioning(
    spark, tables
):
    split_pdf = queries.train_test_split(spark, tables).toPandas()
    groups = [split_pdf, split_pdf.nsmallest(len(split_pdf) // 2, "posting_id")]
    groups += [
        rows
        for column in ("city_clean", "degree_value")
        for _, rows in split_pdf.groupby(column)
    ]
    for rows in groups:
        assert abs((rows.split_name == "test").sum() - len(rows) / 5) <= 2 * math.sqrt(
            len(rows)
        )
    repartitioned_df = queries.training_rows(spark, tables).repartition(5)
    assert dict(
        collect_tuples(
            repartitioned_df.select("posting_id", split_name(repartitioned_df))
        )
    ) == dict(zip(split_pdf.posting_id, split_pdf.split_name))


def test_additive_effects_match_closed_form_ridge_solution(spark, tables):
    names = [
        "intercept",
        *(name for _, name, _ in sorted(stated(tables, "feature_catalog")[1])),
    ]
    encoded = stated(tables, "encode_features")[1]
    design = np.zeros((len(encoded), len(names)))
    for design_row, (_, years, active, _) in zip(design, encoded):
        design_row[[0, *(index + 1 for index in active)]], design_row[1] = 1, min(
            years, 10
        )
    penalty = 0.001 * len(encoded) * np.diag([0] + [1] * (len(names) - 1))
    coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ [row[-1] for row in encoded]
    )
    assert dict(
        collect_tuples(queries.additive_salary_effects(spark, tables))
    ) == pytest.approx(dict(zip(names, coefficients)), abs=1e-4)


def test_every_fold_outperforms_mean_baseline(spark, sample_tables):
    folds = sorted(queries.cross_validate_model(spark, sample_tables).collect())
    n_total = len(stated(sample_tables, "training_rows")[1])
    assert [fold[:2] for fold in folds] == [(i, n_total) for i in range(1, 6)]
    assert sum(fold.n_test for fold in folds) == n_total
    for fold in folds:
        assert abs(fold.n_test - n_total / 5) <= 2 * math.sqrt(n_total)
        assert fold.mae < fold.baseline_mae and fold.r2 >= 0.35


def test_cross_validation_mean_r2_is_negative_for_random_salaries(spark, odd_tables):
    folds = evaluation.cross_validate(
        queries.training_rows(spark, odd_tables), settings=SMALL_FOREST
    ).collect()
    assert np.mean([fold.r2 for fold in folds]) < 0


def test_deeper_trees_fit_better_and_tuning_selects_lowest_validation_mae(
    spark, sample_tables
):
    trials = sorted(queries.tune_forest_depth(spark, sample_tables).collect())
    n_train = (
        queries.train_test_split(spark, sample_tables)
        .where("split_name = 'train'")
        .count()
    )
    assert [(row.max_depth, row.n_fit + row.n_validation) for row in trials] == [
        (depth, n_train) for depth in (2, 4, 8, 12)
    ]
    assert all(deeper.fit_mae < row.fit_mae for row, deeper in zip(trials, trials[1:]))
    (best_trial,) = (row for row in trials if row.chosen)
    assert (
        best_trial.validation_mae == min(row.validation_mae for row in trials)
        and best_trial.max_depth > 4
    )


def test_tuning_does_not_fit_on_validation_or_test_rows(spark, odd_tables):
    training_df = queries.training_rows(spark, odd_tables)
    is_test = split_name(training_df) == "test"
    is_validation = uniform_draw(["posting_id"], "validation") < 0.2

    def tune_with_perturbed_labels(condition):
        perturbed_df = training_df.withColumn(
            "avg_salary", F.when(condition, 49000.0).otherwise(F.col("avg_salary"))
        )
        return evaluation.tune_depth(perturbed_df, [12], SMALL_FOREST).first()

    baseline, perturbed_test, perturbed_validation = map(
        tune_with_perturbed_labels, (F.lit(False), is_test, is_validation)
    )
    assert perturbed_test == pytest.approx(tuple(baseline))
    assert perturbed_validation.fit_mae == pytest.approx(baseline.fit_mae)
    assert perturbed_validation.validation_mae > 5 * baseline.validation_mae


def test_training_is_deterministic_regardless_of_partitioning(spark, odd_tables):
    training_df = queries.training_rows(spark, odd_tables)
    first, second = (
        evaluation.train(df, SMALL_FOREST)[0]
        for df in (training_df, training_df.repartition(7))
    )
    profiles_df = inputs.profiles(spark, odd_tables)
    assert sorted(collect_tuples(prediction.predict(first, profiles_df))) == sorted(
        collect_tuples(prediction.predict(second, profiles_df))
    )


@pytest.mark.parametrize(
    "learn",
    [
        evaluation.train,
        evaluation.cross_validate,
        evaluation.tune_depth,
        effects.additive_effects,
    ],
)
def test_training_rejects_fewer_than_ten_postings_with_degree(spark, learn):
    postings = [posting(i, degree="本科" if i < 9 else "学历不限") for i in range(20)]
    with pytest.raises(TooFewRowsError):
        learn(make_training_rows(spark, postings))


def test_training_accepts_ten_identical_postings(spark):
    training_df = make_training_rows(spark, [posting(i) for i in range(10)])
    model, accuracy = evaluation.train(training_df, SMALL_FOREST)
    assert [row.r2 for row in accuracy.collect()] == [None, None]
    assert predict_salaries(
        spark, model, [("南京", "本科", 4.0, []), (None, None, None, None)]
    ) == [15000, 15000]
    assert {row.importance for row in model.importances().collect()} == {0}
    assert prediction.degree_uplift(
        model,
        create_input_df(spark, "candidate_profiles", [(1, "南京", "本科", 1.0, [])]),
    ).isEmpty()
    folds = evaluation.cross_validate(
        training_df, 12, ForestSettings(trees=1, max_depth=1)
    ).collect()
    assert len(folds) == 12 and all(
        (fold.mae is None) == (fold.n_test == 0) for fold in folds
    )
    assert dict(
        collect_tuples(
            effects.additive_effects(training_df).where(F.abs("effect") > 1e-6)
        )
    ) == pytest.approx({"intercept": 15000})


def test_save_load_round_trip_with_custom_skills_and_overflowing_experience(
    spark, tmp_path
):
    postings = [
        posting(i, "20-30K" if i % 2 else "5-7K", title="Node.js" if i % 2 else "C++")
        for i in range(40)
    ]
    postings += [posting(100 + i, experience="9" * 400 + "年") for i in range(5)]
    fitted, _ = evaluation.train(
        make_training_rows(spark, postings, CleaningRules(skills=("Node.js", "C++"))),
        SMALL_FOREST,
    )
    fitted.save(str(tmp_path))
    loaded = SalaryModel.load(spark, str(tmp_path))
    fitted.save(str(tmp_path))
    profiles = [("南京", "本科", 4.0, ["C++"]), ("南京", "本科", 4.0, ["Node.js"])]
    cpp_pay, nodejs_pay = predict_salaries(spark, loaded, profiles)
    assert loaded.catalog.skill_choices == ["C++", "Node.js"]
    assert cpp_pay < nodejs_pay and [cpp_pay, nodejs_pay] == predict_salaries(
        spark, fitted, profiles
    )


def imbalanced_training_rows(spark):
    """Return 200,000 synthetic training rows, of which 0.19% are in 合肥."""
    city_expr = (
        "CASE WHEN id < 380 THEN '合肥' WHEN id % 2 = 0 THEN '南京' ELSE '北京' END"
    )
    pay_expr = (
        "CASE WHEN id < 380 THEN 40000D WHEN id % 2 = 0 THEN 10000D ELSE 12000D END"
    )
    columns = {
        "posting_id": "id",
        "exp_years": "4D",
        "city_clean": city_expr,
        "degree_value": "2",
        "avg_salary": pay_expr,
    }
    return spark.range(200_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in columns.items())
    )


@pytest.mark.parametrize(
    "max_fit_rows", [ForestSettings.max_fit_rows, 10_000_000, 20_000]
)
def test_learns_rare_city_and_scores_all_rows_regardless_of_max_fit_rows(
    spark, max_fit_rows
):
    settings = ForestSettings(trees=20, max_fit_rows=max_fit_rows)
    model, accuracy = evaluation.train(imbalanced_training_rows(spark), settings)
    assert model.forest.numFeatures == model.catalog.n_features == 5
    assert sum(split.n_rows for split in accuracy.collect()) == 200_000
    predictions = predict_salaries(
        spark, model, [(city, "本科", 4.0, []) for city in ("南京", "北京", "合肥")]
    )
    assert predictions == pytest.approx([10_000, 12_000, 40_000], rel=0.01)


def test_learns_heavily_duplicated_card_among_many_rare_cities(spark):
    rare_city_postings = [
        posting(i, place=f"南京{i % 300}·甲区") for i in range(12_000)
    ]
    sponsored_postings = [posting(-i, "30-40K", place="北京") for i in range(1, 6_000)]
    model, _ = evaluation.train(
        make_training_rows(spark, rare_city_postings + sponsored_postings),
        ForestSettings(trees=20, max_depth=2),
    )
    assert model.forest.numFeatures == model.catalog.n_features == 312
    rare_city_pay, sponsored_pay = predict_salaries(
        spark, model, [("南京7", "本科", 4.0, []), ("北京", "本科", 4.0, [])]
    )
    assert (rare_city_pay, sponsored_pay) == pytest.approx((15_000, 35_000), rel=0.05)


def test_missing_model_raises_and_failed_save_preserves_previous_model(spark, tmp_path):
    training_df = make_training_rows(spark, [posting(i) for i in range(10)])
    old_model, new_model = (
        evaluation.train(training_df, ForestSettings(trees=1))[0] for _ in range(2)
    )
    failing_model = replace(
        new_model,
        catalog=replace(
            new_model.catalog, table=with_injected_failure(new_model.catalog.table)
        ),
    )
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        failing_model.save(str(tmp_path))
    with pytest.raises(MissingInputError):
        SalaryModel.load(spark, str(tmp_path))
    old_model.save(str(tmp_path))
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        failing_model.save(str(tmp_path))
    assert SalaryModel.load(spark, str(tmp_path)).forest.uid == old_model.forest.uid


def test_refresh_replaces_model_only_if_candidate_is_strictly_better(
    spark, tmp_path, caplog
):
    table = CleanedTable(spark, f"{tmp_path}/cleaned")
    model_path = f"{tmp_path}/model"

    def overwrite_postings(salary):
        postings = [posting(i, salary) for i in range(40)] + [
            posting(99, degree="学历不限")
        ]
        table.replace(clean(create_input_df(spark, "raw_postings", postings)))

    def run_refresh():
        comparison_df = modelling.refresh_model(
            spark, table.path, model_path, SMALL_FOREST
        )
        return sorted(
            collect_tuples(
                comparison_df.select(
                    "model_name", "n_total", "mae", "baseline_mae", "chosen"
                )
            )
        )

    overwrite_postings("10-20K")
    with pytest.raises(MissingInputError):
        run_refresh()
    with caplog.at_level(logging.INFO, "wagelens"):
        modelling.train_model(spark, table.path, model_path, SMALL_FOREST)
    assert "41 postings stored, 1 lost to the degree filter" in caplog.text
    original_uid = SalaryModel.load(spark, model_path).forest.uid
    assert run_refresh() == [
        ("candidate", 40, 0, 0, False),
        ("current", 40, 0, 0, True),
    ]
    assert SalaryModel.load(spark, model_path).forest.uid == original_uid
    overwrite_postings("20-30K")
    assert run_refresh() == [
        ("candidate", 40, 0, 0, True),
        ("current", 40, 10_000, 10_000, False),
    ]
    assert SalaryModel.load(spark, model_path).train_mean == 25_000


def test_refresh_query_compares_accurate_models_without_overwriting_saved_model(
    spark, sample_tables
):
    original_uid = saved_model(spark, sample_tables).forest.uid
    comparison = queries.refresh_salary_model(spark, sample_tables).collect()
    assert all(row.mae < row.baseline_mae and row.r2 >= 0.35 for row in comparison)
    assert [row.mae for row in comparison if row.chosen] == [
        min(row.mae for row in comparison)
    ]
    assert saved_model(spark, sample_tables).forest.uid == original_uid


def test_drift_matches_brute_force_ks_statistic(spark, tables):
    def with_features(pdf):
        cities = {
            name: "city_clean_" + pdf.city_clean == name
            for name in names
            if name.startswith("city_")
        }
        degrees = {
            name: pdf.degree_value == int(name[-1])
            for name in names
            if name.startswith("degree_")
        }
        skills = {f"has_{skill}": pdf[flag_column(skill)] for skill in SKILLS}
        unseen_flags = {
            "unseen_city": sum(cities.values()) == 0,
            "unseen_degree": sum(degrees.values()) == 0,
        }
        return pdf.assign(**cities, **degrees, **skills, **unseen_flags)

    names = [
        *reference_pandas_df(tables, "feature_catalog").feature_name,
        "unseen_city",
        "unseen_degree",
        "avg_salary",
    ]
    profiles_pdf = reference_pandas_df(tables, "coded_profiles")
    profiles_pdf = profiles_pdf.set_axis(
        ["profile_id", "city_clean", "degree_value", "exp_years", "offered"], axis=1
    )
    profiles_pdf = profiles_pdf.assign(
        **{
            flag_column(skill): [
                skill in profile_skills for profile_skills in profiles_pdf.offered
            ]
            for skill in SKILLS
        }
    )
    captured = reference_pandas_df(tables, "captured_raw_postings").itertuples(
        index=False
    )
    sources = {
        "profiles": profiles_pdf,
        "captured": make_training_rows(spark, list(captured)).toPandas(),
    }
    training_pdf = with_features(reference_pandas_df(tables, "training_rows"))
    expected = []
    for source, source_pdf in zip(sources, map(with_features, sources.values())):
        for name in source_pdf.columns.intersection(names):
            reference, observed = training_pdf[name].to_numpy(float), source_pdf[
                name
            ].to_numpy(float)
            ks_statistic = max(
                abs((reference <= x).mean() - (observed <= x).mean())
                for x in {*reference, *observed}
            )
            expected.append(
                (
                    source,
                    name,
                    len(reference),
                    len(observed),
                    reference.mean(),
                    observed.mean(),
                    ks_statistic,
                )
            )
    assert_same_rows(queries.model_input_drift(spark, tables), expected)


def test_drift_is_empty_when_either_input_is_empty(spark):
    non_empty_df = make_training_rows(spark, [posting(1)])
    empty_df = make_training_rows(spark, [])
    assert (
        drift.compute_input_drift(non_empty_df, {"none": empty_df}).isEmpty()
        and drift.compute_input_drift(empty_df, {"some": non_empty_df}).isEmpty()
    )


def test_feature_catalog_rejects_postings_without_degree(spark):
    with pytest.raises(ValueError, match="stated degree"):
        FeatureCatalog.of(
            clean(
                create_input_df(spark, "raw_postings", [posting(1, degree="学历不限")])
            )
        )


def test_skill_uplift_deduplicates_variants_before_scoring(spark, monkeypatch):
    training_df = make_training_rows(
        spark, [posting(i, "10-20K") for i in range(20)]
    ).withColumn("weight", F.lit(1))
    model = SalaryModel.fit(training_df, FeatureCatalog.of(training_df), SMALL_FOREST)
    scored_rows = []
    original_score = SalaryModel.score

    def spy_score(self, aligned):
        scored_rows.extend(collect_tuples(aligned.select(*self.catalog.inputs)))
        return original_score(self, aligned)

    monkeypatch.setattr(SalaryModel, "score", spy_score)
    profiles_missing_one_skill = [
        (i, "南京", "本科", 4.0, list(set(SKILLS) - {skill}))
        for i, skill in enumerate(SKILLS)
    ]
    uplift_df = prediction.skill_uplift(
        model, create_input_df(spark, "candidate_profiles", profiles_missing_one_skill)
    )
    assert_same_rows(
        uplift_df, [(i, skill, 15_000, 0, 1) for i, skill in enumerate(SKILLS)]
    )
    assert len(scored_rows) == len(set(scored_rows)) == len(SKILLS) + 1


def test_refresh_without_saved_model_cleans_postings_once(spark, tmp_path, monkeypatch):
    revisions = [make_revision(i, i, 1, "20-30K") for i in range(40)]
    postings = [posting(i, "10-20K") for i in range(40)]
    tables = write_tables(tmp_path, raw_postings=postings, posting_revisions=revisions)
    clean_calls = []
    original_clean_table = inputs.clean_table

    def spy_clean_table(*args):
        clean_calls.append(args)
        return original_clean_table(*args)

    monkeypatch.setattr(inputs, "clean_table", spy_clean_table)
    comparison_df = queries.refresh_salary_model(spark, tables).select(
        "model_name", "n_total", "mae", "chosen"
    )
    assert_same_rows(
        comparison_df, [("candidate", 40, 0, True), ("current", 40, 10_000, False)]
    )
    assert len(clean_calls) == 1


def test_depth_tuning_grows_trees_once(spark, monkeypatch):
    postings_df = make_training_rows(
        spark, [posting(i, f"{5 + i % 13}-30K") for i in range(300)]
    )
    training_df = postings_df.withColumn("exp_years", F.col("posting_id") % 13 / 2)
    grow_calls = []
    separate_trials = [
        evaluation.tune_depth(training_df, [depth], SMALL_FOREST).drop("chosen").first()
        for depth in (1, 3)
    ]

    def spy_grow(*args):
        grow_calls.append(args)
        return trees.grow(*args)

    monkeypatch.setattr("wagelens.model.forest.grow", spy_grow)
    assert_same_rows(
        evaluation.tune_depth(training_df, [1, 3], SMALL_FOREST).drop("chosen"),
        separate_trials,
    )
    assert separate_trials[0].fit_mae > separate_trials[1].fit_mae
    assert len(grow_calls) == 1
