"""Pipeline that runs cleaning, training and export. Stages share data only through their persisted outputs."""

from __future__ import annotations

import logging
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.errors import TooFewRowsError, WagelensError
from wagelens.jobs.cleaning import clean_files
from wagelens.jobs.export import export_table
from wagelens.jobs.modelling import train_model
from wagelens.model.examples import is_eligible
from wagelens.model.forest import DEFAULT_SETTINGS, ForestSettings
from wagelens.stores.cleaned import CleanedTable
from wagelens.vocabulary import DEFAULT_RULES, CleaningRules

log = logging.getLogger(__name__)

FAILED = "failed"

_REPORT_SCHEMA = (
    "stage_no int, stage string, status string, rows_in bigint, rows_out bigint"
)


class StageResult(NamedTuple):
    """A stage's final status, with the number of rows it read and the number it wrote or used."""

    status: str
    rows_in: int | None = None
    rows_out: int | None = None


def run_stages(
    spark: SparkSession,
    output: str,
    files: str | None = None,
    clean: bool = True,
    train: bool = True,
    export: bool = True,
    rules: CleaningRules = DEFAULT_RULES,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the enabled stages and return one status row per stage.

    The stages write ``cleaned``, ``model`` and ``export`` under ``output``. Only cleaning needs the input
    ``files``, so an interrupted run can resume from a later stage. The export does not depend on the model:
    if training has too few rows or fails, its status is reported and the run continues.
    """
    if clean and files is None:
        raise WagelensError("the cleaning stage needs the delivered files")
    table = f"{output}/cleaned"
    skipped = StageResult("skipped")
    results = {
        "clean": _clean(spark, files, table, rules) if clean else skipped,
        "train": (
            _train(spark, table, f"{output}/model", settings) if train else skipped
        ),
        "export": _export(spark, table, f"{output}/export") if export else skipped,
    }
    report_rows = [
        {"stage_no": stage_no, "stage": stage, **result._asdict()}
        for stage_no, (stage, result) in enumerate(results.items(), start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(report_rows), _REPORT_SCHEMA)


def _clean(
    spark: SparkSession, files: str, table: str, rules: CleaningRules
) -> StageResult:
    counts = clean_files(spark, files, table, rules)
    return StageResult("done", counts.loaded, counts.stored)


def _train(
    spark: SparkSession, table: str, model: str, settings: ForestSettings
) -> StageResult:
    cleaned_df = CleanedTable(spark, table).read()
    counts = cleaned_df.agg(F.count("*"), F.count_if(is_eligible(cleaned_df))).first()
    try:
        for split in train_model(spark, table, model, settings).collect():
            log.info(
                "train: on %d %s rows, r2 is %s and mae %s",
                split.n_rows,
                split.split_name,
                split.r2,
                split.mae,
            )
    except TooFewRowsError as error:
        log.warning("train: %s", error)
        return StageResult("refused", *counts)
    except (WagelensError, PySparkException, Py4JJavaError):
        log.exception("train: failed")
        return StageResult(FAILED, *counts)
    return StageResult("done", *counts)


def _export(spark: SparkSession, table: str, output: str) -> StageResult:
    counts = export_table(spark, table, output)
    return StageResult(
        "done" if counts.written else "empty", counts.stored, counts.written
    )
