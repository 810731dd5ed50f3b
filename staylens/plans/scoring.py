"""Scoring jobs: apply a saved model to raw rows to get predictions, probabilities and reasons."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.cells import quoted
from staylens.functions.literals import small_table
from staylens.operators.deliveries import Delivery, with_row_no
from staylens.operators.model import Model, load_models, with_model_scores
from staylens.operators.ordering import restore_file_order
from staylens.operators.records import first_records
from staylens.schema import ARRIVAL_ORDER, LIVE, require_columns
from staylens.session import run_concurrently
from staylens.sources.folders import require_disjoint_paths
from staylens.sources.tables import has_table, read_table, write_table
from staylens.sources.text_files import (
    ROWS_PER_CSV_FILE,
    file_order_key,
    read_csv,
    read_typed_csv,
    write_csv,
)
from staylens.sources.workspace import (
    materialize,
    new_scratch_path,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

ID_COLUMNS = ("record_id", "customer_id")
PREVIEW_RECORDS = 5


def _display_name(column: str) -> str:
    """Format an output column name for exports and previews, e.g. ``Top_1_Feat_SHAP``."""
    return column.title().replace("Shap", "SHAP")


def _id_columns(rows: DataFrame, model: Model) -> list[str]:
    candidates = ID_COLUMNS if model.key in ID_COLUMNS else (model.key, *ID_COLUMNS)
    return [name for name in candidates if name in rows.columns]


def score_to_csv(
    rows: DataFrame,
    model: Model,
    output_dir: str,
    keep: Sequence[str] | None = None,
    sort_key: Column | None = None,
) -> DataFrame:
    """Score every row, write the results as CSV, and return the written data.

    The ``keep`` columns come first. They default to whichever of the model's key and the standard
    ID columns are present. If ``sort_key`` (the rows' ``file_order_key``) is given, the output
    files preserve that order when read by name. No task sorts more than one file's worth of rows.
    """
    keep = _id_columns(rows, model) if keep is None else keep
    require_columns(rows, [*keep, *model.inputs])
    columns = [*map(quoted, keep), *model.output_columns]
    if sort_key is None:
        results = model.transform(rows).select(columns)
    else:
        scored = model.transform(rows.withColumn("_place", sort_key)).select(
            "_place", *columns
        )
        # Passthrough columns can have arbitrary names, so stage them under positional names.
        scored = scored.toDF("_place", *(f"_{i}" for i in range(len(columns))))
        staged = write_table(
            scored, new_scratch_path(rows.sparkSession, "unordered-scores")
        )
        ordered = restore_file_order(staged, "_place", ROWS_PER_CSV_FILE)
        results = ordered.toDF(*keep, *model.output_columns)
    write_csv(
        results.toDF(*keep, *map(_display_name, model.output_columns)), output_dir
    )
    return read_typed_csv(rows.sparkSession, output_dir, results.schema)


def score_csv(
    spark: SparkSession,
    input_path: str,
    model_location: str,
    output_dir: str,
    model_name: str | None = None,
    n_reasons: int | None = None,
    keep: Sequence[str] | None = None,
    multiline: bool = False,
    in_order: bool = True,
) -> DataFrame:
    """Score and explain a CSV file or directory of CSV files with header rows.

    The key and the number of reasons default to those saved with the model. The output preserves
    input row order, which requires a sort. With ``in_order=False`` the job runs in a single pass,
    and results are matched to input rows by key.
    """
    require_disjoint_paths(spark, input_path, output_dir)
    require_disjoint_paths(spark, model_location, output_dir)
    load_model = partial(Model.load, spark, model_location, model_name)
    read_input = partial(read_csv, spark, input_path, multiline=multiline)
    model, rows = run_concurrently(spark, [load_model, read_input])
    sort_key = file_order_key(rows) if in_order else None
    return score_to_csv(rows, model.explaining(n_reasons), output_dir, keep, sort_key)


def _with_json(rows: DataFrame, model: Model) -> DataFrame:
    """Score and explain the rows, and add each result as a JSON object in ``json_text``."""
    model = model.explaining()
    fields = (F.col(name).alias(_display_name(name)) for name in model.output_columns)
    return model.transform(rows).withColumn("json_text", F.to_json(F.struct(*fields)))


def score_preview_json(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Preview the saved model's predictions for the feed's first five records."""
    preview = first_records(
        read_table(spark, data_dir, "scoring_feed"), PREVIEW_RECORDS
    )
    scored = _with_json(preview, Model.load(spark, data_dir, model_name))
    return scored.select(
        "record_id", "prediction", "probability", "top_1_feat", "json_text"
    )


def preview_as_json(
    spark: SparkSession, source: str, model_location: str, model_name: str | None = None
) -> str:
    """Return the results for the first five records as a JSON array, in input order.

    ``source`` is a data directory or a CSV file. The saved model is reloaded on every call.
    """
    if has_table(spark, source, "scoring_feed"):
        preview = first_records(
            read_table(spark, source, "scoring_feed"), PREVIEW_RECORDS
        )
        sort_key = F.struct(*ARRIVAL_ORDER)
    else:
        rows = read_csv(spark, source)
        preview = small_table(spark, rows.take(PREVIEW_RECORDS), rows.schema.toDDL())
        sort_key = F.monotonically_increasing_id()
    model = Model.load(spark, model_location, model_name)
    results = _with_json(preview.withColumn("_place", sort_key), model).select(
        "_place", "json_text"
    )
    return f"[{','.join(row.json_text for row in sorted(results.collect()))}]"


def score_delivery(
    batch: Delivery, model: Model, output_dir: str, key: str | None = None
) -> DataFrame:
    """Score a batch of CSV files, preserving the row order within each file.

    The ``scores`` output is partitioned by file name, and part files read in name order follow
    ``row_no``. Files missing a model input column are skipped and listed in ``refused``.
    """
    rejected = batch.lacking(model.inputs)
    write_csv(
        rejected.withColumn("lacking", F.array_join("lacking", " ")),
        f"{output_dir}/refused",
    )
    if n_rejected := rejected.count():
        log.warning(
            "%d files lack inputs; they are listed in %s/refused",
            n_rejected,
            output_dir,
        )

    key = key or model.key or "customer_id"
    fields = [key, *model.inputs]
    lines = batch.data_lines(fields, required=model.inputs)
    numbered = with_row_no(lines.select("file_name", "line_no", *map(quoted, fields)))
    columns = ["file_name", "row_no", quoted(key), *model.output_columns]
    results = materialize(model.transform(numbered).select(*columns))
    write_csv(
        results.orderBy("file_name", "row_no"), f"{output_dir}/scores", "file_name"
    )
    return results


def score_delivered_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = LIVE,
) -> DataFrame:
    """Score every data line of the delivered files and include its top reason."""
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "delivery-scores")
    model = Model.load(spark, data_dir, model_name).explaining(1)
    return score_delivery(Delivery.at(spark, data_dir), model, output_dir)


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's churn prediction and probability for every customer."""
    customers = read_table(spark, data_dir, "churn_source")
    scored = with_model_scores(customers, load_models(spark, data_dir))
    return scored.select("customer_id", F.inline("scores")).select(
        "model_name", "customer_id", "prediction", "probability"
    )
