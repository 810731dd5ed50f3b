"""Test pipeline stage checkpointing and resuming after a failure."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staylens.llm.stages import run_stages
from staylens.llm.steps import materialize
from staylens.schema import InputError
from staylens.sources.workspace import get_shared_folder
from tests.compare import collect_column
from tests.llm.corpus import DOCUMENTS_SCHEMA, document


@pytest.fixture
def data_dir(table, tmp_path):
    docs = table([document(i, "some text") for i in range(12)], DOCUMENTS_SCHEMA)
    docs.write.parquet(f"{tmp_path}/data/documents.parquet")
    return f"{tmp_path}/data"


def keep_multiples(divisor):
    return lambda spark, docs, data_dir: materialize(docs, "interim").filter(
        f"doc_id % {divisor} = 0"
    )


def stop(spark, docs, data_dir):
    return docs.filter(F.raise_error(F.lit("stopped on purpose")).isNull())


def test_failed_run_resumes_after_last_completed_stage(spark, data_dir, tmp_path):
    work_dir = f"{tmp_path}/work"
    with pytest.raises(Exception, match="stopped on purpose"):
        run_stages(spark, [("a", keep_multiples(2)), ("b", stop)], data_dir, work_dir)
    result_df = run_stages(
        spark, [("a", stop), ("b", keep_multiples(3))], data_dir, work_dir
    )
    assert sorted(collect_column(result_df, "doc_id")) == [0, 6]


def test_stage_cleans_up_only_its_own_intermediate_tables(spark, data_dir):
    existing_df = materialize(spark.range(3), "earlier")
    assert run_stages(spark, [("a", keep_multiples(2))], data_dir).count() == 6
    assert not list(Path(get_shared_folder(spark)).rglob("interim-*"))
    assert existing_df.count() == 3


def test_rejects_checkpoints_when_stages_or_input_change(
    spark, table, data_dir, tmp_path
):
    stages = [("a", keep_multiples(2))]
    work_dir = f"{tmp_path}/work"
    run_stages(spark, stages, data_dir, work_dir)
    with pytest.raises(InputError, match="another run"):
        run_stages(spark, [("first", stop), *stages], data_dir, work_dir)
    table([document(20, "new")], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet", "append"
    )
    with pytest.raises(InputError, match="another run"):
        run_stages(spark, stages, data_dir, work_dir)
