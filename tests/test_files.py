"""Tests for CSV and JSON I/O and directory ingestion. Edge-case strings are synthetic."""

import json
import math
from collections import defaultdict

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.functions.csv_text import FIELD_TYPES, split_fields, infer_type_index
from staylens.functions.literals import small_table
from staylens.operators.cleaning import nullify_nans
from staylens.operators.deliveries import read_lines
from staylens.plans import files
from staylens.schema import InputError
from staylens.sources import csv_quoting
from staylens.sources.tables import read_table
from staylens.sources.text_files import (
    read_csv,
    read_json_lines,
    read_typed_csv,
    write_csv,
    write_json_lines,
)
from tests.compare import (
    assert_same_rows,
    collect_column,
    max_partition_rows,
    get_executed_plan,
    collect_rows,
)

CSV_EDGE_CASES = [
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    'a"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "NA",
    "#x",
    "",
]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(' ,"\\\r\n\t#a\x00\ufeff') | st.text(), min_size=30, max_size=60)
)
@example([*CSV_EDGE_CASES, "x" * 100_000])
def test_csv_round_trip_preserves_non_empty_strings(spark, tmp_path_factory, values):
    output_dir = str(tmp_path_factory.mktemp("csv"))
    rows = [(text, str(i), text) for i, text in enumerate([*values, None])]
    df = small_table(spark, rows, "a string, i string, b string")
    write_csv(df, output_dir)
    expected_df = df.replace("", None)
    assert_same_rows(read_csv(spark, output_dir, multiline=True), expected_df)
    assert_same_rows(read_typed_csv(spark, output_dir, df.schema), expected_df)


@pytest.mark.parametrize("multiline", [False, True])
def test_read_csv_handles_bom_crlf_and_ragged_rows(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbfid,x\r\n1, \r\n2,""\r\n3\r\n4,0.5,spare\r\n'
    )
    df = read_csv(spark, str(tmp_path), multiline=multiline)
    assert df.dtypes == [("id", "string"), ("x", "string")]
    assert collect_rows(df) == [("1", " "), ("2", None), ("3", None), ("4", "0.5")]


@pytest.mark.parametrize("block_bytes", [2000, 10**8])
def test_reads_one_record_per_line_for_any_partition_size(
    spark, tmp_path, setting, block_bytes
):
    setting("spark.sql.files.maxPartitionBytes", block_bytes)
    expected_fields = {
        '"Bud,x\r\n': ("Bud,x", None),
        '"a,b",x\n   \n': ("a,b", "x"),
        "a,x\r": ("a", "x"),
    }
    lines = list(enumerate([*expected_fields] * 700))
    text = "id,name,last\r\n" + "".join(f"{i},{line}" for i, line in lines)
    (tmp_path / "a.csv").write_bytes(text.encode())
    df = read_csv(spark, str(tmp_path))
    assert sorted(collect_rows(df)) == sorted(
        (str(i), *expected_fields[line]) for i, line in lines
    )
    assert (max_partition_rows(df) < len(lines) / 4) == (block_bytes == 2000)
    assert "Exchange" not in get_executed_plan(df)


def test_multiline_fields_can_span_lines_and_blocks(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "500")
    text = "id,name\r\n" + "\r\n".join(f'{i},"a\n\n""b"",c\n"' for i in range(300))
    (tmp_path / "a.csv").write_bytes(text.encode())
    df = read_csv(spark, str(tmp_path), multiline=True)
    assert collect_rows(df) == [(str(i), 'a\n\n"b",c\n') for i in range(300)]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('a,b\n1,"Bud\n2,y\n', "unclosed quote"),
        ('a,b\n1,"Bud\n2,y\n3,"Al\n', "unclosed quote"),
        ("a,b\r\n1,x\r\n2,y\n3,z\n4,w\n", "mixed line ends"),
        ("a,b\n1,x\r2,y\n", "stray"),
        ("a,b\r\n1,x\r\r\n", "stray"),
    ],
)
def test_multiline_rejects_ambiguous_record_boundaries(
    spark, tmp_path, text, complaint
):
    (tmp_path / "a.csv").write_bytes(text.encode())
    with pytest.raises(InputError, match=f"a.csv has .*{complaint}"):
        read_csv(spark, str(tmp_path), multiline=True)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_unquoted_lines_are_parsed_only_once(spark, tmp_path, monkeypatch, end):
    monkeypatch.setattr(csv_quoting, "_SOUND_LINE", "matches no line")
    (tmp_path / "a.csv").write_bytes(
        end.join(["a,b", "1,x", "", "1,x", ",", "2"]).encode()
    )
    df = read_csv(spark, str(tmp_path), multiline=True)
    assert collect_rows(df) == [("1", "x"), ("1", "x"), (None, None), ("2", None)]


def test_multiline_field_can_contain_carriage_return(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'a,b\n1,"x\ny\rz\n"\n')
    assert collect_rows(read_csv(spark, str(tmp_path), multiline=True)) == [
        ("1", "x\ny\rz\n")
    ]


def test_csv_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,t\n1,0.5,a\n,2,3\n")
    df = read_csv(spark, str(tmp_path), infer_types=True)
    assert df.dtypes == [("n", "int"), ("x", "double"), ("t", "string")]


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("age,tenure\n40,2\n")
    (tmp_path / "b.csv").write_text("tenure,age\n2,40\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_csv_export_is_idempotent(spark, odd_dir, tmp_path):
    files.csv_export(spark, odd_dir, str(tmp_path))
    assert files.csv_export(spark, odd_dir, str(tmp_path)).count() == 240


def test_json_writes_non_finite_floats_as_null(spark, table, tmp_path):
    df = table(zip([math.nan, math.inf, -math.inf, None, 0.5]), "x float")
    write_json_lines(df.coalesce(1), str(tmp_path))
    lines = collect_column(
        read_json_lines(spark, str(tmp_path), df.schema), "json_text"
    )
    assert lines == ['{"x":null}'] * 4 + ['{"x":0.5}']


def test_json_round_trip_matches_source_table(spark, odd_dir, tmp_path):
    customers_df = read_table(spark, odd_dir, "typed_customers")
    files.json_records(spark, odd_dir, str(tmp_path))
    records_df = files.json_records(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        records_df.drop("json_text"), nullify_nans(customers_df, ["balance"])
    )
    for *values, text in records_df.collect():
        assert json.loads(text) == pytest.approx(
            dict(zip(customers_df.columns, values))
        )


def test_split_fields_handles_quoted_and_empty_fields(table):
    expected_fields = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","", c ,': ["a,b", "", " c ", ""],
        '",",x,""': [",", "x", ""],
        '"a\uffffb",\uffff,c': ["a\uffffb", "\uffff", "c"],
        '"say ""hi""",1': ['say "hi"', "1"],
        f'"{"x," * 5000}",1': ["x," * 5000, "1"],
    }
    fields = collect_column(
        table(zip(expected_fields), "line string"), split_fields(F.col("line"))
    )
    assert fields == [*expected_fields.values()]


def test_infers_narrowest_field_type(table):
    expected_types = {
        None: "empty",
        " +7 ": "bigint",
        "-9223372036854775808": "bigint",
        "9223372036854775808": "double",
        "1e3": "double",
        "-Infinity": "double",
        "nan": "string",
        "7\t": "string",
        " ": "string",
        ".": "string",
    }
    type_indices = collect_column(
        table(zip(expected_types), "field string"), infer_type_index(F.col("field"))
    )
    assert [FIELD_TYPES[index] for index in type_indices] == [*expected_types.values()]


def test_line_numbers_are_consecutive_across_partitions(spark, setting, tmp_path):
    lines = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 3000)]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    setting("spark.sql.files.maxPartitionBytes", "2000")
    df = read_lines(spark, str(tmp_path))
    assert sorted(collect_rows(df)) == [
        ("large.csv", line_no, text) for line_no, text in enumerate(lines, 1)
    ]


@pytest.mark.parametrize("job", [files.csv_scan, files.csv_infer_types])
def test_csv_directory_and_lines_table_give_same_result(spark, odd_dir, tmp_path, job):
    file_contents = defaultdict(str)
    for file_name, _, line in sorted(
        read_table(spark, odd_dir, "scoring_lines").collect()
    ):
        file_contents[file_name] += line + "\r\n"
    for file_name, text in file_contents.items():
        (tmp_path / file_name).write_bytes(text.encode())
    assert_same_rows(job(spark, str(tmp_path)), job(spark, odd_dir))


def test_malformed_lines_are_quarantined_with_raw_text(spark, odd_dir, tmp_path):
    loaded_df = files.csv_typed_load(spark, odd_dir, str(tmp_path))
    valid_df = spark.read.parquet(f"{tmp_path}/quarantined=false")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined=true")
    assert valid_df.count() + quarantined_df.count() == loaded_df.count()
    assert valid_df.filter("n_bad_cells > 0").isEmpty()
    source_df = read_table(spark, odd_dir, "scoring_lines")
    assert quarantined_df.select(source_df.columns).subtract(source_df).isEmpty()
