"""Tests for reading CSV files. The malformed files and unusual file names are synthetic."""

import csv
import datetime
import gzip
import io
import random

import pandas as pd
import pytest
from pyspark.sql.functions import transform

from starloom.errors import DataQualityError, SchemaError
from starloom.functions.text import MISSING_MARKERS
from starloom.sources import exports
from starloom.sources.archive import unpack_files
from starloom.sources.csv_folder import (
    CsvFiles,
    list_file_names,
    read_headers,
    read_lines,
    split_records,
    unquote,
)
from starloom.sources.csv_types import read_with_inferred_schema
from starloom.sources.layouts import WEATHER_HEADERS
from tests.samples import table, write_files
from tests.support import rows_of, settings


def generate_random_csv(seed: int) -> str:
    rng = random.Random(seed)
    fragments = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\n\n",
        '",',
        "\\",
        "x" * 90,
        "line\n" * 70,
    ]
    buffer = io.StringIO()
    for _ in range(60):
        fields = [
            "".join(rng.choices(fragments, k=rng.randrange(4)))
            for _ in range(rng.randrange(5))
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerow(fields)
    return buffer.getvalue() + rng.choice(["", "no,line,end"])


@pytest.mark.parametrize("block_bytes", ["300", "128m"])
def test_records_match_csv_module_regardless_of_input_splits(
    spark, tmp_path, block_bytes
):
    texts = {f"{seed}.csv": generate_random_csv(seed) for seed in range(4)}
    input_dir = write_files(tmp_path, {**texts, "0.csv": "﻿" + texts["0.csv"]})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        records_df = split_records(read_lines(spark, input_dir))
    assert rows_of(
        records_df.select("file_name", "record_no", transform("fields", unquote))
    ) == [
        (name, record_no, fields)
        for name, text in texts.items()
        for record_no, fields in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
    ]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    texts = {
        "b 1+1%41.csv": '\n\nsecond,first\r\n"NA",1\r\n\r\n2,2,\r\n3\r\n',
        "a.csv": f'first,extra\n"{"long," * 20_000}",x',
        "empty.csv": "",
        "header.csv": "first,second",
    }
    input_dir = write_files(tmp_path, texts)
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"second\npacked\n"))
    files = CsvFiles.from_lines(read_lines(spark, input_dir))
    selected_df = (
        files.select({"first": "first", "second": "second"})
        .orderBy("position")
        .drop("position")
    )
    assert list(map(tuple, selected_df.collect())) == [
        ("a.csv", 1, "long," * 20_000, None),
        ("b 1+1%41.csv", 1, "1", None),
        ("b 1+1%41.csv", 3, None, "3"),
        ("c.csv.gz", 1, None, "packed"),
    ]
    assert rows_of(files.malformed()) == [
        ("b 1+1%41.csv", 2, "too_many_fields", "2,2,")
    ]
    files.require(("first", "extra"), "the folder")
    with pytest.raises(SchemaError, match="third"):
        files.require(("first", "third"), "the folder")


@pytest.mark.parametrize("block_bytes", ["40", "128m"])
def test_every_line_after_an_unclosed_quote_is_quarantined(
    spark, tmp_path, block_bytes
):
    trailing_lines = [f"after,{i}" for i in range(50)]
    texts = {
        "stray.csv": 'a,b\n5" nail,1\nfine,2\n',
        "open.csv": 'a,b\n"two\nlines",1\n"never closed,2\n'
        + "\n".join(trailing_lines),
        "header.csv": '"a,b\n1,2\n',
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        files = CsvFiles.from_lines(read_lines(spark, write_files(tmp_path, texts)))
    assert rows_of(files.select({"a": "a"}), "file_name", "a") == [
        ("open.csv", "two\nlines"),
        ("stray.csv", "fine"),
    ]
    assert rows_of(
        files.malformed().where("reason = 'broken_quoting'").drop("reason")
    ) == [
        ("header.csv", 0, '"a,b'),
        ("header.csv", 1, "1,2"),
        *[
            ("open.csv", record_no, text)
            for record_no, text in enumerate(['"never closed,2', *trailing_lines], 2)
        ],
        ("stray.csv", 1, '5" nail,1'),
    ]


def test_same_named_files_keep_their_headers_and_positions_are_contiguous(
    large, tmp_path
):
    write_files(tmp_path / "2019", {"w.csv": "a,b\n1,2\n3,4\n"})
    write_files(tmp_path / "2020", {"w.csv": "b,a\n6,5\n"})
    files = CsvFiles.from_lines(read_lines(large, f"{tmp_path}/*/w.csv"))
    assert rows_of(files.select({"a": "a", "b": "b"})) == [
        ("2019/w.csv", 1, 1, "1", "2"),
        ("2019/w.csv", 2, 2, "3", "4"),
        ("2020/w.csv", 1, 3, "5", "6"),
    ]


@pytest.mark.parametrize("pattern", ["", "/*.csv"])
def test_raises_on_csv_file_that_spark_would_skip(spark, tmp_path, pattern):
    input_dir = write_files(tmp_path, {"a.csv": "a\n1\n", "_SUCCESS": ""})
    assert read_lines(spark, input_dir + pattern).count() == 2
    with pytest.raises(DataQualityError, match="_x.csv"):
        read_lines(spark, write_files(tmp_path, {"_x.csv": "a\n2\n"}) + pattern)


def test_reads_headers_across_input_splits(spark, tmp_path):
    texts = {
        f"{n}.csv": "\n" * 150 * n
        + '"'
        + "long\n" * 90 * n
        + '",'
        + generate_random_csv(n)
        for n in range(4)
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        headers_df = read_headers(read_lines(spark, write_files(tmp_path, texts)))
    first_records = [
        next(filter(None, csv.reader(io.StringIO(text, newline=""))))
        for text in texts.values()
    ]
    assert rows_of(headers_df) == list(zip(texts, first_records))


def test_unpack_preserves_file_names_and_prevents_path_traversal(spark):
    names = [
        "plain.csv",
        "../up.csv",
        "_hidden.csv",
        ".dot",
        "a b+c%20[*]:é.csv",
        "packed.gz",
        "escaped=x.csv",
        "",
    ]
    unpacked_dir = unpack_files(
        table(
            spark,
            "file_name string, csv_text string",
            [(name, f"h\n<{name}>") for name in names],
        )
    )
    lines_df = read_lines(spark, unpacked_dir)
    assert rows_of(list_file_names(lines_df, unpacked_dir)) == [
        (name,) for name in sorted(names)
    ]
    result_df = CsvFiles.from_lines(lines_df).select({"h": "h"})
    assert rows_of(result_df, "file_name", "h") == [
        (name, f"<{name}>") for name in sorted(names)
    ]


def test_types_are_inferred_from_every_value(spark, tmp_path):
    texts = {
        "a.csv": "n,x.y,word,blank\n1,1,1,\n-2,NA,2,NA\n",
        "b.csv": "word,x.y,new\n 3,2.5,7\n",
    }
    result_df = read_with_inferred_schema(
        CsvFiles.from_lines(read_lines(spark, write_files(tmp_path, texts)))
    )
    expected_types = {
        "n": "bigint",
        "x.y": "double",
        "word": "string",
        "blank": "string",
        "new": "bigint",
    }
    assert result_df.dtypes[:5] == list(expected_types.items())
    assert [row[:5] for row in rows_of(result_df)] == [
        (None, 2.5, " 3", None, 7),
        (-2, None, "2", None, None),
        (1, 1.0, "1", None, None),
    ]


def test_header_audit_reports_each_type_of_schema_drift(spark, tmp_path):
    standard = list(WEATHER_HEADERS)
    headers = {
        "fine": standard,
        "swapped": standard[::-1],
        "changed": [*standard[:-1], "weather"],
        "empty": [],
    }
    input_dir = write_files(
        tmp_path,
        {f"{name}.csv": ",".join(columns) for name, columns in headers.items()},
    )
    assert rows_of(exports.audit_weather_headers(spark, input_dir)) == [
        ("changed.csv", 28, ["Weather"], ["weather"], False, False),
        ("empty.csv", 0, sorted(standard), [], False, False),
        ("fine.csv", 28, [], [], False, True),
        ("swapped.csv", 28, [], [], True, False),
    ]


BULK_SCHEMA = "month_start date, mean_temp double, town string"
BULK_FILES = {
    "good.csv": 'any,header\r\n1916-06-01,"-1.5",".."\r\n..,..,..\r\n1916-06-01,2,\r\n1916-06-01,2,"two\r\nlines"',
    "empty.csv": "",
    "header.csv": "a,b,c\n",
    "blank.csv": "a,b,c\n1916-06-01,1,x\n\n",
    "blank_first.csv": "\r\n1916-06-01,1,x\n",
    "blank_only.csv": "\n",
    "date.csv": "a,b,c\n1916-06-01,1,x\n1916-02-30,warm,x\n1916-06-01,1,x,y\n",
    "number.csv": 'a,b,c\n1916-06-01,"..",x\n1916-06-01,,x\n',
    "quote.csv": 'a,b,c\n1916-06-01,1,"x"y\n',
}
