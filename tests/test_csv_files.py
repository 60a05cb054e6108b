"""Tests that CSV values and row order are preserved across input splits. All data is synthetic."""

import csv
import gzip
import itertools

import pytest

from cardrisk.errors import MissingInputError, InputRejectedError
from cardrisk.schema import RAW_TRANSACTIONS
from cardrisk.sources import csv_files
from cardrisk.sources.csv_files import scan_csv, write_csv
from cardrisk.sources.delivery import FILE_NAMES, Delivery
from cardrisk.sources.positions import SPLIT_COL, assign_row_numbers
from tests.support import get_physical_plan, settings, values

SYMBOLS = ["a", " ", '"', ",", "\n", "\r", "\\", "\0", "#", "é"]
CELLS = ["", "NA", "nan", "007", "x\n\n" * 900]
CELLS += [
    "".join(chars) for n in (1, 2, 3) for chars in itertools.product(SYMBOLS, repeat=n)
]
RECORDS = [(cell, str(n), cell) for n, cell in enumerate(CELLS)]
PLAIN_LINES = "plain,line\n" * 300

parametrize_line_endings = pytest.mark.parametrize(
    "line_end", ["\n", "\r\n"], ids=["LF", "CRLF"]
)


@pytest.fixture(params=["whole", "split"])
def reading(request, spark):
    max_partition_bytes = "1000" if request.param == "split" else "128m"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}):
        yield request.param


def read_csv_records(spark, path, **options):
    records_df = assign_row_numbers(scan_csv(spark, str(path), **options), "n").orderBy(
        "n"
    )
    assert values(records_df, "n") == list(range(records_df.count()))
    return values(records_df, *(name for name in records_df.columns if name != "n"))


@parametrize_line_endings
def test_scan_csv_preserves_field_values(spark, tmp_path, reading, line_end):
    path = tmp_path / "one.csv"
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [(" a ", "b\t", "c"), *RECORDS]
        )
    scanned_df = scan_csv(spark, str(path))
    assert scanned_df.columns[:3] == ["a", "b", "c"]
    assert (scanned_df.select(SPLIT_COL).distinct().count() > 10) == (
        reading == "split"
    )
    assert (
        read_csv_records(spark, path)
        == read_csv_records(spark, path, secret=True)
        == RECORDS
    )


def test_write_csv_round_trip(spark, tmp_path, reading):
    df = spark.createDataFrame(
        [*RECORDS, (None, None, None)], "a string, b string, c string"
    )
    write_csv(df, str(tmp_path / "parts"))
    assert read_csv_records(spark, tmp_path / "parts") == [*RECORDS, ("", "", "")]


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    for n in (10, 9, 100):
        (tmp_path / f"part-{n}.csv").write_text(f"a,b\n{n},x\n\n{n},y\n")
    (tmp_path / "part-50.csv").write_text("a,b\n")
    assert read_csv_records(spark, tmp_path) == [
        (n, b) for n in ("9", "10", "100") for b in "xy"
    ]


MALFORMED_FILES_BY_ERROR = {
    "header does not conform": ["a,b\n" + PLAIN_LINES, "b,a\n" + PLAIN_LINES],
    "never closed": ['a,b\n1,"open\n' + PLAIN_LINES],
    "text after a closing quote": [
        'a,b\n1,"open\n' + PLAIN_LINES + '"x,y",2\n' + PLAIN_LINES
    ],
    "surplus cells": ["a,b\n" + PLAIN_LINES + "1,2,\n" + PLAIN_LINES],
}


@parametrize_line_endings
@pytest.mark.parametrize("complaint", MALFORMED_FILES_BY_ERROR)
def test_rejects_malformed_file_at_any_split_size(
    spark, tmp_path, reading, line_end, complaint
):
    for n, text in enumerate(MALFORMED_FILES_BY_ERROR[complaint]):
        (tmp_path / f"{n}.csv").write_text(text, newline=line_end)
    with pytest.raises(InputRejectedError, match=rf"\.csv.*{complaint}"):
        read_csv_records(spark, tmp_path)


def test_rejects_record_exceeding_max_length(spark, tmp_path, reading, monkeypatch):
    (tmp_path / "long.csv").write_text(f'a,b\n1,"{PLAIN_LINES}"\n')
    monkeypatch.setattr(csv_files, "LONGEST_RECORD", len(PLAIN_LINES))
    with pytest.raises(InputRejectedError, match="too long"):
        read_csv_records(spark, tmp_path)


def test_reads_gzip_file_in_full(spark, tmp_path, reading):
    lines = "".join(f"{n},{n * n}\n" for n in range(900))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(f"a,b\n{lines}".encode()))
    assert read_csv_records(spark, tmp_path / "packed.csv.gz")[-1] == ("899", "808201")


@parametrize_line_endings
def test_inner_quotes_are_literal_and_missing_fields_are_empty(
    spark, tmp_path, reading, line_end
):
    path = tmp_path / "stray.csv"
    lines = '5" nails,"x\ny"\nshort\n6",7"\n' + PLAIN_LINES
    path.write_text("a,b\n" + lines * 3, newline=line_end)
    irregular_records = [('5" nails', f"x{line_end}y"), ("short", ""), ('6"', '7"')]
    assert (
        read_csv_records(spark, path)
        == (irregular_records + [("plain", "line")] * 300) * 3
    )


def test_explicit_file_name_overrides_defaults(spark, tmp_path):
    _, second, third = FILE_NAMES[RAW_TRANSACTIONS]
    for name in (third, second, "mine.csv"):
        (tmp_path / name).touch()
    default = Delivery.find(spark, str(tmp_path))
    assert (
        default.transactions.endswith(second)
        and default.users is None
        and default.cards is None
    )
    assert Delivery.find(spark, str(tmp_path), "mine.csv").transactions.endswith(
        "/mine.csv"
    )
    assert Delivery.find(
        spark, "/nowhere", str(tmp_path / third)
    ).transactions.endswith(third)
    with pytest.raises(MissingInputError, match="other.csv"):
        Delivery.find(spark, str(tmp_path), "other.csv")


def test_sparse_multiline_records_do_not_shuffle_single_line_records(spark, tmp_path):
    # One record spans the boundary of the first 10,000 lines, which a task processes as one batch.
    cells = ["x\n\ny" if n in (5, 9_996) else str(n) for n in range(12_000)]
    with open(tmp_path / "lines.csv", "w", newline="") as file:
        csv.writer(file).writerows([cell] for cell in ["cell", *cells])
    scanned_df = scan_csv(spark, str(tmp_path / "lines.csv"))
    single_line_plan = get_physical_plan(scanned_df).partition("FileScan")[0]
    assert (
        "Exchange" not in single_line_plan
        and get_physical_plan(scanned_df).count("FileScan") == 2
    )
    assert sorted(values(assign_row_numbers(scanned_df, "n"), "n", "cell")) == list(
        enumerate(cells)
    )
