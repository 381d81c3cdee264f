"""Tests that CSV exports are ingested without data loss."""

from __future__ import annotations

import csv
from datetime import date
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from dealscope import Models
from dealscope.jobs import ingest, inputs
from dealscope.sources import csv_records
from dealscope.sources.csv_files import read_csv, write_csv
from dealscope.sources.csv_records import CsvFiles
from dealscope.sources.files import Location
from dealscope.sources.inputs import read_table
from dealscope.sources.schemas import SCHEMAS, column_types
from tests.support import (
    assert_results_equal,
    index_rows_by_key,
    get_physical_plan,
    collect_rows,
)

# Synthetic edge cases that a naive CSV parser would corrupt.
TEXTS = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
    "cr\r",
    "\n",
    "a\n\nb",
    'x\n"y",z\n',
    "#hash",
    "é\U0001f600",
    "\t",
    "ID,Note",
    "\nID,Note\n",
    "x" * 50_000,
    "many\nlines" * 5_000,
]


@pytest.fixture(autouse=True, params=["whole", "in splits"])
def reading(request, configure):
    """Run every test twice: reading files whole, and reading them as many input splits."""
    if request.param == "in splits":
        configure(
            {
                "spark.sql.files.openCostInBytes": "1",
                "spark.sql.files.minPartitionNum": "23",
            }
        )
        request.getfixturevalue("scattered")


def export(path, rows, line_ending="\n", encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(
            file, lineterminator=line_ending, quoting=csv.QUOTE_NONNUMERIC
        ).writerows(rows)


@pytest.mark.parametrize(
    ("line_ending", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_ingest_preserves_text(store, tmp_path, line_ending, encoding):
    rows = list(enumerate(TEXTS)) * 2
    export(
        tmp_path / "in" / "Notes.CSV", [("ID", "Note"), *rows], line_ending, encoding
    )
    notes_df = ingest.ingest_csv_folder(str(tmp_path / "in"), store)["notes"]
    assert notes_df.columns == ["id", "note"]
    assert sorted(map(tuple, notes_df.collect())) == sorted(rows)


def read_csv_rows(spark, path, content: str) -> list[tuple]:
    path.write_bytes(content.encode())
    return sorted(map(tuple, read_csv(Location(spark, str(path))).collect()), key=repr)


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (
            'a,b\n1,5" disk\n2,"say ""x"""\n3,8"',
            [("1", '5" disk'), ("2", 'say "x"'), ("3", '8"')],
        ),
        ('a\n5" disk\nx\n\n3" disk\n', [('3" disk',), ('5" disk',), ("x",), (None,)]),
        (
            'a,"b\nc"\r\n1,x\n\r\n2,"y\r\n"\r\n3,z\r\n',
            [("1", "x"), ("2", "y\r\n"), ("3", "z")],
        ),
    ],
    ids=["stray quotes", "one column", "mixed line endings"],
)
def test_only_a_leading_quote_starts_a_quoted_field(spark, tmp_path, content, expected):
    assert read_csv_rows(spark, tmp_path / "t.csv", content) == expected


def test_random_text_is_preserved_across_split_boundaries(spark, tmp_path):
    rng = Random(4)
    rows = [
        tuple("".join(rng.choices('ab" ,\n', k=rng.randint(1, 9))) for _ in "ab")
        for _ in range(3000)
    ]

    def escape_field(text):
        needs_quotes = text.startswith('"') or {",", "\n"} & set(text)
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    content = "".join(
        ",".join(map(escape_field, row)) + rng.choice(["\n", "\r\n"])
        for row in [("a", "b"), *rows]
    )
    assert read_csv_rows(spark, tmp_path / "t.csv", content) == sorted(rows, key=repr)


def test_large_file_is_parsed_in_parallel_without_a_shuffle(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    export(
        tmp_path / "t.csv",
        [("id", "note"), *((row_id, "two\nlines") for row_id in range(2000))],
    )
    scanned_df = CsvFiles.scan(Location(spark, str(tmp_path / "t.csv"))).pieces()
    num_splits = scanned_df.rdd.getNumPartitions()
    assert (
        num_splits > 10
        and 0 < scanned_df.filter("fragment IS NOT NULL").count() <= 2 * num_splits
    )
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_unterminated_quote_or_oversized_record_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 500)
    with pytest.raises(ValueError, match="never closed"):
        read_csv_rows(spark, tmp_path / "open.csv", 'a\n"x\n' + "y\n" * 10)
    with pytest.raises((Py4JJavaError, PySparkException), match="too long"):
        read_csv_rows(spark, tmp_path / "long.csv", 'a\n"x\n' + "y\n" * 1000 + '"\n')


def test_declared_strings_are_preserved_and_declared_integers_are_rounded(
    store, tmp_path
):
    account = dict.fromkeys(column_types("crm_accounts"), "") | {
        "account_id": "1.5",
        "account_tier": "2.5",
    }
    export(tmp_path / "in" / "crm_accounts.csv", [account, account.values()])
    assert (
        dict(
            ingest.ingest_csv_folder(str(tmp_path / "in"), store)["crm_accounts"].dtypes
        )["account_id"]
        == "string"
    )
    assert inputs.open_models(store).stg_accounts.select(
        "account_id", "account_tier"
    ).collect() == [("1.5", 3)]


def test_types_are_inferred_only_when_cast_is_lossless(store, tmp_path):
    columns = {
        "count": (["1", "-20", ""], "bigint"),
        "amount": (["1", "2.5", "1.0E7"], "double"),
        "flag": (["true", "False", ""], "boolean"),
        "day": (["2024-02-29", "", "2024-01-01"], "date"),
        "moment": (["2024-02-29 10:00:00.5", "", ""], "timestamp_ntz"),
        "code": (["007", "1", "2"], "string"),
        "version": (["1.10", "1.1", ""], "string"),
        "part": (["1E5", "2", ""], "string"),
        "padded day": (["2024-02-29", " 2024-01-01", ""], "string"),
        "no.day": (["2023-02-29", "", ""], "string"),
        "long": (["12345678901234567890123", "1", ""], "string"),
        "blank": (["", "", ""], "string"),
    }
    export(
        tmp_path / "in" / "t.csv",
        [list(columns), *zip(*(values for values, _ in columns.values()))],
    )
    tables = ingest.ingest_csv_folder(str(tmp_path / "in"), store)
    assert dict(tables["t"].dtypes) == {
        name: dtype for name, (_, dtype) in columns.items()
    }
    assert {row["day"] for row in collect_rows(tables["t"])} == {
        date(2024, 2, 29),
        date(2024, 1, 1),
        None,
    }
    profile = index_rows_by_key(ingest.profile_columns(tables), "column_name")
    for name, expected in {
        "count": (3, 2, None),
        "code": (3, 3, 5),
        "blank": (3, 0, 0),
    }.items():
        assert (
            profile[name]["row_count"],
            profile[name]["filled_count"],
            profile[name]["text_length"],
        ) == expected


def test_ingest_ignores_non_csv_files_and_is_idempotent(store, tmp_path):
    export(tmp_path / "in" / "parts.csv" / "1.csv", [["ID"], [1]])
    export(tmp_path / "in" / "parts.csv" / "2.csv", [["id"], [2]], "\r\n")
    export(tmp_path / "in" / "header_only.csv", [["ID"]])
    (tmp_path / "in" / "readme.txt").write_text("not a table")
    for _ in range(2):
        assert set(ingest.ingest_csv_folder(str(tmp_path / "in"), store)) == {
            "parts",
            "header_only",
        }
    assert [
        store.table("bronze", name).read().count() for name in ("parts", "header_only")
    ] == [2, 0]


def test_malformed_export_fails_without_committing(store, tmp_path):
    export(tmp_path / "in" / "t.csv", [["A", "B"], [1, 2], [1, 2, 3]])
    with pytest.raises((Py4JJavaError, PySparkException)):
        ingest.ingest_csv_folder(str(tmp_path / "in"), store)
    assert not store.table("bronze", "t").exists()
    with pytest.raises(FileNotFoundError):
        ingest.ingest_csv_folder(str(tmp_path / "nowhere"), store)


@pytest.mark.parametrize("table", ["ml_predictions", "crm_activities"])
def test_typed_round_trip_distinguishes_empty_string_from_null(
    spark, awkward, tmp_path, table
):
    source_df = read_table(spark, awkward, table)
    output_dir = Location(spark, str(tmp_path / "out"))
    write_csv(source_df, output_dir)
    assert_results_equal(read_csv(output_dir, SCHEMAS[table]), source_df)


def test_staging_from_bronze_matches_staging_from_source(spark, small, store, tmp_path):
    export_dir = Location(spark, str(tmp_path / "in"))
    write_csv(
        read_table(spark, small, "crm_opportunities"),
        export_dir / "crm_opportunities.csv",
    )
    ingest.ingest_csv_folder(export_dir.uri, store)
    assert_results_equal(
        inputs.open_models(store).stg_opportunities,
        Models.open(spark, small).stg_opportunities,
    )
