"""Test CSV table I/O and ingestion of delivered files. All malformed lines are synthetic."""

import csv
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lendloom.functions.csv_text import MISSING_TOKENS, split_fields
from lendloom.operators.frames import MissingColumnsError
from lendloom.plans.intake import DELIVERED_COLUMNS, ingest_applications
from lendloom.queries import files
from lendloom.sources.csv_tables import MalformedCsvError, read_csv, write_csv
from lendloom.sources.deliveries import infer_file_types, read_delivered_lines
from lendloom.sources.tables import read_table
from tests.support import (
    INF,
    assert_row_contains,
    assert_same_table,
    collect_by_key,
    get_physical_plan,
    values,
)


@pytest.fixture
def delivery(table):
    def make_lines_df(**lines_by_file):
        lines = [
            (name, *line)
            for name, file_lines in lines_by_file.items()
            for line in enumerate(file_lines, 1)
        ]
        rows = [
            (line_id, *line)
            for line_id, line in enumerate(lines)
            if line[2] is not None
        ]
        return table(rows, "line_id bigint, file_name string, line_no int, line string")

    return make_lines_df


def test_round_trip_preserves_strings_and_doubles(spark, table, tmp_path):
    texts = [
        "a\r\nb",
        "\r",
        " padded ",
        '"',
        '""',
        "\\",
        '\\"',
        '","',
        "#",
        "\0",
        "\ufeff𝒳",
        "na",
    ]
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        INF,
        -INF,
        -0.0,
        2e23,
        *[None] * 5,
    ]
    df = table(
        [
            (text, 2**62 + i, number, None)
            for i, (text, number) in enumerate(zip(texts, numbers))
        ],
        "text string, id bigint, number double, blank int",
    )
    write_csv(df, str(tmp_path / "t"))
    assert_same_table(read_csv(spark, str(tmp_path / "t"), dict(df.dtypes)), df)


@pytest.mark.parametrize("index", ["", "Unnamed: 0"])
def test_reader_drops_index_column_and_infers_undeclared_types(spark, tmp_path, index):
    path = tmp_path / "t.csv"
    path.write_text(f"{index},ID,GAPS,WORD,FLAG\n0,1,NA,XNA,1.0\n1,2,5,None,\n")
    df = read_csv(spark, str(path), {"flag": "int"})
    assert dict(df.dtypes) == {
        "id": "bigint",
        "gaps": "double",
        "word": "string",
        "flag": "int",
    }
    assert sorted(df.collect()) == [(1, None, "XNA", 1), (2, 5.0, None, None)]


def test_reader_raises_on_type_or_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,1.5\n")
    with pytest.raises(PySparkException, match="y must be int, not: 1.5"):
        read_csv(spark, str(tmp_path), {"x": "int", "y": "int"}).collect()
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="header does not conform"
    ):
        read_csv(spark, str(tmp_path), {"x": "double", "y": "double"}).collect()


BUREAU_HEADER = "SK_ID_BUREAU,SK_ID_CURR,CREDIT_ACTIVE,AMT_CREDIT_SUM,CREDIT_TYPE\n"


def test_quoted_newline_is_preserved_in_multiline_mode_and_rejected_otherwise(
    spark, tmp_path
):
    (tmp_path / "bureau.csv").write_text(
        f'{BUREAU_HEADER}1,10,"Bad\n\ndebt",5.0,x\n2,10,b,7.0,y\n'
    )
    original_conf = spark.conf.getAll
    df = read_table(spark, str(tmp_path), "bureau")
    assert df.collect() == [(1, 10, "Bad\n\ndebt", 5, "x"), (2, 10, "b", 7, "y")]
    assert spark.conf.getAll == original_conf
    with pytest.raises(MalformedCsvError, match="bureau.csv has an unclosed quote"):
        read_table(spark, str(tmp_path), "bureau", multiline=False)


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "line", ["1,10,a,5,000,car", "1,10,a", '1,10,a,5,"car', '1,10,a,5,"x\n3,10,a,5,"y']
)
def test_malformed_record_raises_despite_column_pruning(
    spark, tmp_path, line, multiline
):
    (tmp_path / "bureau.csv").write_text(f"{BUREAU_HEADER}{line}\n2,10,Closed,7,x\n")
    errors = (Py4JJavaError, PySparkException, MalformedCsvError)
    with pytest.raises(errors, match="MALFORMED|nclosed quote|nescaped quote"):
        read_table(spark, str(tmp_path), "bureau", multiline).select(
            "sk_id_curr"
        ).collect()


@pytest.mark.parametrize("line_end, gap", [("\n", " "), ("\r\n", "\n"), ("\r", "\r\n")])
def test_single_file_is_parsed_in_multiple_partitions(
    spark, tmp_path, many_partitions, line_end, gap
):
    texts = ["plain", f'a "b"{gap}{gap}1,é', f'{gap}"', f"ID,NOTE{gap}ID,NOTE"]
    rows = list(
        enumerate([*texts * 100, f"longer than a split{gap}" * 300, *texts * 100])
    )
    with open(tmp_path / "t.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([("ID", "NOTE"), (), *rows])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = read_csv(spark, str(tmp_path / "t.csv"), {"id": "int", "note": "string"})
        actual = df.selectExpr("*", "spark_partition_id() AS task").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row[:2] for row in actual] == rows
    assert len({row.task for row in actual}) > 4


@pytest.mark.parametrize("block_bytes, most_blocks", [(7, 9001), (10_000, 20)])
def test_multiline_text_is_shuffled_once_in_blocks(
    spark, tmp_path, monkeypatch, block_bytes, most_blocks
):
    monkeypatch.setattr(
        "lendloom.sources.csv_records.BLOCK_BYTES", block_bytes, raising=False
    )
    rows = [(key, f'a\n"{key}"\nb') for key in range(3000)]
    with open(tmp_path / "t.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    df = read_csv(spark, str(tmp_path / "t.csv"), {"id": "int", "note": "string"})
    plan = get_physical_plan(df)
    assert df.collect() == rows
    assert spark.read.parquet(*df.inputFiles()).count() <= most_blocks
    # The second exchange shuffles only the per-block quote counts.
    assert re.findall(r" Exchange (\w+)", plan) == [
        "rangepartitioning",
        "hashpartitioning",
    ]


def test_multiline_files_are_still_validated(spark, tmp_path):
    def read_with_second_file(text):
        (tmp_path / "b.csv").write_text(text)
        return read_csv(spark, str(tmp_path), {"x": "string", "y": "string"})

    (tmp_path / "a.csv").write_text('x,y\n1,"a\nb"\n')
    assert read_with_second_file('\nX,Y\n2,a "b" c').collect() == [
        ("1", "a\nb"),
        ("2", 'a "b" c'),
    ]
    malformed_cases = {
        "y,x\n1,2\n": "header does not conform",
        'x,y\n1,"a\nb",3\n': "MALFORMED",
        "x,y\n1\n": "MALFORMED",
        'x,y\n1,5" disk\n2,3" disk\n': "unescaped quote",
    }
    for text, expected_error in malformed_cases.items():
        with pytest.raises(PySparkException, match=expected_error):
            read_with_second_file(text).count()


def test_preserves_whitespace_value_in_single_column_table(spark, tmp_path):
    (tmp_path / "t.csv").write_text("x\n \na\n")
    assert read_csv(spark, str(tmp_path), {"x": "string"}).collect() == [(" ",), ("a",)]


def test_read_table_resolves_path_applies_schema_and_validates_columns(spark, tmp_path):
    (tmp_path / "Bureau_Balance.csv").write_text("SK_ID_BUREAU,STATUS\n1,0\n")
    (tmp_path / "bureau.csv").write_text("SK_ID_BUREAU\n1\n")
    assert read_table(spark, str(tmp_path), "bureau_balance").collect() == [(1, "0")]
    with pytest.raises(
        MissingColumnsError, match="bureau lacks .* sk_id_curr, credit_active"
    ):
        read_table(spark, str(tmp_path), "bureau")
    with pytest.raises(FileNotFoundError, match="application_test"):
        read_table(spark, str(tmp_path), "application_test")


def test_split_fields_follows_rfc_4180_for_any_line_length(table):
    cases = {
        'a,"b,c","d""e",,""': ["a", "b,c", 'd"e', "", ""],
        ',"""",': ["", '"', ""],
        " a , ": [" a ", " "],
        '"' + 'x""' * 50_000 + '"' + ",y" * 20_000: ['x"' * 50_000] + ["y"] * 20_000,
        '"open': None,
        '"a"b': None,
        'a"b': None,
    }
    lines_df = table(enumerate(cases), "id int, line string")
    fields_df = lines_df.selectExpr("id", f"{split_fields('line')} AS fields")
    assert values(fields_df, "fields", "id") == list(cases.values())


def test_ingestion_quarantines_invalid_lines_and_reconciles_counts(delivery, store):
    lines_df = delivery(
        a=[
            ",AMT_CREDIT,Sk_Id_Curr,NOTE",
            "0,1e3,+7,hi",
            "",
            "1,inf,8",
            "2,lots,9",
            "3,1,2,3,4",
        ],
        b=["sk_id_curr,code_gender", '10,"XNA"', f"{2**63},F", "NA,F", '11,"F'],
        headless=[None, "12,F"],
    )
    accepted = collect_by_key(ingest_applications(lines_df, store), "sk_id_curr")

    assert set(accepted) == {7, 8, 10}
    assert_row_contains(accepted[7], amt_credit=1000, amt_annuity=None)
    assert accepted[8]["amt_credit"] is accepted[10]["code_gender"] is None
    assert values(store.read_table("quarantine"), "reason", "line_id") == [
        "amt_credit is not a number",
        "more fields than the header",
        "sk_id_curr is not an integer",
        "sk_id_curr is not an integer",
        "broken quoting",
        "file has no header",
    ]
    expected_counts = {
        "delivered": 12,
        "header": 2,
        "empty": 1,
        "accepted": 3,
        "rejected": 6,
    }
    assert store.read_json("line_counts") == expected_counts


def test_types_are_inferred_from_well_formed_lines_only(delivery):
    lines_df = delivery(
        a=[",big,word,short", f"1,{2**63},1, 2", "-2,-inf,1x", "", "x,x,x,x,x", '"x'],
        bare=["only"],
        headless=[None, "1"],
    )
    assert sorted(infer_file_types(lines_df).collect()) == [
        ("a", 0, "Unnamed: 0", "bigint", 2, 0),
        ("a", 1, "big", "double", 2, 0),
        ("a", 2, "word", "string", 2, 0),
        ("a", 3, "short", "string", 1, 1),
        ("bare", 0, "only", "double", 0, 0),
    ]


def test_line_numbers_are_sequential_across_file_splits(
    spark, tmp_path, many_partitions
):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("".join(f"{n}\n" for n in range(1, 3001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = read_delivered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({row.line_id for row in lines}) == 6000
    assert all(row.line == str(row.line_no) for row in lines)


@pytest.fixture(scope="module")
def parsed_locally(small_folder):
    """Parse well-formed lines with stdlib ``csv`` into (file name, line ID, header, padded fields)."""
    headers, parsed = {}, []
    lines = pq.read_table(f"{small_folder}/application_csv.parquet").sort_by("line_no")
    for row in lines.to_pylist():
        try:
            fields = next(csv.reader([row["line"]], strict=True))
        except csv.Error:
            continue
        header = headers.setdefault(row["file_name"], fields)
        if row["line_no"] > 1 and 0 < len(fields) <= len(header):
            fields = [None if field in MISSING_TOKENS else field for field in fields]
            fields += [None] * (len(header) - len(fields))
            parsed.append((row["file_name"], row["line_id"], header, fields))
    return parsed


def infer_field_type(field):
    if re.fullmatch(r"[+-]?\d+", field):
        return "bigint"
    return (
        "double"
        if re.fullmatch(r"[+-]?[\d.]+([eE][+-]?\d+)?|-?inf", field)
        else "string"
    )


def test_ingested_applications_match_reference_parser(
    spark, small_folder, parsed_locally
):
    loaded = collect_by_key(
        files.load_application_files(spark, small_folder), "line_id"
    )
    numeric_columns = [
        name for name, dtype in DELIVERED_COLUMNS.items() if dtype == "double"
    ]
    for _, line_id, header, fields in parsed_locally:
        row = {
            name.lower(): field
            for name, field in zip(header, fields)
            if field is not None
        }
        invalid_columns = [
            name
            for name in numeric_columns
            if infer_field_type(row.get(name, "0")) == "string"
        ]
        if infer_field_type(row.get("sk_id_curr", "")) != "bigint" or invalid_columns:
            continue
        row |= {
            name: float(row[name])
            for name in ["sk_id_curr", *numeric_columns]
            if name in row
        }
        nulled_columns = [
            name for name in numeric_columns if math.isinf(row.get(name, 0))
        ]
        nulled_columns += ["days_employed"] * (row.get("days_employed", 0) > 30000)
        nulled_columns += ["code_gender"] * (row.get("code_gender") == "XNA")
        expected = {name: row.get(name) for name in ["sk_id_curr", *DELIVERED_COLUMNS]}
        assert_row_contains(
            loaded.pop(line_id), **expected | dict.fromkeys(nulled_columns)
        )
    assert not loaded


def test_inferred_types_match_reference_parser(spark, small_folder, parsed_locally):
    types_by_column = defaultdict(list)
    for file_name, _, _, fields in parsed_locally:
        for position, field in enumerate(fields):
            types_by_column[file_name, position].append(
                field and infer_field_type(field)
            )
    inferred = files.infer_csv_types(spark, small_folder).collect()
    assert len(inferred) == len(types_by_column)
    for row in inferred:
        dtypes = types_by_column[row.file_name, row.position]
        expected_type = (
            "string"
            if "string" in dtypes
            else "bigint" if set(dtypes) == {"bigint"} else "double"
        )
        assert row[3:] == (
            expected_type,
            len(dtypes) - dtypes.count(None),
            dtypes.count(None),
        )
