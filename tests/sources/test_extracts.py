import itertools

import pytest

from tallyhouse.sources.extracts import read_extract, write_extract
from tests.awkward_tables import TEXTS
from tests.support import assert_same_rows, collect_rows, settings

SCHEMA = "id int, note string, price decimal(12,4), at timestamp_ntz"


def csv_field(value) -> str:
    text = "" if value is None else str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if value == "" or set(text) & set('",\r\n')
        else text
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("line_breaks", [True, False])
def test_round_trip_preserves_edge_case_values(
    spark, frame, tmp_path, line_end, line_breaks
):
    notes = [
        *TEXTS,
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\n",
        "null",
        "\\N",
        "#x",
        "\t",
        "x" * 100_000,
    ]
    special_chars = '"\\,\r\n\0 a\ufeff'
    notes += [
        "".join(chars)
        for n in range(1, 5)
        for chars in itertools.product(special_chars, repeat=n)
    ]
    notes = [note for note in notes if line_breaks or "\n" not in (note or "")]
    timestamps = [None, "2024-03-10 02:30:00.000001", "9999-12-31 23:59:59.999999"]
    prices = [None, "0", "-0.0001", "99999999.9999"]
    rows = [(n, note, prices[n % 4], timestamps[n % 3]) for n, note in enumerate(notes)]
    original = frame(SCHEMA, [*rows, *rows, (None, None, None, None)])

    if line_end == "\n":
        write_extract(original, str(tmp_path / "extract"))
    else:
        records = [original.columns, *original.collect()]
        lines = [",".join(map(csv_field, record)) + line_end for record in records]
        (tmp_path / "extract").write_bytes("".join(lines).encode())

    loaded = read_extract(spark, str(tmp_path / "extract"), SCHEMA)
    assert loaded.dtypes == original.dtypes
    assert_same_rows(loaded.collect(), original.collect())


def test_crlf_file_preserves_line_breaks_in_quoted_fields(spark, tmp_path):
    (tmp_path / "extract.csv").write_bytes(
        b'id,note\r\n1,"a\r\nb\nc\r"\r\n2,plain\r\n3,\r\n'
    )
    loaded = read_extract(spark, str(tmp_path), "id int, note string")
    assert collect_rows(loaded) == [(1, "a\r\nb\nc\r"), (2, "plain"), (3, None)]


def test_large_file_with_quoted_text_is_split_across_partitions(spark, tmp_path):
    lines = [f'{n},"say ""{n}"", twice"\n' for n in range(5_000)]
    (tmp_path / "extract.csv").write_text("".join(["id,note\n", *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        loaded = read_extract(spark, str(tmp_path), "id int, note string")
        assert loaded.selectExpr("spark_partition_id()").distinct().count() > 4
        assert sorted(collect_rows(loaded)) == [
            (n, f'say "{n}", twice') for n in range(5_000)
        ]


# Synthetic extracts that are deliberately malformed.
@pytest.mark.parametrize(
    "text, complaint",
    [
        ("id,remark,price,at\n1,a,1,2024-01-01\n", "FAILED_READ_FILE"),
        (
            "id,note,price,at\r\n1,a,1,2024-01-01\n2,b,1,2024-01-01\n",
            "FAILED_READ_FILE",
        ),
        ("id,note,price,at\n1,a,1\n", "FAILED_READ_FILE"),
        ("id,note,price,at\n1,a,1,2024-01-01,surplus\n", "FAILED_READ_FILE"),
        ("id,note,price,at\n1.5,a,1,2024-01-01\n", "does not fit id"),
        ("id,note,price,at\n1,a,1.00001,2024-01-01\n", "does not fit price"),
        ("id,note,price,at\n1,a,123456789,2024-01-01\n", "does not fit price"),
        ("id,note,price,at\n1,a,1,2024-01-01T10:00:00+02:00\n", "does not fit at"),
    ],
)
def test_read_fails_when_header_or_value_violates_schema(
    spark, tmp_path, text, complaint
):
    (tmp_path / "extract.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_extract(spark, str(tmp_path), SCHEMA).collect()
