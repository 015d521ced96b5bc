"""CSV parsing, checked against Python's csv module. Malformed inputs defined here are synthetic."""

import csv
import io
import random

from hearthmark.queries.cleaning import broken_csv_records, ingest_listing_csv
from hearthmark.schema import RAW_TEXT_COLUMNS
from hearthmark.sources import csv_exports
from tests.support import read_rows, settings

END_MARKER = "end of the text"


def read_with_python(file_id: int, text: str | None) -> tuple[set, set]:
    """Return valid rows and malformed record keys. An unclosed quote consumes the end marker."""
    marked_text = f"{(text or '').removeprefix(chr(0xFEFF))}\n{END_MARKER}"
    records = [
        record for record in csv.reader(io.StringIO(marked_text, newline="")) if record
    ]
    has_unclosed_quote = records[-1] != [END_MARKER]
    header, *data = records if has_unclosed_quote else records[:-1] or [[]]
    valid, malformed = set(), set()
    for record_no, record in enumerate(data, 1):
        if len(record) != len(header) or (
            has_unclosed_quote and record_no == len(data)
        ):
            malformed.add((file_id, record_no))
        else:
            fields = dict(reversed(list(zip(header, record))))
            valid.add(
                (
                    file_id,
                    record_no,
                    *(fields.get(name) or None for name in RAW_TEXT_COLUMNS),
                )
            )
    return valid, malformed


def split(spark, texts):
    exports_df = spark.createDataFrame(
        list(enumerate(texts)), "file_id long, csv_text string"
    )
    return csv_exports.split_records(exports_df)


def test_supplied_exports_match_python_reader(spark, supplied):
    files = read_rows(supplied, "listing_exports")
    valid, malformed = zip(
        *(read_with_python(file["file_id"], file["csv_text"]) for file in files)
    )
    assert sorted(ingest_listing_csv(spark, supplied).collect()) == sorted(
        set().union(*valid)
    )
    assert {
        row[:2] for row in broken_csv_records(spark, supplied).collect()
    } == set().union(*malformed)


def test_fuzzed_csv_matches_python_reader(spark):
    rng = random.Random(3)
    headers = [
        "heating,exchange\n",
        '﻿"exchange",x,heating\r\n',
        "\n\nheating,heating\n",
        "heating\n",
    ]
    tokens = ['"', '""', ",", ",", "\n", "\r\n", "a", "ş ", "\\", "😀"]
    texts = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=n % 30))
        for n in range(1500)
    ]
    texts += [None, "", "﻿", "heating", '"heating\na']

    records_df = split(spark, texts)
    valid, malformed = (
        set().union(*part)
        for part in zip(*map(read_with_python, range(len(texts)), texts))
    )
    assert len(valid) > 500 and len(malformed) > 500
    assert (
        set(map(tuple, csv_exports.filter_valid_records(records_df).collect())) == valid
    )
    assert {
        row[:2] for row in csv_exports.broken_records(records_df).collect()
    } == malformed


def test_files_read_in_blocks_match_python_reader(spark, tmp_path):
    rng = random.Random(4)
    tokens = ['"', '""', ",", ",", "\n", "\n", "\r\n", "a", "ş "]
    texts = [
        "heating,exchange\n" + "".join(rng.choices(tokens, k=1000)) for _ in range(3)
    ]
    texts += [
        'heating,exchange\nc,"cut off\nd,e\n',
        '\ufeffexchange,x\r\n"' + "long\n\n" * 300 + '",b',
        "",
    ]
    for file_id, text in enumerate(texts, 1):
        (tmp_path / f"{file_id}.csv").write_text(text, encoding="utf-8", newline="")

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        records_df = csv_exports.read_large_csv(spark, str(tmp_path))
    valid, malformed = (
        set().union(*part) for part in zip(*map(read_with_python, range(1, 7), texts))
    )
    assert (
        set(map(tuple, csv_exports.filter_valid_records(records_df).collect())) == valid
    )
    faults = {
        row[:2]: row.fault for row in csv_exports.broken_records(records_df).collect()
    }
    assert set(faults) == malformed and faults[4, 1] == "unclosed_quote"


def test_preserves_long_fields_and_bare_carriage_returns(spark):
    long_text = 'satır "bir",\n' * 50_000
    escaped = long_text.replace('"', '""')
    [row] = split(spark, [f'house_description,heating\n"{escaped}",a\rb\n']).collect()
    assert (row.house_description, row.heating, row.fault) == (long_text, "a\rb", None)
