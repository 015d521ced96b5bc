"""Tests for pseudonymisation, using round trips and independent validators. All PII values are synthetic."""

import ipaddress
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, expr, lit

from hearthmark.llm import queries
from hearthmark.llm.pseudonyms import Pseudonymiser, feistel
from hearthmark.llm.stages import SECRET_CONF_KEY
from tests.llm.corpora import collect_by_id, documents
from tests.support import get_physical_plan, read_rows, settings

# Dummy secret for tests.
SECRET = "not a real secret"


def is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", value))]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def is_iban(value: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def get_format_mask(value: str) -> str:
    return re.sub("[a-zà-þ]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


VALUES = {
    "4111111111111111": ("card", is_card),
    "4111 1111 1111 1111": ("card", is_card),
    "3782-822463-10005": ("card", is_card),
    "GB82WEST12345698765432": ("iban", is_iban),
    "DE89 3704 0044 0532 0130 00": ("iban", is_iban),
    "192.0.2.255": ("ip_address", ipaddress.ip_address),
    "123-45-6789": (
        "social_security",
        re.compile(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)").match,
    ),
    "2024-02-29": ("date", datetime.fromisoformat),
    "29.02.2024": ("date", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    "02/29/2024": ("date", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    "+1 (202) 555-0143": ("phone", lambda value: value.startswith("+1 ")),
    "202-555-0143": ("phone", bool),
    "+44 20 7946 0958": ("phone", lambda value: value.startswith("+44 ")),
    "Zoë.Doe7@mail.example.com": ("email", lambda value: value.endswith(".com")),
    "0123456789abcdef" * 2: ("hex_key", lambda value: int(value, 16)),
}
NON_PII_TEXT = (
    "4111111111111112 GB83WEST12345698765432 256.1.1.1 1.02.3.4 1.2.3.4.5 666-12-3456, 2023-02-29,"
    " 1850-01-01, 13/13/2020 x4111111111111111 version 2.0 costs 1.250.000 @home a@b +1 23"
)


def collect_results(spark, texts, **options) -> list:
    result_col = Pseudonymiser(**{"secret": SECRET} | options).outcome(col("text"))
    return [row[0] for row in documents(spark, texts).select(result_col).collect()]


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    results = dict(
        zip(VALUES, collect_results(spark, [f"é😀 ({value})." for value in VALUES]))
    )
    pseudonyms = {value: row.text[4:-2] for value, row in results.items()}
    for value, (pii_type, is_valid) in VALUES.items():
        assert results[value].spans == [
            (pii_type, 4, 4 + len(value), pseudonyms[value])
        ]
        assert (
            pseudonyms[value] != value
            and get_format_mask(pseudonyms[value]) == get_format_mask(value)
            and is_valid(pseudonyms[value])
        )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.findall(r"\d+", pseudonyms["+1 (202) 555-0143"])[1:] == pseudonyms[
        "202-555-0143"
    ].split("-")
    assert (
        len(
            {
                parse_date(pseudonyms[value])
                for value, (pii_type, parse_date) in VALUES.items()
                if pii_type == "date"
            }
        )
        == 1
    )

    assert (
        collect_results(spark, ["2024-02-29T09:30"])[0].text
        == f"{pseudonyms['2024-02-29']}T09:30"
    )

    [combined] = collect_results(spark, [" and ".join(VALUES)])
    assert combined.text == " and ".join(pseudonyms.values())
    assert [combined.text[span.start : span.end] for span in combined.spans] == list(
        pseudonyms.values()
    )
    assert collect_results(spark, [combined.text], inverse=True)[
        0
    ].text == " and ".join(VALUES)
    [rekeyed] = collect_results(
        spark, [" and ".join(VALUES)], secret="another made-up secret"
    )
    assert not {span.replacement for span in rekeyed.spans} & set(pseudonyms.values())


def test_pseudonymises_non_ascii_email_addresses(spark):
    addresses = [
        "Иван.Петров@пример.рф",
        "Σοφία@παράδειγμα.ελ",
        "ščřžěłńśźż@example.com",
    ]
    pseudonyms = [row.text for row in collect_results(spark, addresses)]
    for original, pseudonym in zip(addresses, pseudonyms):
        assert original.split("@")[0] not in pseudonym
        assert [char.isupper() for char in original] == [
            char.isupper() for char in pseudonym
        ]
    assert [
        row.text for row in collect_results(spark, pseudonyms, inverse=True)
    ] == addresses


def test_detects_pii_in_scripts_without_spaces(spark):
    spaced, unspaced = collect_results(
        spark, [" or ".join(VALUES), f"请联系{'或者'.join(VALUES)}です"]
    )
    replacements = [span.replacement for span in spaced.spans]
    assert len(replacements) == len(VALUES)
    assert unspaced.text == f"请联系{'或者'.join(replacements)}です"


def test_day_first_and_month_first_dates_do_not_collide(spark):
    days = [datetime(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    dates = sorted(
        {day.strftime(fmt) for day in days for fmt in ("%d/%m/%Y", "%m/%d/%Y")}
    )
    [row] = collect_results(spark, [" ".join(dates)])
    assert len(set(row.text.split())) == len(row.spans) == len(dates)
    for original, pseudonym in zip(dates, row.text.split()):
        assert (original[:2] > "12") == (pseudonym[:2] > "12")
        assert datetime.strptime(
            pseudonym, "%d/%m/%Y" if original[:2] > "12" else "%m/%d/%Y"
        )
    assert collect_results(spark, [row.text], inverse=True)[0].text.split() == dates


@pytest.mark.parametrize("radices", [(10,), (17, 43), (6, 10, 26)])
def test_feistel_network_permutes_entire_domain(spark, radices):
    digit_cols, domain_size = [], 1
    for radix in radices:
        digit_cols.append(expr(f"int(id DIV {domain_size} % {radix})"))
        domain_size *= radix
    radices_col = array(*map(lit, radices))
    encrypted_df = spark.range(domain_size).select(
        array(*digit_cols).alias("old"),
        feistel("k", array(*digit_cols), radices_col).alias("new"),
    )
    original, encrypted, decrypted = zip(
        *encrypted_df.withColumn(
            "back", feistel("k", col("new"), radices_col, inverse=True)
        ).collect()
    )
    assert sorted(encrypted) == sorted(original) and decrypted == original


def test_handles_edge_case_rows(spark):
    long_text = (
        "word " * 200_000 + "a" * 100_000 + " " + "7" * 100_000 + " 10.0.0.1" * 2000
    )
    docs_df = documents(
        spark, [None, "", NON_PII_TEXT, NON_PII_TEXT, long_text], [0, None, 2, 2, 3]
    )
    *unchanged_rows, long_row = Pseudonymiser(SECRET).rewrite(docs_df).collect()
    assert unchanged_rows == docs_df.collect()[:4]
    assert (
        long_row.text == long_text.replace("10.0.0.1", long_row.text[-8:]) != long_text
    )
    assert Pseudonymiser(SECRET).rewrite(documents(spark, [])).isEmpty()


def test_supplied_documents_round_trip_without_python_udf_or_shuffle(spark, supplied):
    with settings(spark, {SECRET_CONF_KEY: SECRET}):
        pseudonymised_df = queries.pseudonymise_documents(spark, supplied)
    assert not re.search(
        f"Exchange|Python|Arrow|Pandas|{SECRET}", get_physical_plan(pseudonymised_df)
    )
    pseudonymised = collect_by_id(pseudonymised_df)
    restored = collect_by_id(
        Pseudonymiser(SECRET, inverse=True).rewrite(pseudonymised_df)
    )
    for doc in read_rows(supplied, "documents"):
        assert restored[doc["doc_id"]].text == doc["text"]
        for value in re.findall(
            r"\S+@\S+|\(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+", doc["text"]
        ):
            assert value not in pseudonymised[doc["doc_id"]].text
