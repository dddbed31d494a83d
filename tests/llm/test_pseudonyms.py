"""Test PII pseudonymization. All personal data here is synthetic or taken from published example values."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address, IPv6Address
from itertools import product

import pytest
from pyspark.sql import functions as F

from earshot.llm.pii_formats import FIRST_DAY, LAST_DAY
from earshot.llm.pseudonyms import feistel_permute, pseudonymize
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_edge_case_documents,
    generate_text,
)
from tests.support import create_df

KEY = "a key for the tests"


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def passes_iban(number: str) -> bool:
    compact = number.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def make_date_validator(date_format: str):
    return (
        lambda text: FIRST_DAY
        <= datetime.strptime(text, date_format).date()
        <= LAST_DAY
    )


PII_CASES = {
    "4111111111111111": ("card", passes_luhn),
    "5500 0000 0000 0004": ("card", passes_luhn),
    "3782-822463-10005": ("card", passes_luhn),
    "DE89 3704 0044 0532 0130 00": ("iban", passes_iban),
    "GB82WEST12345698765432": ("iban", passes_iban),
    "FR14 2004 1010 0505 0001 3M02 606": ("iban", passes_iban),
    "MT84MALT011000012345MTLCAST001S": ("iban", passes_iban),
    "NO93 8601 1117 947": ("iban", passes_iban),
    "078-05-1120": (
        "ssn",
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    ),
    "203.0.113.77": ("ip", IPv4Address),
    "2000-02-29": ("date", make_date_validator("%Y-%m-%d")),
    "1900/01/01": ("date", make_date_validator("%Y/%m/%d")),
    "31.12.2099": ("date", make_date_validator("%d.%m.%Y")),
    "07/04/1976": ("date", make_date_validator("%m/%d/%Y")),
    "25/12/1984": ("date", make_date_validator("%d/%m/%Y")),
    "07-04-1976": ("date", make_date_validator("%m-%d-%Y")),
    "25-12-1984": ("date", make_date_validator("%d-%m-%Y")),
    "1976.07.04": ("date", make_date_validator("%Y.%m.%d")),
    "04-JUL-1976": ("date", make_date_validator("%d-%b-%Y")),
    "202 555-0143": ("phone", bool),
    "(202) 5550143": ("phone", bool),
    "+1 (202) 555-0143": ("phone", lambda text: text.startswith("+1 (")),
    "202.555.0143": ("phone", bool),
    "+44 20 7946 0958": ("phone", lambda text: text.startswith("+44 ")),
    "Jo.Doe+7@mail2.example.com": ("email", lambda text: text.endswith(".com")),
}


def get_format_mask(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


def pseudonymize_texts(spark, texts: list[str], key: str = KEY) -> list[str]:
    result_df = pseudonymize(create_documents_df(spark, enumerate(texts)), key)
    return [row.text for row in sorted(result_df.select("doc_id", "text").collect())]


def test_pseudonyms_are_valid_and_preserve_format(spark):
    documents = [
        (doc_id, f"Près de «{value}», puis {value}.")
        for doc_id, value in enumerate(PII_CASES)
    ]
    rows = sorted(
        pseudonymize(create_documents_df(spark, documents), KEY)
        .select("doc_id", "text", "pseudonyms")
        .collect()
    )
    for (value, (kind, is_valid)), (_, original), (_, pseudonymized, entries) in zip(
        PII_CASES.items(), documents, rows, strict=True
    ):
        assert [entry.kind for entry in entries] == [kind, kind], value
        pseudonym = entries[0].value
        assert (
            pseudonym != value
            and get_format_mask(pseudonym) == get_format_mask(value)
            and is_valid(pseudonym)
        )
        assert pseudonymized == original.replace(value, pseudonym)


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    cases = [
        ("4111111111111111", "4111-1111-1111-1111", lambda text: text.replace("-", "")),
        (
            "+1 (202) 555-0143",
            "202-555-0143",
            lambda text: re.sub(r"\D", "", text)[-10:],
        ),
        ("1984-12-25", "25.12.1984", lambda text: sorted(re.findall(r"\d+", text))),
        ("jo@example.org", "JO@EXAMPLE.ORG", str.lower),
    ]
    texts = [text for first, second, _ in cases for text in (first, second)]
    results = pseudonymize_texts(spark, texts)
    for (*_, normalize), first, second in zip(cases, results[::2], results[1::2]):
        assert normalize(first) == normalize(second)
    assert not set(results) & set(pseudonymize_texts(spark, texts, "another key"))


def test_date_pseudonyms_are_consistent_across_formats(spark):
    def format_date_variants(day: date) -> list[str]:
        suffix = (
            "th"
            if day.day in (11, 12, 13)
            else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
        )
        month_name_variants = (
            f"{day:%B} {day.day}, {day.year}",
            f"{day.day}{suffix} {day:%B %Y}",
            f"{day:%b}. {day.day} {day.year}",
        )
        return [
            str(day),
            *month_name_variants,
            f"{day.month}/{day.day}/{day.year}",
            f"{day.day}.{day.month}.{day.year}",
        ]

    days = [date(1976, 1, 1) + timedelta(offset) for offset in range(0, 270, 2)]
    results = pseudonymize_texts(
        spark,
        ["; ".join(format_date_variants(day)) for day in days]
        + ["1976-05-04; 04-May-1976"],
    )
    *pseudonyms, hyphenated = (text.split("; ") for text in results)
    assert all(
        variants == format_date_variants(date.fromisoformat(variants[0]))
        for variants in pseudonyms
    )
    assert all(
        variants[0] != str(day) for variants, day in zip(pseudonyms, days, strict=True)
    )
    assert hyphenated[1] == f"{date.fromisoformat(hyphenated[0]):%d-%b-%Y}"


def test_preserves_month_name_case(spark):
    variants = [
        "1976-09-04",
        "SEPTEMBER 4, 1976",
        "september 4 1976",
        "Sept. 4, 1976",
        "4 of September 1976",
    ]
    iso_date, *month_name_variants, uppercase_ordinal, ordinal = pseudonymize_texts(
        spark, [*variants, "4TH OF SEPTEMBER 1976", "4th of September 1976"]
    )
    day = date.fromisoformat(iso_date)
    assert iso_date != variants[0] and month_name_variants == [
        f"{day:%B} {day.day}, {day.year}".upper(),
        f"{day:%B} {day.day} {day.year}".lower(),
        f"{day:%b}. {day.day}, {day.year}",
        f"{day.day} of {day:%B %Y}",
    ]
    assert uppercase_ordinal == ordinal.upper() and re.fullmatch(
        f"{day.day}(st|nd|rd|th) of {day:%B %Y}", ordinal
    )


def test_detects_pii_adjacent_to_other_numbers(spark):
    templates = {
        "BE68 5390 0754 7034": "{} 2024",
        "ES91 2100 0418 4502 0005 1332": "{} 500 EUR",
        "4111 1111 1111 1111": "AB12 {}",
        "5500 0000 0000 0004": "May 5 {}",
        "202-555-0143": "{}x12",
    }
    results = pseudonymize_texts(
        spark,
        [
            text
            for value, template in templates.items()
            for text in (value, template.format(value))
        ],
    )
    for (value, template), standalone, embedded in zip(
        templates.items(), results[::2], results[1::2], strict=True
    ):
        assert standalone != value and embedded == template.format(standalone)


def test_distinct_emails_get_distinct_pseudonyms_across_unicode_scripts(spark):
    addresses = [
        f"jos{letter}@example.org"
        for letter in "abcdefghijklmnopqrstuvwxyzàéñöøßłλωжёաა"
    ]
    *results, lowercase, uppercase = pseudonymize_texts(
        spark, [*addresses, "иван@пример.рф", "ИВАН@ПРИМЕР.РФ"]
    )
    assert len(set(results) - set(addresses)) == len(addresses)
    assert (
        re.fullmatch(r"(?!иван)[а-я]{4}@[а-я]{6}\.рф", lowercase)
        and uppercase == lowercase.upper()
    )


def test_detects_card_numbers_among_other_digit_groups(spark):
    cards = "4111 1111 1111 1111", "5500-0000-0000-0004"
    templates = (
        "{0}",
        "{1}",
        "in 2024 {0}.",
        "{0} 2024",
        "0001 0002 {0} {1} 0003",
        "{0} {0}x",
        "1999 " * 20_000 + "{1}",
    )
    results = pseudonymize_texts(
        spark, [template.format(*cards) for template in templates]
    )
    expected = [
        template.replace("{0}x", f"{cards[0]}x").format(*results[:2])
        for template in templates
    ]
    assert results == expected and not set(cards) & set(results)
    card_with_date, date_pseudonym = pseudonymize_texts(
        spark, [f"2024 {cards[0]} 2020-01-31", "2020-01-31"]
    )
    assert card_with_date == f"2024 {results[0]} {date_pseudonym}"


def test_ipv6_pseudonyms_remain_public_and_preserve_format(spark):
    addresses = [
        "2001:db8:85a3:8d3:1319:8a2e:370:7348",
        "2001:db8::ff00:42",
        "2001:DB8::FF00:42",
    ]
    results = pseudonymize_texts(spark, addresses)
    for original, pseudonym in zip(addresses, results, strict=True):
        assert IPv6Address(pseudonym) != IPv6Address(original) and pseudonym.startswith(
            "2"
        )
        assert list(map(len, pseudonym.split(":"))) == list(
            map(len, original.split(":"))
        )
    assert results[2] == results[1].upper()


def test_feistel_network_is_a_permutation(spark):
    arrays = [list(symbols) for symbols in product(range(3), range(10), range(7))]
    symbols_df = create_df(
        spark, [(symbols,) for symbols in arrays], "symbols array<int>"
    )
    permuted = [
        row[0]
        for row in symbols_df.select(
            feistel_permute(F.col("symbols"), F.lit([3, 10, 7]), F.lit(KEY))
        ).collect()
    ]
    assert sorted(permuted) == arrays
    assert sum(before == after for before, after in zip(arrays, permuted)) < 10


def test_distinct_dates_get_distinct_pseudonyms(spark):
    days = [str(date(1999, 1, 1) + timedelta(offset)) for offset in range(800)]
    (text,) = pseudonymize_texts(spark, [" ".join(days)])
    assert len({date.fromisoformat(day) for day in text.split()}) == len(days)


def test_detects_adjacent_pii_values_at_end_of_long_text(spark):
    values = [
        "+1 (202) 555-0143",
        "203.0.113.77",
        "4111111111111111",
        "rené.é@example.fr",
        "2020-01-31T10:00",
    ]
    prefix = generate_text(0, 50_000)
    (text,) = pseudonymize_texts(
        spark, [f"{prefix} {' '.join(values)} 卡号4111111111111111邮箱{values[3]}谢谢"]
    )
    assert text.startswith(prefix) and re.search(
        r"T10:00 卡号\d{16}邮箱[a-z]{3}[à-ö]\.[à-ö]@[a-z]{7}\.fr谢谢$", text
    )
    assert not any(value in text for value in values)


def test_non_pii_text_is_unchanged(spark):
    near_misses = [
        *(
            "4111111111111112",
            "2023-02-29",
            "1899-12-31",
            "31.04.2020",
            "666-12-3456",
            "078-00-1120",
            "256.1.1.1",
        ),
        *(
            "1.2.3.4.5",
            "Version 2.0.",
            "DE00 3704 0044 0532 0130 00",
            "ab4111111111111111",
            "@handle",
            "1700000000000",
        ),
        *(
            "February 30, 2020",
            "May 2020",
            "0/5/2020",
            "2020:10:30",
            "2001:1:2:3:4::5:6:7",
            "std::cafe",
        ),
        " ".join(map(str, range(1950, 2030))),
    ]
    documents = [*generate_edge_case_documents(), *enumerate(near_misses, 3000)]
    docs = create_documents_df(spark, documents)
    result_df = pseudonymize(docs, KEY)
    assert result_df.columns == docs.columns
    assert sort_rows(result_df.select("doc_id", "text", "pseudonyms")) == sort_rows(
        (*row, []) for row in documents
    )


def test_plan_has_no_python_udf_shuffle_or_secret_key(spark, capsys):
    pseudonymize(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"), KEY
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Exchange", plan) and KEY not in plan


def test_handles_empty_input_and_rejects_empty_key(spark):
    assert pseudonymize(create_documents_df(spark, []), KEY).isEmpty()
    with pytest.raises(ValueError):
        pseudonymize(create_documents_df(spark, []), "")
