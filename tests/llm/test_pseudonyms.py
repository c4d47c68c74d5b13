"""Test that pseudonymization is format-preserving, consistent and reversible. All PII and keys are synthetic."""

import random
import re
from datetime import date, datetime, timedelta

from pyspark.sql.functions import array, col, lit

from backshop.llm.feistel import bounded, permute
from backshop.llm.pseudonyms import pseudonymize, restore
from tests.llm.corpus import column, documents
from tests.support import collect_rows

VALID = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "+1 (212) 555-0147": "phone",
    "212-555-0147": "phone",
    "(212) 555 0147": "phone",
    "212 555 0147": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "078-05-1120": "ssn",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "1984/02/29": "date",
    "25/12/1984": "date",
    "DE89370400440532013000": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "Jo.Doe+7@mail.example.com": "email",
    "José.Pérez@example.com": "email",
}
INVALID = "4111111111111112 1983-02-29 1899-12-31 256.1.1.1 1.2.3.4.5 01.2.3.4 666-12-3456 x4111111111111111 a@b 3.14"


def passes_luhn(number):
    digits = [
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(re.findall(r"\d", number)))
    ]
    return sum(digit // 10 + digit % 10 for digit in digits) % 10 == 0


def shape(text):
    return re.sub(
        "[a-z]",
        "a",
        re.sub("[ß-ÿ]", "é", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text))),
    )


def test_feistel_network_permutes_entire_domain(spark):
    numbers = array(
        *(
            bounded(col("id") % size + low, low, size)
            for low, size in [(3, 7), (0, 11), (0, 5)]
        )
    )
    outputs = {
        tuple(output)
        for (output,) in collect_rows(spark.range(385), permute(numbers, lit("key")))
    }
    assert outputs == {
        (a, b, c) for a in range(3, 10) for b in range(11) for c in range(5)
    }


def test_replaces_valid_values_consistently_and_preserves_format(spark):
    df = documents(spark, [*VALID, "😀 See " + ", ".join(VALID) + ".", INVALID, None])
    *pseudonyms, combined, invalid, null = column(
        output_df := pseudonymize(df, "key"), "text"
    )
    mapping = dict(zip(VALID, pseudonyms))
    assert all(
        value != mapping[value] and shape(value) == shape(mapping[value])
        for value in VALID
    )
    assert (combined, invalid, null) == (
        "😀 See " + ", ".join(pseudonyms) + ".",
        INVALID,
        None,
    )
    assert [
        match["kind"] for match in column(output_df, "pseudonyms")[len(VALID)]
    ] == list(VALID.values())

    assert (
        mapping["4111 1111 1111 1111"].replace(" ", "") == mapping["4111111111111111"]
    )
    assert mapping["+1 (212) 555-0147"][-8:] == mapping["212-555-0147"][-8:]
    assert (
        f"{date.fromisoformat(mapping['1984-02-29']):%d.%m.%Y}" == mapping["29.02.1984"]
    )
    assert not set(column(pseudonymize(df, "other key"), "text")) & set(pseudonyms)


def test_pseudonyms_of_random_values_are_valid_unique_and_reversible(spark):
    rng = random.Random(0)

    def make_pii_text():
        card = next(
            number
            for _ in range(999)
            if passes_luhn(number := f"5{rng.randrange(10**15):015d}")
        )
        day = date(1900, 1, 1) + timedelta(rng.randrange(73_049))
        address = ".".join(map(str, rng.randbytes(4)))
        return f"{card} on {day} at {address}"

    texts = [*(make_pii_text() for _ in range(300)), " or ".join(VALID), INVALID]
    output_df = pseudonymize(documents(spark, texts), "key")
    cards, _, days, _, addresses = zip(
        *(text.split() for text in column(output_df, "text")[:300])
    )
    assert (
        all(map(passes_luhn, cards)) and len(set(cards)) == len(set(addresses)) == 300
    )
    assert all(1900 <= date.fromisoformat(day).year < 2100 for day in days)
    assert all(
        int(octet) < 256 for address in addresses for octet in address.split(".")
    )
    assert column(restore(output_df, "key"), "text") == texts


def test_card_detection_among_adjacent_digit_groups_matches_brute_force(spark):
    rng = random.Random(2)
    candidates = (
        " ".join(f"{rng.randrange(low, 7_000):04d}" for low in (3_000, 0, 0, 0))
        for _ in range(200)
    )
    fragments = [
        *filter(passes_luhn, candidates),
        *["2024", "4512", "0007", "6011"] * 4,
    ]
    texts = [
        f"paid in {' '.join(rng.choices(fragments, k=i % 6))} today" for i in range(200)
    ]

    def find_cards(text):
        end = 0
        for match in re.finditer(r"\b(?=((?:2[2-7]|[3-6]\d)\d\d(?: \d{4}){3}))", text):
            if match.start() >= end and passes_luhn(match[1]):
                end = match.end(1)
                yield match.start(), match[1]

    cards = sorted({card for text in texts for _, card in find_cards(text)})
    pseudonymized = column(pseudonymize(documents(spark, cards + texts), "key"), "text")
    for text, actual in zip(texts, pseudonymized[len(cards) :]):
        for start, card in find_cards(text):
            text = (
                text[:start]
                + pseudonymized[cards.index(card)]
                + text[start + len(card) :]
            )
        assert actual == text


def test_date_pseudonyms_are_consistent_with_and_without_zero_padding(spark):
    padded = ["03/04/1984", "25/03/1984", "03.11.1984"]
    df = documents(spark, padded + [re.sub(r"\b0", "", day) for day in padded])
    actual = column(pseudonymize(df, "key"), "text")
    assert actual[3:] == [re.sub(r"\b0", "", day) for day in actual[:3]] and not set(
        actual
    ) & set(padded)


def iban_remainder(number):
    compact = number.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def test_iban_pseudonyms_preserve_country_code_and_pass_checksum(spark):
    rng, ibans = random.Random(1), []
    for country, template in [
        ("BE", " 9999 9999 9999"),
        ("GB", " WEST 9999 9999 9999 99"),
        ("NO", "9" * 11),
    ] * 40:
        account = re.sub("9", lambda _: str(rng.randrange(10)), template)
        ibans.append(
            f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
        )
    texts = [
        *(f"{iban} EUR 12" for iban in ibans),
        ibans[0].replace(" ", ""),
        "DE88370400440532013000",
    ]
    output_df = pseudonymize(documents(spark, texts), "key")
    *actual, compact, invalid = (
        text.removesuffix(" EUR 12") for text in column(output_df, "text")
    )
    assert all(
        a != b and (a[:2], shape(a), 1) == (b[:2], shape(b), iban_remainder(b))
        for a, b in zip(ibans, actual)
    )
    assert (compact, invalid, len(set(actual))) == (
        actual[0].replace(" ", ""),
        texts[-1],
        len(ibans),
    )
    assert column(restore(output_df, "key"), "text") == texts


def test_unambiguous_day_first_dates_remain_unambiguous(spark):
    days = (date(1983, 1, 1) + timedelta(offset) for offset in range(731))
    valid = [f"{day:%d/%m/%Y}" for day in days if day.day > 12]
    invalid = ["31/04/1984", "29/02/1983", "29/02/1900", "13/13/1984", "25/12/2100"]
    output_df = pseudonymize(documents(spark, valid + invalid), "key")
    actual = column(output_df, "text")
    assert all(
        datetime.strptime(text, "%d/%m/%Y").day > 12 for text in actual[: len(valid)]
    )
    assert (
        actual[len(valid) :] == invalid
        and len(set(actual)) == len(actual)
        and sum(map(str.__eq__, valid, actual)) <= 1
    )
    assert column(restore(output_df, "key"), "text") == valid + invalid


def test_plan_has_no_python_udfs_shuffles_or_secret_key(spark, capsys):
    pseudonymize(spark.range(3).selectExpr("string(id) AS text"), "hunter2").explain()
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|hunter2", capsys.readouterr().out
    )
