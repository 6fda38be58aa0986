"""Pseudonyms. Every name, number and date here is made up for the test."""

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address
from random import Random

from pyspark.sql.functions import expr, lit

from linepulse.llm.pii import feistel_permute, pseudonymise, restore
from linepulse.llm.queries import pseudonymised_documents
from tests.llm.support import collect_ordered, make_text_df
from tests.support import explain_plan, collect_rows

KEY = "made up for the test"


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(account):
    return (
        int(
            "".join(
                str(int(symbol, 36))
                for symbol in (account[4:] + account[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def generate_pii_values(rng):
    def fill_digits(template):
        return re.sub("#", lambda _: str(rng.randrange(10)), template)

    card_prefix = fill_digits(
        rng.choice(["4##############", "51## #### #### ###", "37##-######-####"])
    )
    yield "card", next(
        card_prefix + check_digit
        for check_digit in "0123456789"
        if passes_luhn(card_prefix + check_digit)
    )
    iban_template = fill_digits(
        rng.choice(["DE{:02d} #### #### #### #### ##", "GB{:02d}TEST##############"])
    )
    yield "iban", next(filter(passes_mod_97, map(iban_template.format, range(2, 99))))
    yield "phone", fill_digits(
        rng.choice(["+1 (###) 555-####", "###-555-####", "+44 20 #### ####"])
    )
    yield "ssn", f"{rng.choice([1, 665, 667, 899]):03d}-{rng.randint(1, 99):02d}-{rng.randint(1, 9999):04d}"
    yield "ip", str(ip_address(rng.getrandbits(32)))
    yield "email", fill_digits("Some.one+##@example.com")
    yield "date", str(
        date(1900, 1, 1) + timedelta(rng.choice([0, 73048, rng.randrange(73049)]))
    )


VALIDATORS = {
    "card": passes_luhn,
    "iban": passes_mod_97,
    "phone": lambda value: not value.startswith("+")
    or value.startswith(("+1 ", "+44 2")),
    "ssn": lambda value: re.fullmatch(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value
    ),
    "ip": ip_address,
    "email": lambda value: value.endswith("@example.com"),
    "date": lambda value: 1900 <= date.fromisoformat(value).year <= 2099,
}


def test_feistel_network_is_an_invertible_key_dependent_permutation(spark):
    digits = expr("array(int(id % 7), int(id DIV 7 % 10), int(id DIV 70))")
    radices = lit([7, 10, 3])
    permuted_col, other_key_col = (
        feistel_permute(digits, radices, key, lit("kind")) for key in (KEY, "another")
    )
    rows = collect_rows(
        spark.range(210).select(
            digits,
            permuted_col,
            other_key_col,
            feistel_permute(permuted_col, radices, KEY, lit("kind"), -1),
        )
    )
    original, permuted, other_key_permuted, restored = zip(*rows)
    assert sorted(permuted) == sorted(original) and restored == original
    assert (
        sum(a == b or b == c for a, b, c in zip(original, permuted, other_key_permuted))
        < 10
    )


def test_pseudonyms_are_valid_format_preserving_and_reversible(spark):
    rng = Random(17)
    values = [pair for _ in range(60) for pair in generate_pii_values(rng)]
    texts = [f"({value}), or {value}." for _, value in values]
    scrubbed = (
        pseudonymise(make_text_df(spark, texts), KEY)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    for (kind, value), row in zip(values, scrubbed):
        pseudonym = row["pii"][0]["replacement"]
        assert (
            row["pii"] == [{"kind": kind, "replacement": pseudonym}] * 2
            and row["text"] == f"({pseudonym}), or {pseudonym}."
        )
        assert (
            pseudonym != value
            and VALIDATORS[kind](pseudonym)
            and (kind == "ip" or shape(pseudonym) == shape(value))
        )
    assert (
        collect_ordered(
            restore(make_text_df(spark, [row["text"] for row in scrubbed]), KEY), "text"
        )
        == texts
    )


def test_pseudonyms_are_consistent_across_formats_and_in_long_text(spark, long_text):
    texts = [
        "1984-02-29T08:00 4111111111111111 +1 (202) 555-0143",
        "02/29/1984 4111 1111 1111 1111 202.555.0143",
    ]
    scrubbed = pseudonymise(
        make_text_df(spark, [texts[0], f"{long_text} {texts[1]}"]), KEY
    )
    first, second = (
        re.findall(r"\d+", text) for text in collect_ordered(scrubbed, "text")
    )
    assert first == [
        second[2],
        *second[:2],
        "08",
        "00",
        "".join(second[3:7]),
        "1",
        *second[7:],
    ]
    assert not {"1984", "4111111111111111", "0143"} & set(first)


def test_month_name_dates_preserve_format_and_match_numeric_date_pseudonym(spark):
    formats = ["%Y-%m-%d", "%B %d, %Y", "%d %B %Y", "%b %d %Y", "%d %b %Y"]
    days = [date(1984, month, 29) for month in range(1, 13) if month != 5] + [
        date(2001, 3, 4)
    ]
    scrubbed = pseudonymise(
        make_text_df(spark, ["; ".join(map(day.strftime, formats)) for day in days]),
        KEY,
    )
    for day, text, restored in zip(
        days,
        collect_ordered(scrubbed, "text"),
        collect_ordered(restore(scrubbed, KEY), "text"),
    ):
        [pseudonym] = {
            datetime.strptime(*pair).date()
            for pair in zip(text.split("; "), formats, strict=True)
        }
        assert pseudonym != day
        assert restored.startswith(
            day.strftime(f"%Y-%m-%d; %B {day.day}, %Y; {day.day} %B %Y; %b")
        )


def test_iban_match_ends_at_expected_length_and_pseudonym_ignores_spacing(spark):
    texts = ["BE68 5390 0754 7034 EUR 12", "BE68539007547034"]
    spaced, compact = collect_ordered(
        pseudonymise(make_text_df(spark, texts), KEY), "text"
    )
    assert compact != texts[1] and spaced.replace(" ", "") == f"{compact}EUR12"


def test_values_that_fail_validation_are_unchanged(spark):
    text = "4111111111111112, 2023-02-29, 1899-12-31, 2100-01-01, 666-12-3456, 900-12-3456, 123-00-4567, 1.2.3.256, "
    text += "1.2.3.4.5, x4111111111111111, 13/13/2020, version 2.0, 12345, someone@localhost, "
    text += "BE69 5390 0754 7034, BE685390075470341, February 30, 2020, 5 March 1899, 5 Marches 1984, May 2020"
    assert collect_rows(
        pseudonymise(make_text_df(spark, [text]), KEY), "text", "pii"
    ) == [(text, [])]


def test_edge_case_rows_are_unchanged(odd_docs):
    scrubbed = pseudonymise(odd_docs, KEY)
    assert scrubbed.drop("pii").collect() == odd_docs.drop("pii").collect()
    assert collect_rows(scrubbed, "pii") == [[]] * 8
    assert pseudonymise(odd_docs.limit(0), KEY).isEmpty()


def test_query_replaces_all_emails_phones_and_ips_without_python_udfs(
    spark, typical, documents
):
    scrubbed = pseudonymised_documents(spark, typical)
    pii_pattern = r"\S+@\S+|\(\d+\) [\d-]+|(?:\d+\.){3}\d+"
    before, after = (
        re.findall(pii_pattern, "\n".join(collect_ordered(docs, "text")))
        for docs in (documents, scrubbed)
    )
    assert len(before) == len(after) > 0 and not set(before) & set(after)
    assert not any(
        node in explain_plan(scrubbed) for node in ("Python", "Arrow", "Exchange")
    )
