"""Tests for PII detection and surrogates. All names, addresses, numbers and secrets are fake."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    to_arrow_table,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows
from ticketlake.llm.entities import (
    GIVEN_NAMES,
    find_mentions,
    iban_remainder,
    luhn_remainder,
    may_have_mentions,
)
from ticketlake.llm.pii import assign_surrogates, replace_personal_data
from ticketlake.llm.surrogates import generate_surrogate, format_surrogate

SURROGATE_KEY = b"a key for the tests"


def _replace_with_surrogates(text: str, attempt: int = 0) -> str:
    for start, end, kind, value in reversed(find_mentions(text)):
        surrogate = format_surrogate(
            kind,
            generate_surrogate(SURROGATE_KEY, kind, value, attempt),
            text[start:end],
        )
        text = text[:start] + surrogate + text[end:]
    return text


def _count_shuffled_text_rows(plan) -> int:
    """Count the rows written by an executed plan's shuffles that include the `text` column."""
    children = plan.children()
    child_row_count = sum(
        _count_shuffled_text_rows(children.apply(i)) for i in range(children.size())
    )
    if plan.nodeName() == "Exchange" and "text" in plan.schema().fieldNames():
        return child_row_count + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_row_count


@pytest.mark.parametrize(
    ("text", "kinds", "shape"),
    [
        (
            "<Jo.Doe42@mail.example.org>",
            "email",
            r"<[A-Z][a-z]\.[A-Z]\w\w\d\d@\w{4}\.\w{7}\.org>",
        ),
        ("почта@пример.рф", "email", r"[а-я]{5}@[а-я]{6}\.рф"),
        ("用户@example.com", "email", r"[一-鿿]{2}@\w{7}\.com"),
        ("+1 (212) 555-0147!!", "phone", r"\+1 \(\d{3}\) \d{3}-\d{4}!!"),
        ("+33 6 39 98 12 34", "phone", r"\+33 \d( \d\d){4}"),
        ("+12125550147", "phone", r"\+1\d{10}"),
        ("4111-1111-1111-1111", "card", r"4\d{3}(-\d{4}){3}"),
        ("DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
        ("078-05-1120", "ssn", r"\d{3}-\d\d-\d{4}"),
        ("at 192.0.2.17.", "ipv4", r"at [12]\d\d\.\d\.\d\.\d\d\."),
        (
            "2001:db8::8a2e:370",
            "ipv6",
            r"[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}",
        ),
        ('TOKEN = "9233A8ECF7C5B09F"', "secret", r'TOKEN = "[0-9A-F]{16}"'),
        ("password: Winter2031x", "secret", r"password: [A-Z][a-z]{5}\d{4}[a-z]"),
        (
            "Mrs. Jane Q. Doe",
            "female_name family_name",
            r"Mrs\. [A-Z][a-z]+ Q\. [A-Z][a-z]+",
        ),
        (
            "HERR TORBEN KUHL",
            "male_name family_name",
            r"HERR [A-Z]+(N|RIO|MUND|S) [A-Z]+",
        ),
        (
            "Анна Петрова",
            "female_name family_name",
            r"[А-Я][а-я]+[ая] [А-Я][а-я]+(ва|на|ая)",
        ),
        (
            "Иван Петров",
            "male_name family_name",
            r"[А-Я][а-я]+[^ая] [А-Я][а-я]+(в|н|ий)",
        ),
    ],
)
def test_surrogate_preserves_kind_script_and_format(text, kinds, shape):
    assert [mention.kind for mention in find_mentions(text)] == kinds.split()
    surrogates = {_replace_with_surrogates(text, attempt) for attempt in range(8)}
    assert len(surrogates - {text}) == 8
    assert all(re.fullmatch(shape, surrogate) for surrogate in surrogates)


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 2.0.",
        "On 2025-03-30 at 10:11:12, release 1.2.3.4.5 cost 1 234 567.89 or 3.1415926535897932.",
        "300.1.1.1 is no address, nor is std::vector or a@b",
        "The token: unknown, as the password: remembered. Maria Maria Maria. Paul. Then",
    ],
)
def test_ordinary_text_has_no_mentions(text):
    assert find_mentions(text) == []


@pytest.mark.parametrize(
    "text",
    [
        *("jo@example.org", "почта@пример.рф", "192.0.2.17", "2001:DB8::8a2e:370"),
        *("DE89 3704 0044 0532 0130 00", "078-05-1120"),
        *("4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"),
        *(
            "(212) 555-0147",
            "+12125550147",
            "+33 6 39 98 12 34",
            "06.39.98.12.34",
            "030/2312 5123",
        ),
        *(f"AKIA{'X' * 16}", f"ghp_{'x' * 30}", f"sk_test_{'x' * 20}"),
        *(
            'TOKEN = "abcdefgh"',
            "«pwd»\n: Winter2031x",
            "APİ_KEY=abcdefg1",
            "paſſword=abcdefg1",
        ),
        *(
            "Mrs. Jane Q. Doe",
            "Dr Émile",
            "SEÑORA RUIZ",
            "Анна Петрова",
            "ΝΊΚΟΣ ΠΑΠΠΆΣ",
        ),
        "\N{KELVIN SIGN}laus Kuhl",
    ],
)
def test_prefilter_has_no_false_negatives(text):
    assert find_mentions(text)
    variants = {
        text[:position] + replacement + text[position + num_deleted :]
        for position in range(len(text) + 1)
        for replacement in ["", *" \n.:-_/()'7aZéЖ🙂"]
        for num_deleted in (0, 1)
    }
    texts = pa.array(filter(find_mentions, variants))
    assert all(may_have_mentions(texts).to_pylist())


def test_prefilter_ignores_dates_prices_and_capitalized_words():
    texts = [
        "",
        "On 2025-03-30 at 10:11, New York sold 1,234 @ $56.78. Note: something else.",
    ]
    assert may_have_mentions(pa.array(texts)).to_pylist() == [False, False]


def test_surrogates_have_valid_check_digits_and_preserve_gender_of_known_names():
    for attempt in range(8):
        assert (
            luhn_remainder(
                generate_surrogate(SURROGATE_KEY, "card", "4111111111111111", attempt)
            )
            == 0
        )
        assert (
            iban_remainder(
                generate_surrogate(
                    SURROGATE_KEY, "iban", "de89370400440532013000", attempt
                )
            )
            == 1
        )
    for (_, gender), names in GIVEN_NAMES.items():
        assert {
            generate_surrogate(SURROGATE_KEY, f"{gender}_name", name, 0)
            for name in names
        } <= set(names)


def test_entity_gets_same_surrogate_across_formats_and_documents(spark):
    texts = {
        1: "🙂 Jane Doe wrote to jo@example.org. Call +1 (212) 555-0147, said Doe.",
        2: "MRS. DOE: JO@EXAMPLE.ORG, 212.555.0147",
        3: "Nothing personal.",
        4: None,
    }
    rows_by_id = collect_by_id(
        replace_personal_data(documents(spark, texts), SURROGATE_KEY),
        "text",
        "entities",
    )
    (_, surname, email, phone, repeated_surname), (
        upper_surname,
        upper_email,
        dotted_phone,
    ) = (
        [text[entity.start : entity.end] for entity in entities]
        for text, entities in (rows_by_id[1], rows_by_id[2])
    )
    assert surname == repeated_surname == upper_surname.title() != "Doe"
    assert email == upper_email.lower() != "jo@example.org"
    assert re.sub(r"\D", "", phone) == dotted_phone.replace(".", "") != "2125550147"
    assert (rows_by_id[3], rows_by_id[4]) == ((texts[3], []), (None, []))


def test_texts_without_pii_candidates_are_not_shuffled(spark, fixed_plans):
    rows = [
        *((i, generate_text(i, 20)) for i in range(50)),
        (50, "jo@example.org"),
        (51, "192.0.2.17"),
    ]
    result_df = replace_personal_data(
        spark.createDataFrame(to_arrow_table(DOCUMENTS_SCHEMA, rows)), SURROGATE_KEY
    )
    assert len(result_df.collect()) == len(rows)
    assert (
        _count_shuffled_text_rows(result_df._jdf.queryExecution().executedPlan()) == 2
    )


def test_preserves_null_empty_and_duplicate_rows_with_or_without_pii(spark):
    texts = [
        None,
        "",
        "plain",
        "only a time, 10:11:12",
        "to jo@example.org",
        "at 192.0.2.17",
    ]
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in texts]
    docs_df = documents(spark, rows).select(
        F.lit("stale").alias("entities"), "doc_id", "text"
    )
    result_df = replace_personal_data(docs_df, SURROGATE_KEY)
    assert result_df.columns == ["doc_id", "text", "entities"]
    row_counts = Counter(
        (doc_id, text, len(entities)) for doc_id, text, entities in result_df.collect()
    )
    assert row_counts == Counter(
        (
            doc_id,
            text and _replace_with_surrogates(text),
            len(find_mentions(text or "")),
        )
        for doc_id, text in rows
    )


def test_preserves_invalid_utf8_in_texts_without_pii(spark):
    # Synthetic rows with deliberately invalid UTF-8.
    rows = [(1, b"plain \xff\xc3"), (2, b"\xff at 10:11:12")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text binary").coalesce(1)
    result_df = replace_personal_data(
        docs_df.withColumn("text", docs_df.text.cast("string")), SURROGATE_KEY
    )
    assert (
        collect_sorted_rows(result_df.select("doc_id", result_df.text.cast("binary")))
        == rows
    )


def test_surrogates_depend_on_key_and_default_key_is_independent_of_partitioning(spark):
    def collect_replaced_texts(key, partitions=1):
        docs_df = documents(spark, {1: "jo@example.org", 2: "192.0.2.17"}, partitions)
        return collect_sorted_rows(replace_personal_data(docs_df, key), "text")

    assert (
        collect_replaced_texts(None)
        == collect_replaced_texts(None, partitions=2)
        != collect_replaced_texts(SURROGATE_KEY)
    )


def test_colliding_entities_get_unique_surrogates_disjoint_from_real_values(spark):
    entities = [
        ("ipv4", f"{a}.{b}.{c}.1")
        for a in range(1, 9)
        for b in range(9)
        for c in range(9)
    ]
    entities += [("female_name", name) for name in GIVEN_NAMES["LATIN", "female"]]
    initial_surrogates = {
        generate_surrogate(SURROGATE_KEY, *entity, 0) for entity in entities
    }
    assert len(initial_surrogates) < len(entities)

    entities_df = spark.createDataFrame(entities, "kind string, value string").coalesce(
        1
    )
    assignments = collect_sorted_rows(
        assign_surrogates(entities_df, SURROGATE_KEY), "kind", "value", "surrogate"
    )
    assert [row[:2] for row in assignments] == sorted(entities)
    assert len({text for _, *texts in assignments for text in texts}) == 2 * len(
        entities
    )
