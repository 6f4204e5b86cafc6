"""Tests for PII detection against reference regexes, and term redaction against reference counts.

All names, addresses and numbers in this module are synthetic.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from pairwell.llm.jobs import personal_data_report
from pairwell.llm.pii import IDENTIFIERS, Identifier, Policy, sanitise
from tests.comparing import assert_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    write_input_tables,
    random_text,
    is_jvm_only,
    read_stored_rows,
    table,
)
from tests.sessions import executed_plans


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialised_spans = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda s: s[1])
    )
    counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS]
    return doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest()


def test_detected_identifiers_match_reference_regexes(spark, tmp_path, small_tables):
    rng = random.Random(1)
    parts = [
        *"..@@+-_ (é😀\n",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.3.4",
        "4111 1111 1111 1111",
    ]
    parts += ["+1 (555) 010-0199", "x@y.z", "000000000000", "99999999999"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4@5.6", "999.1.2.3.4", "00000000000001.2.3.4"]
    docs = [
        *enumerate(texts),
        *EDGE_CASE_DOCS,
        *read_stored_rows(small_tables, "documents", "doc_id", "text"),
    ]
    tables = write_input_tables(tmp_path, documents=table(spark, docs))
    with executed_plans(spark) as plans:
        report_df = personal_data_report(spark, tables)
        assert_rows(report_df.drop("spans"), [reference_report(*doc) for doc in docs])
    assert is_jvm_only(plans)


def test_handles_long_character_runs_and_many_identifiers(spark):
    texts = ["a" * 300_000 + " @", "7" * 300_000, "1-" * 100_000, "a@b" + ".c" * 50_000]
    texts.append("é😀 10.0.0.1\n" * 20_000)
    expected = [*texts[:3], "<EMAIL>", "<REDACTED>😀 <IP>\n" * 20_000]
    docs = [*enumerate(texts), (4, texts[-1])]
    sanitised_df = sanitise(table(spark, docs)).select("doc_id", "text").distinct()
    assert_rows(sanitised_df, list(enumerate(expected)))


@pytest.fixture(scope="module")
def letters():
    """Corpus where two rare terms always co-occur with one email, a third usually does, and the rest are common."""
    texts = [
        "Zebulon the theremin player: zq@example.org, or ask ZEBULON",
        "the theremin player Zebulon is at ZQ@example.org",
        "write to other@example.org or ask the baker",
        "the player is at the door",
        *["write or ask the example org, it is at the end"] * 28,
    ]
    return list(enumerate(texts))


def test_sensitive_terms_are_generalised_or_redacted(spark, letters, any_limits):
    docs_df = table(spark, letters + EDGE_CASE_DOCS)
    sanitised_df = sanitise(docs_df)
    redacted_docs = [
        (0, "<REDACTED> the th* player: <EMAIL>, or ask <REDACTED>"),
        (1, "the th* player <REDACTED> is at <EMAIL>"),
        (2, "write to <EMAIL> or ask the baker"),
    ]
    assert sanitised_df.columns == docs_df.columns
    assert_rows(
        sanitised_df.select("doc_id", "text"),
        redacted_docs + letters[3:] + EDGE_CASE_DOCS,
    )
    spans = [tuple(span[:3]) for span in sanitised_df.where("doc_id = 1").first().spans]
    assert spans == [(4, 12, "term"), (20, 27, "term"), (34, 48, "email")]


@pytest.mark.parametrize(("margin", "stays"), [(0.01, True), (-0.01, False)])
def test_disclosure_threshold_is_fraction_of_entity_information_content(
    spark, letters, margin, stays
):
    disclosure = math.log(32 * 2 / (2 * 3)) / math.log(32 / 2)
    sanitised_df = sanitise(
        table(spark, letters), policy=Policy(max_disclosure=disclosure + margin)
    )
    assert ("player" in sanitised_df.where("doc_id = 0").first().text) == stays


def test_term_is_redacted_regardless_of_distance_to_entity(spark, any_limits):
    body = "and so on " * 500
    texts = [f"Zebulon {body}{suffix} zq@example.org" for suffix in ("and", "so")]
    texts += ["and so on, example org"] * 30
    expected = [
        f"<REDACTED> {body}{suffix} <EMAIL>" for suffix in ("and", "so")
    ] + texts[2:]
    sanitised_df = sanitise(table(spark, list(enumerate(texts))))
    assert_rows(sanitised_df.select("doc_id", "text"), list(enumerate(expected)))


def test_terms_are_redacted_corpus_wide_unless_supported_only_by_duplicates(
    spark, any_limits
):
    body = random_text(random.Random(3), 60)
    texts = [
        "ask Zebulon at 10.0.0.1",
        "10.0.0.1 is for Zebulon",
        "Zebulon is at Quince or Yarrow",
    ]
    texts += [f"Quince {body} 10.0.0.2"] * 3
    texts += [f"Yarrow {body} {word} 10.0.0.3" for word in ("at", "or", "for")]
    texts += [f"{body} ask at is for or"] * 200
    expected = [
        re.sub("[0-9.]+", "<IP>", re.sub(r"[A-Z]\w+", "<REDACTED>", text))
        for text in texts
    ]
    expected[2] = "<REDACTED> is at Quince or Yarrow"
    sanitised_df = sanitise(table(spark, list(enumerate(texts)) + EDGE_CASE_DOCS))
    assert_rows(
        sanitised_df.select("doc_id", "text"),
        list(enumerate(expected)) + EDGE_CASE_DOCS,
    )
    assert [
        tuple(span[:3]) for span in sanitised_df.where("doc_id = 2").first().spans
    ] == [(0, 7, "term")]


def test_term_redaction_matches_python_reference(spark):
    rng, texts = random.Random(2), []
    for _ in range(200):
        words = random_text(rng, rng.randrange(1, 90), vocabulary=400).split()
        if rng.random() < 0.4:
            entity_id = rng.randrange(15)
            related_terms = [
                "qwxyz"[entity_id % 5] + "fgh"[entity_id % 3] + suffix
                for suffix in ("", "ing", "ful")
            ]
            words.insert(
                rng.randrange(len(words)),
                f"{rng.choice(related_terms)} 10.0.0.{entity_id}",
            )
            words.append(rng.choice(related_terms))
        texts.append(" ".join(words))

    def extract_terms(text):
        terms = set(re.findall("[a-z]+", text))
        return terms | {f"{term[:2]}*" for term in terms}

    term_counts = Counter()
    entity_counts = Counter()
    cooccurrence_counts = Counter()
    for text in texts:
        term_counts.update(extract_terms(text))
        if entity_match := re.search("[0-9.]+", text):
            entity_counts[entity_match[0]] += 1
            cooccurrence_counts.update(
                (entity_match[0], term) for term in extract_terms(text)
            )
    sensitive_terms = {
        term
        for (entity, term), count in cooccurrence_counts.items()
        if count >= 2
        and math.log(200 * count / entity_counts[entity] / term_counts[term])
        > 0.83 * math.log(200 / entity_counts[entity])
    }

    def redact_match(match):
        generalised = f"{match[0][:2]}*"
        safe_terms = (
            term
            for term in (match[0], generalised, "<REDACTED>")
            if term not in sensitive_terms
        )
        return "<IP>" if "." in match[0] else next(safe_terms)

    expected = [re.sub("[^ ]+", redact_match, text) for text in texts]
    assert "<REDACTED>" in "".join(expected)
    sanitised_df = sanitise(table(spark, list(enumerate(texts))), policy=Policy(0.83))
    assert_rows(sanitised_df.select("doc_id", "text"), list(enumerate(expected)))


def test_supports_custom_identifiers_and_overlapping_spans(spark):
    docs = [(1, "Has scurvy; call +1 4111 1111 1117.5 or 1.2.3.4@x.org now")]
    sanitised_df = sanitise(
        table(spark, docs), [*IDENTIFIERS, Identifier("illness", r"(?i)\bscurvy\b")]
    )
    assert sanitised_df.first().text == "Has <ILLNESS>; call <PHONE> or <EMAIL> now"


def test_empty_input_returns_no_rows(spark):
    assert not collect_sorted(sanitise(table(spark, [])))
