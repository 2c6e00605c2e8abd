"""Tests for PII detection. All addresses, numbers and handles are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.corpora import (
    edge_case_documents,
    create_documents_df,
    generate_text,
    stored,
)
from tests.support.compare import assert_same_rows, collect_rows
from tickwire.llm import queries
from tickwire.llm.personal_data import (
    DISCOVERED_KIND,
    find_mentions,
    find_personal_data,
)


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
EDGE_CASE_TEXTS = [
    "🙂é a@b.example+c@d.example, x@y@z.example. nobody@localhost",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 00000000000001.2.3.4 99999999999999.1.1.1 10.0.0.1@host.example",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 7 4111111111111111, 4111  111111111111",
    "+1 (555) 010-0199). +1 234 +4111111111119 +1.22.33.44.555",
]


def find_seed_spans(text):
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def random_texts():
    parts = [
        "a",
        "é",
        "🙂",
        "@",
        ".",
        ".",
        " ",
        "-",
        "+",
        "(",
        "1",
        "25",
        "300",
        "b.c",
        "1.2",
        "4111111111111111",
        "\n",
    ]
    return ["".join(random.Random(seed).choices(parts, k=60)) for seed in range(400)]


def documents_with_spans():
    return [
        *enumerate(EDGE_CASE_TEXTS + random_texts(), 20),
        (20, EDGE_CASE_TEXTS[0]),
        (20, EDGE_CASE_TEXTS[1]),
        (None, EDGE_CASE_TEXTS[2]),
    ]


@pytest.mark.parametrize(
    "documents",
    [edge_case_documents() + documents_with_spans(), []],
    ids=["awkward", "empty"],
)
def test_seed_spans_match_reference_rules(spark, documents):
    actual = collect_rows(find_personal_data(create_documents_df(spark, documents)))
    actual = [
        row
        | {"spans": [span for span in row["spans"] if span["kind"] != DISCOVERED_KIND]}
        for row in actual
    ]
    assert_same_rows(
        actual,
        [
            {"doc_id": doc_id, "spans": find_seed_spans(text)}
            for doc_id, text in documents
        ],
    )


@pytest.mark.parametrize(("turns", "second_hand"), [(1, set()), (2, {"ghost_99"})])
def test_discovered_identifiers_bootstrap_new_patterns(spark, turns, second_hand):
    handles = {f"user_{number:02}" for number in range(30)}
    texts = [
        f"Please reach me at person{number}@mail.example today."
        for number in range(600)
    ]
    texts += [
        f"You can reach me at {handle} too. My login: {handle}" for handle in handles
    ]
    texts += [
        f"See version v1.{number}.2-beta or version 10.0.0.{number % 3}"
        for number in range(30)
    ]
    texts += [
        "Their login ghost_99 is new.",
        "Reach me at home.",
        "Mirror build-77",
    ] + ["Mirror 10.1.1.1"] * 50
    actual = find_personal_data(
        create_documents_df(spark, list(enumerate(texts))), turns
    ).collect()
    discovered = {
        texts[row.doc_id][s.start : s.end]
        for row in actual
        for s in row.spans
        if s.kind == DISCOVERED_KIND
    }
    assert discovered == handles | second_hand


def test_accepts_informative_context_despite_unknown_identifiers_and_ignores_common_words(
    spark,
):
    # The addresses, handles and part numbers are synthetic.
    handles = {f"user_{number:03}" for number in range(200)}
    texts = [f"Contact person{number}@mail.example" for number in range(20)]
    texts += [f"Contact {handle}" for handle in handles] + ["Contact user_000"] * 5_000
    texts += [f"The other{number}@mail.example" for number in range(20)] + [
        f"The part-{n}" for n in range(20)
    ]
    texts += [generate_text(seed, 100).replace(" ", " the ") for seed in range(100)]
    actual = find_personal_data(
        create_documents_df(spark, list(enumerate(texts)))
    ).collect()
    discovered = {
        texts[row.doc_id][s.start : s.end]
        for row in actual
        for s in row.spans
        if s.kind == DISCOVERED_KIND
    }
    assert discovered == handles


def test_handles_long_inputs_and_many_matches_without_python_udfs(spark):
    texts = [
        "a" * 300_000 + "@",
        "1 " * 100_000,
        "a@" + "b." * 100_000,
        "+1" + "(" * 300_000,
        "10.0.0.1, " * 20_000,
    ]
    mentions_df = find_mentions(
        create_documents_df(spark, list(enumerate(texts)))
    ).filter("seed")
    assert dict(mentions_df.groupBy("doc_id").count().collect()) == {2: 1, 4: 20_000}
    assert "Python" not in mentions_df._jdf.queryExecution().executedPlan().toString()


def test_query_reports_seed_spans_for_all_documents(spark, data_dirs):
    texts = dict(stored(data_dirs["fleet"]))
    actual = collect_rows(queries.personal_data(spark, data_dirs["fleet"]))
    assert len(actual) == len(texts)
    for row in actual:
        expected_spans = find_seed_spans(texts[row["doc_id"]])
        serialized = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in expected_spans
        )
        assert (
            row["spans"].startswith(serialized)
            and row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span["kind"] == kind for span in expected_spans)
            for kind in RULES
        )
