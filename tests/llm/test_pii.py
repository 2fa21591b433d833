import math
import random
from collections import Counter

import pytest

from spotwatt.llm.pii import TERM_KIND, sanitise
from spotwatt.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.documents import (
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

# Synthetic test data; the card number is a well-known test number.
CARD = "4111 1111-1111 1111"
PHONE = "+1 (555) 010-0199"
EMAIL = "ada@example.org"


def test_identifiers_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        CARD,
        PHONE,
        EMAIL,
        "10.0.0.255",
        "1.2.3.256",
        "0001.2.3.4",
        *"@.+-_ 17a\n\U0001f600",
        "b.c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(500)]
    texts += ["a@b.c_d@e.f", f"{'9' * 400}.1.1.1", f"12, {EMAIL} é " * 5_000]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*enumerate(texts), (0, texts[0]), (None, EMAIL), *make_edge_case_rows()],
        )
    )
    rows = sanitise(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        identifier_spans = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != TERM_KIND
        ]
        assert identifier_spans == brute_force.find_identifiers(row.text)
        assert (row.sanitised == row.text) == (not identifier_spans)


def test_long_repetitive_text_does_not_overflow_or_hang(spark):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    rows = (
        sanitise(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    assert [row.sanitised for row in rows] == [*texts[:3], "[EMAIL]"]


def test_disclosing_terms_are_generalised_or_redacted(spark):
    non_pii_texts = [
        f"write to the baker in town {'or call ' * (n % 3)}Smith" for n in range(60)
    ]
    texts = [
        f"write to Quillfeather in Ulmhaven {EMAIL} or Smith",
        f"{EMAIL.upper()} the baker quillfeather",
        f"call +{CARD[:-1]}x or {CARD}@a.b",
        f"Faraway {'the ' * 40}{PHONE}",
        *non_pii_texts,
    ]
    docs = documents(spark, list(enumerate(texts)))
    taxonomy_df = create_local_df(
        spark,
        "term string, broader string",
        [("ulmhaven", "town"), ("ulmhaven", "faraway")],
    )
    assert [
        row.sanitised
        for row in sanitise(docs, min_support=1, taxonomy=taxonomy_df)
        .orderBy("doc_id")
        .collect()
    ] == [
        "write to [REDACTED] in town [EMAIL] or Smith",
        "[EMAIL] the baker [REDACTED]",
        "call [PHONE] or [CARD]",
        f"[REDACTED] {'the ' * 40}[PHONE]",
        *non_pii_texts,
    ]
    default_support_row = sanitise(docs).filter("doc_id = 0").first()
    assert (
        default_support_row.sanitised
        == "write to [REDACTED] in Ulmhaven [EMAIL] or Smith"
    )


def test_disclosing_term_is_masked_throughout_document(spark):
    # The name is synthetic test data.
    template = f"{{name}} {'the ' * 400}{{email}} {{name}} {'the ' * 20}{{name}} {'the ' * 400}{{name}}"
    texts = [template.format(name="Quillfeather", email=EMAIL), *["the end"] * 60]
    row = (
        sanitise(documents(spark, list(enumerate(texts))), min_support=1)
        .filter("doc_id = 0")
        .first()
    )
    assert row.sanitised == template.format(name="[REDACTED]", email="[EMAIL]")


def test_name_is_masked_regardless_of_distance_from_email(spark):
    # The documents are synthetic test data.
    templates = [
        f"{{name}} {'the ' * (n if n < 3 else 100 * n)}{{email}}" for n in range(10)
    ]
    texts = [
        *(template.format(name="Quillfeather", email=EMAIL) for template in templates),
        *["the end"] * 60,
    ]
    rows = sanitise(documents(spark, list(enumerate(texts)))).orderBy("doc_id").take(10)
    assert [row.sanitised for row in rows] == [
        template.format(name="[REDACTED]", email="[EMAIL]") for template in templates
    ]


@pytest.mark.parametrize(
    ("max_disclosure", "min_support"), [(0.55, 1), (1.0, 1), (0.55, 2)]
)
def test_masked_terms_match_brute_force_including_contact_list(
    spark, max_disclosure, min_support
):
    # The names and email addresses are synthetic test data.
    rng = random.Random(2)
    contacts = [f"name{n} user{n}@example.org" for n in range(300)]
    words = [f"word{n}" for n in range(150)]
    texts = [
        " ".join(rng.choices(words, k=5) + ["the"] * 30 + rng.sample(contacts, n % 3))
        for n in range(300)
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[2]),
        (300, " ".join(contacts)),
    ]

    words_by_text = {text: set(text.split()) for _, text in rows}
    word_sets = [words_by_text[text] for _, text in rows]
    doc_freq = Counter(word for doc_words in word_sets for word in doc_words)
    cooccurrence_counts = Counter(
        (entity, word)
        for doc_words in word_sets
        for entity in doc_words
        if "@" in entity
        for word in doc_words
    )

    def discloses(word, entity):
        pmi = math.log(
            cooccurrence_counts[entity, word]
            / doc_freq[word]
            * len(rows)
            / doc_freq[entity]
        )
        has_min_support = (
            len({text for _, text in rows if {word, entity} <= words_by_text[text]})
            >= min_support
        )
        return (
            has_min_support
            and pmi > 0
            and pmi >= max_disclosure * math.log(len(rows) / doc_freq[entity])
        )

    def mask_text(text):
        entities = [word for word in text.split() if "@" in word]
        masks = {
            word: "[REDACTED]"
            for word in text.split()
            if any(discloses(word, entity) for entity in entities)
        }
        return " ".join(
            "[EMAIL]" if "@" in word else masks.get(word, word) for word in text.split()
        )

    sanitised_df = sanitise(
        documents(spark, rows), max_disclosure=max_disclosure, min_support=min_support
    )
    assert count_row_occurrences(sanitised_df, "doc_id", "sanitised") == Counter(
        (doc_id, mask_text(text)) for doc_id, text in rows
    )


def test_secrets_are_masked_in_documents_without_other_identifiers(spark):
    # All of these secrets are synthetic test data.
    secrets_by_template = {
        'api_key = "{}" then': "abcdefXYZ",
        "{{'Password': '{}'}}": "hunter!two",
        "export TOKEN={}.": "f00dfeedf00dfeed",
        "id {} here": "AKIA" + "Q" * 16,
        "({})": "ghp_" + "x" * 36,
        "Bearer {}": ".".join(["eyJ" + "a" * 12, "b" * 12, "c" * 12]),
        "{}\nbye": "-----BEGIN RSA PRIVATE KEY-----\nabc+/=\n-----END RSA PRIVATE KEY-----",
    }
    benign_texts = [
        "The key: understanding others",
        'token = ""',
        "ASIAN markets, task-management-for-everyone-here",
    ]
    texts = [
        *(template.format(secret) for template, secret in secrets_by_template.items()),
        *benign_texts,
        "key=" * 100_000,
    ]
    rows = (
        sanitise(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    assert [row.sanitised for row in rows] == [
        *(template.format("[SECRET]") for template in secrets_by_template),
        *texts[-4:],
    ]


def test_handles_empty_input(spark):
    assert sanitise(documents(spark, [])).count() == 0
