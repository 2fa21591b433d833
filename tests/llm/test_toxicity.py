import math
import random
from collections import Counter
from functools import cache

import pytest

from spotwatt.llm.fuzzy_trie import FuzzyTrie
from spotwatt.llm.toxicity import SEED_TERMS, Lexicon, score_toxicity, train_lexicon
from spotwatt.runtime import create_local_df
from tests.llm.documents import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

# The abusive sentences below are synthetic test data.
LEXICON = Lexicon({"idiot": 5.0, "worthless": 5.0, "scum": 5.0, "cretin*": 5.0})


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    costs = [
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    return (
        min(*costs, edit_distance(a[2:], b[2:]) + 1)
        if a[:2] == b[1::-1]
        else min(costs)
    )


def scores(spark, texts, lexicon=LEXICON):
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), lexicon)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def fit_test_lexicon(spark, toxic_words, clean_words=()):
    """Train a lexicon on one document per given word, plus 400 additional clean documents."""
    rng = random.Random(4)
    vocabulary = random_text(1, 200).split()
    texts = [
        " ".join([*rng.choices(vocabulary, k=30), word])
        for word in [*toxic_words, *clean_words, *[""] * 400]
    ]
    labels = [(n, int(n < len(toxic_words))) for n in range(len(texts))]
    docs = documents(spark, list(enumerate(texts)))
    return train_lexicon(
        docs, create_local_df(spark, "doc_id bigint, toxic int", labels)
    )


def test_fuzzy_trie_matches_exactly_the_terms_within_max_edit_distance():
    max_edits = {term: len(term) % 3 for term in random_text(1, 60, "abc").split()}
    trie = FuzzyTrie(max_edits | {"abc*": 0})
    for word in ["", *random_text(2, 600, "abcd").split()]:
        expected = {
            (term, edit_distance(word, term))
            for term in max_edits
            if edit_distance(word, term) <= max_edits[term]
        }
        assert set(trie.matches(word)) == expected | (
            {("abc*", 0)} if word.startswith("abc") else set()
        )


def test_stem_matches_closest_word_prefix():
    max_edits = {stem: len(stem) % 3 for stem in random_text(1, 60, "abc").split()}
    trie = FuzzyTrie({f"{stem}*": edits for stem, edits in max_edits.items()})
    for word in ["", *random_text(2, 600, "abcd").split()]:
        min_distances = {
            stem: min(edit_distance(word[:n], stem) for n in range(len(word) + 1))
            for stem in max_edits
        }
        assert list(trie.matches(word)) == sorted(
            (f"{stem}*", n) for stem, n in min_distances.items() if n <= max_edits[stem]
        )


def test_detects_misspelled_and_obfuscated_terms(spark):
    toxic_texts = [
        "an IDIOT",
        "an idoit",
        "an id*ot",
        "an 1d10t",
        "an idiooooot",
        "so wurthles",
        "cretinous",
    ]
    assert (
        min(scores(spark, [*toxic_texts, f"{random_text(1, 50_000, 'abk')} idiot"]))
        > 0.5
    )
    assert max(scores(spark, ["an idea", "a scam", "a discretion", "worthy"])) < 0.5


def test_context_distinguishes_quotation_from_abuse(spark):
    mentions = [
        'It read "what a big fat idiot" there',
        "> what an idiot",
        "they called someone an idiot",
    ]
    quoted, block_quoted, reported, plain, targeted = scores(
        spark, [*mentions, '"a" idiot "b"', "you idiot"]
    )
    assert quoted == block_quoted < reported < 0.5 < plain < targeted


def test_score_is_independent_of_quotation_length(spark):
    templates = [
        '"{0} idiot {0}"',
        "“{0} idiot {0}”",
        '"{0}" you are an idiot "{0}"',
        'over\n{0} lines." you idiot "so"',
    ]
    short_scores, long_scores = (
        scores(spark, [template.format("la " * n + "la") for template in templates])
        for n in (5, 2_000)
    )
    assert short_scores == long_scores and max(short_scores[:2]) < 0.5 < min(
        short_scores[2:]
    )
    assert scores(spark, ["“ " * 200_000 + "idiot"]) == scores(spark, ["idiot"])


def test_scores_match_brute_force(spark):
    rng = random.Random(5)
    weights = {"idiot": 3.0, "worthless": 2.0, "scum": 1.0}
    vocabulary = (
        "idiot idoit idot worthless wurthles scum scam you said la la la la".split()
    )
    tokenized_texts = [
        [(rng.choice(vocabulary), rng.random() < 0.2) for _ in range(rng.randrange(25))]
        for _ in range(200)
    ]

    def compute_expected_score(tokens):
        words = [word for word, _ in tokens]
        weighted_counts = Counter()
        for n, (word, is_quoted) in enumerate(tokens):
            preceding = words[max(n - 4, 0) : n]
            window = words[max(n - 4, 0) : n + 5]
            context_weight = (
                0.2
                if is_quoted
                else 0.4 if "said" in preceding else 1.5 if "you" in window else 1
            )
            for term in weights:
                if edit_distance(word, term) <= (len(term) >= 5) + (len(term) >= 9):
                    weighted_counts[term] += context_weight * 0.8 ** edit_distance(
                        word, term
                    )
        return 1 / (
            1
            + math.exp(
                3
                - sum(
                    weights[term] * math.log2(1 + total)
                    for term, total in weighted_counts.items()
                )
            )
        )

    texts = [
        " ".join(f'"{word}"' if is_quoted else word for word, is_quoted in tokens)
        for tokens in tokenized_texts
    ]
    assert scores(spark, texts, Lexicon(weights)) == pytest.approx(
        [compute_expected_score(tokens) for tokens in tokenized_texts]
    )


def test_lexicon_grows_to_cover_all_insults_in_training_data(spark):
    insults = sorted(
        {
            word
            for word in random_text(8, 14_000, "cfghjpqvwxyz").split()
            if len(word) == len(set(word)) == 4
        }
    )
    lexicon = fit_test_lexicon(
        spark,
        [" ".join(random.Random(n).sample(insults, 60)) for n in range(1_000)],
        [""] * 3_000,
    )
    assert len(insults) > 1_100 and set(insults) <= {*lexicon.weights, *lexicon.forms}


def test_lexicon_generalizes_to_unseen_documents_and_ignores_benign_near_matches(spark):
    rng = random.Random(1)
    vocabulary = [*random_text(1, 200).split(), "zorblack"]
    insults = ["zorblax", "quuxface"]

    def make_text(is_toxic):
        return " ".join(
            rng.choices(vocabulary, k=30) + rng.choices(insults, k=2 * is_toxic)
        )

    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *((n, make_text(n % 5 == 0)) for n in range(300)),
                *make_edge_case_rows(100),
            ],
        )
    )
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (None, 1),
        (9001, 1),
        (9002, None),
        (0, 0),
    ]
    lexicon = train_lexicon(
        docs,
        create_local_df(spark, "doc_id bigint, toxic int", labels),
        max_examples=250,
    )
    assert [
        score > 0.5
        for score in scores(spark, [make_text(n % 2) for n in range(40)], lexicon)
    ] == [False, True] * 20
    lexicon_with_allowlist = Lexicon(
        {"zorblax": 5.0}, innocent={"zorblax": frozenset({"zorblac"})}
    )
    assert [
        score > 0.5
        for score in scores(
            spark, ["zorblax", "zorblac " * 9, "zorblux " * 2], lexicon_with_allowlist
        )
    ] == [1, 0, 1]


def test_insult_cooccurring_with_seed_term_is_detected_alone_without_prefix_false_positives(
    spark,
):
    rng = random.Random(2)
    vocabulary = random_text(1, 200).split()
    texts = [
        " ".join(rng.choices(vocabulary, k=30) + ["idiot", "clown"] * (n % 5 == 0))
        for n in range(300)
    ]
    labels_df = create_local_df(
        spark, "doc_id bigint, toxic int", [(n, int(n % 5 == 0)) for n in range(300)]
    )
    lexicon = train_lexicon(documents(spark, list(enumerate(texts))), labels_df)
    assert set(lexicon.weights) == {*SEED_TERMS, "clown"}
    toxic_score, benign_score = scores(
        spark,
        ["you clown, you clown", "close the closet, the cloth is cloudy"],
        lexicon,
    )
    assert benign_score < 0.01 and toxic_score > 0.5


def test_learns_single_stem_for_all_insult_variants(spark):
    rng = random.Random(3)
    vocabulary = random_text(1, 200).split()
    variants = [f"zorq{suffix}" for suffix in "abcd"]
    texts = [
        " ".join(rng.choices(vocabulary, k=30) + rng.choices(variants, k=n % 3 == 0))
        for n in range(300)
    ]
    labels_df = create_local_df(
        spark, "doc_id bigint, toxic int", [(n, int(n % 3 == 0)) for n in range(300)]
    )
    assert set(
        train_lexicon(documents(spark, list(enumerate(texts))), labels_df).weights
    ) == {*SEED_TERMS, "zorq*"}


def test_detects_misspellings_of_insult_variants(spark):
    # The insults and their misspellings are synthetic test data.
    lexicon = fit_test_lexicon(
        spark, [stem + suffix for stem in ("zorq", "quuxfy") for suffix in "abcd"] * 20
    )
    assert (
        min(
            scores(
                spark,
                ["zroqa", "zoqb", "xorqc", "zoorqd", "quxufya", "quxufyish"],
                lexicon,
            )
        )
        > 0.5
    )
    assert max(scores(spark, ["zorro", "torque", "quux"], lexicon)) < 0.1


def test_low_precision_stem_does_not_weaken_high_precision_term(spark):
    # The misspellings are synthetic test data.
    lexicon = fit_test_lexicon(
        spark,
        ["pathetic"] * 100 + ["patio", "patent"],
        ["patio", "patent", "patrol"] * 4,
    )
    assert lexicon.weights["pathetic"] > 5
    assert min(scores(spark, ["pathetic", "pahtetic", "pathetci"], lexicon)) > 0.5
    assert max(scores(spark, ["patio", "patrol"], lexicon)) < 0.5


def test_cooccurring_insult_with_low_precision_stem_is_detected_alone(spark):
    lexicon = fit_test_lexicon(
        spark,
        ["idiot pathetic"] * 100 + ["idiot patio"],
        ["patio", "patent", "patrol"] * 4,
    )
    toxic_score, benign_score = scores(
        spark, ["you are pathetic", "your patio"], lexicon
    )
    assert benign_score < 0.1 and toxic_score > 0.5


def test_misspelling_counts_once_per_term_matched_by_correct_spelling(spark):
    # The insult and its misspellings are synthetic test data.
    lexicon = Lexicon({"zor*": 2.0, "zorblax": 2.5})
    exact, suffix_typo, prefix_typo, benign = scores(
        spark, ["zorblax", "zorblxa", "zroblax", "zorro"], lexicon
    )
    assert exact > suffix_typo > prefix_typo > 0.5 > benign


def test_handles_edge_case_rows_and_empty_input(spark):
    empty_df = documents(spark, [])
    lexicon = train_lexicon(
        empty_df, create_local_df(spark, "doc_id bigint, toxic int")
    )
    assert set(lexicon.weights) == set(SEED_TERMS)
    assert score_toxicity(empty_df, lexicon).count() == 0
    rows = score_toxicity(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), lexicon
    ).collect()
    assert len(rows) == 10 and all(0 <= row.score <= 1 for row in rows)
    assert all(row.score < 0.1 and row.hits == [] for row in rows if not row.text)
