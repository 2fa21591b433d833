"""Context-aware toxicity scoring by fuzzy matching against a weighted lexicon.

Each word is matched with a Levenshtein automaton over the lexicon's trie. A hit's strength decays with
edit distance, is reduced in quoted or reported speech, and is boosted if it addresses the reader. The
score is a logistic function of the terms' weighted strengths.

The lexicon is learned from labelled documents, so it covers the languages in the training data.
"""

import math
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.batches import with_computed_columns
from spotwatt.llm.expressions import text_or_empty
from spotwatt.llm.frames import AliasedFrame, hash_sample, stored
from spotwatt.llm.fuzzy_trie import STEM_WILDCARD, FuzzyTrie
from spotwatt.llm.logistic import LinearModel, SparseRows, fit_logistic

# Common English insults, treated as toxic unless the labels indicate otherwise.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dumbass idiot imbecile jackass loser moron scumbag stupid".split()
)
# English, German, French and Spanish context cues: words that report or discuss an expression, or address the reader.
REPORTING_WORDS = frozenset(
    """said says called calling wrote quoted word term slur insult
    sagte nannte schrieb wort begriff beleidigung dit traité écrit mot terme insulte
    dijo llamó escribió palabra término insulto""".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dir dein bist toi vous tú usted eres".split()
)
CONTEXT_WINDOW_WORDS = 4

# Hit strength multipliers for each context, and per edit.
_QUOTED = 0.2
_REPORTED = 0.4
_ADDRESSED = 1.5
_PER_EDIT = 0.8
# Without labels, one exact seed term in a neutral context is enough to score a text as toxic.
_PRIOR_BIAS = -3.0
_SEED_WEIGHT = 5.0
_PENALTY = 0.1
# A learned term's odds are smoothed with this many pseudo-examples at the base rate. Its log-odds are also
# discounted to correct for selection bias.
_SMOOTHING, _DISCOUNT = 2, 2.0
# Upper bounds on the expected number of tested terms that become candidates, or are trusted, purely by chance.
_CHANCE_CANDIDATES, _CHANCE_TRUSTED = 1_000, 0.001
# Prior for untrusted candidates and, to avoid double counting, for terms covered by a stem that is at least as precise.
_LOW_CONFIDENCE_WEIGHT = -4.0
_STEM_LENGTHS = range(3, 9)
_WORD_CACHE_SIZE = 200_000

_WORD_PATTERN = re.compile(r"[^\W_]+(?:[@$*]+[^\W_]+)*")
# A quotation never extends past the next opening mark of the same type, which keeps the search linear at any length.
_QUOTATION_PATTERN = re.compile(
    r'(?m)"(?<![\w.,!?]")[^"\n]*+"|“[^“”\n]*+”|„[^„“\n]*+“|«[^«»\n]*+»|^>.*'
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")


@dataclass(frozen=True)
class Lexicon:
    """Toxicity ``weights`` for words and stems. Stems end in ``*``.

    ``innocent`` is a per-term allowlist of benign words with a similar spelling. These never match that term
    or fuzzy-match any other. The longer a term's allowlist, the weaker its remaining fuzzy matches.

    ``forms`` are additional terms with no weight of their own. They are fuzzy-matched like any other term
    and contribute to the stems that cover them.
    """

    weights: Mapping[str, float]
    bias: float = _PRIOR_BIAS
    innocent: Mapping[str, frozenset[str]] = field(default_factory=dict)
    forms: frozenset[str] = frozenset()


def score_toxicity(docs_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the ``hits``, each with ``term``, ``word``, ``edits`` and total ``strength``.

    Words and stems allow one edit from five letters, and two from nine. Scoring uses only the text, which is never
    truncated. Null or empty text has no hits and is scored from the lexicon's bias alone. Duplicate rows get
    identical results and empty input returns no rows. Other columns pass through unless an output column replaces them.
    """
    aliased = AliasedFrame(docs_df)
    return aliased.restore(_add_scores(aliased.rows, lexicon), "score", "hits")


def train_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    seed_terms: Collection[str] = SEED_TERMS,
    max_examples: int = 20_000,
) -> Lexicon:
    """Train a lexicon from ``labels_df``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Training uses a bounded sample: the ``max_examples`` labelled documents whose ids have the smallest hashes.
    The candidates are the seed terms plus all words and stems significantly associated with toxic documents.
    High-confidence terms get a prior from their own odds, so an insult only seen with others also scores on its own.
    Unweighted terms covered by a weighted stem are kept as ``forms``, so that their misspellings still match.

    Null ids, labels and texts are skipped, and conflicting labels resolve to the maximum. Exact duplicates and
    most near-duplicates count once. With no examples, the lexicon contains only the seed terms.
    """
    examples_df = _sample_examples(docs_df, labels_df, max_examples)
    term_priors = _select_candidate_terms(examples_df) | dict.fromkeys(
        seed_terms, _SEED_WEIGHT
    )
    terms = sorted(term_priors)
    term_index = {term: i for i, term in enumerate(terms)}
    exact_scores_df = _add_scores(
        examples_df, Lexicon(dict.fromkeys(terms, 0.0)), fuzzy=False
    )
    rows = sorted(
        exact_scores_df.select("signature", "toxic", "features").collect(),
        key=lambda row: row[:2],
    )
    features = SparseRows(
        [
            {term_index[term]: x for term, x in sorted(row.features.items())}
            for row in rows
        ],
        len(terms),
    )
    prior = np.array([[term_priors[term] for term in terms]])
    model = fit_logistic(
        features,
        [row.toxic for row in rows],
        LinearModel(prior, np.array([_PRIOR_BIAS])),
        _PENALTY,
    )
    weights = {
        term: weight
        for term, weight in zip(terms, model.weights[0].tolist(), strict=True)
        if weight > 0
    }
    weighted_trie = FuzzyTrie(dict.fromkeys(weights, 0))
    forms = frozenset(
        term for term in terms if term not in weights and weighted_trie.matches(term)
    )
    lexicon = Lexicon(weights, float(model.bias[0]), forms=forms)

    false_positives_df = (
        _add_scores(examples_df.filter("toxic = 0"), lexicon)
        .select(F.inline("hits"))
        .filter("edits > 0")
    )
    allowlist_rows = (
        false_positives_df.groupBy("term").agg(F.collect_set("word")).collect()
    )
    return replace(
        lexicon, innocent={term: frozenset(words) for term, words in allowlist_rows}
    )


def _add_scores(df: DataFrame, lexicon: Lexicon, fuzzy: bool = True) -> DataFrame:
    hits_type = (
        "array<struct<term: string, word: string, edits: int, strength: double>>"
    )
    output_schema = f"score double, hits {hits_type}, features map<string, double>"
    return with_computed_columns(
        df, _Scorer(lexicon, fuzzy), output_schema, text_or_empty()
    )


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels_df = labels_df.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    sample_df = hash_sample(
        valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        F.xxhash64("doc_id"),
        max_examples,
    )
    labelled_df = (
        docs_df.select("doc_id", "text").dropna().join(F.broadcast(sample_df), "doc_id")
    )
    signatures_df = with_computed_columns(
        labelled_df, _minhash_signature, "signature bigint", "text"
    )
    deduped_df = stored(
        signatures_df.groupBy("signature", "toxic").agg(F.min("text").alias("text")),
        "labelled",
    )
    # Document ids may not be unique, so reapply the limit after the join.
    max_signature = (
        deduped_df.select("signature")
        .orderBy("signature")
        .limit(max_examples)
        .agg(F.max("signature"))
        .first()[0]
    )
    return deduped_df.filter(F.col("signature") <= F.lit(max_signature))


def _minhash_signature(text: str) -> tuple[int]:
    """Combine the two smallest word-trigram hashes into a signature that near-duplicates usually share."""
    words = text.encode().split()
    trigrams = map(b" ".join, zip(words, words[1:], words[2:], strict=False))
    min_hashes = sorted(set(map(zlib.crc32, trigrams)))[:2] or [
        zlib.crc32(text.encode())
    ]
    return (min_hashes[0] << 31 ^ min_hashes[-1],)


def _select_candidate_terms(examples_df: DataFrame) -> dict[str, float]:
    """Return the terms that occur mostly in toxic examples, mapped to their prior weights.

    By the Chernoff bound, the probability of reaching a likelihood ratio by chance is at most its reciprocal.
    """
    base_rate = examples_df.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    precision = F.col("n_toxic") / (F.col("n") + 1)
    toxic_log_ratio = F.col("n_toxic") * F.log(precision / base_rate)
    benign_log_ratio = (F.col("n") - F.col("n_toxic")) * F.log(
        (1 - precision) / (1 - base_rate)
    )
    odds = (F.col("n_toxic") + _SMOOTHING * base_rate) / (
        F.col("n") - F.col("n_toxic") + _SMOOTHING * (1 - base_rate)
    )
    terms_df = with_computed_columns(
        examples_df, _extract_words_and_stems, "terms array<string>", "text"
    ).select("toxic", F.explode("terms"))
    counts_df = terms_df.groupBy(F.col("col").alias("term")).agg(
        F.sum("toxic").alias("n_toxic"), F.count("*").alias("n")
    )
    frequent_terms_df = stored(counts_df.filter("n >= 3"), "terms")
    significant_rows = (
        frequent_terms_df.filter(
            (F.col("n_toxic") >= 3) & (precision >= (1 + base_rate) / 2)
        )
        .withColumn(
            "by_chance",
            frequent_terms_df.count() * F.exp(-toxic_log_ratio - benign_log_ratio),
        )
        .filter(F.col("by_chance") <= _CHANCE_CANDIDATES)
        .withColumn(
            "weight",
            F.least(
                F.log(odds * (1 - base_rate) / base_rate) - _DISCOUNT,
                F.lit(_SEED_WEIGHT),
            ),
        )
        .collect()
    )
    redundant_stems = _find_redundant_stems(
        {row.term: row.n_toxic for row in significant_rows}
    )
    candidates = {
        row.term: row for row in significant_rows if row.term not in redundant_stems
    }
    precisions = {term: row.n_toxic / row.n for term, row in candidates.items()}
    covered_terms = {
        term
        for term in candidates
        if any(precisions.get(stem, 0) >= precisions[term] for stem in _get_stems(term))
    }
    return {
        term: (
            row.weight
            if row.by_chance <= _CHANCE_TRUSTED and term not in covered_terms
            else _LOW_CONFIDENCE_WEIGHT
        )
        for term, row in candidates.items()
    }


def _find_redundant_stems(toxic_counts: Mapping[str, int]) -> set[str]:
    """Return stems that match no more toxic examples than a longer term, and so could only add false positives."""
    return {
        stem
        for term, count in toxic_counts.items()
        for stem in _get_stems(term)
        if toxic_counts.get(stem) == count
    }


def _get_stems(term: str) -> list[str]:
    """Return the shorter prefix stems that match everything ``term`` matches."""
    return [
        term[:length] + STEM_WILDCARD
        for length in _STEM_LENGTHS
        if length < len(term.removesuffix(STEM_WILDCARD))
    ]


def _extract_words_and_stems(text: str) -> tuple[list[str]]:
    words = {_normalize_word(word) for word in set(_WORD_PATTERN.findall(text.lower()))}
    stems = {
        word[:length] + STEM_WILDCARD
        for length in _STEM_LENGTHS
        for word in words
        if len(word) > length
    }
    return ([*words, *stems],)


def _normalize_word(word: str) -> str:
    """Undo common obfuscation by decoding leetspeak and collapsing runs of three or more identical characters."""
    return _REPEATED_CHAR_PATTERN.sub(
        r"\1",
        word if word.isalpha() or word.isdigit() else word.translate(_LEETSPEAK_TABLE),
    )


class _Scorer:
    """Computes a text's score, hits and features. Each task builds its own automaton and caches non-matching words."""

    def __init__(self, lexicon: Lexicon, fuzzy: bool):
        self._lexicon, self._fuzzy = lexicon, fuzzy
        self._harmless: set[str] = set()
        self._ordinary = frozenset().union(*lexicon.innocent.values())

    @cached_property
    def _trie(self) -> FuzzyTrie:
        lengths = {
            term: len(term.removesuffix(STEM_WILDCARD))
            for term in (*self._lexicon.weights, *self._lexicon.forms)
        }
        return FuzzyTrie(
            {
                term: self._fuzzy * min((length - 1) // 4, 2)
                for term, length in lengths.items()
            }
        )

    @cached_property
    def _covering(self) -> dict[str, list[str]]:
        """Mapping from each term and form to the weighted terms it matches with zero edits."""
        weights = self._lexicon.weights
        exact_trie = FuzzyTrie(dict.fromkeys(weights, 0))
        return {
            term: [hit for hit, _ in exact_trie.matches(term)]
            for term in (*weights, *self._lexicon.forms)
        }

    def __call__(self, text: str) -> tuple[float, list[tuple], dict[str, float]]:
        text = text.lower()
        matches_by_word = self._suspects(text)
        hits, strengths = [], Counter()
        for word, context_strength in sorted(
            _compute_context_strengths(text, matches_by_word).items()
        ):
            for term, edits, weighted_terms in matches_by_word[word]:
                ambiguity_penalty = (
                    1 + len(self._lexicon.innocent.get(term, ())) if edits else 1
                )
                hits.append(
                    (
                        term,
                        _normalize_word(word),
                        edits,
                        context_strength * _PER_EDIT**edits / ambiguity_penalty,
                    )
                )
                strengths.update(dict.fromkeys(weighted_terms, hits[-1][-1]))
        features = {
            term: math.log2(1 + strength) for term, strength in strengths.items()
        }
        logit = self._lexicon.bias + sum(
            self._lexicon.weights[term] * value for term, value in features.items()
        )
        return (1 + math.tanh(logit / 2)) / 2, hits, features

    def _suspects(self, text: str) -> dict[str, list[tuple[str, int, list[str]]]]:
        """Return the selected matches for each word in ``text`` that matches the lexicon."""
        if len(self._harmless) > _WORD_CACHE_SIZE:
            self._harmless.clear()
        matches_by_word = {}
        for word in set(_WORD_PATTERN.findall(text)) - self._harmless:
            normalized = _normalize_word(word)
            matches = [
                hit
                for hit in self._trie.matches(normalized)
                if normalized not in self._lexicon.innocent.get(hit[0], ())
            ]
            if matches and (selected := self._reading(normalized, matches)):
                matches_by_word[word] = selected
            else:
                self._harmless.add(word)
        return matches_by_word

    def _reading(
        self, normalized_word: str, matches: list[tuple[str, int]]
    ) -> list[tuple[str, int, list[str]]]:
        """Return a word's exact matches and best fuzzy match as ``(term, edits, weighted_terms)`` tuples.

        Known words are never treated as misspellings. Others can be, even if a stem matches, but count once per term.
        """
        weights = self._lexicon.weights
        exact_terms = [
            term for term, edits in matches if edits == 0 and term in weights
        ]
        exact_matches = [(term, 0, [term]) for term in exact_terms]
        if normalized_word in self._ordinary or normalized_word in self._covering:
            return exact_matches
        candidates = [
            (term, edits, [t for t in self._covering[term] if t not in exact_terms])
            for term, edits in matches
        ]
        ranked = sorted(
            (hit for hit in candidates if hit[2]),
            key=lambda hit: (hit[1], -sum(map(weights.get, hit[2]))),
        )
        return exact_matches + ranked[:1]


def _compute_context_strengths(text: str, matched_words: Collection[str]) -> Counter:
    """Sum the context multipliers over each matched word's occurrences, based on nearby words and quotation marks."""
    totals = Counter()
    if not matched_words:
        return totals
    tokens = list(_WORD_PATTERN.finditer(text))
    words = [token[0] for token in tokens]
    quote_spans = [match.span() for match in _QUOTATION_PATTERN.finditer(text)]
    quote_starts = [start for start, _ in quote_spans]
    quote_ends = [end for _, end in quote_spans]
    for i, word in enumerate(words):
        if word not in matched_words:
            continue
        preceding = words[max(i - CONTEXT_WINDOW_WORDS, 0) : i]
        if bisect_left(quote_starts, tokens[i].start()) > bisect_right(
            quote_ends, tokens[i].start()
        ):
            totals[word] += _QUOTED
        elif not REPORTING_WORDS.isdisjoint(preceding):
            totals[word] += _REPORTED
        else:
            totals[word] += (
                1
                if SECOND_PERSON_WORDS.isdisjoint(
                    preceding + words[i : i + CONTEXT_WINDOW_WORDS + 1]
                )
                else _ADDRESSED
            )
    return totals
