"""Licence notice detection using a paragraph classifier and template matching.

The classifier is a sparse logistic regression on word unigrams and bigrams. It scores each licence family against
a calibrated ``unknown`` class, so a paragraph may match several. A prediction is confirmed if the paragraph
contains most of one of that family's notices. Weights and notices are embedded in the query plan as literals,
so a scan is a single pass with no shuffle.
"""

import random
import zlib
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice, pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.errors import SettingsError
from spotwatt.llm.expressions import nested_literal, let, text_or_empty
from spotwatt.llm.frames import AliasedFrame, constant_frame, hash_sample
from spotwatt.llm.licence_notices import HARD_NEGATIVES, NOTICES, NOTICE_TEMPLATES
from spotwatt.llm.logistic import LinearModel, SparseRows, fit_logistic
from spotwatt.operators.frames import with_columns_evaluated_once

UNKNOWN = "unknown"
# A line ends a paragraph if it ends a sentence or is empty. Other line breaks are treated as line wrapping.
PARAGRAPH_BREAK = r"\n(?<![^.!?\r\n]\r?\n)"
# Maximum total word count across all notices. Bounds the size of the weights and templates sent to tasks.
MAX_NOTICE_WORDS = 200_000

_VARIANTS_PER_FAMILY = 150
_BACKGROUND_WORDS = 200
_PRIOR_WEIGHT, _PENALTY = -2.0, 0.03
_TEMPERATURES = (0.7, 0.85, 1.0, 1.2, 1.5, 2.0)
_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
# Hold out every nth notice of each family for calibration.
_HOLDOUT_INTERVAL = 3
# Matches a clause stating that a licence does not apply.
_NEGATION_PATTERN = (
    r"(?:\b(?:not|never|neither|nor|no\s+longer)|n['’]t)\s+(?:\w+\s+){0,2}?"
    r"(?:licensed|released|distributed|available|covered|governed|under)\b"
    r"(?s:.*?)(?=[,;!?]|\.(?![0-9])|\b(?:but|except|instead)\b|\z)"
)

_Words = list[str]


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated ``bias`` and per-n-gram ``weights`` for the licence ``families``; ``unknown`` has a logit of 0.

    ``templates`` holds the n-grams of each family's notices. ``cues`` is a prefilter: the weights guarantee that
    a paragraph with none of these words is unknown, so most paragraphs skip scoring.
    """

    families: Sequence[str]
    bias: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]
    cues: Sequence[str]


def train_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    *,
    max_background: int = 1_000,
    max_notice_words: int = MAX_NOTICE_WORDS,
    seed: int = 0,
) -> LicenceModel:
    """Fit the classifier on variants of each family's ``notices``, using corpus text as negatives and context.

    The background text is a bounded sample: 200 words from each of the ``max_background`` documents with the
    smallest hashes, excluding excerpts that contain a notice. The temperature and the odds of ``unknown`` are
    calibrated on a preliminary model using held-out notices and background text. With an empty corpus, only the
    built-in negative examples are used.
    """
    sampled_docs = hash_sample(
        docs.select("doc_id", "text"), F.xxhash64("doc_id", "text"), max_background
    )
    excerpt = let(
        _tokenise(text_or_empty()),
        lambda words: F.slice(
            words,
            F.greatest((F.size(words) / 2).cast("int"), F.lit(1)),
            _BACKGROUND_WORDS,
        ),
    )
    texts = {
        *HARD_NEGATIVES,
        *NOTICE_TEMPLATES,
        *(text for variants in notices.values() for text in variants),
    }
    texts_df = constant_frame(
        docs.sparkSession, "text: string", [{"text": text} for text in sorted(texts)]
    )
    words_by_text = dict(
        texts_df.select("text", _tokenise(F.col("text"), affirmed=True)).collect()
    )
    notice_words = {
        family: [words_by_text[text] for text in variants if words_by_text[text]]
        for family, variants in notices.items()
    }
    n_words = sum(
        len(words) for variants in notice_words.values() for words in variants
    )
    if not 0 < n_words <= max_notice_words or not all(notice_words.values()):
        raise SettingsError(
            f"each family needs a notice, and all may have {max_notice_words} words at most"
        )

    templates = {
        family: [sorted(_extract_ngrams(words)) for words in variants]
        for family, variants in notice_words.items()
    }
    template_sets = [
        set(ngrams) for variants in templates.values() for ngrams in variants
    ]
    samples = [
        (words, _extract_ngrams(words))
        for (words,) in sampled_docs.select(excerpt).collect()
    ]
    background = [
        words
        for words, ngrams in samples
        if all(
            len(ngrams & template) <= 0.7 * len(template) for template in template_sets
        )
    ]
    vocabulary = {
        ngram: i for i, ngram in enumerate(sorted(set().union(*template_sets)))
    }
    rng = random.Random(seed)

    def build_dataset(
        in_split: Callable[[int], bool], split_background: list[_Words]
    ) -> tuple[SparseRows, list[int]]:
        split_notices = {
            family: [words for i, words in enumerate(variants, start=1) if in_split(i)]
            or variants
            for family, variants in notice_words.items()
        }
        examples = _generate_training_examples(
            split_notices,
            [words_by_text[text] for text in (*HARD_NEGATIVES, *NOTICE_TEMPLATES)],
            split_background,
            rng,
        )
        features = [
            {
                vocabulary[ngram]: 1.0
                for ngram in sorted(_extract_ngrams(words) & vocabulary.keys())
            }
            for words, _ in examples
        ]
        return SparseRows(features, len(vocabulary)), [label for _, label in examples]

    prior = LinearModel(
        np.full((len(notice_words), len(vocabulary)), _PRIOR_WEIGHT),
        np.zeros(len(notice_words)),
    )
    initial_model = fit_logistic(
        *build_dataset(lambda i: i % _HOLDOUT_INTERVAL > 0, background[::2]),
        prior,
        _PENALTY,
    )
    calibrate = _fit_calibration(
        initial_model,
        *build_dataset(lambda i: i % _HOLDOUT_INTERVAL == 0, background[1::2]),
    )
    model = calibrate(
        fit_logistic(*build_dataset(lambda i: True, background[::2]), prior, _PENALTY)
    )
    weights = {
        ngram: model.weights[:, i]
        for ngram, i in vocabulary.items()
        if model.weights[:, i].any()
    }
    weight_lists = {ngram: column.tolist() for ngram, column in weights.items()}
    return LicenceModel(
        list(notice_words),
        model.bias.tolist(),
        weight_lists,
        templates,
        _select_cue_words(weights, model.bias, background),
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    *,
    min_probability: float = 0.5,
    min_coverage: float = 0.7,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Add per-paragraph ``findings``, the sorted confirmed ``licences``, and the most probable ``licence``.

    Each finding has a zero-based ``paragraph`` index, a ``family`` whose ``probability`` exceeds
    ``min_probability``, its ``coverage``, and a ``confirmed`` flag set when coverage reaches ``min_coverage``.
    Coverage is the fraction of a notice's n-grams found in the paragraph, maximised over the family's notices.
    A paragraph gets one finding for each family it mentions, ignoring negated clauses.

    If no finding is confirmed, as for null or empty text, the licence is ``unknown``. Ties go to the last
    family by name. All paragraphs are scanned, regardless of length. Duplicate rows get identical results and
    empty input returns no rows. Other columns are preserved unless an output column has the same name.
    """
    if not 0.5 <= min_probability < 1:
        raise SettingsError("min_probability must be at least 0.5 and less than 1")
    aliased = AliasedFrame(docs)

    def classify_paragraph(text: Column, index: Column) -> Column:
        return F.transform(
            _predictions(text, model), lambda pred: pred.withField("paragraph", index)
        )

    def build_finding(pred: Column) -> Column:
        fields = [
            pred[name].alias(name)
            for name in ("paragraph", "family", "probability", "coverage")
        ]
        return F.struct(*fields, (pred["coverage"] >= min_coverage).alias("confirmed"))

    predictions = F.flatten(
        F.array_compact(
            F.transform(F.split(text_or_empty(), paragraph_break), classify_paragraph)
        )
    )
    findings = F.transform(
        F.filter(predictions, lambda pred: pred["probability"] > min_probability),
        build_finding,
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    top_finding = F.array_max(
        F.transform(
            confirmed,
            lambda finding: F.struct(
                finding["probability"], finding["family"].alias("family")
            ),
        )
    )
    return aliased.restore(
        with_columns_evaluated_once(aliased.rows, findings=findings),
        "findings",
        licences=F.sort_array(F.array_distinct(confirmed["family"])),
        licence=F.coalesce(top_finding["family"], F.lit(UNKNOWN)),
    )


def _tokenise(text: Column, affirmed: bool = False) -> Column:
    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    filtered = (
        F.regexp_replace(normalised, _NEGATION_PATTERN, " ") if affirmed else normalised
    )
    return F.regexp_extract_all(filtered, F.lit(r"[\p{L}\p{N}]+"), 0)


def _extract_ngrams(words: _Words) -> set[str]:
    return {*words, *map(" ".join, pairwise(words))}


def _ngram_column(words: Column) -> Column:
    return F.array_union(
        words,
        F.transform(words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1))),
    )


def _predictions(text: Column, model: LicenceModel) -> Column:
    """Return each ``family`` more likely than ``unknown``, with its ``probability`` and ``coverage``.

    The result is null if the text contains no cue word.
    """
    # Spark map lookups are linear scans, so hash-bucket the weights into small maps.
    buckets = [{} for _ in range(len(model.weights) + 1)]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
    weight_lookup = nested_literal(buckets, "array<map<string, array<double>>>")
    bias = nested_literal(list(model.bias), "array<double>")
    templates = nested_literal(model.templates, "map<string, array<array<string>>>")

    def score_ngrams(ngrams: Column) -> Column:
        def build_prediction(logit: Column, i: Column) -> Column:
            family = F.lit(list(model.families))[i]
            probability = 1 / (1 + F.exp(-logit))
            coverages = F.transform(
                templates[family],
                lambda template: F.size(F.array_intersect(ngrams, template))
                / F.size(template),
            )
            fields = [
                family.alias("family"),
                probability.alias("probability"),
                F.array_max(coverages).alias("coverage"),
            ]
            return F.when(logit > 0, F.struct(*fields))

        weight_rows = F.array_compact(
            F.transform(
                ngrams,
                lambda ngram: weight_lookup[
                    (F.crc32(ngram) % len(buckets)).cast("int")
                ][ngram],
            )
        )
        logits = F.aggregate(
            weight_rows, bias, lambda acc, row: F.zip_with(acc, row, lambda a, b: a + b)
        )
        return F.array_compact(F.transform(logits, build_prediction))

    has_cue = F.exists(_tokenise(text), lambda word: word.isin(list(model.cues)))
    return F.when(
        has_cue, let(let(_tokenise(text, affirmed=True), _ngram_column), score_ngrams)
    )


def _generate_training_examples(
    notice_words: Mapping[str, list[_Words]],
    hard_negatives: list[_Words],
    background: list[_Words],
    rng: random.Random,
) -> list[tuple[_Words, int]]:
    """Generate labelled paragraphs, balanced across families.

    Background text, hard negatives and isolated notice words form class 0, ``unknown``.
    """

    def add_context(words: _Words) -> _Words:
        context = rng.choice(background)[: rng.choice((0, 5, 40))] if background else []
        insert_at = rng.randint(0, len(context))
        return context[:insert_at] + words + context[insert_at:]

    def drop_random_prefix(words: _Words) -> _Words:
        return words[rng.randint(0, max(len(words) - 4, 0) // 2) :]

    unigrams = sorted(
        {
            word
            for variants in notice_words.values()
            for words in variants
            for word in words
        }
    )
    negatives = [
        *background,
        *map(add_context, hard_negatives * 10),
        *(add_context([word]) for word in unigrams * 2),
    ]
    examples = [(words, 0) for words in negatives]
    for label, variants in enumerate(notice_words.values(), start=1):
        n_variants = max(_VARIANTS_PER_FAMILY, len(variants))
        examples += [
            (add_context(drop_random_prefix(words)), label)
            for words in islice(cycle(variants), n_variants)
        ]
    return examples


def _fit_calibration(
    model: LinearModel, examples: SparseRows, labels: list[int]
) -> Callable[[LinearModel], LinearModel]:
    """Grid-search the temperature and shift against ``unknown`` that minimise log-loss on Platt's smoothed targets."""
    is_positive = np.arange(1, len(model.bias) + 1)[:, None] == labels
    n_positive = is_positive.sum(axis=1, keepdims=True)
    n_negative = (~is_positive).sum(axis=1, keepdims=True)
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def scale_model(
        temperature: float, shift: float, fitted: LinearModel
    ) -> LinearModel:
        return LinearModel(
            fitted.weights / temperature, fitted.bias / temperature - shift
        )

    def log_likelihood(calibrate: Callable[[LinearModel], LinearModel]) -> float:
        probabilities = calibrate(model).probabilities(examples)
        return (
            targets * np.log(probabilities + 1e-12)
            + (1 - targets) * np.log(1 - probabilities + 1e-12)
        ).sum()

    return max(
        (partial(scale_model, *params) for params in product(_TEMPERATURES, _SHIFTS)),
        key=log_likelihood,
    )


def _select_cue_words(
    weights: Mapping[str, np.ndarray], bias: np.ndarray, background: list[_Words]
) -> list[str]:
    """Return the model's words, excluding the most frequent ones whose combined n-grams keep every logit below 0."""
    doc_frequency = Counter(word for words in background for word in set(words))
    words_by_ngram = {ngram: set(ngram.split()) for ngram in weights}
    excluded, cues, logits = set(), [], bias
    for word in sorted(
        set().union(*words_by_ngram.values()),
        key=lambda word: (-doc_frequency[word], word),
    ):
        new_logits = logits + sum(
            weights[ngram]
            for ngram, words in words_by_ngram.items()
            if words - excluded == {word}
        )
        if new_logits.max() < 0:
            excluded.add(word)
            logits = new_logits
        else:
            cues.append(word)
    return cues
