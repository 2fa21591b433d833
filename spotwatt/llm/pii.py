"""Detect and mask PII, along with terms that could disclose it after masking.

The protected entities are emails, IP addresses, card numbers, phone numbers and secrets. Following Sánchez
and Batet (2016), the disclosure risk of a term t for an entity c is their pointwise mutual information (PMI)
divided by the information content (IC) of c:

    disclosure(c, t) = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log(p(c))

The score is 1 if t never occurs without c, and 0 if they are independent. Probabilities are relative document
frequencies, and a term co-occurs with an entity if both appear anywhere in the same document. A single text
is insufficient evidence, since every rare word in it would appear to disclose all of its entities.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.errors import SettingsError
from spotwatt.llm.expressions import (
    paged_substring,
    let,
    find_match_spans,
    split_into_pages,
    row_key,
    span,
    text_or_empty,
    total,
)
from spotwatt.llm.frames import AliasedFrame, stored
from spotwatt.operators.frames import with_columns_evaluated_once, join_dimension

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

# Alphanumeric tokens, including those joined by punctuation, as in usernames and email addresses.
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:[@._%+-]++[\p{L}\p{M}\p{N}]++)*+"
# Approximate number of entities per block when pairing a document's entities with its terms.
_BLOCK_ENTITIES = 64
# Prevents floating-point error from pruning a term that is exactly on the threshold.
_TOLERANCE_FACTOR = 1 + 1e-9


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
        weighted_digits = F.transform(
            reversed_digits, lambda digit, i: digit * (i % 2 + 1)
        )
        return (
            total(
                F.transform(
                    weighted_digits, lambda n: F.when(n > 9, n - 9).otherwise(n)
                )
            )
            % 10
            == 0
        )

    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


@dataclass(frozen=True)
class Identifier:
    """A PII type, defined by a regex, a match validator and a function that normalises matches to canonical form."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


# Possessive quantifiers and anchoring to the start of a character run keep matching linear-time and avoid
# deep recursion on very long runs. Neither changes what is matched.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        F.lower,
    ),
    Identifier(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip, lambda value: value
    ),
    Identifier("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, _extract_digits),
    Identifier(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        _extract_digits,
    ),
)

# Secrets: values assigned to a credential-like name (if quoted or containing a digit), common access tokens
# with documented formats, and private keys.
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:key|token|secret|password|passwd|pwd|credentials?)["']?\x20?[=:]\x20?"""
)
_SECRET_PATTERNS = (
    rf"""(?<=["'])(?<={_SECRET_ASSIGNMENT_PATTERN}["'])[^\s"']{{6,}}+(?=["'])""",
    rf"""(?<=[=:]\x20?)(?<={_SECRET_ASSIGNMENT_PATTERN})(?=[\w+/.-]*?[0-9])[\w+/.-]{{7,}}[\w+/]=*+""",
    r"\b(?:(?:AKIA|ASIA)[A-Z0-9]{16}\b|(?:gh[opsru]_|github_pat_|glpat-|sk-|[sr]k_live_|xox[abps]-|AIza)[\w-]{20,}+)",
    r"eyJ(?<![\w-]eyJ)[\w-]{10,}+\.[\w-]{10,}+\.[\w-]{10,}+",
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
)
SECRET = Identifier(
    "secret", "|".join(_SECRET_PATTERNS), lambda value: F.lit(True), lambda value: value
)
ENTITIES = (*IDENTIFIERS, SECRET)
KINDS = (*(entity.kind for entity in ENTITIES), TERM_KIND)


def sanitise(
    docs: DataFrame,
    *,
    max_disclosure: float = 0.9,
    min_support: int = 2,
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Add the detected PII ``spans``, ordered by kind and start offset, and the ``sanitised`` text.

    Each span has ``start`` and ``end`` offsets in code points, a kind from ``KINDS`` and a ``replacement``.
    Identifiers and secrets are replaced with their kind, e.g. ``[EMAIL]``. A term is masked throughout a document
    if its disclosure score for an entity in that document is at least ``max_disclosure`` and the two co-occur, at
    any distance, in at least ``min_support`` distinct texts. It is replaced with its most specific ``broader``
    term in ``taxonomy`` (columns ``term`` and ``broader``) that is common enough to stay below the threshold,
    falling back to ``[REDACTED]``. Overlapping spans are merged and use the first span's replacement.

    Documents without identifiers or secrets are unchanged. Null text has no spans and stays null, and texts are
    scanned in full regardless of length. Duplicate rows each count towards the probabilities, count once towards
    support, and get identical results. Empty input returns no rows. Other columns pass through unless an output
    column has the same name.
    """
    if not 0 < max_disclosure <= 1 or min_support < 1:
        raise SettingsError(
            "max_disclosure must lie in (0, 1] and min_support be positive"
        )
    aliased = AliasedFrame(docs)
    n_docs = float(aliased.rows.count())
    scanned = stored(_scan_documents(aliased.rows), "scanned")
    vocabulary = stored(_build_vocabulary(aliased.rows), "vocabulary")
    cohorts = stored(_build_cohorts(scanned, min_support), "cohorts")
    # Most entities occur in only one text. Drop documents without a cohort to avoid shuffling their terms.
    candidate_docs = stored(
        scanned.select("key", "terms").join(cohorts, "key", "left_semi"), "examined"
    )
    pairs = _build_candidate_pairs(
        candidate_docs, cohorts, vocabulary, n_docs, max_disclosure
    )
    disclosing_terms = stored(
        _find_disclosing_terms(
            pairs, vocabulary, n_docs, max_disclosure, min_support, taxonomy
        ),
        "revealing",
    )
    # If a term discloses several entities, generalise it only when they all yield the same replacement.
    replacement = F.when(
        F.min("replacement") == F.max("replacement"), F.min("replacement")
    ).otherwise(REDACTION_PLACEHOLDER)
    term_replacements = (
        pairs.join(disclosing_terms, ["cohort", "term"])
        .groupBy("key", "term")
        .agg(replacement.alias("replacement"))
    )
    occurrences = candidate_docs.select(
        "key", F.inline("terms"), F.lit(TERM_KIND).alias("kind")
    )
    term_spans = occurrences.join(stored(term_replacements, "masked"), ["key", "term"])
    mentions = scanned.select("key", F.inline("found"))
    entity_spans = mentions.selectExpr(
        "key", "kind", "start", "end", "concat('[', upper(kind), ']') as replacement"
    )

    span_struct = span(
        F.col("start"),
        F.col("end"),
        kind=F.col("kind"),
        replacement=F.col("replacement"),
    )
    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(kind_order, span_struct.alias("span")))
    )
    spans = (
        entity_spans.union(term_spans.select(*entity_spans.columns))
        .distinct()
        .groupBy("key")
        .agg(sorted_spans["span"].alias("spans"))
    )
    docs_with_spans = aliased.rows.withColumn("key", row_key()).join(
        stored(spans, "spans"), "key", "left"
    )
    sanitised = F.when(F.col("spans").isNull(), F.col("text")).otherwise(
        _replace_spans(F.col("text"), F.col("spans"))
    )
    return aliased.restore(
        docs_with_spans, spans=F.coalesce("spans", F.array()), sanitised=sanitised
    )


def find_identifiers(text: Column) -> Column:
    """Return the spans of all valid identifiers, each with its ``kind`` and canonical-form hash (``entity``)."""

    def find_spans(identifier: Identifier) -> Column:
        kind = F.lit(identifier.kind)
        valid_matches = F.filter(
            find_match_spans(text, identifier.pattern),
            lambda match: identifier.is_valid(match["value"]),
        )
        return F.transform(
            valid_matches,
            lambda match: span(
                match["start"],
                match["end"],
                kind=kind,
                entity=F.xxhash64(kind, identifier.canonical(match["value"])),
            ),
        )

    return F.concat(*map(find_spans, ENTITIES))


def _term_hash(term: Column | str) -> Column:
    return F.xxhash64(F.lower(term))


def _terms(text: Column) -> Column:
    """Return the spans of all words that contain a letter and no ``@``, each with its hash as ``term``."""
    words = F.filter(
        find_match_spans(text, _TERM_PATTERN),
        lambda word: word["value"].rlike(r"\p{L}") & ~word["value"].contains("@"),
    )
    return F.transform(
        words,
        lambda word: span(word["start"], word["end"], term=_term_hash(word["value"])),
    )


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Return identifier spans (``found``) and ``terms`` for documents containing PII, with all values hashed."""
    text = F.col("text")
    # Prefilter: every entity contains or follows one of these markers.
    has_marker = reduce(
        or_,
        (text.contains(marker) for marker in ("AKIA", "ASIA", "AIza", "eyJ")),
        text.rlike("[0-9@=:_-]"),
    )
    scanned = with_columns_evaluated_once(
        docs.filter(has_marker), found=find_identifiers(text)
    )
    return scanned.filter(F.size("found") > 0).select(
        row_key().alias("key"),
        F.xxhash64(text).alias("text_hash"),
        "found",
        _terms(text).alias("terms"),
    )


def _build_vocabulary(docs: DataFrame) -> DataFrame:
    """Return each ``term`` in the corpus with its document frequency, ``n_term``."""
    terms = F.array_distinct(
        F.transform(
            F.regexp_extract_all(text_or_empty(), F.lit(_TERM_PATTERN), 0), _term_hash
        )
    )
    return (
        docs.select(F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )


def _build_cohorts(scanned: DataFrame, min_support: int) -> DataFrame:
    """Return one row per document and ``cohort``, a set of entities that occur in exactly the same documents.

    ``n_rows`` is the number of copies of the document, and ``n_entity`` is the cohort's document frequency.
    Entities in a cohort have the same disclosure score for every term, so they are paired as one unit, even for
    a large address directory. Entities in fewer than ``min_support`` distinct texts are dropped, since no term
    can co-occur with them often enough.
    """
    doc_entities = (
        scanned.select(
            "key",
            "text_hash",
            F.explode(F.array_distinct("found.entity")).alias("entity"),
        )
        .groupBy("key", "text_hash", "entity")
        .agg(F.count("*").alias("n_rows"))
    )
    cohort_id = F.xxhash64(F.sum(F.xxhash64("key").cast("decimal(38, 0)")))
    aggregations = [
        F.sum("n_rows").alias("n_entity"),
        cohort_id.alias("cohort"),
        _has_min_support(min_support),
    ]
    entities = doc_entities.groupBy("entity").agg(*aggregations).filter("is_supported")
    return (
        join_dimension(doc_entities, entities, ["entity"])
        .drop("entity", "is_supported")
        .distinct()
    )


def _has_min_support(min_support: int) -> Column:
    """Build an aggregate that checks for at least ``min_support`` distinct texts.

    For thresholds up to two, comparing min and max avoids a distinct count.
    """
    n_texts = (
        F.count_distinct("text_hash")
        if min_support > 2
        else F.expr("if(min(text_hash) < max(text_hash), 2, 1)")
    )
    return (n_texts >= min_support).alias("is_supported")


def _build_candidate_pairs(
    scanned: DataFrame,
    cohorts: DataFrame,
    vocabulary: DataFrame,
    n_docs: float,
    max_disclosure: float,
) -> DataFrame:
    """Pair each cohort in a document with every ``term`` there that could disclose it, along with its ``n_term``.

    A term is pruned only if it is too frequent to reach ``max_disclosure`` even if it appeared in all of the
    cohort's documents. Documents with many cohorts are split into blocks to spread the pairing across tasks.
    """
    max_doc_freq = (
        F.col("n_entity")
        * F.pow(n_docs / F.col("n_entity"), 1.0 - max_disclosure)
        * _TOLERANCE_FACTOR
    )
    cohorts = cohorts.withColumn("commonest", max_doc_freq)
    doc_stats = cohorts.groupBy("key").agg(
        F.max("commonest").alias("commonest"),
        F.ceil(F.count("*") / _BLOCK_ENTITIES).alias("n_blocks"),
    )
    could_disclose = F.col("n_term") <= F.col("commonest")
    terms = scanned.select(
        "key", F.explode(F.array_distinct("terms.term")).alias("term")
    ).join(vocabulary, "term")
    candidate_terms = (
        join_dimension(terms, doc_stats, ["key"])
        .filter(could_disclose)
        .groupBy("key")
        .agg(F.collect_set(F.struct("term", "n_term")).alias("terms"))
    )
    blocks = (
        join_dimension(cohorts, doc_stats.drop("commonest"), ["key"])
        .groupBy(
            "key", "text_hash", "n_rows", F.pmod("cohort", "n_blocks").alias("block")
        )
        .agg(
            F.collect_list(F.struct("cohort", "n_entity", "commonest")).alias("cohorts")
        )
    )
    # An explicit count stops AQE from coalescing these partitions, which are small only until exploded into pairs.
    n_partitions = int(scanned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        stored(blocks.join(candidate_terms, "key"), "blocks")
        .repartition(n_partitions, "key", "block")
        .select("*", F.inline("cohorts"))
        .select("*", F.inline("terms"))
        .filter(could_disclose)
        .select("key", "text_hash", "n_rows", "cohort", "n_entity", "term", "n_term")
    )


def _find_disclosing_terms(
    pairs: DataFrame,
    vocabulary: DataFrame,
    n_docs: float,
    max_disclosure: float,
    min_support: int,
    taxonomy: DataFrame | None,
) -> DataFrame:
    """Return the (``cohort``, ``term``) pairs that reach the disclosure threshold, each with its ``replacement``."""
    pmi_threshold = max_disclosure * F.log(n_docs / F.col("n_entity"))
    pmi = F.log(F.col("n_both") / F.col("n_term") * n_docs / F.col("n_entity"))
    disclosing_terms = (
        pairs.groupBy("cohort", "n_entity", "term", "n_term")
        .agg(F.sum("n_rows").alias("n_both"), _has_min_support(min_support))
        .filter(F.col("is_supported") & (pmi > 0) & (pmi >= pmi_threshold))
        .select("cohort", "term", pmi_threshold.alias("allowed"))
    )
    if taxonomy is None:
        return disclosing_terms.select(
            "cohort", "term", F.lit(REDACTION_PLACEHOLDER).alias("replacement")
        )

    # A term's information content is an upper bound on its PMI with any entity.
    information_content = F.log(n_docs / F.col("n_term"))
    broader_terms = (
        taxonomy.select(
            _term_hash("term").alias("narrow"),
            _term_hash("broader").alias("term"),
            "broader",
        )
        .join(vocabulary, "term")
        .select(
            F.col("narrow").alias("term"),
            F.struct(information_content.alias("information"), "broader").alias(
                "choice"
            ),
        )
    )
    most_specific = F.max(
        F.when(F.col("choice.information") < F.col("allowed"), F.col("choice"))
    )["broader"]
    replacement = F.coalesce(most_specific, F.lit(REDACTION_PLACEHOLDER)).alias(
        "replacement"
    )
    return (
        join_dimension(disclosing_terms, broader_terms, ["term"], "left")
        .groupBy("cohort", "term")
        .agg(replacement)
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Substitute each span's replacement into the text, merging overlapping spans.

    Starts and ends are sorted independently. A span begins a new interval unless the previous end is past its start.
    """

    def build_segments(context: Column) -> Column:
        def build_segment(current_span: Column, i: Column) -> Column:
            preceding_text = paged_substring(
                context["pages"], context["ends"][i], current_span["start"]
            )
            return F.when(
                context["ends"][i] <= current_span["start"],
                F.concat(preceding_text, current_span["replacement"]),
            )

        trailing_text = paged_substring(
            context["pages"], F.element_at(context["ends"], -1), F.length(text)
        )
        return F.array_append(
            F.transform(F.sort_array(spans), build_segment), trailing_text
        )

    ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    return F.array_join(
        let(
            F.struct(split_into_pages(text).alias("pages"), ends.alias("ends")),
            build_segments,
        ),
        "",
    )
