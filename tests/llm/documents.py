"""Helpers for generating synthetic test documents."""

import random
from collections import Counter

from pyspark.sql import functions as F

from spotwatt.runtime import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Output and intermediate column names, including a case variant and a name that needs quoting.
CONFLICTING_COLUMNS = (
    *"size shard slot key digest data score hits spans copies target words start end node block group".split(),
    *"lot identity serial occurrence n_links tree fingerprint likeness edits whitened vector".split(),
    *"patch base earlier old new rebuilt restored".split(),
    *"leaf subroot proof verified held id tile position levels container".split(),
    *"n_words n_hit lang_pred rejected licence findings kept runs place Tie _carried2 a.b".split(),
)


def random_text(seed, n_words, letters="aeioubdklmnrst"):
    """Generate space-separated words of random letters from a seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_near_duplicate(text, n_edits, seed):
    """Return a near-duplicate of the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(long_text_words=40_000):
    """Return (id, text) rows covering nulls, blanks, duplicate rows and ids, non-BMP characters and very long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (None, random_text(91, 90)),
        (None, None),
        (9004, random_text(92, 90)),
        (9004, random_text(92, 90)),
        (9004, random_text(93, 90)),
        (9005, "İ ÀB c \U0001f600\x00 ß end"),
        (9006, random_text(94, long_text_words)),
    ]


def documents(spark, rows):
    """Create a documents DataFrame from (id, text, ...) tuples, filling omitted columns with null."""
    return create_local_df(
        spark, SCHEMA, [(*row, None, None, None)[:5] for row in rows]
    ).repartition(3)


def with_conflicting_columns(docs):
    """Add a literal column for each name in CONFLICTING_COLUMNS to test for name collisions."""
    return docs.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def count_row_occurrences(df, *columns):
    """Count the occurrences of each distinct row, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
