"""Incrementally sync a copy of a corpus using patches derived from the documents' Merkle trees.

The sender creates patches from the new texts and needs only the fingerprints of the old ones. The receiver applies
them to the old texts and verifies each result against its root hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.expressions import (
    paged_substring,
    span_gaps,
    let,
    split_into_pages,
    span,
    text_or_empty,
)
from spotwatt.llm.fingerprints import compare_trees, merkle_tree
from spotwatt.llm.frames import AliasedFrame
from spotwatt.operators.frames import with_columns_evaluated_once, join_dimension


def make_patches(before: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace the text in each row of ``docs`` with a ``patch``. ``before`` needs only ``doc_id`` and ``tree``.

    A patch holds the ``base`` text's root hash, the target ``root``, and ``edits``: spans of the base text, each
    with its replacement in ``put``. Unchanged text has no edits, and null text gets a null patch. The base is the
    previous text with the same id (the smallest root if there are several, the empty text if there is none). Null ids
    match each other, duplicate rows get identical patches, and other columns pass through unless named ``patch``.
    """
    aliased = AliasedFrame(docs)
    base_trees = before.groupBy(_id_key().alias("id")).agg(
        F.min_by("tree", "tree.root").alias("earlier")
    )
    joined = join_dimension(
        aliased.rows.withColumn("id", _id_key()), base_trees, ["id"], "left"
    )
    trees = with_columns_evaluated_once(
        joined,
        old=F.coalesce("earlier", merkle_tree(F.lit(""))),
        new=merkle_tree("text"),
    )

    def build_edits(pages: Column) -> Column:
        def add_replacement(edit: Column) -> Column:
            return span(
                edit["old_start"],
                edit["old_end"],
                put=paged_substring(pages, edit["new_start"], edit["new_end"]),
            )

        return F.transform("edits", add_replacement)

    edits = let(split_into_pages(F.col("text")), build_edits).alias("edits")
    patch = F.when(
        F.col("text").isNotNull(),
        F.struct(F.col("old.root").alias("base"), F.col("new.root"), edits),
    )
    return aliased.restore(compare_trees(trees, "old", "new"), patch=patch).drop("text")


def apply_patches(docs: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply ``patches`` to the previous ``docs``, replacing each row's patch with the resulting ``text``.

    ``verified`` is true if the result matches the patch's root hash. On a mismatch (a missing or modified base, or
    a modified patch), the text is null. A null patch yields null text and counts as verified.
    """
    aliased = AliasedFrame(patches.drop("text"), "patch")
    keys = {"id": _id_key(), "base": merkle_tree("text")["root"]}
    keyed_docs = with_columns_evaluated_once(docs.select("doc_id", "text"), **keys)
    base_texts = keyed_docs.groupBy(*keys).agg(F.any_value("text").alias("text"))
    joined = join_dimension(
        aliased.rows.withColumns(keys | {"base": F.col("patch.base")}),
        base_texts,
        list(keys),
        "left",
    )
    patched = with_columns_evaluated_once(
        joined, rebuilt=_apply_edits(text_or_empty(), F.col("patch.edits"))
    )
    is_verified = F.col("patch").isNull() | merkle_tree("rebuilt")["root"].eqNullSafe(
        F.col("patch.root")
    )
    checked = with_columns_evaluated_once(patched, verified=is_verified)
    return aliased.restore(
        checked, "verified", text=F.expr("if(verified, rebuilt, null)")
    ).drop("patch")


def _id_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))


def _apply_edits(text: Column, edits: Column) -> Column:
    def build_segments(pages: Column) -> Column:
        def build_segment(gap: Column, edit: Column) -> Column:
            return F.concat_ws(
                "",
                paged_substring(
                    pages, gap["start"], F.greatest(gap["start"], gap["end"])
                ),
                edit["put"],
            )

        return F.zip_with(span_gaps(edits, F.length(text)), edits, build_segment)

    return F.array_join(let(split_into_pages(text), build_segments), "")
