"""Document fingerprints: a Merkle tree over pieces, paragraphs and sections.

Blank lines part sections, lines are paragraphs, and a paragraph's pieces
hold up to 32 characters.  Every node's digest covers its children's, so
equal roots mean equal texts, and descending only where digests differ leads
to an edit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabular_insights.llm.text import let

PIECE = 32


def digest(level: str, children: Column) -> Column:
    return F.sha2(F.concat(F.lit(level), F.array_join(children, "")), 256)


def merkle_tree(text: Column, piece: int = PIECE) -> Column:
    """(root, sections) of a text; sections hold (digest, paragraphs), those (digest, pieces).

    A NULL text counts as empty.
    """
    def paragraph(line: Column) -> Column:
        cut = F.regexp_extract_all(line, F.lit(f"(?s).{{1,{piece}}}"), F.lit(0))
        return let(F.transform(cut, lambda p: F.sha2(p, 256)), lambda leaves: F.struct(
            digest("paragraph", leaves).alias("digest"), F.transform(leaves, lambda d: F.substring(d, 1, 8)).alias("pieces")))

    def section(block: Column) -> Column:
        return let(F.transform(F.split(block, "\n"), paragraph), lambda paragraphs: F.struct(
            digest("section", F.transform(paragraphs, lambda p: p["digest"])).alias("digest"), paragraphs.alias("paragraphs")))

    return let(F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section), lambda sections: F.struct(
        digest("text", F.transform(sections, lambda s: s["digest"])).alias("root"), sections.alias("sections")))


def serialized(tree: Column) -> Column:
    """The tree as a string: root, then per section and paragraph a short digest and the pieces'."""
    return F.concat_ws(":", tree["root"], F.array_join(F.transform(tree["sections"], lambda s: F.concat(
        F.substring(s["digest"], 1, 16), F.lit("="), F.array_join(F.transform(s["paragraphs"], lambda p: F.concat(
            F.substring(p["digest"], 1, 16), F.array_join(p["pieces"], ""))), ","))), ";"))


def leaves(tree: Column) -> Column:
    """The distinct piece digests of a tree."""
    return F.array_distinct(F.flatten(F.flatten(F.transform(
        tree["sections"], lambda s: F.transform(s["paragraphs"], lambda p: p["pieces"])))))


def likeness(a: Column, b: Column) -> Column:
    """Share of pieces that two trees have in common, of the larger one's; 1 for equal texts."""
    shared = let(leaves(a), lambda x: let(leaves(b), lambda y: F.size(F.array_intersect(x, y))
                                          / F.greatest(F.size(x), F.size(y), F.lit(1))))
    return F.when(a["root"] == b["root"], 1.0).otherwise(shared)


def edited_paragraphs(before: Column, after: Column) -> Column:
    """(section, paragraph) numbers in ``after``, from 0, whose text isn't in ``before``.

    Sections found unchanged are passed over without a look at their paragraphs.
    """
    def search(sections: Column, paragraphs: Column) -> Column:
        return F.flatten(F.transform(after["sections"], lambda s, i: F.when(
            F.array_contains(sections, s["digest"]), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
                F.filter(F.transform(s["paragraphs"], lambda p, k: F.when(~F.array_contains(paragraphs, p["digest"]), F.struct(
                    i.alias("section"), k.alias("paragraph")))), lambda x: x.isNotNull()))))
    return let(F.transform(before["sections"], lambda s: s["digest"]), lambda sections: let(
        F.flatten(F.transform(before["sections"], lambda s: F.transform(s["paragraphs"], lambda p: p["digest"]))),
        lambda paragraphs: search(sections, paragraphs)))
