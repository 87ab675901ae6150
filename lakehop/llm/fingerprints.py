"""Document fingerprints: a Merkle tree over sections and paragraphs.

A section is text between empty lines, a paragraph one of its lines. A paragraph's node is
the hash of its text, a section's that of its paragraphs' nodes, and the root that of the
sections' nodes: equal roots mean equal texts, and where roots differ, the branches that
differ show which paragraphs were edited. Each paragraph also keeps short hashes of its
blocks of BLOCK characters, so that a partly edited paragraph still counts in part when two
documents are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehop.llm.common import text_column

BLOCK = 24
_BLOCK_BITS = 24


def _joined(nodes: Column) -> Column:
    return F.sha2(F.array_join(F.transform(nodes, lambda n: n["hash"]), " "), 256)


def sections(text: Column) -> Column:
    """The tree below the root: per section its hash and paragraphs, per paragraph its hash and blocks."""
    def block(b: Column) -> Column:
        return F.xxhash64(b).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1)).cast("int")

    def paragraph(p: Column) -> Column:
        blocks = F.regexp_extract_all(p, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
        return F.struct(F.sha2(p, 256).alias("hash"), F.transform(blocks, block).alias("blocks"))

    split = F.transform(F.split(text, "\n\n"), lambda s: F.transform(F.split(s, "\n"), paragraph))
    return F.transform(split, lambda ps: F.struct(_joined(ps).alias("hash"), ps.alias("paragraphs")))


def fingerprints(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """The rows of docs with their text's root and blocks, in columns named with the prefix.

    root is 64 hexadecimal digits; blocks are the distinct block hashes of the whole text. A
    null text is an empty one. The new columns replace any of the same name.
    """
    tree = f"{prefix}sections"
    blocks = F.flatten(F.transform(tree, lambda s: F.flatten(F.transform(s["paragraphs"], lambda p: p["blocks"]))))
    return (docs.withColumn(tree, sections(text_column(docs, text)))
            .withColumns({f"{prefix}root": _joined(F.col(tree)), f"{prefix}blocks": F.array_distinct(blocks)})
            .drop(tree))


def fingerprint_text(root: Column, blocks: Column) -> Column:
    """A fingerprint as one string: the root, then six digits for each block."""
    digits = F.transform(blocks, lambda b: F.substring(F.hex(b + (1 << _BLOCK_BITS)), 2, 6))
    return F.lower(F.concat(root, F.lit(":"), F.array_join(digits, "")))


def likeness(root_a: Column, blocks_a: Column, root_b: Column, blocks_b: Column) -> Column:
    """1 for equal texts, else the Dice coefficient of their blocks, below 1."""
    total = F.size(blocks_a) + F.size(blocks_b)
    dice = 2.0 * F.size(F.array_intersect(blocks_a, blocks_b)) / F.greatest(total, F.lit(1))
    return F.when(root_a == root_b, 1.0).otherwise(F.least(dice, F.lit(0.999999)))


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Where two trees of sections() differ: [section, paragraph] pairs, counted from 0.

    Equal sections are not descended into. A paragraph that only one tree has differs.
    """
    def changed(s: Column) -> Column:
        a, b = F.get(before, s), F.get(after, s)
        longest = F.greatest(F.size(F.coalesce(a["paragraphs"], F.array())), F.size(F.coalesce(b["paragraphs"], F.array())))
        differing = F.filter(F.sequence(F.lit(0), longest - 1), lambda p: ~F.get(a["paragraphs"], p)["hash"].eqNullSafe(
            F.get(b["paragraphs"], p)["hash"]))
        return F.when(a["hash"].eqNullSafe(b["hash"]), F.expr("cast(array() as array<array<int>>)")).otherwise(
            F.transform(differing, lambda p: F.array(s, p)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(F.size(before), F.size(after)) - 1), changed))
