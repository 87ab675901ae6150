"""Pulling readings out of stored search-result pages."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehop.operators.joins import free_name

#: Leading or trailing white space, the no-break space U+00A0 included.
_EDGE_SPACE = r"^[\s\u00A0]+|[\s\u00A0]+$"


def start_tag(element_id: str) -> str:
    """Regex for the start tag of an element whose id attribute equals element_id exactly.

    Either quote style counts; 'wob_tm_f' or a data-id attribute do not. Group 1 is the
    element's name.
    """
    return r"(?s)<([A-Za-z][A-Za-z0-9]*)(?:\s[^>]*?)?\sid\s*=\s*([\"'])" + re.escape(element_id) + r"\2[^>]*>"


_COMMENT = r"(?s)<!--.*?-->"


def _held(pieces: Column) -> Column:
    """How many of the pieces lie inside the element, and its depth at the end: 0 if it was closed."""
    def count(seen: Column, piece: Column) -> Column:
        step = F.when(piece.startswith("</"), -1).when(piece.startswith("<"), 1).otherwise(0)
        depth = F.when(seen["depth"] > 0, seen["depth"] + step).otherwise(0)
        return F.struct(depth.alias("depth"), (seen["held"] + (depth > 0).cast("int")).alias("held"))

    return F.aggregate(pieces, F.struct(F.lit(1).alias("depth"), F.lit(0).alias("held")), count)


def with_element_texts(pages: DataFrame, html: str, ids: dict[str, str]) -> DataFrame:
    """The pages with a column for each name of ids: the text of the first element with that id.

    The text is NULL when the element is absent or never closed. Elements of its own name may lie
    inside it, and comments don't count. Tags are removed, character references decoded
    ('&nbsp;' -> U+00A0, '&#37;' -> '%') and white space around the result trimmed; inner spacing stays.

    The page after the element's start tag is cut before each tag of its name, and the pieces are
    counted until as many elements were closed as opened. Each step is a column of its own, so that
    Spark computes it once.
    """
    kept = pages.columns
    names = {name: free_name(kept, f"_{name}") for name in ids}
    page = free_name(kept, "_page")
    rows = pages.withColumn(page, F.regexp_replace(html, _COMMENT, ""))
    parts = {names[n]: F.split(page, start_tag(i), 2) for n, i in ids.items()}
    rows = rows.withColumns(parts)

    def pieces(part: str, pattern: str) -> Column:
        found = F.get(part, F.lit(1))
        opened = F.substring(F.col(page), F.length(F.get(part, F.lit(0))) + 1, F.length(page) - F.length(F.get(part, F.lit(0))) - F.length(found))
        tag = F.concat(F.lit("(?i)(?=</?"), F.regexp_extract(opened, pattern, 1), F.lit(r"[\s/>])"))
        return F.when(found.isNotNull(), F.split(F.concat(F.lit(" "), found), tag))

    rows = rows.withColumns({names[n]: pieces(names[n], start_tag(i)) for n, i in ids.items()})
    rows = rows.withColumns({names[n]: F.struct(F.col(names[n]).alias("pieces"), _held(F.col(names[n])).alias("end")) for n in ids})

    def inner(column: str) -> Column:
        end = F.col(column)["end"]
        held = F.array_join(F.slice(F.col(column)["pieces"], F.lit(1), end["held"]), "")
        return F.when(end["depth"] == 0, F.regexp_replace(held, r"<[^>]*>", ""))

    rows = rows.withColumns({names[n]: inner(names[n]) for n in ids})

    def text(column: str) -> Column:
        decoded = F.call_function("reflect", F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), F.col(column))
        return F.regexp_replace(F.when(F.contains(F.col(column), F.lit("&")), decoded).otherwise(F.col(column)), _EDGE_SPACE, "")

    return rows.select(*(F.col(f"`{c}`") for c in kept if c not in ids), *(text(names[n]).alias(n) for n in ids))


def composed(text: Column | str) -> Column:
    """The text in composed Unicode form (NFC)."""
    c = F.col(text) if isinstance(text, str) else text
    changed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))
    return F.when(c.rlike(r"[^\x00-\x7F]"), changed).otherwise(c)


#: Marks a word boundary inserted after every non-letter; removed again after initcap.
_BOUNDARY = "\u0001 "


def title_case(name: Column | str) -> Column:
    """Trim a name, then upper-case each letter that starts it or follows a non-letter
    and lower-case the rest ("orrin's ford" -> "Orrin'S Ford").

    initcap starts words only after spaces, so a boundary mark and a space are put after
    every non-letter, initcap runs, and the marks are taken out again.
    """
    c = F.col(name) if isinstance(name, str) else name
    trimmed = F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    marked = F.regexp_replace(F.lower(trimmed), r"(\P{L})", "$1" + _BOUNDARY)
    return F.replace(F.initcap(marked), F.lit(_BOUNDARY), F.lit(""))
