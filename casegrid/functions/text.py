"""Text helpers for dimensions and replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casegrid.functions._cols import as_col


def empty_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL; every other value is kept verbatim."""
    c = as_col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def markdown_quote(c: Column | str) -> Column:
    """Render a reply as a Markdown quote block.

    Every bullet character becomes an indented list marker, and '> ' is put
    at the start of the text and after each newline that is not the last
    character. An empty text becomes '> '; NULL stays NULL.
    """
    bulleted = F.replace(as_col(c), F.lit("•"), F.lit("  *"))
    return F.concat(F.lit("> "), F.regexp_replace(bulleted, r"\n(?!\z)", "\n> "))


def render_prompt(c: Column | str, before: str, after: str) -> Column:
    """Place the text between two template parts, verbatim.

    ``concat`` is used rather than ``format_string``, which would render NULL
    as the text 'null'.
    """
    return F.concat(F.lit(before), as_col(c), F.lit(after))


def reply_json(reply: Column | str, complaint: Column | str) -> Column:
    """A JSON object {"hasil": reply, "complaint": complaint}, nulls kept."""
    return F.to_json(
        F.struct(as_col(reply).alias("hasil"), as_col(complaint).alias("complaint")),
        {"ignoreNullFields": "false"},
    )
