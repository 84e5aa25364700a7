"""Column expressions for codes and keyword search."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_as_text(c: str | Column) -> Column:
    """Render a code as text: drop one float-style trailing '.0', keep the rest.

    '541611.0' becomes '541611'; '0401' stays '0401'; NULL stays NULL.
    """
    value = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.regexp_replace(value, r"\.0$", "")


def split_keywords(keywords: str | Iterable[str] | None) -> list[str]:
    """Split comma-separated keywords, trim each, and drop empty pieces."""
    if keywords is None:
        return []
    pieces = keywords.split(",") if isinstance(keywords, str) else list(keywords)
    return [p.strip() for p in pieces if p is not None and p.strip()]


def keyword_pattern(keyword: str, regex: bool = True) -> str:
    """One keyword as a case-insensitive, Unicode-folding Java pattern."""
    body = keyword if regex else _quote(keyword)
    return f"(?iu)(?:{body})"


def any_keyword_pattern(keywords: Iterable[str], regex: bool = True) -> str:
    """All keywords as one alternation, so each row is scanned once."""
    bodies = [k if regex else _quote(k) for k in keywords]
    return "(?iu)" + "|".join(f"(?:{b})" for b in bodies)


def matches(c: str | Column, pattern: str) -> Column:
    """True when the text contains a match anywhere; NULL text never matches."""
    value = F.col(c) if isinstance(c, str) else c
    return F.coalesce(value.rlike(pattern), F.lit(False))


def _quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"
