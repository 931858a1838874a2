"""Text helpers: URL network location and phrase removal."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional scheme, then '//', then the network location up to '/', '?' or '#'.
NETLOC_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"


def netloc(url: Column) -> Column:
    """Network location of a URL (user part, host, port, case kept).

    '' when there is no '//' after an optional scheme. Never raises on
    malformed text (unlike ``parse_url`` under ANSI mode).
    """
    return F.regexp_extract(url, NETLOC_PATTERN, 1)


def remove_phrases(text: Column, phrases: Iterable[str]) -> Column:
    """Remove every occurrence of each phrase, one phrase after the other in
    the given order (case-sensitive, literal text); null stays null."""
    out = text
    for phrase in phrases:
        if phrase:
            out = F.regexp_replace(out, re.escape(phrase), "")
    return out


def normalise_code(code: Column) -> Column:
    """Currency-style code: trimmed and upper-cased (null stays null)."""
    return F.upper(F.trim(code))
