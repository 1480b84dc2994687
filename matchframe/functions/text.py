"""Text expressions used to relate request titles to interests."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The interest vocabulary spells one interest two ways; scoring uses the second.
INTEREST_ALIASES = {"WorkInATeam": "WorkInTeam"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def camel_case_phrase(name) -> Column:
    """CamelCase written as lower-case words: a space goes between every
    lower-case ASCII letter and a following upper-case one
    ('WorkInATeam' gives 'work in ateam')."""
    return F.lower(F.regexp_replace(_col(name), "([a-z])([A-Z])", "$1 $2"))


def title_interest_prefix(title) -> Column:
    """The title with every space removed, cut before its first lower-case
    'needed'.  Null when the title is null or has no 'needed'."""
    squeezed = F.replace(_col(title), F.lit(" "), F.lit(""))
    pos = F.instr(squeezed, "needed")
    return F.when(pos > 0, F.substring(squeezed, F.lit(1), pos - 1))


def recode_interest(name, aliases: dict[str, str] | None = None) -> Column:
    """Replace an interest alias by its preferred name; exact match only."""
    aliases = INTEREST_ALIASES if aliases is None else aliases
    c = _col(name)
    out = None
    for old, new in aliases.items():
        out = (F.when(c == old, F.lit(new)) if out is None else out.when(c == old, F.lit(new)))
    return c if out is None else out.otherwise(c)
