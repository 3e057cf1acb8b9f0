"""Hand features of an ad's text, as ``Column`` expressions.

Every builder takes and returns ``Column`` objects, so batch jobs, the
screening stream and the saved model compute identical values from identical
raw columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from adsieve.functions.lexicon import SPAM_PATTERNS
from adsieve.schemas import MODEL_TEXT_COLUMNS

SHORT_WORDS = 300
ULTRA_SHORT_WORDS = 100


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filled(c) -> Column:
    """The column with null read as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def joined_text(cols=MODEL_TEXT_COLUMNS) -> Column:
    """Fields joined by single spaces, nulls as empty: n fields give n-1 separators."""
    return F.concat_ws(" ", *(filled(c) for c in cols))


def word_count(text) -> Column:
    """Pieces of the text split at every U+0020 space; empty pieces count.

    Counted as spaces + 1, which equals the size of the split without
    building the array.
    """
    t = _col(text)
    return (F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))) + F.lit(1)).cast("int")


def short_flag(words, limit: int = SHORT_WORDS) -> Column:
    return F.when(_col(words) < limit, 1).otherwise(0).cast("int")


def uppercase_ratio(text) -> Column:
    """ASCII capitals over all characters that are not U+0020; null for none."""
    t = _col(text)
    capitals = F.length(F.regexp_replace(t, r"[^A-Z]+", ""))
    non_space = F.length(F.replace(t, F.lit(" "), F.lit("")))
    return F.try_divide(capitals.cast("double"), non_space.cast("double"))


def upper_word_count(text) -> Column:
    """Words of the capitals-only text.

    Stripping everything but A-Z also strips the spaces, so the split always
    yields one piece; the value is therefore the constant 1 and needs no pass
    over the text.
    """
    return F.lit(1).cast("int")


def tag_ratio(text, words) -> Column:
    """Count of '<' and '>' characters per word; may exceed 1."""
    t = _col(text)
    brackets = F.length(t) - F.length(F.replace(F.replace(t, F.lit("<"), F.lit("")), F.lit(">"), F.lit("")))
    return F.try_divide(brackets.cast("double"), _col(words).cast("double"))


def spam_alternations(patterns=SPAM_PATTERNS) -> tuple[str | None, str | None]:
    """The lexicon as two alternations: (case-sensitive, lower-cased)."""
    exact = [p for p, cs in patterns if cs]
    lower = [p for p, cs in patterns if not cs]

    def alternation(ps):
        return "|".join(f"(?:{p})" for p in ps) if ps else None

    return alternation(exact), alternation(lower)


def spam_flag(text, patterns=SPAM_PATTERNS) -> Column:
    """1 if any lexicon pattern matches anywhere in the text, else 0.

    Plain phrases are looked for as they are, which costs far less than a regular expression.
    """
    t = _col(text)
    plain = [(p, cs) for p, cs in patterns if re.fullmatch("[A-Za-z0-9 ]+", p)]
    exact, lower = spam_alternations([p for p in patterns if p not in plain])
    hit = F.lit(False)
    for phrase, case_sensitive in plain:
        hit = hit | (t if case_sensitive else F.lower(t)).contains(phrase)
    if exact:
        hit = hit | t.rlike(exact)
    if lower:
        hit = hit | F.lower(t).rlike(lower)
    return F.when(hit, 1).otherwise(0).cast("int")


def pattern_hit(text, pattern: str, case_sensitive: bool) -> Column:
    """Whether one lexicon pattern matches the text."""
    t = _col(text)
    return (t if case_sensitive else F.lower(t)).rlike(pattern)


def no_html_list_flag(benefits="benefits", requirements="requirements") -> Column:
    """'true' when benefits lacks <ul> and requirements lacks <ol> and <li>.

    Case-sensitive; null fields read as empty.
    """
    b, r = filled(benefits), filled(requirements)
    return (~b.contains("<ul>") & ~r.contains("<ol>") & ~r.contains("<li>")).cast("string")


def company_key(profile) -> Column:
    """A stable 64-bit id of the exact profile text; null for null or empty.

    The first 15 hex digits of the text's MD5, read as a number: identical
    text gives the same id in every run, batch and table.
    """
    p = _col(profile)
    digest = F.conv(F.substring(F.md5(p), 1, 15), 16, 10).cast("bigint")
    return F.when(p.isNull() | (p == ""), F.lit(None).cast("bigint")).otherwise(digest)


def company(profile) -> Column:
    """The company of an ad: its exact profile text, null when null or empty."""
    p = _col(profile)
    return F.when(p == "", F.lit(None).cast("string")).otherwise(p)
