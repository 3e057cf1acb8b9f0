"""Tokens and phrase matches of one ad, as array expressions evaluated inside its row.

Both are arrays computed with Spark's higher-order functions, so they need no
Python.  ``operators.phrases.annotate`` looks up lemmas and tags between the two.

Phrase patterns work on runs: maximal stretches of one word class (noun
``N`` for tags starting NN, verb ``V`` for VB, adjective ``J`` for JJ,
anything else ``O``).  A match is a sequence of whole adjacent runs ending
at the first noun of a noun run, except ``NN+ NN`` (a whole noun run of two
or more) and ``NN`` (each noun alone).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TAG = "NN"

# The six tag patterns of the phrase chunker, in their listed order.
CHUNK_PATTERNS = ("JJ+ NN", "NN+ NN", "VB+ NN", "NN", "VB+ NN+ JJ+ NN", "VB+ JJ+ NN")

# Unicode-aware white space, so a no-break space separates tokens too.
_SPACE = r"(?U)\s"


def tokens(text: Column) -> Column:
    """Lower-cased white-space tokens with every non-letter removed; empties dropped.

    Non-letters are stripped from the whole text before splitting, which
    leaves token boundaries where they were and costs two regex passes per
    ad instead of one per token.
    """
    letters = F.regexp_replace(F.lower(text), r"(?U)[^\p{L}\s]+", "")
    return F.filter(F.split(letters, _SPACE + "+"), lambda t: t != "")


def _word_class(tag):
    return (
        F.when(tag.startswith("NN"), "N")
        .when(tag.startswith("VB"), "V")
        .when(tag.startswith("JJ"), "J")
        .otherwise("O")
    )


# A tagged word in the text that the patterns are matched in: its class and position stand between these marks.
_WORD, _LEMMA = "\x01", "\x02"
_N, _V, _J = (f"(?:{_WORD}{c}[^{_WORD}]*+)" for c in "NVJ")

# One expression per chunk pattern.  The second branch steps over a run that starts no match, so no run is
# tried again from its middle; possessive repeats need no stack, however long a run is.
_EXPRESSIONS = (
    f"({_J}++{_N})|{_J}++",
    f"({_N}{{2,}}+)|{_N}",
    f"({_V}++{_N})|{_V}++",
    f"({_N})",
    f"({_V}++{_N}++{_J}++{_N})|{_V}++",
    f"({_V}++{_J}++{_N})|{_V}++",
)


def add_phrase_matches(df: DataFrame, lemmas: str = "lemmas", tags: str = "tags", out: str = "matches") -> DataFrame:
    """Adds ``out``: array of struct(start_pos, pattern_no, pattern, phrase).

    Sorted by start position, then pattern order.  The tagged words become one
    string, in which each pattern is a regular expression, so an ad costs time linear in its tokens.
    """
    tagged = F.zip_with(lemmas, F.transform(tags, lambda t, i: F.concat(F.lit(_WORD), _word_class(t), i.cast("string"), F.lit(_LEMMA))),
                        lambda lemma, mark: F.concat(mark, lemma))
    df = df.withColumn("_tagged", F.array_join(tagged, ""))

    def found(no: int) -> Column:
        return F.transform(
            F.filter(F.regexp_extract_all("_tagged", F.lit(_EXPRESSIONS[no]), F.lit(1)), lambda m: m != ""),
            lambda m: F.struct(
                F.substring_index(F.substring(m, 3, 10), _LEMMA, 1).cast("int").alias("start_pos"),
                F.lit(no).alias("pattern_no"),
                F.lit(CHUNK_PATTERNS[no]).alias("pattern"),
                F.substring(F.regexp_replace(m, f"{_WORD}[NVJ][0-9]+{_LEMMA}", " "), 2, 2147483647).alias("phrase"),
            ),
        )

    return df.withColumn(out, F.array_sort(F.concat(*(found(no) for no in range(len(CHUNK_PATTERNS)))))).drop("_tagged")


def phrase_list(matches: Column) -> Column:
    """The phrase strings of the matches, in match order, duplicates kept."""
    return F.transform(matches, lambda x: x["phrase"])
