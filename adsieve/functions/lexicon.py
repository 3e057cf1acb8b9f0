"""The spam lexicon of the fraud screen.

Twenty unanchored patterns, in the order the screen has always listed them.
Each entry is ``(pattern, case_sensitive)``: case-sensitive patterns run on
the ad text as it is, the others on its lower-cased form.  ``_{40}`` is forty
underscores in a row.  Patterns are Java regular expressions, so ``\\w`` is an
ASCII letter, digit or underscore.
"""

SPAM_PATTERNS = (
    ("six figure salary", False),
    ("adventur", False),
    (r"get\s*\w*\s*cash", False),
    ("fantastic income", False),
    ("RIGHT NOW", True),
    ("your own boss", False),
    ("urgently", False),
    ("quick advancement", False),
    ("high earnings", False),
    ("earliest", False),
    ("img", False),
    ("bright future", False),
    ("_{40}", False),
    (r"no\s*\w*\s*recruiters", False),
    (r"data\s*\w*\s*entry", False),
    ("typist", False),
    ("click here", False),
    ("work from home", False),
    ("internet access", False),
    ("clerk", False),
)
