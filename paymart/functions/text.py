"""Text clean-up: missing-value tokens, Unicode trimming and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paymart.schema import DOMAINS, NA_TOKENS

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, Ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A maximal run of letters with their combining marks, or of anything else.
_LETTER_RUNS = r"([\p{L}\p{M}]+|[^\p{L}\p{M}]+)"
# Values already in canonical form; title-casing leaves them unchanged.
_CANONICAL = sorted({v for values in DOMAINS.values() for v in values})


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str) -> Column:
    """NULL when the text is empty or exactly one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(NA_TOKENS), c)


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    A character-set trim rather than a regular expression: same result, and
    several times cheaper per row.
    """
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def title_case_runs(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Characters that are not letters split runs and stay as they are, so
    ``saint-jean`` becomes ``Saint-Jean`` and ``o'neil`` becomes ``O'Neil``.
    Text is upper-cased first, so letters that have several spellings in lower
    case or none in upper case (``ß``, ``ﬁ``) end the same whatever the input's case.
    ``initcap`` only splits on spaces, which is why it is applied to each run.
    """
    runs = F.regexp_extract_all(F.upper(_col(c)), F.lit(_LETTER_RUNS), 1)
    return F.array_join(F.transform(runs, F.initcap), "")


def normalize_category(c: Column | str) -> Column:
    """Strip Unicode white space, then title-case each run of letters.

    Idempotent and independent of the input's letter case. Blank text becomes
    ``''``; NULL stays NULL. Values that are already canonical skip the regex
    work through a hash-set lookup, which is the common case.
    """
    c = _col(c)
    return F.when(c.isin(_CANONICAL), c).otherwise(title_case_runs(strip_unicode(c)))
