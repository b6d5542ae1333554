"""Text rules as native Spark column expressions.

Each rule is a left-to-right, leftmost-longest, non-overlapping regex pass,
which is what ``regexp_replace`` does, so cleaning runs inside whole-stage code
generation with no Python in the row path.  Character classes are built from
character lists with every member escaped, which Java's regex dialect accepts for
any punctuation character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.constants import ASCII_PUNCTUATION, MARKS, SYMBOLS


def _escaped(chars: str) -> str:
    return "".join("\\" + c for c in chars)


SYMBOL = "[" + _escaped(SYMBOLS) + "]"          # one symbol
GAP = "[" + _escaped(SYMBOLS) + " ]"            # a symbol or a space
MARK = "[" + _escaped(MARKS) + "]"              # one clause mark
MARK_OR_SPACE = "[" + _escaped(MARKS) + " ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Link passes after the escape pairs: (pattern, replacement) in order.
LINK_RULES = (
    (r"(\[[^\]]*\])\(https?://[^)]*\)", "$1"),
    (r"https?://[^ ]*", ""),
    (r"www\.[^ ]*", ""),
    (r"(\[[^\]]*\])\(/[^/]*/[^ /]*/?\)", "$1"),
)

# Symbol and hyphen passes, in order.
SYMBOL_RULES = (
    (f"{GAP}+{SYMBOL}+{GAP}+", " "),
    (f"{GAP}+{SYMBOL}+", " "),
    (f"{SYMBOL}+{GAP}+", " "),
    (f"({MARK}){SYMBOL}+({MARK})", "$1$2"),
    (f"({MARK}){SYMBOL}", "$1"),
    (f"{SYMBOL}+({MARK})", "$1"),
    (f"{GAP}+-{GAP}+", " "),
    (f"{GAP}+-", " "),
    (f"-{GAP}+", " "),
    (f"({MARK})-+({MARK})", "$1$2"),
    (f"({MARK})-+", "$1"),
    (f"-+({MARK})", "$1"),
)

# Passes that set clause marks apart, after lower-casing.
MARK_RULES = (
    (f"({MARK})({MARK_OR_SPACE})", " $1 $2 "),
    (f"({MARK_OR_SPACE})({MARK})", " $1 $2 "),
)


# The same passes written so that each match attempt starts only at the first
# character of a run (the class is tested first, then a look back checks that
# the previous character is outside the run), with possessive repeats where
# giving characters back can never help.  They replace exactly the same text as the rules above, but in time
# linear in the length of a run of spaces, symbols, hyphens or brackets, where
# the plain forms retry every position of a run and take quadratic time.
FAST_LINK_RULES = (
    # A target that is never closed is matched to the end and put back, so it is read only once.
    (r"(\[[^\]\[]*+\])(?:\(https?://[^)]*+\)|(\(https?://[^)]*+)\z)", "$1$2"),
    (r"https?://[^ ]*", ""),
    (r"www\.[^ ]*", ""),
    (r"(\[[^\]\[]*+\])\(/[^/]*+/[^ /]*/?\)", "$1"),
)

FAST_SYMBOL_RULES = (
    (f"{GAP}(?<!{GAP}{GAP}) *+{SYMBOL}{GAP}++", " "),
    (f"{GAP}(?<!{GAP}{GAP}){GAP}*{SYMBOL}", " "),
    (f"{SYMBOL}+{GAP}+", " "),
    (f"({MARK}){SYMBOL}++({MARK})", "$1$2"),
    (f"({MARK}){SYMBOL}", "$1"),
    (f"{SYMBOL}(?<!{SYMBOL}{SYMBOL}){SYMBOL}*+({MARK})", "$1"),
    (f"{GAP}(?<!{GAP}{GAP}){GAP}*+-{GAP}++", " "),
    (f"{GAP}(?<!{GAP}{GAP}){GAP}*+-", " "),
    (f"-{GAP}++", " "),
    (f"({MARK})-++({MARK})", "$1$2"),
    (f"({MARK})-+", "$1"),
    (f"-(?<!--)-*+({MARK})", "$1"),
)


def _apply(c: Column, rules) -> Column:
    for pattern, repl in rules:
        c = F.regexp_replace(c, pattern, repl)
    return c


def strip_links(text: Column | str) -> Column:
    """Remove escape pairs, URLs and Markdown link targets, keeping link labels.

    1. The two-character sequences backslash-n and backslash-t become a space
       (real newlines and tabs stay).
    2. ``[label](http(s)://...)`` keeps ``[label]``; ``http(s)://`` and ``www.``
       runs are deleted up to the next space.
    3. ``[label](/x/y)`` with an optional final slash keeps ``[label]``.
    """
    c = _col(text)
    c = F.replace(c, F.lit("\\n"), F.lit(" "))
    c = F.replace(c, F.lit("\\t"), F.lit(" "))
    return _apply(c, FAST_LINK_RULES)


def strip_symbols(text: Column | str) -> Column:
    """Remove symbol runs and stray hyphens at word edges.

    Runs of symbols touching a space become one space, symbols next to a clause
    mark disappear, and the same two steps then apply to single hyphens, so a
    symbol or hyphen inside a word (``can't``, ``re-run``) stays.
    """
    return _apply(_col(text), FAST_SYMBOL_RULES)


def split_marks(text: Column | str) -> Column:
    """Lower-case and put spaces around clause marks that touch a mark or space."""
    return _apply(F.lower(_col(text)), MARK_RULES)


def split_tokens(text: Column | str) -> Column:
    """Split on the single space character and drop empty strings."""
    return F.filter(F.split(_col(text), " "), lambda t: t != "")


MODES = ("standard", "clean")


def comment_tokens(body: Column | str, mode: str = "standard") -> Column:
    """The whole cleaning chain from a raw comment body to its token list.

    ``mode='clean'`` also ends words and links at real newlines, carriage returns and tabs,
    and splits a clause mark that ends the text off its word.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode == "clean":
        spaced = F.translate(_col(body), "\n\r\t", "   ")
        return split_tokens(split_marks(F.concat(strip_symbols(strip_links(spaced)), F.lit(" "))))
    return split_tokens(split_marks(strip_symbols(strip_links(body))))


def is_mark_token(token: Column) -> Column:
    return token.isin(list(MARKS))


def mark_gaps(tokens: Column | str) -> Column:
    """The token list with every mark token replaced by null."""
    return F.transform(_col(tokens), lambda t: F.when(~is_mark_token(t), t))


def clause_ngrams(gapped: Column | str, n: int) -> Column:
    """Runs of ``n`` adjacent tokens with no mark token among them, joined by ``_``.

    ``gapped`` is :func:`mark_gaps` of the token list, computed in an earlier
    projection.  Each level zips the list with itself shifted by one more place;
    ``concat`` yields null as soon as a part is a mark (null) or past the end, and
    ``array_compact`` drops those, so no run crosses a mark.
    """
    arr = _col(gapped)
    grams = arr
    for k in range(1, n):
        grams = F.zip_with(grams, F.slice(arr, k + 1, F.size(arr)),
                           lambda left, right: F.concat(left, F.lit("_"), right))
    return F.array_compact(grams)


def search_terms(text: Column | str) -> Column:
    """Lyrics or a query to search terms.

    Split on runs of space, LF and CR (tab does not split), strip ASCII
    punctuation from both ends of each piece, drop empty pieces, lower-case.
    Order and repeats are kept.
    """
    pieces = F.split(_col(text), "[ \n\r]+")
    trimmed = F.transform(pieces, lambda p: F.btrim(p, F.lit(ASCII_PUNCTUATION)))
    return F.transform(F.filter(trimmed, lambda p: p != ""), lambda p: F.lower(p))
