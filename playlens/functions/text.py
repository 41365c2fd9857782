"""Text normalisation, dictionary segmentation and tokenisation as column expressions.

Segmentation is forward longest match on a lexicon: scanning left to right, take the
longest lexicon word starting at the current position; otherwise one Han character;
otherwise the longest run of non-Han letters and digits; anything else is skipped.
Text and lexicon are first normalised by Unicode NFKC and lower-cased, so case and
width never change tokens.

The lexicon is compiled into one regular expression - a trie of the words, each node
trying its longer continuations before accepting the word that ends there - followed by
the Han and letter-run alternatives.  Java's regex alternation is ordered, so
``regexp_extract_all`` with this pattern is exactly forward longest match, evaluated in
the JVM with no Python per row.  The lexicon is a bounded dimension: its size is checked
before it is compiled into the plan.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from playlens.functions.numbers import trim_space

# Upper bounds on a lexicon compiled into a pattern.
MAX_LEXICON_WORDS = 500_000
MAX_PATTERN_CHARS = 16_000_000

HAN = r"\p{IsHan}"
NON_HAN_RUN = r"[[\p{L}\p{N}]&&[^\p{IsHan}]]+"
LETTER_DIGIT_RUN = r"[\p{L}\p{N}]+"


@pandas_udf(StringType())
def _nfkc_lower(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).lower())


def normalize_text(c: Column | str) -> Column:
    """NFKC-normalised, lower-cased text; null counts as empty.

    NFKC has no built-in Spark function, so this one step runs as an Arrow-batched
    pandas UDF; everything after it stays in the JVM.
    """
    col = F.col(c) if isinstance(c, str) else c
    return _nfkc_lower(F.coalesce(col, F.lit("")))


def lexicon_words(lexicon: DataFrame, col: str = "word") -> DataFrame:
    """Normalised lexicon: NFKC, lower case, trimmed, empty entries dropped, repeats collapsed."""
    words = lexicon.select(trim_space(normalize_text(col)).alias("word"))
    return words.where(F.col("word") != F.lit("")).distinct()


def _escape(ch: str) -> str:
    if ch.isalnum() and ch.isascii():
        return ch
    if unicodedata.category(ch)[0] in "LN":
        return ch
    return "\\x{%x}" % ord(ch)


# Nodes with more branches than this dispatch on the next character by range.
DISPATCH_FANOUT = 8


def _dispatch(branches: list[tuple[str, str]]) -> str:
    """Alternation over branches sorted by first character, split in halves behind
    lookahead range checks so a position costs about log2(len) character tests."""
    if len(branches) <= DISPATCH_FANOUT:
        return "|".join(body for _, body in branches)
    mid = len(branches) // 2
    left, right = branches[:mid], branches[mid:]
    lo, hi = _escape_class(left[0][0]), _escape_class(left[-1][0])
    return f"(?=[{lo}-{hi}])(?:{_dispatch(left)})|(?:{_dispatch(right)})"


def _escape_class(ch: str) -> str:
    return "\\x{%x}" % ord(ch)


def trie_pattern(words: list[str]) -> str:
    """A regex matching, at a position, the longest of ``words`` that starts there.

    Each trie node tries its continuations before accepting the word ending there
    (a greedy optional group), and its continuations start with distinct characters, so
    the first successful path is the longest match.
    """
    root: dict = {}
    for w in words:
        node = root
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = {}

    def emit(node: dict) -> str:
        branches = [(ch, _escape(ch) + emit(child)) for ch, child in sorted(node.items()) if ch != ""]
        if not branches:
            return ""
        body = branches[0][1] if len(branches) == 1 else "(?:" + _dispatch(branches) + ")"
        if "" in node:
            return f"(?:{body})?"
        return body

    return emit(root)


def segmentation_pattern(words: list[str]) -> str:
    """The full forward-longest-match pattern for a normalised word list."""
    if len(words) > MAX_LEXICON_WORDS:
        raise ValueError(f"lexicon has more than {MAX_LEXICON_WORDS} words")
    alternatives = [HAN, NON_HAN_RUN]
    if words:
        alternatives.insert(0, trie_pattern(words))
    pattern = "|".join(alternatives)
    if len(pattern) > MAX_PATTERN_CHARS:
        raise ValueError("lexicon pattern is too large to compile into the plan")
    return pattern


_EDGE_SPACE = regex.compile(r"^\p{White_Space}+|\p{White_Space}+$")


def normalize_word(word: str) -> str:
    """One word normalised as :func:`lexicon_words` does: NFKC, lower case, trimmed of
    Unicode white space."""
    return _EDGE_SPACE.sub("", unicodedata.normalize("NFKC", word).lower())


def collect_lexicon(lexicon: DataFrame, col: str = "word") -> list[str]:
    """The normalised lexicon as a sorted list, after checking it is within bounds.

    The distinct raw words are collected (at most ``MAX_LEXICON_WORDS`` of them, else an
    error) and normalised on the driver, which is the same rule as :func:`lexicon_words`
    without starting a job with Python workers for a small dimension table.
    """
    rows = lexicon.select(col).where(F.col(col).isNotNull()).distinct().limit(MAX_LEXICON_WORDS + 1).collect()
    if len(rows) > MAX_LEXICON_WORDS:
        raise ValueError(f"lexicon has more than {MAX_LEXICON_WORDS} words")
    return sorted({w for w in (normalize_word(r[0]) for r in rows) if w})


def segment(normalized: Column, pattern: str) -> Column:
    """Tokens of already-normalised text under a pattern from :func:`segmentation_pattern`."""
    return F.regexp_extract_all(normalized, F.lit(pattern), 0)


def segment_text(c: Column | str, pattern: str) -> Column:
    """Normalise, then segment."""
    return segment(normalize_text(c), pattern)


def tokenize_text(c: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits of the normalised text (Han runs stay whole)."""
    return F.regexp_extract_all(normalize_text(c), F.lit(LETTER_DIGIT_RUN), 0)


def explode_tokens(df: DataFrame, tokens: Column | str, keep: list[str] | None = None, out: str = "word") -> DataFrame:
    """One row per token occurrence, with the ``keep`` columns.

    A plain ``explode`` lets the optimizer infer a ``size(tokens) > 0`` filter and push it
    below earlier shuffles and aggregates, where it would segment every row a second
    time; ``explode_outer`` followed by a null check gives the same rows without that.
    """
    col = F.col(tokens) if isinstance(tokens, str) else tokens
    return df.select(*(keep or []), F.explode_outer(col).alias(out)).where(F.col(out).isNotNull())

