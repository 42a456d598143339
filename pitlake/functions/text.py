"""Whitespace normalization, word counts, token estimates and search term extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The usual estimate for English prose.
WORDS_PER_TOKEN = 0.75


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def cleaned(text: Column) -> Column:
    """Convert CRLF to LF, collapse repeated spaces, trim lines and collapse consecutive blank lines into one."""
    text = _replace_literal(text, "\r\n", "\n")
    text = F.regexp_replace(text, r"[ \t\xa0]{2,}|[\t\xa0]", " ")
    text = _replace_literal(_replace_literal(text, " \n", "\n"), "\n ", "\n")
    return strip_whitespace(F.regexp_replace(text, r"\n{3,}", "\n\n"))


def word_count(text: Column) -> Column:
    """Count words separated by any Unicode whitespace."""
    return F.regexp_count(text, F.lit(r"(?U)\S+"))


def single_spaced_word_count(text: Column) -> Column:
    """Count words, assuming they are joined by single spaces. Cheaper than ``word_count``."""
    return F.octet_length(text) - F.octet_length(_replace_literal(text, " ", "")) + 1


def estimate_tokens(num_words: Column) -> Column:
    """Estimate the number of model tokens from a word count."""
    return F.rint(num_words / WORDS_PER_TOKEN).cast("int")


def terms(text: Column) -> Column:
    """Extract lowercased alphanumeric terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
