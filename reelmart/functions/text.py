"""Length checks for stored text, and wildcard matching for the title search.

Searches are case-insensitive and match anywhere in a title. ``%`` matches any sequence of characters,
``_`` matches one character, and a backslash escapes the next character. Spark's ``ilike`` fails on a
backslash before an ordinary character and backtracks heavily on patterns with many ``%``. Both occur in
customer input, so the search text is translated to a regular expression instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName


def exceeds_length(text: ColumnOrName, max_length: int) -> Column:
    """Check whether the text is longer than ``max_length`` characters, ignoring trailing spaces."""
    return F.char_length(F.rtrim(text)) > max_length


def search_regex_sql(text_sql: str) -> str:
    """Build a SQL expression that converts a search text to a regex for matching lowercased titles.

    ``text_sql`` is itself a SQL expression, so DataFrame jobs and SQL functions share one definition. Each
    segment between two ``%`` becomes an atomic group, which matches once, at the earliest position.
    """
    escaped_sql = rf"regexp_replace(lower({text_sql}) || '%', r'(?s)\\(.)|([^%_])', r'\\Q$1$2\\E')"
    replace_underscore_sql = rf"regexp_replace({escaped_sql}, r'_(?!\\E)', '.')"
    replace_percent_sql = (
        rf"regexp_replace({replace_underscore_sql}, r'%(?!\\E)', ')(?>.*?')"
    )
    return rf"r'(?s)\A(?>.*?' || {replace_percent_sql} || r'\z)'"


def matches_search(title: ColumnOrName, text: str | None) -> Column:
    """Check whether a title matches a constant search text. A null title or text never matches."""
    literal = "NULL" if text is None else f"X'{text.encode().hex()}'"
    return F.rlike(
        F.lower(title), F.expr(search_regex_sql(f"CAST({literal} AS STRING)"))
    )


def split_on_wildcards(text: ColumnOrName) -> Column:
    """Split a search text into the literal segments between wildcards. A matching title contains all of them."""
    segments = F.regexp_extract_all(
        F.concat(F.lower(text), F.lit("%")), F.lit(r"(?s)((?:\\.|[^%_])++)")
    )
    return F.transform(
        segments, lambda segment: F.regexp_replace(segment, r"(?s)\\(.)", "$1")
    )
