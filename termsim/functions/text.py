"""Column expressions for the corpus line format.

A corpus line is ``<doc_id> <term> <term> ...``. Every function here returns a
plain Spark ``Column`` built from built-in expressions, so it runs inside
whole-stage code generation and never calls back into Python.

Line format rules:

* ``doc_id`` is the first run of non-whitespace characters. Whitespace is the
  Unicode set that Python's ``str.split()`` uses, which includes tab, ``\\r``,
  U+00A0 and the information separators U+001C-U+001F. A line without any
  non-whitespace has the id ``''``.
* ``terms`` are the pieces of the line split at every single U+0020 space, the
  first piece dropped. Doubled or trailing spaces give ``''`` terms. A line
  with no non-whitespace has no terms. Nothing is trimmed, case-folded or
  normalised, so terms compare byte for byte.
* An entity term fully matches ``gene_X_gene`` or ``dis_X_dis`` where ``X`` is
  one or more characters, none of them U+0020. Case matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters, as a regex character-class body: U+0009-U+000D,
# U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000. Both Java and RE2 read the \x{...} escapes.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# First run of non-whitespace characters: the document id of a line.
DOC_ID_PATTERN = f"[^{WHITESPACE_CLASS}]+"

# Full-match rule for tagged entity terms (gene_X_gene or dis_X_dis).
ENTITY_PATTERN = r"\A(?:gene_[^ ]+_gene|dis_[^ ]+_dis)\z"

# The term separator: one U+0020 space. No term can contain it, so a single
# space is also safe as an in-band marker that never equals a real term.
TERM_SEPARATOR = " "

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def query_term(query: Column | str) -> Column:
    """A query term as a column: a literal string, matched exactly (never as
    a pattern), or a column such as a scalar subquery that picks the term."""
    return query if isinstance(query, Column) else F.lit(query)


def doc_id(value: Column | str = "value") -> Column:
    """The document id of a line: its first run of non-whitespace, else ''.

    Never NULL, so joins on it add no inferred null filters and every reader
    of one tokenized scan keeps the same plan (and shares its shuffle).
    """
    return F.coalesce(F.regexp_extract(_col(value), DOC_ID_PATTERN, 0), F.lit(""))


def has_content(value: Column | str = "value") -> Column:
    """True when the line holds at least one non-whitespace character."""
    return _col(value).rlike(DOC_ID_PATTERN)


def line_terms(value: Column | str = "value") -> Column:
    """The terms of a line: split at each U+0020, first piece dropped.

    A line with no non-whitespace character has no terms at all, even if it
    contains spaces.
    """
    v = _col(value)
    pieces = F.split(v, TERM_SEPARATOR, -1)
    # The empty case slices the same array, so the result keeps its
    # "elements never NULL" type and exploded terms are never NULL either.
    return F.when(has_content(v), F.slice(pieces, 2, F.size(pieces))).otherwise(
        F.slice(pieces, 1, 0)
    )


def is_entity(term: Column | str = "term") -> Column:
    """True when the term is a well-formed gene or disease tag.

    A cheap prefix and suffix test runs first, so the regular expression,
    which decides, only sees the few tokens that could be tags.
    """
    t = _col(term)
    could_be = (t.startswith("gene_") & t.endswith("_gene")) | (
        t.startswith("dis_") & t.endswith("_dis")
    )
    return could_be & t.rlike(ENTITY_PATTERN)


def entity_kind(term: Column | str = "term") -> Column:
    """'gene' or 'dis' for an entity term, NULL for any other term."""
    t = _col(term)
    return (
        F.when(is_entity(t) & t.startswith("gene_"), F.lit("gene"))
        .when(is_entity(t), F.lit("dis"))
        .otherwise(F.lit(None).cast("string"))
    )


def entity_symbol(term: Column | str = "term") -> Column:
    """The X of gene_X_gene or dis_X_dis; NULL for any other term."""
    t = _col(term)
    n = F.length(t)
    return (
        F.when(is_entity(t) & t.startswith("gene_"), F.substring(t, F.lit(6), n - 10))
        .when(is_entity(t), F.substring(t, F.lit(5), n - 8))
        .otherwise(F.lit(None).cast("string"))
    )


def strip_whitespace(s: Column | str) -> Column:
    """Remove leading and trailing whitespace (the same set as doc ids)."""
    return F.regexp_replace(
        _col(s), f"\\A[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\\z", ""
    )


def nominal_date(file_name: Column | str = "file_name") -> Column:
    """The date in a landed file's '/dt=YYYY-MM-DD/' path segment.

    NULL when the segment is missing or is not a valid calendar date.
    """
    raw = F.regexp_extract(_col(file_name), r"/dt=(\d{4}-\d{2}-\d{2})/", 1)
    return F.when(raw != "", F.try_to_date(raw, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def base_file(file_name: Column | str = "file_name") -> Column:
    """A landed file's name with a '_retry<digits>' marker before '.txt' removed."""
    return F.regexp_replace(_col(file_name), r"_retry[0-9]+(\.txt)\z", "$1")
