"""Writers: rankings as text lines.

A ranking is written as one line per row, ``(similarity, 'term')``, in
ranking order, with a NULL score written as ``None``. Numbers are printed
the way Python prints floats (``0.0005``, ``1e-05``), and the term is quoted
as Python quotes it, escaping backslashes, quotes and line breaks. The writer
refuses an output folder that already exists, before writing anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def python_float_text(x: Column) -> Column:
    """A double as Python's ``repr`` prints it, for values in [0, 1e16).

    Spark prints the same shortest digits but switches to ``E`` notation
    below 1e-3; Python keeps plain decimals down to 1e-4 and writes ``e-05``
    below that.
    """
    s = x.cast("string")
    sci = r"^(\d)\.(\d+)E-(\d+)$"
    lead = F.regexp_extract(s, sci, 1)
    frac = F.regexp_extract(s, sci, 2)
    exp = F.regexp_extract(s, sci, 3).cast("int")
    digits = F.concat(lead, F.when(frac == "0", F.lit("")).otherwise(frac))
    plain = F.concat(F.lit("0."), F.repeat(F.lit("0"), exp - 1), digits)
    mantissa = F.concat(lead, F.when(frac == "0", F.lit("")).otherwise(F.concat(F.lit("."), frac)))
    exponent = F.concat(mantissa, F.lit("e-"), F.lpad(exp.cast("string"), 2, "0"))
    return (
        F.when(~s.rlike(sci), s)
        .when(exp <= 4, plain)
        .otherwise(exponent)
    )


def python_quoted(term: Column) -> Column:
    """A string quoted the way Python's ``repr`` quotes it.

    Single quotes, unless the string holds a single quote and no double
    quote; backslashes, the chosen quote and line breaks are escaped.
    """
    t = F.regexp_replace(term, r"\\", r"\\\\")
    t = F.regexp_replace(t, "\n", r"\\n")
    t = F.regexp_replace(t, "\r", r"\\r")
    t = F.regexp_replace(t, "\t", r"\\t")
    double = term.contains("'") & ~term.contains('"')
    return F.when(double, F.concat(F.lit('"'), t, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.regexp_replace(t, "'", r"\\'"), F.lit("'"))
    )


def ranking_lines(ranking: DataFrame, score: str = "similarity") -> DataFrame:
    """``(value)`` text lines of a ranking, order kept."""
    number = F.coalesce(python_float_text(F.col(score)), F.lit("None"))
    return ranking.select(
        F.concat(F.lit("("), number, F.lit(", "), python_quoted(F.col("term")), F.lit(")"))
        .alias("value")
    )


def write_ranking(ranking: DataFrame, path: str, score: str = "similarity") -> None:
    """Write a ranking as text part files under a new folder ``path``.

    The ranking's global sort makes part 0 hold the best terms and the parts
    follow in order; nothing is collected to the driver.
    """
    ranking_lines(ranking, score).write.mode("errorifexists").text(path)
