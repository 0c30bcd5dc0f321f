"""String normalisation: null tokens, outer white space, case folding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Text values that a CSV reader of the tabular kind treats as missing, in any column.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters counted as white space when stripping: ASCII blanks, the information separators
# \x1c-\x1f, NEL, no-break space and the Unicode space separators, line and paragraph separators.
_WS = (
    "\\t\\n\\x0b\\f\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)
_OUTER_WS = f"^[{_WS}]+|[{_WS}]+$"

# Boundaries between a run of letters and a run of anything else.
_LETTER_RUN_EDGE = r"(?<=\p{L})(?=\P{L})|(?<=\P{L})(?=\p{L})"


def null_if_token(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The value, or null when the whole value equals one of the null tokens."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast(StringType())).otherwise(c)


def strip_ws(c: Column) -> Column:
    """Remove outer white space, including tabs, no-break spaces and Unicode spaces."""
    return F.regexp_replace(c, _OUTER_WS, "")


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every maximal run of letters and lower-case the rest.

    Unlike ``initcap``, a word also starts after a hyphen or apostrophe:
    'guinea-bissau' -> 'Guinea-Bissau', "CÔTE D'IVOIRE" -> "Côte D'Ivoire".
    """
    pieces = F.split(c, _LETTER_RUN_EDGE)
    cased = F.transform(
        pieces,
        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
    )
    return F.when(c.isNull(), F.lit(None).cast(StringType())).otherwise(F.array_join(cased, ""))


def normalise_missing(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Null out null tokens in every string column and NaN in every floating column."""
    exprs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = null_if_token(c, tokens)
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        exprs.append(c.alias(field.name))
    return df.select(*exprs)
