"""Column expressions over names and record text.

All of them are built-in Spark SQL expressions except ``fold``, which needs Unicode
decomposition and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from noema import catalog

# An apostrophe that does not sit between two word characters (letters, digits, underscore).
LONE_QUOTE = r"(?<![\p{L}\p{N}_])'|'(?![\p{L}\p{N}_])"

# A word-sense name carries the id of the node naming its sense after the first '>'.
SENSE_REF = r">([0-9]+)"


def strip_quotes(line: Column) -> Column:
    """Delete each single quote that is not between two word characters.

    ``'l'été'`` becomes ``l'été``; quotes that wrap a field go, apostrophes inside words stay.
    """
    return F.regexp_replace(line, LONE_QUOTE, "")


def sense_id(name: Column) -> Column:
    """Id of the node naming the sense of a word-sense name such as ``avocat>14``.

    The digits right after the first ``>`` that is followed by digits; NULL when there is
    none or when the number does not fit a BIGINT.
    """
    digits = F.regexp_extract(name, SENSE_REF, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def base_word(name: Column) -> Column:
    """The part of a name before its first ``>``; the whole name when it has none."""
    return F.substring_index(name, ">", 1)


def sense_label(name: Column, sense_name: Column) -> Column:
    """Readable label: ``base>(sense name)`` when the sense resolves, else the name itself."""
    return F.when(sense_name.isNotNull(), F.concat(base_word(name), F.lit(">("), sense_name, F.lit(")"))).otherwise(name)


def _fold_one(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@F.pandas_udf(StringType())
def _fold_udf(names: pd.Series) -> pd.Series:
    return names.map(_fold_one, na_action="ignore")


def fold(name: Column) -> Column:
    """Matching key up to case, accents and spacing.

    Canonical decomposition, combining marks removed, lower case, outer white space
    removed and inner white-space runs made one space.
    """
    return _fold_udf(name)


def explanation(
    status: Column,
    proof: Column,
    mode: Column,
    term_a: Column,
    relation: Column,
    term_b: Column,
    via_label: Column,
    hop_name: Column | None = None,
) -> Column:
    """The sentence wording an answer; NULL for rejected questions.

    ``hop_name`` is the relation printed for the first hop, by default r_isa, r_hypo or
    the asked relation for modes 1, 2 and 3.
    """
    hop = hop_name if hop_name is not None else catalog.first_hop_name(mode, relation)
    two_hop = F.concat(
        F.lit(catalog.YES_PREFIX), term_a, F.lit(" "), hop, F.lit(" "), via_label,
        F.lit(" et "), via_label, F.lit(" "), relation, F.lit(" "), term_b,
    )
    direct = F.concat(F.lit(catalog.YES_PREFIX), term_a, F.lit(" "), hop, F.lit(" "), term_b)
    refusal = F.when(mode == catalog.MODE_TRANSITIVE, F.lit(catalog.NO_TRANSITIVE)).otherwise(F.lit(catalog.NO_DEDUCTIVE))
    return (
        F.when((status == catalog.YES) & (proof == "two_hop"), two_hop)
        .when((status == catalog.YES) & (proof == "direct"), direct)
        .when(status == catalog.NO, refusal)
    )
