"""Text normalisation that Spark has no built-in for.

Spark ships no Unicode normalisation function, so the slug's NFKD step runs in an Arrow-batched
pandas UDF. Everything else (case, trimming, white space) stays in JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerlake.functions.columns import col_or_name


def _nfkd_ascii(text: str) -> str:
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


@pandas_udf(StringType())
def nfkd_ascii(s: pd.Series) -> pd.Series:
    """Compatibility decomposition (NFKD), then every non-ASCII character deleted."""
    return s.map(_nfkd_ascii, na_action="ignore")


def slugify(c: Column | str) -> Column:
    """Description to a column-name slug, in this order: lower case; leading and trailing
    Unicode white space removed (tabs and no-break spaces included); NFKD; non-ASCII deleted;
    each run of Unicode white space replaced by ``_``. Punctuation stays.

    ``' Lucro/Prejuízo  do Período '`` gives ``lucro/prejuizo_do_periodo``.
    """
    c = F.lower(col_or_name(c))
    c = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    c = nfkd_ascii(c)
    return F.regexp_replace(c, r"(?U)\s+", "_")
