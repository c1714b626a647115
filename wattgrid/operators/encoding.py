"""Label encoding with a vocabulary fitted once.

The vocabulary is the distinct non-NULL strings ranked in code-point order, so
'Office', 'office' and ' Office' are three codes.  Applying it maps NULL and
strings outside the vocabulary to code n (the vocabulary size), so scoring data
never shifts the codes learned from training data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vocabularies up to this many entries are broadcast; larger ones are joined.
BROADCAST_VOCABULARY_ROWS = 1_000_000


@dataclass
class Vocabulary:
    table: DataFrame  # value column + code
    column: str
    size: int


def fit_vocabulary(df: DataFrame, col: str, code_col: str = "code") -> Vocabulary:
    """Distinct values of ``col`` with 0-based rank codes; the table is checkpoint-free
    and small (one row per distinct value)."""
    distinct = df.select(col).filter(F.col(col).isNotNull()).distinct()
    ranked = distinct.withColumn(code_col, (F.row_number().over(Window.orderBy(F.col(col).asc())) - 1).cast("int"))
    ranked = ranked.cache()
    size = ranked.count()
    return Vocabulary(ranked, col, size)


def apply_vocabulary(df: DataFrame, vocab: Vocabulary, col: str | None = None, out_col: str | None = None) -> DataFrame:
    """Replace ``col`` by its code; NULL and unseen strings get ``vocab.size``."""
    col = col or vocab.column
    out_col = out_col or col
    lookup = vocab.table.select(F.col(vocab.column).alias("__vocab_value"), F.col("code").alias("__vocab_code"))
    if vocab.size <= BROADCAST_VOCABULARY_ROWS:
        lookup = F.broadcast(lookup)
    joined = df.join(lookup, df[col] == lookup["__vocab_value"], "left")
    code = F.coalesce(F.col("__vocab_code"), F.lit(vocab.size)).cast("int")
    cols = [code.alias(out_col) if c == col else F.col(c) for c in df.columns]
    if out_col not in df.columns:
        cols.append(code.alias(out_col))
    return joined.select(*cols)
