"""Loading embeddings from text: ``id`` plus ``embedding`` as a bracketed comma list.

A row is valid when the text is '[' + exactly ``dim`` comma-separated numbers
(plain or exponent notation, blanks around them allowed) + ']' and its id
occurs in only one row.  Parsing is built-in string expressions; the repeated-id
rule is a grouped count joined back on the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A number in plain or exponent notation, with optional blanks around it.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
BRACKETED = r"^\[(.*)\]\z"


def parse_vectors(raw: DataFrame, dim: int = 32, id_col: str = "id",
                  text_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Returns (valid, rejected).

    valid: ``id``, ``embedding`` array<float> in the written order.
    rejected: ``id``, ``embedding`` (raw text) and ``reason``, the first that
    applies of 'duplicate_id', 'bad_length', 'not_a_number'.
    """
    dup = (raw.groupBy(F.col(id_col).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") > 1).select("_id", F.lit(True).alias("_dup")))
    t = F.col(text_col)
    inner = F.regexp_extract(t, BRACKETED, 1)
    tokens = F.split(inner, ",")
    parsed = (raw.join(dup, raw[id_col].eqNullSafe(dup["_id"]), "left")
              .select(F.col(id_col).alias("id"), t.alias("raw"), F.coalesce("_dup", F.lit(False)).alias("_dup"),
                      t.rlike(BRACKETED).alias("_br"), tokens.alias("_tok")))
    numeric = F.forall("_tok", lambda x: x.rlike(NUMBER_TEXT))
    reason = (F.when(F.col("_dup"), F.lit("duplicate_id"))
              .when(F.col("_br") & (F.size("_tok") != dim), F.lit("bad_length"))
              .when(~F.col("_br") | ~numeric, F.lit("not_a_number")))
    parsed = parsed.withColumn("reason", reason)
    valid = (parsed.filter(F.col("reason").isNull())
             .select("id", F.transform("_tok", lambda x: F.regexp_replace(x, r"^\s+|\s+$", "").try_cast("float")).alias("embedding")))
    rejected = (parsed.filter(F.col("reason").isNotNull())
                .select("id", F.col("raw").alias("embedding"), "reason"))
    return valid, rejected
