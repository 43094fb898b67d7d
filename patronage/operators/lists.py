"""Comma-separated id lists: token counts and id-to-name decoding.

Lists repeat heavily (most rows hold one of a few hundred texts), so both
operators work on the distinct list texts: the raw rows are pre-aggregated
per text (map-side), the few distinct texts are split and looked up, and the
result is joined back by text.  No row id, regrouping of raw rows or
cross join is needed, and identical rows stay separate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.text import split_list, token_id


def token_counts(
    df: DataFrame,
    list_col: str,
    all_tokens: bool = True,
    weight: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Occurrences of each token text among the lists in ``list_col``, per
    ``by`` group when given.

    Lists are counted per distinct (group, text) first, then split; each
    selected token counts once per occurrence (a list '3, 3' counts '3'
    twice).  Returns ``*by, token, occurrences``.
    """
    by = list(by)
    per_text = df.groupBy(*by, F.col(list_col).alias("__list")).agg(
        (F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("__n")
    )
    tokens = per_text.select(*by, F.explode(split_list("__list", all_tokens)).alias("token"), "__n")
    return tokens.groupBy(*by, "token").agg(F.sum("__n").cast("bigint").alias("occurrences"))


def decode_lists(
    texts: DataFrame,
    text_col: str,
    lookup: DataFrame,
    key: str,
    label: str,
    all_tokens: bool = False,
    sep: str = ", ",
) -> DataFrame:
    """Decode each distinct list text into the labels of its selected tokens.

    ``texts`` holds list texts in ``text_col`` (deduplicated here).  Tokens are
    trimmed; a list without a comma is one token, otherwise the first and last
    token are selected, or all of them when ``all_tokens``.  Returns
    ``text_col, labels`` where ``labels`` joins the labels in list order with
    ``sep``; it is NULL when any selected token is not a plain integer equal to
    a ``key`` of ``lookup`` with a non-NULL ``label``.
    """
    distinct_texts = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    tokens = distinct_texts.select(
        text_col, F.posexplode(split_list(text_col, all_tokens)).alias("__pos", "__token")
    ).withColumn("__id", token_id("__token"))
    names = lookup.select(F.col(key).alias("__id"), F.col(label).alias("__label"))
    named = tokens.join(names, "__id", "left")
    decoded = named.groupBy(text_col).agg(
        F.sort_array(F.collect_list(F.struct("__pos", "__label"))).alias("__parts"),
        F.count_if(F.col("__label").isNull()).alias("__bad"),
    )
    return decoded.select(
        text_col,
        F.when(
            F.col("__bad") == 0,
            F.array_join(F.transform("__parts", lambda p: p["__label"]), sep),
        ).alias("labels"),
    )
