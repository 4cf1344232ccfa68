"""Similarity join of short texts, such as names that were typed by hand.

Two texts are compared by the sets of their character pairs.  Sets with a Jaccard similarity of at
least ``threshold`` share one of their rarest elements: of ``n`` elements, one among the first
``n - ceil(threshold * n) + 1``.  Only texts that meet in such a rare pair are compared, so common
letters bring no texts together and no match is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDING = 1e-9


def letter_pairs(text: Column) -> Column:
    """Distinct pairs of neighbouring characters, case and outer spaces aside; the ends count as spaces."""
    padded = F.concat(F.lit(" "), F.lower(F.trim(text)), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 1),
                                        lambda i: padded.substr(i, F.lit(2))))


def similar_texts(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
                  threshold: float = 0.6) -> DataFrame:
    """``(left_text, right_text, similarity)`` for every similar pair of distinct texts of the two columns.

    Equal texts are a pair with similarity 1; missing texts have no partner.
    """
    sides = [df.select(F.col(c).cast("string").alias("text")).where("text IS NOT NULL").distinct()
               .select("text", letter_pairs(F.col("text")).alias("pairs"))
             for df, c in ((left, left_col), (right, right_col))]
    spread = sides[0].unionByName(sides[1]).select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("texts"))

    def rarest(side: DataFrame, name: str) -> DataFrame:
        size = F.size("ranked")
        return (side.select("text", F.explode("pairs").alias("pair")).join(spread, "pair")
                .groupBy("text").agg(F.sort_array(F.collect_list(F.struct("texts", "pair"))).alias("ranked"))
                .select(F.col("text").alias(f"{name}_text"), size.alias(f"{name}_size"), F.explode(F.slice(
                    "ranked.pair", F.lit(1), (size - F.ceil(size * threshold - ROUNDING) + 1).cast("int"))).alias("pair")))

    meeting = rarest(sides[0], "left").join(rarest(sides[1], "right"), "pair").where(
        F.least("left_size", "right_size") >= F.greatest("left_size", "right_size") * threshold - ROUNDING
    ).select("left_text", "right_text").distinct()
    common = F.size(F.array_intersect("left_pairs", "right_pairs"))
    return (meeting.join(sides[0].toDF("left_text", "left_pairs"), "left_text")
            .join(sides[1].toDF("right_text", "right_pairs"), "right_text")
            .select("left_text", "right_text",
                    (common / (F.size("left_pairs") + F.size("right_pairs") - common)).alias("similarity"))
            .where(F.col("similarity") >= threshold))
