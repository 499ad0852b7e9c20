"""Relevance formulas: BM25 (Robertson and Zaragoza, 2009) and tf-idf (Salton and Buckley, 1988)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkdocs.functions.columns import ColumnOrName, as_column

K1 = 1.2
B = 0.75

# Scores are compared at this precision so that floating-point summation order does not affect ranking.
SCORE_DECIMALS = 6

# Scores that differ by more than this never tie, so pruning bounds are widened by this margin.
SCORE_MARGIN = 2 * 10.0**-SCORE_DECIMALS


def idf(doc_freq: Column, doc_count: int) -> Column:
    """Compute the BM25 inverse document frequency of a term found in ``doc_freq`` of ``doc_count`` documents."""
    return F.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def tf_saturation(
    tf: Column, dl: Column, avg_dl: float, k1: float = K1, b: float = B
) -> Column:
    """Compute the BM25 term frequency factor (0 to ``k1 + 1``) for ``tf`` occurrences in a document of ``dl`` terms."""
    return F.when(
        tf > 0, (k1 + 1) * tf / (tf + k1 * (1 - b + b * dl / avg_dl))
    ).otherwise(0.0)


def tf_idf(tf: Column, doc_freq: Column, doc_count: int) -> Column:
    """Compute the tf-idf weight of a term in a document."""
    return tf * F.log(doc_count / doc_freq)


def score_desc(score: ColumnOrName = "score") -> Column:
    """Return a descending sort expression for scores rounded to :data:`SCORE_DECIMALS` decimal places."""
    return F.rint(as_column(score) * 10**SCORE_DECIMALS).desc()
