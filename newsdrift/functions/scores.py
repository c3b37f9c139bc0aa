"""Sentiment scores, ranging from -1 to 1 in steps of 0.0001, and their three labels.

There are only 20,001 possible scores, so a table grouped by score stays small regardless of the
number of articles. The rank statistics and logistic regression fits rely on this bounded cardinality.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, sqrt, when

LABELS = ("Negative", "Neutral", "Positive")
STEPS_PER_UNIT = 10_000

# VADER normalization constant from Hutto and Gilbert (ICWSM 2014).
_ALPHA = 15


def score_of(valence_sum: Column) -> Column:
    """Normalize a text's summed valences to a score in [-1, 1]."""
    return F.round(valence_sum / sqrt(valence_sum * valence_sum + _ALPHA), 4)


def to_basis_points(sentiment_col: str = "sentiment") -> Column:
    """Convert the score to integer basis points for exact grouping and summation."""
    return rint(col(sentiment_col) * STEPS_PER_UNIT).cast("int")


def sentiment_label(sentiment_col: str = "sentiment") -> Column:
    """Label a score as negative, neutral or positive by its sign. Null scores are neutral."""
    negative, neutral, positive = LABELS
    score = col(sentiment_col)
    return when(score < 0, negative).when(score > 0, positive).otherwise(neutral)
