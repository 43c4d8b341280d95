"""Review scoring: a recommendation weighted by playtime and helpful votes."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScoreWeights:
    """Base points for a recommendation, plus points per minute played and per helpful vote."""

    base: float = 10.0
    playtime: float = 0.02
    votes: float = 1.0


STANDARD_WEIGHTS = ScoreWeights()
SCORE_INPUTS = ("recommended", "votes_helpful", "author_playtime_forever")


def score(weights: ScoreWeights = STANDARD_WEIGHTS) -> Column:
    """Compute a review's score, which is 0 unless it recommends the app. Null playtime and votes count as 0."""
    playtime = F.coalesce("author_playtime_forever", F.lit(0.0))
    votes = F.coalesce("votes_helpful", F.lit(0.0))
    points = weights.base + weights.playtime * playtime + weights.votes * votes
    return F.when(F.col("recommended"), points).otherwise(0.0)


def exact_score(weights: ScoreWeights = STANDARD_WEIGHTS) -> Column:
    """Compute the score in decimal arithmetic, for formatting. A playtime that overflows the decimal yields null."""
    playtime = F.coalesce("author_playtime_forever", F.lit(0.0)).try_cast(
        "decimal(30,12)"
    )
    votes = F.coalesce("votes_helpful", F.lit(0))
    points = (
        _decimal_literal(weights.base)
        + _decimal_literal(weights.playtime) * playtime
        + _decimal_literal(weights.votes) * votes
    )
    return F.when(F.col("recommended"), points).otherwise(0)


def _decimal_literal(weight: float) -> Column:
    return F.lit(Decimal(str(weight)))


def format_score(exact: Column, approximate: Column) -> Column:
    """Format a score regardless of locale, rounding half away from zero. Uses ``approximate`` if ``exact`` is null."""
    return F.coalesce(
        F.round(exact, 3).cast("string"), F.format_string("%.3f", approximate)
    )


def round_score_for_ranking(score_col: Column | str) -> Column:
    """Round a score for ranking so that floating-point noise never breaks a tie."""
    return F.round(score_col, 6)
