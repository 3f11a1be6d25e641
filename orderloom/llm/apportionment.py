"""Sainte-Lague apportionment for any number of houses and parties, implemented with DataFrame operations.

A party's quotient for its k-th seat (zero-based) is votes / (2k + 1), and each house's seats go to the highest
quotients. With p parties and h seats, a party's allocation is within half a seat of its proportional share of some
total between h - p/2 and h + p/2. Most seats are therefore guaranteed, and only a few quotients per party need ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.tables import write_to_scratch
from orderloom.operators.joins import lookup_join, materialize_for_join
from orderloom.operators.numbering import with_ids


def _with_house_totals(df: DataFrame, *agg_exprs: str) -> DataFrame:
    return lookup_join(
        df,
        materialize_for_join(df.groupBy("house").agg(*map(F.expr, agg_exprs)), df),
        "house",
    )


def allocate_sainte_lague_seats(parties: DataFrame) -> DataFrame:
    """Allocate ``seats`` per ``house`` and ``party``, given the party's ``votes`` and the available ``house_seats``.

    Ties between quotients go to the lowest ``party`` value. Parties with no votes are omitted from the result.
    """
    parties = write_to_scratch(
        parties.filter("votes > 0").select("house", "party", "votes", "house_seats")
    )
    seat_bounds = _with_house_totals(
        parties, "sum(votes) AS all_votes", "count(*) AS parties"
    ).selectExpr(
        "*",
        "greatest(0, floor(votes / all_votes * (house_seats - parties / 2) - 0.5D)) AS sure",
        "ceil(votes / all_votes * (house_seats + parties / 2) + 0.5D) AS most",
    )
    candidate_seats = seat_bounds.selectExpr(
        *parties.columns, "sure", "explode(sequence(sure, most - 1)) AS seat"
    )
    ranked = with_ids(
        candidate_seats,
        "rank",
        ["house", F.expr("votes / (2 * seat + 1)").desc(), "party"],
    )

    cutoff = "min(rank) + max(house_seats) - sum(if(seat = sure, sure, 0)) AS cutoff"
    seats = F.expr("max(sure) + count_if(rank < cutoff) AS seats")
    return _with_house_totals(ranked, cutoff).groupBy("house", "party").agg(seats)
