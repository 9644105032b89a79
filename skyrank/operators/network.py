"""The route network as a graph: which airports matter most."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.sources.tables import staged


def importance(flights: DataFrame, damping: float = 0.85, accuracy: float = 1e-4, steps: int = 12, max_steps: int = 400) -> DataFrame:
    """PageRank of all airports, and the number of ``flights`` that arrive at each.

    An airport hands its score on to the destinations of its flights, by their share; one without
    departures hands it to all airports alike. Each score is within ``accuracy`` of its own size.

    The flights are counted per route once. Scores grow from one common share by what each step's change
    hands on, a sparse product with that table. After every ``steps`` steps they are written. If no
    airport's change is more than r times its last one, all further changes together are at most
    r / (1 - r) times the present one, which tells when to stop. Airports without departures need no place in
    the product: handing their score to all alike only scales the result, which is set right at the end.
    """
    routes = staged(flights.where("Origin is not null and Dest is not null").groupBy("Origin", "Dest").count(), "routes")
    departures = routes.groupBy("Origin").agg(F.sum("count").alias("all"))
    airports = staged(routes.select(F.explode(F.array("Origin", "Dest")).alias("airport")).distinct(), "airports")
    # Beside its routes, every airport has a row that keeps what it has.
    shares = staged(routes.join(departures, "Origin").select(F.col("Origin").alias("airport"), F.col("Dest").alias("to"),
                                                             (damping * F.col("count") / F.col("all")).alias("share"), F.lit(0.0).alias("keep"))
                    .union(airports.select("airport", F.col("airport").alias("to"), F.lit(0.0), F.lit(1.0))), "route-shares")
    arrivals = routes.groupBy(F.col("Dest").alias("airport")).agg(F.sum("count").alias("flights"))
    share = (1 - damping) / max(1, airports.count())
    scores = airports.select("airport", F.lit(share).alias("score"), F.lit(share).alias("change"), F.lit(share).alias("last"))
    for _ in range(0, max_steps, steps):
        for _ in range(steps):
            given = F.sum(F.col("change") * F.col("share"))
            scores = scores.join(shares, "airport").groupBy(F.col("to").alias("airport")).agg(
                (F.sum(F.col("score") * F.col("keep")) + given).alias("score"), given.alias("change"), F.sum(F.col("change") * F.col("keep")).alias("last"))
        scores = staged(scores, "scores")
        rate, missing, total = scores.agg(F.max(F.try_divide("change", "last")), F.max(F.col("change") / F.col("score")), F.sum("score")).first()
        if not missing or (rate < 1 and missing * rate / (1 - rate) <= accuracy / 2):
            return (scores.join(arrivals, "airport", "left")
                    .select("airport", (F.col("score") / F.lit(total)).alias("importance"), F.coalesce("flights", F.lit(0)).alias("flights")))
    raise RuntimeError(f"scores did not settle in {max_steps} steps")
