"""Service dependencies inferred from service names in log messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.functions.outcomes import is_error
from logwright.operators.lookup import Lookup
from logwright.operators.reachability import shortest_path_lengths
from logwright.session import materialize_as_parquet

_WORD = r"[^ \t\r\n,;:=]+"


def service_mentions(logs: DataFrame) -> DataFrame:
    """Count each service's rows and errors whose message contains another service's exact name as a token."""
    service_names = logs.select(F.col("service").alias("depends_on")).distinct()
    token = F.explode(
        F.array_distinct(F.regexp_extract_all("message", F.lit(_WORD), 0))
    ).alias("depends_on")
    tokens = logs.select(
        "id", "service", "log_time", is_error().alias("is_error"), token
    )
    mentions = Lookup(service_names, "depends_on").join(
        tokens, spread_by="id", how="inner"
    )
    pairs = mentions.filter(F.col("service") != F.col("depends_on")).groupBy(
        "service", "depends_on"
    )
    return pairs.agg(
        F.count("*").alias("mention_count"),
        F.count_if("is_error").alias("error_count"),
        F.max("log_time").alias("last_seen"),
    )


def service_dependencies(logs: DataFrame) -> DataFrame:
    """Return each service's transitive dependencies, whose outages can affect it, with the distance in ``hops``.

    Direct dependencies carry the ``service_mentions`` metrics. Indirect ones have zero counts and a null ``last_seen``.
    """
    mentions = materialize_as_parquet(service_mentions(logs))
    path_lengths = shortest_path_lengths(
        mentions.select(F.col("service").alias("a"), F.col("depends_on").alias("b"))
    )
    dependencies = path_lengths.toDF("service", "depends_on", "hops").join(
        mentions, ["service", "depends_on"], "left"
    )
    return dependencies.fillna(0, ["mention_count", "error_count"])
