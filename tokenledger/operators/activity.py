"""When users work, how many they are, and where they move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tokenledger.functions import text as tx
from tokenledger.functions.timestamps import MICROS_PER_HOUR, parse_request_time, utc_date
from tokenledger.functions.values import clean_double, sum_or_zero
from tokenledger.operators.dedupe import latest_per_request

SESSION_GAP_SECONDS = 1800
#: Base-two logarithm of a sketch's registers; estimates are within about 1.5 % in 95 of 100 cases.
SKETCH_SIZE = 14


def user_session_spend(raw: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Spend per user and session; a request at most ``gap_seconds`` after the one before it continues its session.

    Current requests with a readable time and a user count. Requests within the same gap-long stretch of time always
    share a session, so they are summed first; the windows that join stretches to sessions see one row per user and stretch,
    however many requests a service account makes.
    """
    rows = latest_per_request(raw.select("data_request_id", "ingested_at", "data_timestamp", "data_user_id", "data_cost"))
    rows = rows.select(F.col("data_user_id").alias("user_id"), F.unix_micros(parse_request_time("data_timestamp")).alias("_at"), clean_double("data_cost").alias("_cost"))
    rows = rows.filter(F.col("user_id").isNotNull() & F.col("_at").isNotNull())
    gap = int(gap_seconds * 1_000_000)
    stretches = rows.groupBy("user_id", F.floor(F.col("_at") / gap).alias("_stretch")).agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.count(F.lit(1)).alias("_n"), F.sum("_cost").alias("_cost"))
    by_time = Window.partitionBy("user_id").orderBy("_stretch")
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(by_time) > gap, F.lit(True)).cast("int")
    numbered = stretches.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(by_time))
    sessions = numbered.groupBy("user_id", "_session").agg(
        F.timestamp_micros(F.min("_first")).alias("session_start"), F.timestamp_micros(F.max("_last")).alias("session_end"),
        F.sum("_n").alias("request_count"), sum_or_zero("_cost").alias("total_cost"))
    return sessions.drop("_session")


def day_summaries(raw: DataFrame) -> DataFrame:
    """Per UTC date of request time: ``row_count`` and a mergeable sketch of the users (``users``)."""
    rows = raw.select(utc_date(parse_request_time("data_timestamp")).alias("request_date"), "data_user_id")
    rows = rows.filter(F.col("request_date").isNotNull() & F.col("data_user_id").isNotNull())
    return rows.groupBy("request_date").agg(F.count(F.lit(1)).alias("row_count"), F.hll_sketch_agg("data_user_id", SKETCH_SIZE).alias("users"))


def users_of_every_span(summaries: DataFrame) -> DataFrame:
    """Rows and estimated users of every span between two dates that have a summary; several of one date are merged.

    One running merge per first date: a span takes over the sketch of the span that is a day shorter.
    """
    days = summaries.groupBy("request_date").agg(F.sum("row_count").alias("row_count"), F.hll_union_agg("users").alias("users"))
    first = days.select(F.col("request_date").alias("first_date"))
    spans = first.join(days, first["first_date"] <= days["request_date"])
    so_far = Window.partitionBy("first_date").orderBy("request_date").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("first_date", F.col("request_date").alias("last_date"), F.sum("row_count").over(so_far).alias("row_count"),
                        F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)).alias("users_estimate"))


def model_moves(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All models in use (``model``), and how often users went from one to another (``left``, ``taken``, ``moves``).

    A move is two neighbouring requests of a user with different models; spellings of a name that differ in case or
    outer space are one model. Each user's hours are looked at by themselves first and then joined end to end,
    so a user with a third of all requests is spread over tasks.
    """
    rows = latest_per_request(raw.select("data_request_id", "ingested_at", "data_timestamp", "data_user_id", "data_model"))
    rows = rows.select(F.col("data_user_id").alias("user_id"), F.unix_micros(parse_request_time("data_timestamp")).alias("at"), "data_request_id",
                       F.lower(tx.strip_space("data_model")).alias("model")).dropna()
    rows = rows.withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR))
    in_hour, request = Window.partitionBy("user_id", "hour").orderBy("at", "data_request_id"), F.struct("at", "data_request_id", "model")
    inside = rows.select(F.col("model").alias("left"), F.lead("model").over(in_hour).alias("taken"))
    hours = rows.groupBy("user_id", "hour").agg(F.min(request).alias("first"), F.max(request).alias("last"))
    between = hours.select(F.lag("last.model").over(Window.partitionBy("user_id").orderBy("hour")).alias("left"), F.col("first.model").alias("taken"))
    moves = inside.union(between).filter("left <> taken").groupBy("left", "taken").agg(F.count(F.lit(1)).alias("moves"))
    return rows.select("model").distinct(), moves


def migration_rank(models: DataFrame, moves: DataFrame, damping: float = 0.85, rounds: int = 8) -> DataFrame:
    """Rank models by where users move: a model ranks high if many moves from high-ranking models lead to it.

    A share ``1 - damping`` of the rank, and that of models nobody leaves, goes to all models alike; ranks add up to 1.
    Up to that scale, ranks are the sum of all powers of the matrix of moves applied to equal ranks. Each round squares the
    matrix and so doubles the number of powers: eight rounds cover 256. The tables have a row per model and per pair of models.
    """
    leaving = moves.groupBy("left").agg(F.sum("moves").alias("moves_out"))
    arriving = moves.groupBy("taken").agg(F.sum("moves").alias("moves_in"))
    matrix = moves.join(leaving, "left").select("left", "taken", (damping * F.col("moves") / F.col("moves_out")).alias("share")).checkpoint()
    ranks = models.select("model", F.lit(1.0).alias("rank")).checkpoint()
    for left in reversed(range(rounds)):
        passed = matrix.join(ranks, matrix["left"] == ranks["model"]).select("taken", F.col("rank") * F.col("share"))
        ranks = ranks.union(passed).groupBy("model").agg(F.sum("rank").alias("rank"))
        if not left:
            break
        then = matrix.select(F.col("left").alias("taken"), F.col("taken").alias("end"), F.col("share").alias("next"))
        matrix = matrix.join(then, "taken").groupBy("left", F.col("end").alias("taken")).agg(F.sum(F.col("share") * F.col("next")).alias("share")).checkpoint()
    ranks, none = ranks.checkpoint(), lambda c: F.coalesce(c, F.lit(0)).alias(c)
    out = (ranks.join(arriving, ranks["model"] == arriving["taken"], "left").join(leaving, ranks["model"] == leaving["left"], "left")
           .crossJoin(ranks.agg(F.sum("rank").alias("_all"))))
    return out.select("model", none("moves_in"), none("moves_out"), (F.col("rank") / F.col("_all")).alias("rank"))
