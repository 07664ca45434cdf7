"""List prices beside billed costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tokenledger.functions import text as tx
from tokenledger.functions.timestamps import parse_request_time, utc_date, utc_hour
from tokenledger.functions.values import clean_double
from tokenledger.operators.dedupe import latest_per_request


def _model(c: str) -> F.Column:
    return F.lower(tx.strip_space(c))


def price_in_force(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Each current request with the latest price entry of its model that had started when it was made.

    Of entries that start together the last published one holds. Requests without a readable time or a model are left out.

    Every hour of a model's requests gets one row with the entries that start in it and the one in force
    when it begins, so that requests meet their price in an equi-join on model and hour: no range join, and a busy model's
    requests are spread over its hours.
    """
    ts = parse_request_time("data_timestamp")
    needed = raw.filter(F.col("data_model").isNotNull()).select(_model("data_model").alias("model"), utc_hour(ts).alias("hour"))
    hours = needed.filter(F.col("hour").isNotNull()).distinct()
    entry = F.struct("effective_from", "published_at", "price_id", "input_usd_per_mtok", "output_usd_per_mtok")
    entries = prices.filter(F.col("model").isNotNull()).select(_model("model").alias("model"), "effective_from", entry.alias("entry"))
    latest = entries.groupBy("model", "effective_from").agg(F.max("entry").alias("entry"))
    by_hour = latest.groupBy("model", utc_hour("effective_from").alias("hour")).agg(F.sort_array(F.collect_list("entry")).alias("started"))
    both = hours.join(by_hour, ["model", "hour"], "full")
    before = Window.partitionBy("model").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.last(F.get("started", F.size("started") - 1), ignorenulls=True).over(before)
    known = both.select(F.col("model").alias("_model"), "hour", F.array_compact(F.concat(F.array(opening), F.coalesce("started", F.array()))).alias("_known"))

    columns = ["data_request_id", "ingested_at", "data_timestamp", "data_model", "data_cost", "data_input_tokens", "data_output_tokens"]
    requests = latest_per_request(raw.select(*columns)).withColumns({"request_time": ts, "model": _model("data_model")})
    requests = requests.filter(F.col("request_time").isNotNull() & F.col("model").isNotNull()).withColumn("_hour", utc_hour("request_time"))
    priced = requests.join(known, (requests["model"] == known["_model"]) & (requests["_hour"] == known["hour"]), "left")
    started = F.filter("_known", lambda e: e["effective_from"] <= F.col("request_time"))
    priced = priced.withColumn("_entry", F.get(started, F.size(started) - 1))
    price_in, price_out = F.col("_entry.input_usd_per_mtok"), F.col("_entry.output_usd_per_mtok")
    return priced.select(
        F.col("data_request_id").alias("request_id"), "request_time", "model", F.col("_entry.price_id").alias("price_id"),
        price_in.alias("input_usd_per_mtok"), price_out.alias("output_usd_per_mtok"),
        ((F.col("data_input_tokens") * price_in + F.col("data_output_tokens") * price_out) / F.lit(1e6)).alias("list_cost"),
        F.col("data_cost").alias("billed_cost"))


def billing_differences(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Every current request with its billed and list cost, their ``difference``, and a ``reason`` if it can't be audited.

    Differences are rounded to ten decimals, so that float noise counts as none. Reasons, the first that holds:
    no readable time, no model, no billed cost, no price in force, no list cost (tokens or a price are missing).
    """
    time = parse_request_time("data_timestamp")
    current = latest_per_request(raw.select("data_request_id", "ingested_at", "data_timestamp", "data_model"))
    unplaced = current.filter(time.isNull() | F.col("data_model").isNull()).select(
        F.col("data_request_id").alias("request_id"), time.alias("request_time"), _model("data_model").alias("model"),
        F.when(time.isNull(), "no readable time").otherwise("no model").alias("reason"))
    billed, listed = clean_double("billed_cost"), clean_double("list_cost")
    priced = price_in_force(raw, prices).withColumns({
        "difference": F.round(billed - listed, 10),
        "reason": F.when(billed.isNull(), "no billed cost").when(F.col("price_id").isNull(), "no price in force").when(listed.isNull(), "no list cost")})
    return priced.unionByName(unplaced, allowMissingColumns=True)


def billing_audit(audited: DataFrame) -> DataFrame:
    """Per model and UTC date, what was billed, what the price list asks for, and how far bills lie above and below it."""
    return audited.groupBy("model", utc_date("request_time").alias("request_date")).agg(
        F.count(F.lit(1)).alias("request_count"), F.sum("billed_cost").alias("billed_cost"), F.sum("list_cost").alias("list_cost"),
        F.sum(F.greatest("difference", F.lit(0.0))).alias("overcharge"),
        F.sum(F.greatest(-F.col("difference"), F.lit(0.0))).alias("undercharge"))
