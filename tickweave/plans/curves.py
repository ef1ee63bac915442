"""Yield curves: found by country, currency, kind or id, with their daily yields by tenor.

Bonds of one country, currency and kind make up a curve. A bond stands at the
tenor of the whole years left to the year it matures in, which its ticker names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.plans.ingest import master_table
from tickweave.plans.responses import response_values
from tickweave.session import prepare
from tickweave.sources import read_table

BOND_TICKER = r"\s([0-9]{4})\s+\S+$"


def curve_members(master: DataFrame) -> DataFrame:
    """Each bond of the master with its curve and the year in which it matures; bonds without country, currency or year are left out."""
    year = F.regexp_extract("ticker", BOND_TICKER, 1).try_cast("int")
    bonds = master.filter(F.col("asset_class") == "Corp").select(
        "ticker", "country", F.upper("currency").alias("currency"), F.col("security_type").alias("curve_type"), year.alias("matures"))
    return (bonds.dropna().dropDuplicates(["ticker"])
            .withColumn("curve_id", F.concat_ws(" ", "country", "currency", F.initcap("curve_type"))))


def find_curves(members: DataFrame, **wanted: str | None) -> DataFrame:
    """Members of the curves that meet every given condition on a column; text is compared case-blind."""
    for column, value in wanted.items():
        if value is not None:
            members = members.filter(F.upper(column) == value.strip().upper())
    return members


def yields_by_tenor(members: DataFrame, responses: DataFrame, field: str = "YAS_BOND_YLD") -> DataFrame:
    """Mean yield of each curve per day and tenor, from every bond's newest yield of the day."""
    answers = response_values(responses.filter(F.array_contains("requested_fields", field)))
    answers = answers.filter((F.col("field") == field) & F.col("value_num").isNotNull()).withColumn("ticker", F.trim("ticker"))
    newest = answers.groupBy("ticker", F.to_date("received_at").alias("date")).agg(
        F.max_by("value_num", F.struct("received_at", "response_id", "security_pos")).alias("yield"))
    years = F.col("matures") - F.year("date")
    rows = newest.join(members, "ticker").withColumn("tenor_years", years).filter(years >= 0)
    return rows.groupBy("curve_id", "country", "currency", "curve_type", "date", "tenor_years").agg(
        F.concat(F.first("tenor_years").cast("string"), F.lit("Y")).alias("tenor"), F.avg("yield").alias("yield"), F.count(F.lit(1)).alias("n_bonds"))


def yield_curve_history(spark: SparkSession, base: str, country: str | None = None, currency: str | None = None,
                        curve_type: str | None = None, curve_id: str | None = None) -> DataFrame:
    """Daily yields by tenor of all curves, or of those with the given country, currency, kind or id."""
    prepare(spark)
    members = find_curves(curve_members(master_table(spark, base)), country=country, currency=currency, curve_type=curve_type, curve_id=curve_id)
    return yields_by_tenor(members, read_table(spark, base, "reference_responses"))
