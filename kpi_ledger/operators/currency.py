"""Money figures of the fact in one currency, and totals of the whole portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATE_SCHEMA = "currency string, period string, usd_rate double"


def with_usd_values(fact: DataFrame, rates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Fact rows of money metrics with ``usd_value_m``, in millions of US dollars; all other columns stay.

    ``rates`` gives the US dollars for one unit of a currency in a quarter, once for each pair. The value is null
    where there is no rate, no number, or the figure as written is no amount of money.
    """
    money = dictionary.filter(F.col("expected_unit") == "currency_m").select("canonical_metric")
    value = F.when(F.col("unit") == "currency_m", F.col("value_num") * F.col("usd_rate"))
    return (fact.join(F.broadcast(money), "canonical_metric", "left_semi").join(rates, ["currency", "period"], "left")
            .select(*fact.columns, value.alias("usd_value_m")))


def portfolio_totals(in_usd: DataFrame) -> DataFrame:
    """Total per quarter and metric over all companies, and how many figures it holds and lacks."""
    value = F.col("usd_value_m")
    return in_usd.groupBy("period", "canonical_metric").agg(
        F.sum(value).alias("total_usd_m"), F.count(value).alias("n_converted"),
        F.count_if(value.isNull()).alias("n_unconverted"))
