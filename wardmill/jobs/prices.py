"""Jobs for downloaded stock price data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmill.plans.prices import PRICE_COLUMNS, parse_prices
from wardmill.sources.csv import Dialect, read_csv_named


def load_prices(
    spark: SparkSession,
    source: str,
    ticker: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Load a price CSV with quoted numbers and thousands separators into a typed daily table.

    Pass ``ticker`` for a single-stock file, which has no ticker column. Set ``splittable`` only if no field
    contains a newline; it lets Spark split a large file across tasks.
    """
    columns = ["price_date", *PRICE_COLUMNS, "volume"]
    dialect = Dialect(line_breaks=not splittable)
    if ticker is None:
        return parse_prices(
            read_csv_named(spark, source, ["ticker", *columns], dialect)
        )
    return parse_prices(
        read_csv_named(spark, source, columns, dialect).withColumn(
            "ticker", F.lit(ticker)
        )
    )
