"""List prices for the data platform."""

from decimal import Decimal, InvalidOperation
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from billwright.config import read_toml
from billwright.errors import ConfigurationError
from billwright.sources.schemas import INPUT_SCHEMAS, create_literal_df


def load_list_prices(spark: SparkSession, path: str | Path | None = None) -> DataFrame:
    """Load list prices from a TOML file, defaulting to the packaged ``list_prices.toml``."""
    settings = read_toml(path, "list_prices.toml")
    try:
        prices = [
            (
                price["sku_name"],
                price.get("valid_from"),
                Decimal(str(price["list_price"])),
            )
            for price in settings["prices"]
        ]
    except (KeyError, InvalidOperation) as error:
        raise ConfigurationError(f"the price list is incomplete: {error}") from error
    if any(price != round(price, 4) for _, _, price in prices):
        raise ConfigurationError("a list price has over four decimal places")
    return create_literal_df(spark, prices, INPUT_SCHEMAS["list_prices"])
