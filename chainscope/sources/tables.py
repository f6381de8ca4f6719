"""Typed ledger tables stored as Parquet, one folder or file per table.

Reading through these helpers keeps scans lazy: Catalyst prunes each scan to
the columns a job uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_TABLES = ("blocks", "transactions", "vout", "vin", "prices", "fx_rates",
                 "wallet_labels", "ledger_lines")

# Owner that the label table gives to the donation address the flow jobs study.
DONATION_OWNER = "Kettle Donations"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Ledger:
    """Lazy handles on the ledger tables under one folder."""

    spark: SparkSession
    tables_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def blocks(self) -> DataFrame:
        return self.table("blocks")

    @property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @property
    def vout(self) -> DataFrame:
        return self.table("vout")

    @property
    def vin(self) -> DataFrame:
        return self.table("vin")

    @property
    def prices(self) -> DataFrame:
        return self.table("prices")

    @property
    def fx_rates(self) -> DataFrame:
        return self.table("fx_rates")

    @property
    def wallet_labels(self) -> DataFrame:
        return self.table("wallet_labels")

    @property
    def ledger_lines(self) -> DataFrame:
        return self.table("ledger_lines")

    def address_of_owner(self, owner: str = DONATION_OWNER) -> str:
        """The single address (without braces) that the labels give ``owner``.

        Runs one small aggregation; only the distinct matching addresses reach
        the driver, and more than one is an error rather than a guess.
        """
        from chainscope.functions.text import strip_braces

        found = (self.wallet_labels.where(F.col("owner") == owner)
                 .select(strip_braces("address").alias("address")).distinct()
                 .limit(2).collect())
        if len(found) != 1:
            raise ValueError(f"expected one address labelled {owner!r}, found {len(found)}")
        return found[0]["address"]
