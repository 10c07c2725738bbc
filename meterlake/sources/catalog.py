"""The catalog of meter channels: every register of every meter."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources.tables import Folder, load

# The catalog describes a meter model, so it does not grow with the fleet. It is inlined into
# query plans as literals to label frames without a join; this limit keeps those plans small.
MAX_ENTRIES = 256


@dataclass(frozen=True)
class Catalog:
    """Register addresses by quantity, and the bus IDs of a site's meters."""

    addresses: dict[str, int]
    meters: tuple[int, ...]

    @classmethod
    def from_tables(cls, registers: DataFrame, meters: DataFrame) -> "Catalog":
        """Collect both tables in one small job. Raise ``ValueError`` above ``MAX_ENTRIES`` rows."""
        entries = registers.select("quantity", "address").unionByName(
            meters.select("meter"), allowMissingColumns=True
        )
        rows = entries.orderBy("meter", "address").take(MAX_ENTRIES + 1)
        if len(rows) > MAX_ENTRIES:
            raise ValueError(f"more than {MAX_ENTRIES} registers and meters")
        addresses = {row.quantity: row.address for row in rows if row.meter is None}
        if invalid_names := [
            quantity for quantity in addresses if not quantity.isidentifier()
        ]:
            raise ValueError(
                f"quantities must be usable as column names: {invalid_names}"
            )
        return cls(addresses, tuple(row.meter for row in rows if row.meter is not None))

    @classmethod
    def load(cls, spark: SparkSession, folder: Folder) -> "Catalog":
        return cls.from_tables(
            load(spark, folder, "registers"), load(spark, folder, "meters")
        )

    @property
    def channels(self) -> list[str]:
        return [
            f"{quantity}_{meter}"
            for meter in self.meters
            for quantity in self.addresses
        ]

    def address_of(self, quantity: str, meter: int) -> int:
        """Return the register address. Raise ``ValueError`` for an unknown quantity or meter."""
        if quantity not in self.addresses:
            raise ValueError(
                f"unknown quantity {quantity!r}; choose from {sorted(self.addresses)}"
            )
        if meter not in self.meters:
            raise ValueError(
                f"unknown meter {meter!r}; choose from {list(self.meters)}"
            )
        return self.addresses[quantity]

    def quantity(self) -> Column:
        """Return a frame's quantity name, or null if its ``meter`` or ``address`` is unknown."""
        if not self.channels:
            return F.lit(None).cast("string")
        when_clauses = " ".join(
            f"when {address} then '{quantity}'"
            for quantity, address in self.addresses.items()
        )
        return F.when(
            F.col("meter").isin(*self.meters),
            F.expr(f"case address {when_clauses} end"),
        )

    def channel(self) -> Column:
        """Return a frame's wide table column name, such as ``l1_voltage_2``, or null if unknown."""
        return F.concat(self.quantity(), F.lit("_"), F.col("meter").cast("string"))
