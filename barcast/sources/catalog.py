"""Catalog of the provider's series, with their value columns and response header names."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from barcast.columns import PRICE_SERIES
from barcast.sources.tables import collect_bounded, read_table

MAX_FIELDS = 1_000

# Generic value columns of an indicator point, ordered by field position within the series.
POINT_VALUE_COLUMNS = ("value_1", "value_2", "value_3")


@dataclass(frozen=True)
class Field:
    """Metadata for a value column: its series, position in that series, column name and response header name."""

    series: str
    position: int
    column: str
    header: str

    @property
    def slot(self) -> str:
        """The column that stores this field in the price or indicator point table."""
        return (
            self.column
            if self.series == PRICE_SERIES
            else POINT_VALUE_COLUMNS[self.position - 1]
        )

    @property
    def data_type(self) -> str:
        """The Spark SQL type: `bigint` for volume, `double` otherwise."""
        return "bigint" if self.column == "volume" else "double"


@dataclass(frozen=True)
class Catalog:
    """The fields of the price and indicator series, in wide table column order.

    `left_out` lists the known series that were excluded by `only`.
    """

    fields: tuple[Field, ...]
    left_out: tuple[str, ...] = ()

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Catalog":
        """Load the catalog from the `series_fields` table in `data_dir`."""
        table = collect_bounded(
            read_table(spark, data_dir, "series_fields"), MAX_FIELDS, "series_fields"
        )
        rows = table.sort_by("wide_pos").select(
            ["series", "field_pos", "column_name", "header_name"]
        )
        return cls(tuple(Field(*row.values()) for row in rows.to_pylist()))

    @property
    def series(self) -> list[str]:
        """The names of all series, including the price series."""
        return list(dict.fromkeys(field.series for field in self.fields))

    @property
    def indicators(self) -> list[str]:
        """The names of the indicator series."""
        return [name for name in self.series if name != PRICE_SERIES]

    @property
    def indicator_fields(self) -> list[Field]:
        """The fields of the indicator series."""
        return [field for field in self.fields if field.series != PRICE_SERIES]

    def fields_of(self, series: str) -> list[Field]:
        """Return the fields of a series, sorted by position."""
        return sorted(
            (field for field in self.fields if field.series == series),
            key=lambda f: f.position,
        )

    def only(self, indicators: Iterable[str]) -> "Catalog":
        """Return a catalog restricted to the price series and the given indicators."""
        selected = {PRICE_SERIES, *indicators}
        unknown = selected.difference(self.series)
        if unknown:
            raise ValueError(f"series {sorted(unknown)} are not in the catalog")
        excluded = (
            *self.left_out,
            *(name for name in self.series if name not in selected),
        )
        return Catalog(
            tuple(field for field in self.fields if field.series in selected), excluded
        )
