"""Parquet tables that are updated incrementally by date partition."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, trunc, xxhash64
from pyspark.sql.types import StructType

from faretide import filesystem, schemas
from faretide.sources.csv_records import list_input_files

MONTH_COL = "month_start"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table partitioned by a date column.

    An update reads and writes only the partitions affected by its batch, and can be retried after
    a failure at any point. The directory is readable by any Parquet reader.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str
    sort_by: Sequence[str] = ()

    def read(self, partitions: Iterable[date | None] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table is read as empty."""
        existing = set(self.partitions())
        selected = existing if partitions is None else existing.intersection(partitions)
        if not selected:
            return schemas.create_empty_df(self.spark, self.schema)
        # Pass explicit partition paths so Spark does not list files in the other partitions.
        paths = [self._folder_of(day) for day in selected]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = (
            reader.parquet(self.path)
            if selected == existing
            else reader.parquet(*paths)
        )
        return df.select(*self.schema.names)

    def partitions(self) -> list[date | None]:
        """Return the table's partition values, parsed from its directory names."""
        prefix = f"{self.partition_by}="
        names = [
            n for n in filesystem.list_names(self.spark, self.path) if n[0] not in "._"
        ]
        if not all(name.startswith(prefix) for name in names):
            raise schemas.SchemaError(
                f"{self.path} is not partitioned by {self.partition_by}"
            )
        return [_parse_partition_value(name.removeprefix(prefix)) for name in names]

    def version(self) -> str:
        """Return a hash of the data file paths. Every update writes new files, which changes it."""
        self.recover()
        (digest,) = (
            list_input_files(self.read()).agg(F.hex(bit_xor(xxhash64("file")))).first()
        )
        return digest or "empty"

    def partitions_of(self, df: DataFrame) -> list[date | None]:
        """Return the distinct partition values in `df`. Dates are few enough to collect safely."""
        return [day for (day,) in df.select(self.partition_by).distinct().collect()]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which must not be read from this table."""
        self._begin_update()
        self._swap_in(df)

    def insert(
        self,
        batch: DataFrame,
        find_new_rows: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Append the rows not yet in the table, as selected by `find_new_rows(existing, batch)`."""
        self._begin_update()
        new_rows = find_new_rows(self.read(self.partitions_of(batch)), batch)
        # With the default attempt ID, Hadoop would also commit leftover output from a killed job.
        options = {"mapreduce.job.application.attempt.id": secrets.randbits(30) + 1}
        self._writer(new_rows).mode("append").options(**options).save(self.path)

    def merge(
        self, batch: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite the partitions affected by `batch` with `merge_fn(existing, batch)`.

        Spark overwrites a partition with a delete and a rename, so a failure in between would lose
        its existing rows. The new data is therefore staged first, and the next update completes an
        interrupted overwrite. Returns the staged rows, including any columns added by `merge_fn`.
        """
        self._begin_update()
        affected_partitions = self.partitions_of(batch)
        merged = merge_fn(self.read(affected_partitions), batch)
        schemas.require_schema(merged, self.schema).write.mode("overwrite").parquet(
            self._staged
        )
        replaced = set(affected_partitions).intersection(self.partitions())
        filesystem.write_text(
            self.spark, self._replaced, " ".join(map(_format_partition_value, replaced))
        )
        filesystem.set_flag(self.spark, self._swap_pending, True)
        self.recover()
        return self.spark.read.schema(merged.schema).parquet(self._staged)

    def recover(self) -> None:
        """Commit the staged data of a pending `merge`, if there is one."""
        if filesystem.is_flag_set(self.spark, self._swap_pending):
            staged = self.spark.read.schema(self.schema).parquet(self._staged)
            self._swap_in(staged)
            if replaced := set(
                map(
                    _parse_partition_value,
                    filesystem.read_text(self.spark, self._replaced).split(),
                )
            ):
                empty_df = schemas.create_empty_df(self.spark, self.schema).drop(
                    self.partition_by
                )
                for empty_partition in replaced.difference(self.partitions_of(staged)):
                    empty_df.write.mode("overwrite").parquet(
                        self._folder_of(empty_partition)
                    )
            filesystem.set_flag(self.spark, self._swap_pending, False)

    @property
    def _staged(self) -> str:
        return f"{self.path}/_merge/rows"

    @property
    def _replaced(self) -> str:
        return f"{self.path}/_merge/replaced"

    @property
    def _swap_pending(self) -> str:
        return f"{self.path}/_merge/pending"

    def _folder_of(self, day: date | None) -> str:
        return f"{self.path}/{self.partition_by}={_format_partition_value(day)}"

    def _begin_update(self) -> None:
        """Run recovery, then reject a schema mismatch, as a rewrite would silently drop columns."""
        self.recover()
        if partitions := self.partitions():
            actual = self.spark.read.parquet(self._folder_of(partitions[0])).dtypes
            expected = [(f.name, f.dataType.simpleString()) for f in self.schema]
            if mismatch := {*actual, (self.partition_by, "date")} ^ set(expected):
                raise schemas.SchemaError(
                    f"{self.path} differs in the columns {sorted(mismatch)}"
                )

    def _swap_in(self, df: DataFrame) -> None:
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalance so a small partition is written as one file and a large one spans many tasks.
        validated = schemas.require_schema(df, self.schema).select(*self.schema.names)
        rebalanced = validated.hint("rebalance", self.partition_by)
        sorted_df = rebalanced.sortWithinPartitions(self.partition_by, *self.sort_by)
        return sorted_df.write.format("parquet").partitionBy(self.partition_by)


def _format_partition_value(day: date | None) -> str:
    return str(day or _NULL_PARTITION)


def _parse_partition_value(folder_value: str) -> date | None:
    return None if folder_value == _NULL_PARTITION else date.fromisoformat(folder_value)


def get_fact_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the fact table, partitioned by snapshot date and sorted for data skipping on route."""
    return PartitionedTable(
        spark, path, schemas.FACT, "snapshot_date", schemas.ITINERARY_KEY
    )


def get_monthly_table(
    spark: SparkSession, path: str, schema: StructType
) -> PartitionedTable:
    """Return a monthly table for aggregates too small to partition by day; see `with_month`."""
    return PartitionedTable(
        spark, path, schemas.build_schema(schema, month_start=schemas.DATE), MONTH_COL
    )


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    """Add the partition column used by `get_monthly_table`."""
    return df.withColumn(MONTH_COL, trunc(date_col, "month"))
