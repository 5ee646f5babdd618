"""The feature store: dated snapshots, each date replaced as a whole.

Every write goes to a new version folder and counts only once its commit record
is appended; readers take each date's newest committed version. A write that
fails or stops at any point, also between the last row and the commit, therefore
leaves the date's old rows in place, and other dates are never touched. Deleting
a date commits that it has no rows, and then removes its files as far as this
process wrote them.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.schema import FEATURE_SCHEMA, SNAPSHOT_COLUMNS
from starling.sinks.folders import find_folders, note_made, remove_made
from starling.sinks.warehouse import path_exists

# On disk the partition columns come last.
STORED_SCHEMA = T.StructType(list(FEATURE_SCHEMA.fields) + [T.StructField("as_of_date", T.DateType())])
COMMIT_SCHEMA = "version string, as_of_date date, row_count long"


def _new_version() -> str:
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _as_date(d: _dt.date | str) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


class FeatureStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def commit_log(self) -> str:
        return f"{self.path}/_commits"

    def exists(self) -> bool:
        return path_exists(self.spark, self.commit_log)

    def create(self) -> None:
        """Create an empty store if there is none; never touches existing data."""
        if not self.exists():
            self._commit([])

    def current_versions(self) -> dict[_dt.date, str]:
        """The committed version of every date that has rows: a few bytes a date."""
        if not self.exists():
            return {}
        newest = (self.spark.read.schema(COMMIT_SCHEMA).json(self.commit_log).groupBy("as_of_date")
                  .agg(F.max_by(F.struct("version", "row_count"), "version").alias("last")))
        return {row["as_of_date"]: row["last"]["version"] for row in newest.where("last.row_count > 0").collect()}

    def _read_versions(self, versions: dict[_dt.date, str]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], STORED_SCHEMA).select(*SNAPSHOT_COLUMNS)
        folders = [f"{self.path}/version={v}/as_of_date={d.isoformat()}" for d, v in sorted(versions.items())]
        return (self.spark.read.schema(STORED_SCHEMA).option("basePath", self.path).parquet(*folders)
                .select(*SNAPSHOT_COLUMNS))

    def read(self) -> DataFrame:
        """All stored rows, ``as_of_date`` first."""
        return self._read_versions(self.current_versions())

    def read_date(self, d: _dt.date | str) -> DataFrame:
        """The rows of one date; only that date's files are opened."""
        return self._read_versions({k: v for k, v in self.current_versions().items() if k == _as_date(d)})

    def read_latest(self) -> DataFrame:
        """The rows of the last stored date, which the commit log names."""
        versions = self.current_versions()
        return self._read_versions({d: versions[d] for d in sorted(versions)[-1:]})

    def append(self, rows: DataFrame) -> None:
        """Add dates that the store does not hold yet, e.g. when adopting
        snapshots that earlier runs stored elsewhere."""
        self.commit(*self.stage(rows))

    def stage(self, rows: DataFrame) -> tuple[str, dict[_dt.date, int]]:
        """Write rows to a new version that no reader sees yet; the version and
        the number of rows per date."""
        version = _new_version()
        folder = note_made(f"{self.path}/version={version}")
        rows.select(*STORED_SCHEMA.fieldNames()).write.partitionBy("as_of_date").parquet(folder)
        written = self.spark.read.schema(STORED_SCHEMA).parquet(folder).groupBy("as_of_date").count().collect()
        return version, {row["as_of_date"]: row["count"] for row in written}

    def commit(self, version: str, row_counts: dict[_dt.date, int]) -> None:
        """Make a staged version the current one of its dates, all at once."""
        self._commit([(version, d, n) for d, n in row_counts.items()])

    def _commit(self, records: list[tuple[str, _dt.date, int]]) -> None:
        self.spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self.commit_log)

    def replace_date(self, rows: DataFrame, d: _dt.date | str, checks: list[Column] | None = None) -> int:
        """Make ``rows`` (all of date ``d``) the store's only rows for ``d``.

        ``checks`` are boolean columns that must hold on every row; a row that
        breaks one fails the write, and the date keeps its old rows. Returns the
        number of rows written.
        """
        day = _as_date(d)
        guarded = rows.where(F.when(F.col("as_of_date") == F.lit(day), F.lit(True)).otherwise(
            F.raise_error(F.lit("row of another date"))))
        for i, check in enumerate(checks or []):
            guarded = guarded.where(F.when(check, F.lit(True)).otherwise(
                F.raise_error(F.lit(f"snapshot row breaks check {i}"))))
        version, counts = self.stage(guarded)
        self.commit(version, {day: counts.get(day, 0)})
        return counts.get(day, 0)

    def replace_dates(self, rows: DataFrame, dates: list[_dt.date]) -> None:
        """Make ``rows`` the only rows of all ``dates``, in one commit. Dates without
        rows end up empty; rows of other dates are an error."""
        inside = F.when(F.col("as_of_date").isin(*dates), F.lit(True)).otherwise(F.raise_error(F.lit("row of another date")))
        version, counts = self.stage(rows.where(inside))
        self.commit(version, {d: counts.get(d, 0) for d in dates})

    def date_folders(self) -> dict[str, tuple[str, _dt.date]]:
        """All stored date folders, current or not, by their path below the store."""
        found = [path.split("/")[-2:] for path in find_folders(self.spark, f"{self.path}/version=*/as_of_date=*")]
        return {f"{v}/{d}": (v.split("=", 1)[1], _as_date(d.split("=", 1)[1])) for v, d in found}

    def delete_date(self, d: _dt.date | str) -> list[str]:
        """Leave date ``d`` without rows; other dates stay.

        Its files, those of replaced versions included, are removed if this process
        wrote them. Returns the folders that earlier runs wrote and that still hold
        rows of the date."""
        day = _as_date(d)
        if day in self.current_versions():
            self.commit(_new_version(), {day: 0})
        return remove_made(self.spark, self.path, [f for f, (_, date) in self.date_folders().items() if date == day])

    def remove_superseded(self) -> list[str]:
        """Remove replaced versions of dates and what stopped writes left, as far as
        this process wrote them; returns the folders of earlier runs that remain."""
        current = {(version, day) for day, version in self.current_versions().items()}
        return remove_made(self.spark, self.path, [f for f, key in self.date_folders().items() if key not in current])
