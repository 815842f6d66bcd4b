"""Load query input tables from a folder of Parquet tables or from a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.filesystem import FileSystem
from wakeline.operators.frames import repartition_across_cores
from wakeline.sources import lake
from wakeline.sources.archive import MirrorArchive

TABLE_SCHEMAS = {
    "observations": schemas.OBSERVATIONS,
    "raw_snapshots": schemas.RAW_SNAPSHOTS,
    "source_files": schemas.SOURCE_FILES,
    "index_pages": schemas.INDEX_PAGES,
    "lake_objects": schemas.LAKE_OBJECTS,
    "registry_lines": schemas.REGISTRY_LINES,
    "registry_history": schemas.REGISTRY_HISTORY,
    "fuel_documents": schemas.FUEL_DOCUMENTS,
    "fuel_rates": schemas.FUEL_RATES,
    "aircraft": schemas.AIRCRAFT,
    "stored_positions": schemas.POSITIONS,
    "api_requests": schemas.API_REQUESTS,
}

# Input tables that the load jobs also write to a lake.
_LAKE_TABLES = {
    "observations": lake.OBSERVATIONS,
    "registry_history": lake.REGISTRY_HISTORY,
    "fuel_rates": lake.FUEL_RATES,
    "aircraft": lake.AIRCRAFT,
    "stored_positions": lake.POSITIONS,
}

# Typical row group size. Parquet files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 128 * 2**20


class Dataset:
    """Input tables in a folder that is either a lake root or has a `<table>.parquet` file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = FileSystem(spark, self.folder)

    def table(self, name: str) -> DataFrame:
        if name in _LAKE_TABLES and not self._holds(name):
            lake_table = lake.Lake(self.spark, self.folder).open(_LAKE_TABLES[name])
            if lake_table.exists:
                return lake_table.read().select(
                    *StructType.fromDDL(TABLE_SCHEMAS[name]).names
                )
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def documents(self, name: str) -> DataFrame:
        """Read a table of JSON or HTML documents, repartitioning if needed so that parsing uses all cores."""
        return self._for_parsing(name, self.table(name))

    def stream(self, name: str, files_per_batch: int = 1_000) -> DataFrame:
        """Read a table as a stream that includes both existing and newly added files."""
        if not self._holds(name):
            raise FileNotFoundError(f"There is no table at {self._path(name)}.")
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A plain path must be a folder, but a glob pattern may also match a single file.
        df = reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return (
            self._for_parsing(name, df)
            if name in ("raw_snapshots", "registry_lines")
            else df
        )

    def archive(self) -> MirrorArchive:
        """Return the archive mirror backed by this dataset. The `index_pages` table is optional."""
        pages = self.documents("index_pages") if self._holds("index_pages") else None
        return MirrorArchive(self.documents("source_files"), pages)

    def _for_parsing(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition a table whose file layout would leave cores idle, since parsing costs far more than reading."""
        num_cores = self.spark.sparkContext.defaultParallelism
        is_small = self._files.size(self._path(name)) < num_cores * _ROW_GROUP_BYTES
        return (
            repartition_across_cores(df, df.columns[0])
            if is_small and len(self.table(name).inputFiles()) < num_cores
            else df
        )

    def _holds(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
