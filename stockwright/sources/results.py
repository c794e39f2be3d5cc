"""Storage for published results consumed by downstream jobs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.session import run_concurrently
from stockwright.sources.csv_files import read_csv, write_csv
from stockwright.sources.folders import HadoopPath
from stockwright.sources.schemas import RESULT_SCHEMAS, conform_to_schema


@dataclass(frozen=True)
class Results:
    """CSV datasets at ``<folder>/<result>``, each with a schema declared in ``schemas.RESULT_SCHEMAS``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def publish(self, **results: DataFrame) -> None:
        """Write the named results, overwriting existing ones. Sort order is preserved across output files."""
        write_actions = [
            partial(
                write_csv, conform_to_schema(df, RESULT_SCHEMAS[name]), self.path(name)
            )
            for name, df in results.items()
        ]
        run_concurrently(self.spark, write_actions)

    def is_complete(self, name: str) -> bool:
        """Return whether a result's latest write completed, based on its ``_SUCCESS`` marker."""
        return HadoopPath(self.spark, self.path(name)).holds("_SUCCESS")

    def read(self, name: str) -> DataFrame:
        """Read a published result, raising ``FileNotFoundError`` if it is missing or incomplete."""
        if not self.is_complete(name):
            raise FileNotFoundError(
                f"{self.path(name)} is missing or incomplete; run the stage that publishes it"
            )
        return read_csv(self.spark, self.path(name), RESULT_SCHEMAS[name])
