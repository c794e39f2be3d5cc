"""Report stage: build the planning report's datasets from the published results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockwright.operators.alerts import open_alerts
from stockwright.operators.baselines import top_forecasts
from stockwright.operators.classes import abc_classification_peers, abc_shares
from stockwright.operators.impact import impact_metrics
from stockwright.operators.policy import (
    PolicySettings,
    align_to_catalog,
    reorder_points_stepwise,
)
from stockwright.session import run_concurrently
from stockwright.sources.csv_files import read_csv, write_csv
from stockwright.sources.folders import (
    HadoopPath,
    RunProgressLog,
    create_overwrite_writer,
)
from stockwright.sources.inputs import Inputs
from stockwright.sources.results import Results
from stockwright.sources.workspace import materialize

FORMATS = ("parquet", "orc", "json", "csv")
# The column of each dataset that is summed as a control total to reconcile two reports.
CONTROL_COLUMNS = {
    "catalog": "unit_price",
    "align_to_catalog": "avg_daily_demand",
    "abc_classification_peers": "revenue_12m",
    "abc_shares": "sku_count",
    "reorder_points_stepwise": "reorder_point_units",
    "impact_metrics": "value",
    "model_comparison": "wmape_pct",
    "baseline_accuracy": "wmape_pct",
    "top_forecasts": "forecast_demand_units",
    "open_alerts": "suggested_order_qty",
}


class Report:
    """Datasets stored at ``<folder>/<dataset>``, with a manifest that records their format and schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._contents = RunProgressLog(spark, f"{folder}/_contents")

    def export(self, datasets: dict[str, DataFrame], format: str = "parquet") -> None:
        """Write the datasets, overwriting any previous report. No dataset is listed until all writes complete.

        Datasets that exist only in the previous report are archived under a hidden ``_retired`` name, not deleted.
        """
        if format not in FORMATS:
            raise ValueError(f"report format must be one of {FORMATS}, not {format!r}")
        version, manifest = self._contents.latest()
        tracked_names = sorted(
            {*manifest.get("schemas", ()), *manifest.get("unfinished", ()), *datasets}
        )
        self._contents.write(version + 1, {"unfinished": tracked_names})
        folder = HadoopPath(self.spark, self.folder)
        for name in tracked_names:
            if name not in datasets and folder.holds(name):
                folder.rename(name, f"_retired-{version}-{name}")
        run_concurrently(
            self.spark,
            [partial(self._write, name, df, format) for name, df in datasets.items()],
        )
        schemas = {name: df.schema.jsonValue() for name, df in datasets.items()}
        self._contents.write(version + 2, {"format": format, "schemas": schemas})

    def names(self) -> list[str]:
        return list(self._contents.latest()[1].get("schemas", {}))

    def read(self, name: str) -> DataFrame:
        """Read a dataset from the completed report, using the schema it was written with."""
        _, manifest = self._contents.latest()
        if name not in manifest.get("schemas", {}):
            raise FileNotFoundError(f"no finished report in {self.folder} holds {name}")
        path = f"{self.folder}/{name}"
        schema = StructType.fromJson(manifest["schemas"][name])
        if manifest["format"] == "csv":
            return read_csv(self.spark, path, schema)
        return self.spark.read.schema(schema).format(manifest["format"]).load(path)

    def _write(self, name: str, df: DataFrame, format: str) -> None:
        path = f"{self.folder}/{name}"
        if format == "csv":
            write_csv(df, path)
        else:
            create_overwrite_writer(df, path).format(format).save(path)


def report_datasets(
    inputs: Inputs,
    results: Results,
    accuracy: str = "model_comparison",
    settings: PolicySettings = PolicySettings(),
) -> dict[str, DataFrame]:
    """Build the nine report datasets. ``accuracy`` names the result that contains the forecast accuracy metrics.

    All datasets are derived from per-SKU results, without rescanning the sales.
    """
    catalog = inputs.catalog
    aligned = align_to_catalog(catalog, results.read("demand_stats"), inputs.snapshot)
    classified, alerts = run_concurrently(
        inputs.spark,
        [
            lambda: materialize(
                abc_classification_peers(
                    results.read("abc_classification"), catalog, settings.cuts
                )
            ),
            lambda: open_alerts(results.read("reorder_alerts").drop("alert_message")),
        ],
    )
    return {
        "catalog": catalog.drop("base_daily_demand"),
        "align_to_catalog": aligned,
        "abc_classification_peers": classified,
        "abc_shares": abc_shares(classified),
        "reorder_points_stepwise": reorder_points_stepwise(
            aligned, classified, catalog, settings.z
        ),
        "impact_metrics": impact_metrics(results.read("policy_impact")),
        accuracy: results.read(accuracy),
        "top_forecasts": top_forecasts(results.read("next_week_forecast")),
        "open_alerts": alerts,
    }
