"""Read the current result from the output folder of any job that persists state between runs."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.jobs.daily_alerts import alert_history
from stockwright.jobs.daily_refresh import DailyRefresh
from stockwright.jobs.merges import CorrectedSales, UpdatedCatalog, WeeklyDemandTable
from stockwright.sources.folders import HadoopPath
from stockwright.sources.loaded_sales import IncrementalSalesStore
from stockwright.streaming.alerts import LiveReorderAlerts
from stockwright.streaming.demand import TrendMonitor, WeeklyDemandStream
from stockwright.streaming.intake import CsvIntake, SalesIngest
from stockwright.streaming.service import CorrectedFillRate, SiteFillRate

# Maps a subfolder pattern unique to each job to the job class and the method that reads its combined output.
JOB_OUTPUT_READERS = {
    "valid_lines": (IncrementalSalesStore, IncrementalSalesStore.read),
    "reports": (CorrectedSales, CorrectedSales.read),
    "{listings,updates}": (UpdatedCatalog, UpdatedCatalog.read),
    "initial_weeks": (WeeklyDemandTable, WeeklyDemandTable.read),
    "loaded": (DailyRefresh, DailyRefresh.facts),
    "facts": (SalesIngest, SalesIngest.result),
    "log": (CsvIntake, CsvIntake.result),
    "weeks": (WeeklyDemandStream, WeeklyDemandStream.result),
    "signals": (TrendMonitor, TrendMonitor.result),
    "site_weeks": (SiteFillRate, SiteFillRate.result),
    "reported_totals": (CorrectedFillRate, CorrectedFillRate.result),
    "alerts": (LiveReorderAlerts, LiveReorderAlerts.result),
}


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the result stored at ``path`` by a load, merge, daily refresh, alert or streaming job."""
    folder = HadoopPath(spark, path)
    if folder.names("run_date=*"):
        return alert_history(spark, path)
    for subfolder, (job_class, read_result) in JOB_OUTPUT_READERS.items():
        if folder.names(subfolder):
            return read_result(job_class(spark, path))
    raise FileNotFoundError(
        f"{path} is not the output folder of a job that keeps a result"
    )
