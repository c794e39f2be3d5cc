"""Resumable end-to-end planning pipeline: analytics, forecasting, automation and report."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext

from stockwright.jobs.analytics import run_analytics
from stockwright.jobs.automation import run_automation
from stockwright.jobs.forecasting import run_baseline_forecasting, run_forecasting
from stockwright.jobs.report import Report, report_datasets
from stockwright.jobs.saved_model import SavedModel
from stockwright.models.selection import CANDIDATE_LEARNERS
from stockwright.models.trees import TreeLearner
from stockwright.operators.demand import weekly_demand
from stockwright.operators.policy import PolicySettings
from stockwright.session import many_groups
from stockwright.sources.folders import HadoopPath, RunProgressLog
from stockwright.sources.inputs import Inputs
from stockwright.sources.results import Results
from stockwright.sources.workspace import computed_once

log = logging.getLogger(__name__)

STAGES = ("analytics", "forecasting", "automation", "report")
TABLES = ("daily_sales", "sku_master", "inventory_snapshot")


class ReplenishmentRun:
    """A pipeline run that passes data between stages via ``<output>/results`` and writes its report to ``<output>/report``.

    Training is skipped if a saved ``model`` is given. With no ``model`` and no ``candidates``, the moving average is used.
    """

    def __init__(
        self,
        inputs: Inputs,
        output: str,
        candidates: Sequence[TreeLearner] = CANDIDATE_LEARNERS,
        report_format: str = "parquet",
        settings: PolicySettings = PolicySettings(),
        model: SavedModel | None = None,
    ):
        self.inputs = inputs
        self.candidates = tuple(candidates)
        self.report_format = report_format
        self.settings, self.model = settings, model
        self.results = Results(inputs.spark, f"{output}/results")
        self.report = Report(inputs.spark, f"{output}/report")
        self._progress = RunProgressLog(inputs.spark, f"{output}/progress")

    def run(self) -> list[str]:
        """Run the stages that have not completed for these inputs and settings, and return their names."""
        self.inputs.require(*TABLES)
        run_config = self._setup()
        pending = list(STAGES[len(self._finished(run_config)) :])
        # Forecasting and anomaly detection both read weekly demand, so compute it once.
        demand_cache = (
            computed_once(weekly_demand(self.inputs.sales))
            if "forecasting" in pending
            else nullcontext()
        )
        with many_groups(self.inputs.spark), demand_cache:
            for stage in pending:
                self._run_stage(stage, run_config)
        return pending

    def run_stage(self, stage: str) -> None:
        """Run one stage from the published results, even if it already completed, and invalidate downstream stages."""
        if stage not in STAGES:
            raise ValueError(f"stage must be one of {STAGES}, not {stage!r}")
        self.inputs.require(*TABLES)
        with many_groups(self.inputs.spark):
            self._run_stage(stage, self._setup())

    def _setup(self) -> dict:
        """Return the input fingerprints and settings that the results depend on. Any change invalidates saved progress."""
        paths = [self.inputs.path(table) for table in TABLES]
        return {
            "inputs": {
                path: HadoopPath(self.inputs.spark, path).fingerprint()
                for path in paths
            },
            "candidates": repr(self.candidates),
            "model": self.model and {"path": self.model.path, **self.model.describe()},
            "report_format": self.report_format,
            "settings": repr(self.settings),
        }

    def _finished(self, run_config: dict) -> list[str]:
        _, checkpoint = self._progress.latest()
        return checkpoint["finished"] if checkpoint.get("setup") == run_config else []

    def _run_stage(self, stage: str, run_config: dict) -> None:
        stage_index = STAGES.index(stage)
        completed_upstream = self._finished(run_config)[:stage_index]
        version, _ = self._progress.latest()
        self._progress.write(
            version + 1, {"setup": run_config, "finished": completed_upstream}
        )
        log.info("running the %s stage", stage)
        self._execute(stage)
        if len(completed_upstream) == stage_index:
            self._progress.write(
                version + 2,
                {"setup": run_config, "finished": [*completed_upstream, stage]},
            )

    def _execute(self, stage: str) -> None:
        inputs, results = self.inputs, self.results
        if stage == "analytics":
            run_analytics(inputs, results, self.settings)
        elif stage == "forecasting" and self.model:
            self.model.run_forecasting(inputs, results)
        elif stage == "forecasting" and self.candidates:
            run_forecasting(inputs, results, self.candidates)
        elif stage == "forecasting":
            run_baseline_forecasting(inputs, results)
        elif stage == "automation":
            run_automation(inputs, results, self.settings)
        else:
            accuracy = (
                "model_comparison"
                if self.model or self.candidates
                else "baseline_accuracy"
            )
            self.report.export(
                report_datasets(inputs, results, accuracy, self.settings),
                self.report_format,
            )
