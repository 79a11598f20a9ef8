"""Reports for planning: waiting issues, causes of bugs and coming releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import defects, forecast, sprint_features, workflow
from ..operators.delivery import sprint_scope
from ..operators.issues import current_issues
from .common import load
from .vcs_jobs import churn_per_sprint


def blocked_work_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfinished issues that wait for others, and the work that blocks them."""
    (issues,) = load(spark, data_dir, "tracker_issues")
    return workflow.blocked_work(current_issues(issues))


def defect_origin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commits that are likeliest to have caused each fixed bug."""
    issues, commits, changes = load(spark, data_dir, "tracker_issues", "vcs_commits", "file_changes")
    return defects.defect_origins(current_issues(issues), commits, changes)


def release_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each unreleased version will be done."""
    (issues,) = load(spark, data_dir, "tracker_issues")
    return forecast.release_forecast(current_issues(issues))


def workflow_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long issues stay in each status, and where they go next."""
    (issues,) = load(spark, data_dir, "tracker_issues")
    return workflow.status_times(current_issues(issues))


def sprint_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened in each sprint, as features for models of delivery."""
    issues, board, commits, requests, notes, jobs, measurements = load(
        spark, data_dir, "tracker_issues", "sprint_board", "vcs_commits", "review_requests", "review_notes", "ci_jobs", "quality_measurements"
    )
    scope, churn = sprint_scope(current_issues(issues), board), churn_per_sprint(spark, data_dir)
    return sprint_features.sprint_features(board, scope, churn, commits, requests, notes, jobs, measurements)
