"""Compare each job that has an exact result against its reference SQL on edge-case logs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from trailkeep.plans import (
    completeness,
    marts,
    monthly,
    operations,
    publishing,
    quality,
    retention,
    tuning,
)
from trailkeep.plans import plain_sql as plans_sql
from trailkeep.reports import (
    activity,
    audit,
    credits,
    grants,
    lineage,
    logins,
    workload,
)
from trailkeep.reports import plain_sql as reports_sql

SQL = {
    monthly.archive_query_history: plans_sql.ARCHIVED_STATEMENTS,
    monthly.archive_access_history: plans_sql.ARCHIVED_ACCESSES,
    monthly.archive_login_history: plans_sql.ARCHIVED_LOGINS,
    monthly.archive_sessions: plans_sql.ARCHIVED_SESSIONS,
    monthly.archive_grants_to_users: plans_sql.ARCHIVED_USER_GRANTS,
    monthly.archive_grants_to_roles: plans_sql.ARCHIVED_ROLE_GRANTS,
    monthly.archive_grants_to_database_roles: plans_sql.ARCHIVED_DATABASE_ROLE_GRANTS,
    monthly.archive_object_dependencies: plans_sql.ARCHIVED_DEPENDENCIES,
    monthly.archive_tag_references: plans_sql.ARCHIVED_TAGS,
    monthly.archive_warehouse_metering_history: plans_sql.ARCHIVED_METERING,
    operations.run_all_models: plans_sql.ROWS_ADDED_PER_RUN,
    operations.run_selected_layers: plans_sql.BATCHES_AFTER_EACH_STEP,
    quality.check_not_null: plans_sql.NOT_NULL_FAILURES,
    quality.reconcile_layers: plans_sql.MATCHING_BATCHES,
    operations.source_freshness: plans_sql.SOURCE_FRESHNESS,
    operations.rerun_unchanged_source: plans_sql.ROWS_ADDED_BY_RERUN,
    operations.full_refresh_archive: plans_sql.SESSIONS_AFTER_FULL_REFRESH,
    operations.refresh_staging_keep_mart: plans_sql.GRANTS_AFTER_STAGING_REFRESH,
    operations.evolve_archive_columns: plans_sql.LOGINS_WITH_SCHEMA_EVOLUTION,
    operations.archive_into_empty_tables: plans_sql.GRANTS_ARCHIVED_INTO_EMPTY_TABLES,
    operations.replay_daily_runs: plans_sql.LOGINS_ARCHIVED_DAILY,
    operations.lookback_increment: plans_sql.ACCESSES_STAGED_WITH_LOOKBACK,
    operations.backfill_missed_logins: plans_sql.LOGINS_AFTER_BACKFILL,
    completeness.high_water_marks: plans_sql.HIGH_WATER_MARKS,
    completeness.missed_rows_report: plans_sql.MISSED_ROWS,
    completeness.stale_archived_grants: plans_sql.STALE_GRANTS,
    completeness.archive_with_live_source: plans_sql.STATEMENTS_BY_ORIGIN,
    completeness.archive_link_gaps: plans_sql.MISSING_REFERENCES,
    tuning.lookback_tradeoff: plans_sql.LOOKBACK_EFFECTS,
    tuning.schedule_tradeoff: plans_sql.SCHEDULE_EFFECTS,
    marts.dedup_mart_query_history: plans_sql.DEDUPLICATED_STATEMENTS,
    marts.dedup_mart_sessions: plans_sql.DEDUPLICATED_SESSIONS,
    marts.dedup_mart_grants_to_roles: plans_sql.DEDUPLICATED_ROLE_GRANTS,
    marts.dedup_mart_warehouse_metering: plans_sql.DEDUPLICATED_METERING,
    marts.dedup_mart_object_dependencies: plans_sql.DEDUPLICATED_DEPENDENCIES,
    marts.tag_value_history: plans_sql.TAG_HISTORY,
    logins.login_failure_bursts: reports_sql.FAILURE_BURSTS,
    logins.login_new_addresses: reports_sql.CLIENT_IP_HISTORY,
    logins.role_holder_login_review: reports_sql.LOGIN_REVIEW,
    activity.session_audit_trail: reports_sql.SESSION_AUDIT_TRAIL,
    activity.user_activity_timeline: reports_sql.USER_TIMELINE,
    activity.data_egress_report: reports_sql.EGRESS,
    grants.role_holders_point_in_time: reports_sql.ROLE_HOLDERS_PER_MONTH,
    grants.role_use_without_grant: reports_sql.UNGRANTED_ROLE_USE,
    grants.temporary_role_grants: reports_sql.SHORT_LIVED_GRANTS,
    grants.unused_select_grants: reports_sql.UNUSED_SELECT_GRANTS,
    grants.role_hierarchy_closure: reports_sql.INHERITED_ROLES,
    grants.effective_user_privileges: reports_sql.EFFECTIVE_PRIVILEGES,
    lineage.column_lineage_edges: reports_sql.COLUMN_LINEAGE,
    lineage.personal_data_spread: reports_sql.PII_PROPAGATION,
    lineage.dependency_impact_closure: reports_sql.TRANSITIVE_DEPENDENTS,
    lineage.dependency_groups: reports_sql.DEPENDENCY_COMPONENTS,
    lineage.query_call_trees: reports_sql.CALL_TREES,
    workload.query_shape_costs: reports_sql.QUERY_PATTERN_COSTS,
    workload.query_workload_daily: reports_sql.DAILY_WORKLOAD,
    workload.warehouse_peak_concurrency: reports_sql.PEAK_CONCURRENCY,
    credits.warehouse_credit_rollup: reports_sql.CREDIT_ROLLUP,
    credits.user_credit_attribution: reports_sql.CREDITS_PER_USER,
    publishing.publish_archive_catalog: plans_sql.PUBLISHED_COLUMNS,
    retention.purge_expired_rows: plans_sql.BATCHES_AFTER_PURGE,
    audit.monthly_user_audit: reports_sql.MONTHLY_USER_AUDIT,
    grants.read_authorization_trace: reports_sql.ROLE_ATTRIBUTED_READS,
    lineage.unused_data_objects: reports_sql.UNUSED_OBJECTS,
}

# These jobs also run on empty logs, where aggregates return null and loops have nothing to process.
JOBS_ON_EMPTY_LOGS = [
    monthly.archive_tag_references,
    marts.dedup_mart_sessions,
    completeness.high_water_marks,
    completeness.archive_link_gaps,
    activity.user_activity_timeline,
    credits.warehouse_credit_rollup,
    credits.user_credit_attribution,
    grants.effective_user_privileges,
    lineage.dependency_groups,
    lineage.personal_data_spread,
    lineage.query_call_trees,
    grants.read_authorization_trace,
    retention.purge_expired_rows,
]
CASES = [(job, "odd") for job in SQL] + [(job, "empty") for job in JOBS_ON_EMPTY_LOGS]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_logs, empty_logs):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    data_dirs = {"odd": odd_logs, "empty": empty_logs}

    def compare(job, dataset):
        assert_matches_sql(job(spark, data_dirs[dataset]), data_dirs[dataset], SQL[job])

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params["case"] for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0].__name__}-{case[1]}"
)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()
