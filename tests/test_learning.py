"""Tests for the ML models: accuracy on holdout data and detection of synthetic patterns."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests.support import row_counts, day, make_log_df, run_sql, sample_folder
from trailkeep.learning.anomalies import score_login_anomalies, login_anomaly_scores
from trailkeep.learning.forecast import forecast_credits, warehouse_credit_forecast
from trailkeep.learning.peers import assign_peer_groups, user_peer_groups
from trailkeep.learning.roles import least_privilege_role_mining, mine_roles
from trailkeep.learning.runtime import RuntimeModel, query_runtime_model
from trailkeep.reports.plain_sql import METERED_HOURS, STATEMENTS
from trailkeep.session import run_in_parallel, create_local_dataframe


@pytest.fixture(params=["odd", "large"])
def logs(request, odd_logs):
    return odd_logs if request.param == "odd" else sample_folder("sf0.1")


def test_forecast_outperforms_per_warehouse_mean_baseline(spark, logs):
    actuals_sql = f"""
        WITH days AS (
            SELECT warehouse_id, start_time::DATE AS usage_day, sum(credits_used) AS credits
            FROM {METERED_HOURS} GROUP BY ALL
        )
        SELECT warehouse_id, usage_day, coalesce(credits, 0) AS credits, mean
        FROM (
            SELECT warehouse_id, coalesce(sum(credits), 0) / 60 AS mean,
                DATE '2024-03-01' + unnest(range(31))::INT AS usage_day
            FROM days WHERE days.usage_day BETWEEN '2024-01-01' AND '2024-02-29'
            GROUP BY warehouse_id
        ) LEFT JOIN days USING (warehouse_id, usage_day)
    """
    expected_pdf = run_sql(logs, actuals_sql).to_pandas()
    forecast_pdf = warehouse_credit_forecast(spark, logs).toArrow().to_pandas()
    merged_pdf = forecast_pdf.merge(expected_pdf, validate="1:1")
    assert len(merged_pdf) == len(forecast_pdf) == len(expected_pdf)
    assert np.allclose(merged_pdf.actual_credits, merged_pdf.credits)
    assert (merged_pdf.forecast_credits >= 0).all()
    error = abs(merged_pdf.forecast_credits - merged_pdf.credits).sum()
    assert error <= 0.95 * abs(merged_pdf["mean"] - merged_pdf.credits).sum()


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    credits = {day(n): 4.0 for n in range(1, 22) if day(n).weekday() < 5}
    credits |= {day(3): 900.0, day(22): 50.0}
    rows = [
        {"warehouse_id": 1, "start_time": t, "credits_used": c}
        for t, c in credits.items()
    ]
    rows.append({"warehouse_id": 2, "start_time": day(23), "credits_used": 1.0})
    date_bounds = date(2024, 1, 1), date(2024, 1, 22), date(2024, 1, 29)
    forecast_df = forecast_credits(
        make_log_df(spark, "warehouse_metering_history", rows), *date_bounds
    )
    assert [row[2:] for row in sorted(forecast_df.collect())] == [
        (50, 4),
        *[(0, 4)] * 4,
        (0, 0),
        (0, 0),
    ]


def test_runtime_model_halves_mean_baseline_error(spark, logs):
    runtimes_sql = f"""
        SELECT query_id, execution_time, start_time >= '2024-03-01' AS held_out,
            (query_type, warehouse_size, bytes_scanned, partitions_total)::VARCHAR AS inputs
        FROM {STATEMENTS}
        WHERE execution_status = 'SUCCESS' AND start_time IS NOT NULL AND execution_time >= 0
    """
    labels_pdf = run_sql(logs, runtimes_sql).to_pandas()
    predictions_pdf = query_runtime_model(spark, logs).toArrow().to_pandas()
    holdout_pdf = predictions_pdf.merge(labels_pdf[labels_pdf.held_out], validate="1:1")
    assert len(holdout_pdf) == len(predictions_pdf) == labels_pdf.held_out.sum()
    assert holdout_pdf.predicted_ms.between(0, np.inf, inclusive="left").all()
    assert holdout_pdf.groupby("inputs").predicted_ms.nunique().max() == 1
    log_actual = np.log1p(holdout_pdf.execution_time)
    baseline = np.log1p(labels_pdf[~labels_pdf.held_out].execution_time).mean()
    error = np.linalg.norm(np.log1p(holdout_pdf.predicted_ms) - log_actual)
    assert error <= 0.5 * np.linalg.norm(baseline - log_actual)


def test_peer_groups_have_low_variance_and_exact_centroid_distances(spark, logs):
    query_types_sql = f"FROM (SELECT user_name, query_type FROM {STATEMENTS}) WHERE COLUMNS(*) IS NOT NULL"
    counts = (
        run_sql(logs, query_types_sql).to_pandas().value_counts().unstack(fill_value=0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    groups_pdf = (
        user_peer_groups(spark, logs)
        .toArrow()
        .to_pandas()
        .set_index("user_name")
        .sort_index()
    )
    assert groups_pdf.queries.to_dict() == counts.sum(axis=1).to_dict()
    assert set(groups_pdf.peer_group) <= set(range(5))
    centroids = profiles.groupby(groups_pdf.peer_group).transform("mean")
    assert np.allclose(
        groups_pdf.distance,
        np.linalg.norm(profiles - centroids, axis=1),
        rtol=0,
        atol=1e-9,
    )
    assert (groups_pdf.distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(("one", "other"), [("sii", "s"), ("siimcu", "sssimcu")])
def test_users_with_equal_profiles_share_a_group(spark, one, other):
    query_types_by_user = {"A": one, "B": one * 2, "C": other, "D": other * 3}
    rows = [
        {"query_id": f"{user}{i}", "user_name": user, "query_type": query_type}
        for user, query_types in query_types_by_user.items()
        for i, query_type in enumerate(query_types)
    ]
    a, b, c, d = sorted(
        assign_peer_groups(make_log_df(spark, "query_history", rows)).collect()
    )
    assert a.peer_group == b.peer_group != c.peer_group == d.peer_group
    assert {user.distance for user in (a, b, c, d)} == {0}


def test_separates_peer_groups_that_differ_only_in_rare_query_types(spark):
    statements_df = spark.range(20 * 600).selectExpr(
        "string(id) AS query_id",
        "string(id % 20) AS user_name",
        "IF(id < 20 * 300, concat('common ', id DIV 20), concat('own ', id % 5)) AS query_type",
    )
    assignments = assign_peer_groups(statements_df).collect()
    assert (
        len({(int(user.user_name) % 5, user.peer_group) for user in assignments}) == 5
    )
    assert len({user.peer_group for user in assignments}) == 5
    assert max(user.distance for user in assignments) < 1e-6


def test_runtime_model_fits_high_cardinality_categorical_feature(spark):
    statements_df = spark.range(1500 * 4).selectExpr(
        "string(id % 1500) AS query_type",
        "IF(id < 3000, 'Small', NULL) AS warehouse_size",
        "1L AS bytes_scanned",
        "1L AS partitions_total",
        "(id % 1500 + 10) * IF(id < 3000, 10, 1) AS execution_time",
    )
    predictions_pdf = (
        RuntimeModel.fit(statements_df).predict(statements_df).toArrow().to_pandas()
    )
    assert np.allclose(
        predictions_pdf.predicted_ms, predictions_pdf.execution_time, rtol=0.02
    )


def test_simulated_account_takeovers_get_highest_anomaly_scores(spark):
    # All logins are synthetic and use IP ranges reserved for documentation.
    rng = random.Random(11)
    normal_logins = [
        {
            "user_name": f"user{user}",
            "event_timestamp": day(day_of_month, rng.randrange(8, 18)),
            "client_ip": rng.choice([f"192.0.2.{user}", "192.0.2.200"]),
            "reported_client_type": rng.choice(["WEB_UI", "WEB_UI", "CLI"]),
            "first_authentication_factor": "SSO_ASSERTION",
            "is_success": "YES",
        }
        for user in range(20)
        for day_of_month in range(1, 29)
    ]
    attacker = {
        "client_ip": "203.0.113.9",
        "reported_client_type": "OTHER",
        "first_authentication_factor": "PASSWORD",
    }
    failed_logins = [
        attacker
        | {"user_name": "user1", "event_timestamp": day(19, 3), "is_success": "NO"}
    ]
    takeovers = [
        attacker
        | {"user_name": user, "event_timestamp": day(20, 3), "is_success": "YES"}
        for user in ("user1", "user2", "user2")
    ]
    rows = [
        row | {"event_id": n}
        for n, row in enumerate(takeovers + normal_logins + failed_logins * 50)
    ]
    scores_df = score_login_anomalies(make_log_df(spark, "login_history", rows)).where(
        "is_success = 'YES'"
    )
    ranked = sorted(scores_df.collect(), key=lambda row: -row.anomaly_score)
    assert {row.event_id for row in ranked[:3]} == {0, 1, 2}
    assert ranked[2].anomaly_score > 2 * ranked[3].anomaly_score


def test_every_login_gets_one_finite_score(spark, odd_logs):
    scores_pdf = login_anomaly_scores(spark, odd_logs).toArrow().to_pandas()
    event_ids = run_sql(
        odd_logs, "SELECT DISTINCT event_id FROM login_history ORDER BY ALL"
    )
    assert sorted(scores_pdf.event_id) == event_ids[0].to_pylist()
    assert scores_pdf.anomaly_score.between(0, np.inf, inclusive="left").all()


def test_mines_one_role_per_team_and_allows_multiple_roles_per_user(spark):
    rng = random.Random(12)
    teams = ("SALES", "CARE", "RISK")
    reads = [
        (user, f"{team}.CORE.T{table}")
        for team in teams
        for user in ["everywhere", *(f"{team} member {member}" for member in range(12))]
        for table in rng.sample(range(20), 14)
    ]
    reads.append(("visitor", "RISK.CORE.T0"))
    reads_df = create_local_dataframe(
        spark, reads, "user_name string, object_name string"
    )
    role_objects_df, role_members_df = mine_roles(
        reads_df, max_excess=1.5, bundle_size=20
    )
    assert list(row_counts(role_objects_df, "proposed_role").values()) == [20] * 3
    assert list(row_counts(role_members_df, "proposed_role").values()) == [13] * 3
    assert row_counts(role_members_df, "user_name")["everywhere"] == 3


@pytest.fixture(scope="module")
def proposals(spark, empty_logs):
    """Mine roles from the three datasets concurrently, since one alone leaves most cores idle."""
    data_dirs = {scale: sample_folder(scale) for scale in ("sf0.01", "sf0.1")} | {
        "empty": empty_logs
    }

    def run_role_mining(dataset):
        return dataset, least_privilege_role_mining(spark, data_dirs[dataset]).collect()

    return dict(run_in_parallel(spark, run_role_mining, data_dirs))


def test_proposes_no_roles_without_reads(proposals):
    assert proposals["empty"] == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_mined_roles_cover_all_reads_with_fewer_privileges(proposals, scale):
    reads_sql = """
        SELECT DISTINCT *
        FROM (SELECT user_name, unnest(direct_objects_accessed).object_name FROM access_history)
        WHERE COLUMNS(*) IS NOT NULL
    """
    required = defaultdict(set)
    role_objects = defaultdict(set)
    granted = defaultdict(set)
    for row in run_sql(sample_folder(scale), reads_sql).to_pylist():
        user, object_name = row.values()
        required[user].add(object_name)
    entries = proposals[scale]
    for entry in sorted(entries, key=lambda entry: entry.entry_kind != "object"):
        if entry.entry_kind == "object":
            role_objects[entry.proposed_role].add(entry.object_name)
        else:
            granted[entry.user_name] |= role_objects.get(
                entry.proposed_role, {entry.object_name}
            )
    users = {
        entry.user_name: entry for entry in entries if entry.entry_kind != "object"
    }
    assert users.keys() == required.keys()
    for user, entry in users.items():
        assert required[user] <= granted[user]
        assert entry.objects_proposed == len(granted[user]) <= 2 * len(required[user])
    assert sum(map(len, granted.values())) < sum(
        entry.objects_granted_now for entry in users.values()
    )
    kind_counts = Counter(entry.entry_kind for entry in entries)
    num_read_pairs = sum(map(len, required.values()))
    assert kind_counts["object"] <= len(set().union(*required.values()))
    assert kind_counts["direct"] <= num_read_pairs / 4
    assert len(role_objects) <= min(len(users) / 2, kind_counts["member"] / 8)


@pytest.mark.parametrize(
    "job",
    [
        warehouse_credit_forecast,
        query_runtime_model,
        user_peer_groups,
        login_anomaly_scores,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_logs_give_empty_results(spark, empty_logs, job):
    assert job(spark, empty_logs).collect() == []
