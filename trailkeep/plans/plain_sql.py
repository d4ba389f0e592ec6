"""What the archive jobs compute, stated run by run in DuckDB's SQL over one view per log.

These statements share only the lists of columns with the jobs. The tests compare the two.
"""

from collections.abc import Iterable, Sequence

from trailkeep.sources.logs import LOGS

FEBRUARY, MARCH, APRIL = RUNS = tuple(
    f"TIMESTAMP '2024-{month:02}-01'" for month in (2, 3, 4)
)

_TIME_COLUMNS = {
    "query_history": "start_time",
    "access_history": "query_start_time",
    "login_history": "event_timestamp",
    "sessions": "created_on",
    "grants_to_users": "created_on",
    "grants_to_roles": "modified_on",
    "grants_to_database_roles": "created_on",
    "warehouse_metering_history": "start_time",
}
_EVENT_LOGS = ("query_history", "access_history", "login_history")
_DEPENDENCY_COLUMNS = LOGS["object_dependencies"].columns
_TAG_COLUMNS = LOGS["tag_references"].columns


def shown(log: str, time: str) -> str:
    """A subquery of the rows that the source shows at `time`."""
    return f"(SELECT * EXCLUDE (visible_from, visible_to) FROM {log} WHERE {_build_visibility_predicate(time)})"


def build_staging_sql(
    log: str, runs: Sequence[str] = RUNS, lookback: str = "0 DAYS", first: str = "true"
) -> str:
    """A subquery of the staging table after `runs`, of which the first takes rows where `first`."""
    steps = [
        f"SELECT *, {runs[0]} AS archived_at FROM {shown(log, runs[0])} WHERE {first}"
    ]
    for before, run in enumerate(runs[1:]):
        steps.append(
            f"FROM after_{before} UNION ALL SELECT *, {run} FROM {shown(log, run)} AS source "
            f"WHERE {_build_incremental_predicate(log, f'after_{before}', lookback)}"
        )
    tables = ",\n".join(
        f"after_{run} AS MATERIALIZED ({step})" for run, step in enumerate(steps)
    )
    return f"(WITH {tables}\nFROM after_{len(runs) - 1})"


def _build_visibility_predicate(time: str) -> str:
    return f"(visible_from <= {time} AND (visible_to IS NULL OR visible_to > {time}))"


def _build_watermark_sql(log: str, table: str) -> str:
    return f"(SELECT coalesce(max({_TIME_COLUMNS[log]}), TIMESTAMP '1900-01-01') FROM {table})"


def _build_match_predicate(
    columns: Iterable[str], equal: str = "IS NOT DISTINCT FROM"
) -> str:
    return " AND ".join(f"stored.{name} {equal} source.{name}" for name in columns)


def _build_incremental_predicate(log: str, table: str, lookback: str) -> str:
    if log in _TIME_COLUMNS:
        return f"{_TIME_COLUMNS[log]} > {_build_watermark_sql(log, table)} - INTERVAL {lookback}"
    same = (
        _build_match_predicate(_TAG_COLUMNS)
        if log == "tag_references"
        else _build_match_predicate(_DEPENDENCY_COLUMNS, "=")
    )
    return f"NOT EXISTS (FROM {table} AS stored WHERE {same})"


def _union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def _build_runs_sql(log: str, every: str) -> str:
    """A subquery of each `run_at` of the quarter, and the `mark` that the runs before it left."""
    return f"""(
    WITH RECURSIVE runs (run_at, mark) AS (
        SELECT TIMESTAMP '2024-01-01' + INTERVAL {every}, NULL::TIMESTAMP
        UNION ALL
        SELECT run_at + INTERVAL {every}, coalesce(max({_TIME_COLUMNS[log]}), mark, TIMESTAMP '1900-01-01')
        FROM runs LEFT JOIN {log} ON {_build_visibility_predicate("run_at")} AND (mark IS NULL OR {_TIME_COLUMNS[log]} > mark)
        WHERE run_at < {APRIL}
        GROUP BY run_at, mark
    )
    FROM runs
)"""


def _build_latest_records_sql(
    log: str, lookback: str, key: str, kept: str = "true"
) -> str:
    """Per key the row of the latest run, and of several such rows the greatest."""
    greatest = ", ".join(f"{name} DESC NULLS LAST" for name in LOGS[log].columns)
    return f"""
FROM {build_staging_sql(log, lookback=lookback)}
WHERE {kept}
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY archived_at DESC, {greatest}) = 1
"""


ARCHIVED_STATEMENTS = f"FROM {build_staging_sql('query_history')}"
ARCHIVED_ACCESSES = f"FROM {build_staging_sql('access_history')}"
ARCHIVED_LOGINS = f"FROM {build_staging_sql('login_history')}"
ARCHIVED_SESSIONS = f"FROM {build_staging_sql('sessions')}"
ARCHIVED_USER_GRANTS = f"FROM {build_staging_sql('grants_to_users')}"
ARCHIVED_ROLE_GRANTS = f"FROM {build_staging_sql('grants_to_roles')}"
ARCHIVED_DATABASE_ROLE_GRANTS = f"FROM {build_staging_sql('grants_to_database_roles')}"
ARCHIVED_DEPENDENCIES = f"FROM {build_staging_sql('object_dependencies')}"
ARCHIVED_TAGS = f"FROM {build_staging_sql('tag_references')}"
ARCHIVED_METERING = f"FROM {build_staging_sql('warehouse_metering_history')}"

ROWS_ADDED_PER_RUN = _union_all(f"""
SELECT '{log}' AS log_name, unnest(['staging', 'mart']) AS layer, run_at,
    count(*) FILTER (archived_at = run_at) AS rows_added, count(archived_at) AS rows_total
FROM (SELECT unnest([{", ".join(RUNS)}]) AS run_at)
LEFT JOIN {build_staging_sql(log)} ON archived_at <= run_at
GROUP BY run_at
""" for log in LOGS)

_NOT_NULL_CHECKS = [
    *(("staging", log, time) for log, time in _TIME_COLUMNS.items()),
    ("staging", "query_history", "query_id"),
    ("staging", "query_history", "archived_at"),
    ("staging", "access_history", "query_id"),
    ("staging", "access_history", "archived_at"),
    ("staging", "login_history", "event_id"),
    ("staging", "login_history", "archived_at"),
    ("staging", "sessions", "session_id"),
    ("staging", "tag_references", "tag_name"),
    ("staging", "warehouse_metering_history", "warehouse_id"),
    *(("mart", log, "archived_at") for log in LOGS),
]

NOT_NULL_FAILURES = _union_all(f"""
SELECT '{layer}' AS layer, '{log}' AS log_name, '{column}' AS column_name,
    count(*) - count({column}) AS failures, failures = 0 AS passed
FROM {build_staging_sql(log)}
""" for layer, log, column in _NOT_NULL_CHECKS)

SOURCE_FRESHNESS = _union_all(f"""
SELECT '{log}' AS log_name, '{column}' AS loaded_at_column, count(*) AS row_count,
    max({column}) AS max_loaded_at,
    date_diff('microsecond', max_loaded_at, {APRIL}) / 1e6 AS lag_seconds
FROM {shown(log, APRIL)}
""" for log, column in {**_TIME_COLUMNS, "tag_references": "object_deleted"}.items())

BATCHES_AFTER_EACH_STEP = f"""
SELECT step, layer, archived_at, count(*) AS row_count
FROM (VALUES
    (1, 'staging', {FEBRUARY}), (1, 'mart', {FEBRUARY}),
    (2, 'staging', {MARCH}), (2, 'mart', {FEBRUARY}),
    (3, 'staging', {APRIL}), (3, 'mart', {FEBRUARY}),
    (4, 'staging', {APRIL}), (4, 'mart', {APRIL})
) AS reached (step, layer, newest)
JOIN {build_staging_sql("login_history")} ON archived_at <= newest
GROUP BY ALL
"""

ROWS_ADDED_BY_RERUN = _union_all(f"""
SELECT '{log}' AS log_name, count(*) AS first_run_rows,
    count(*) FILTER ({_build_incremental_predicate(log, shown(log, APRIL), "0 DAYS")}) AS second_run_rows
FROM {shown(log, APRIL)} AS source
""" for log in LOGS)

SESSIONS_AFTER_FULL_REFRESH = f"FROM {build_staging_sql('sessions', [MARCH, APRIL])}"

GRANTS_AFTER_STAGING_REFRESH = f"""
FROM {build_staging_sql("grants_to_users", [FEBRUARY, MARCH])}
UNION ALL
FROM {build_staging_sql("grants_to_users", [APRIL])}
"""

LOGINS_WITH_SCHEMA_EVOLUTION = f"""
SELECT * REPLACE (
    if(archived_at < {APRIL}, reported_client_version, NULL) AS reported_client_version,
    if(archived_at > {FEBRUARY}, client_private_link_id, NULL) AS client_private_link_id,
    if(archived_at > {FEBRUARY}, first_authentication_factor_id, NULL)
        AS first_authentication_factor_id,
    if(archived_at > {FEBRUARY}, second_authentication_factor_id, NULL)
        AS second_authentication_factor_id,
    if(archived_at > {FEBRUARY}, login_details, NULL) AS login_details
)
FROM {build_staging_sql("login_history")}
"""

GRANTS_ARCHIVED_INTO_EMPTY_TABLES = "FROM " + build_staging_sql(
    "grants_to_database_roles", first="created_on > TIMESTAMP '1900-01-01'"
)

ACCESSES_STAGED_WITH_LOOKBACK = f"""
SELECT query_id, query_start_time, user_name, parent_query_id, event_source, archived_at
FROM {build_staging_sql("access_history", lookback="24 HOURS")}
"""

LOGINS_AFTER_BACKFILL = f"""
WITH archived AS {build_staging_sql("login_history")}
SELECT event_id, event_timestamp, user_name, client_ip, is_success, archived_at FROM archived
UNION ALL
SELECT DISTINCT event_id, event_timestamp, user_name, client_ip, is_success, TIMESTAMP '2024-04-02'
FROM {shown("login_history", APRIL)}
WHERE event_id NOT IN (SELECT event_id FROM archived)
"""

LOGINS_ARCHIVED_DAILY = f"""
SELECT event_id, event_timestamp, user_name, is_success, run_at AS archived_at
FROM {_build_runs_sql("login_history", "1 DAY")}
JOIN login_history ON {_build_visibility_predicate("run_at")} AND (mark IS NULL OR event_timestamp > mark)
"""

DEDUPLICATED_STATEMENTS = _build_latest_records_sql(
    "query_history", "24 HOURS", "query_id"
)

DEDUPLICATED_SESSIONS = _build_latest_records_sql("sessions", "7 DAYS", "session_id")

DEDUPLICATED_ROLE_GRANTS = _build_latest_records_sql(
    "grants_to_roles",
    "0 DAYS",
    "created_on, privilege, granted_on, name, table_catalog, table_schema, granted_to, "
    "grantee_name",
)

DEDUPLICATED_METERING = _build_latest_records_sql(
    "warehouse_metering_history",
    "24 HOURS",
    "start_time, warehouse_id",
    kept="start_time IS NOT NULL AND warehouse_id IS NOT NULL",
)

DEDUPLICATED_DEPENDENCIES = f"""
SELECT *,
    EXISTS (FROM {shown("object_dependencies", APRIL)} AS source WHERE {_build_match_predicate(_DEPENDENCY_COLUMNS)})
        AS in_source
FROM (
    SELECT * EXCLUDE (archived_at), count(*) AS copies,
        min(archived_at) AS first_archived_at, max(archived_at) AS last_archived_at
    FROM {build_staging_sql("object_dependencies")}
    GROUP BY ALL
) AS stored
"""

TAG_HISTORY = f"""
WITH changes AS (
    SELECT DISTINCT tag_id, object_id, column_id, tag_value, object_deleted,
        archived_at AS valid_from
    FROM {build_staging_sql("tag_references")}
)
SELECT *, (
    SELECT min(stored.valid_from) FROM changes AS stored
    WHERE {_build_match_predicate(["tag_id", "object_id", "column_id"])} AND stored.valid_from > source.valid_from
) AS valid_to
FROM changes AS source
"""

HIGH_WATER_MARKS = _union_all(f"""
WITH stored AS {build_staging_sql(log, RUNS[: done + 1])}
SELECT '{log}' AS log_name, {run} AS run_at, '{time}' AS time_column,
    {_build_watermark_sql(log, "stored")} AS high_water,
    (SELECT count(*) FROM stored WHERE {time} = {_build_watermark_sql(log, "stored")}) AS rows_at_mark
""" for log, time in _TIME_COLUMNS.items() for done, run in enumerate(RUNS))

MISSED_ROWS = _union_all(f"""
WITH unstaged AS (
    SELECT {time} AS time, {_build_visibility_predicate(MARCH)} AS in_march, {_build_visibility_predicate(APRIL)} AS in_april,
        {_build_watermark_sql(log, build_staging_sql(log, RUNS[:1]))} AS march_mark,
        {_build_watermark_sql(log, build_staging_sql(log, RUNS[:2]))} AS april_mark
    FROM {log}
    WHERE NOT {_build_visibility_predicate(FEBRUARY)}
)
SELECT '{log}' AS log_name, if(in_march, {MARCH}, {APRIL}) AS run_at,
    CASE
        WHEN time IS NULL THEN 'null_time'
        WHEN time = if(in_march, march_mark, april_mark) THEN 'tie'
        ELSE 'late'
    END AS reason,
    count(*) AS missed_rows
FROM unstaged
WHERE (in_march OR in_april)
    AND (in_march AND time > march_mark OR in_april AND time > april_mark) IS NOT TRUE
GROUP BY ALL
""" for log, time in _TIME_COLUMNS.items())

STALE_GRANTS = f"""
SELECT stored.created_on, stored.role, stored.grantee_name,
    min(source.deleted_on) AS deleted_on, min(stored.archived_at) AS archived_at
FROM {build_staging_sql("grants_to_users")} AS stored
JOIN {shown("grants_to_users", APRIL)} AS source
    ON {_build_match_predicate(["created_on", "role", "grantee_name"])} AND source.deleted_on IS NOT NULL
GROUP BY ALL
HAVING count(stored.deleted_on) = 0
"""

STATEMENTS_BY_ORIGIN = f"""
WITH archived AS {build_staging_sql("query_history", RUNS[:2])}, live AS {shown("query_history", APRIL)}
SELECT DISTINCT query_id,
    coalesce(archived.start_time, live.start_time) AS start_time,
    coalesce(archived.user_name, live.user_name) AS user_name,
    coalesce(archived.query_type, live.query_type) AS query_type,
    CASE
        WHEN live.query_id IS NULL THEN 'archive'
        WHEN archived.query_id IS NULL THEN 'source'
        ELSE 'both'
    END AS origin,
    archived_at
FROM archived FULL JOIN live USING (query_id)
"""

MISSING_REFERENCES = _union_all(
    f"""
SELECT '{link}' AS link, count(*) AS row_count, count(*) - count(pointer) AS null_references,
    count(pointer) FILTER (target IS NULL) AS orphans,
    count(DISTINCT pointer) FILTER (target IS NULL) AS missing_keys
FROM (SELECT {column} AS pointer FROM {build_staging_sql(log)})
LEFT JOIN (SELECT DISTINCT {target_column} AS target FROM {build_staging_sql(target_log)}) ON pointer = target
"""
    for link, log, column, target_log, target_column in (
        ("access_to_query", "access_history", "query_id", "query_history", "query_id"),
        ("query_to_session", "query_history", "session_id", "sessions", "session_id"),
        ("session_to_login", "sessions", "login_event_id", "login_history", "event_id"),
    )
)

MATCHING_BATCHES = _union_all(f"""
SELECT '{log}' AS log_name, archived_at, count(*) AS staging_rows, count(*) AS mart_rows,
    true AS same_rows
FROM {build_staging_sql(log)}
GROUP BY archived_at
""" for log in LOGS)

LOOKBACK_EFFECTS = _union_all(f"""
WITH {log} AS MATERIALIZED (
    SELECT row_number() OVER () AS line, {_TIME_COLUMNS[log]}, visible_from, visible_to FROM {log}
), taken AS {build_staging_sql(log, lookback=f"{hours} HOURS")}
SELECT '{log}' AS log_name, {hours} AS lookback_hours,
    count(DISTINCT line) - (SELECT count(*) FROM {build_staging_sql(log)}) AS recovered_rows,
    (
        SELECT count({_TIME_COLUMNS[log]}) FROM {log}
        WHERE ({" OR ".join(map(_build_visibility_predicate, RUNS))}) AND line NOT IN (SELECT line FROM taken)
    ) AS missed_rows,
    count(*) - count(DISTINCT line) AS repeated_rows,
    (
        SELECT count(*) - count({_TIME_COLUMNS[log]}) FROM {log}
        WHERE ({" OR ".join(map(_build_visibility_predicate, RUNS))}) AND line NOT IN (SELECT line FROM taken)
    ) AS null_time_rows
FROM taken
""" for log in _EVENT_LOGS for hours in (0, 1, 6, 24, 72))

SCHEDULE_EFFECTS = _union_all(
    f"""
WITH schedule AS MATERIALIZED {_build_runs_sql(log, every)}
SELECT '{log}' AS log_name, '{name}' AS schedule, (SELECT count(*)::INT FROM schedule) AS runs,
    count(*) FILTER (mark IS NULL OR {_TIME_COLUMNS[log]} > mark) AS archived_rows,
    count(DISTINCT line) - archived_rows AS missed_rows
FROM (SELECT *, row_number() OVER () AS line FROM {log}) JOIN schedule ON {_build_visibility_predicate("run_at")}
"""
    for log in _EVENT_LOGS
    for name, every in (
        ("daily", "1 DAY"),
        ("weekly", "7 DAYS"),
        ("monthly", "1 MONTH"),
    )
)

PUBLISHED_COLUMNS = _union_all(f"""
SELECT run_at, 'audit_logs_archive.audit_{log}_archive' AS table_name,
    unnest({list(columns)}) AS column_name,
    unnest(range(1, {len(columns) + 1}))::INT AS column_position,
    count(archived_at) AS row_count,
    row_count - unnest([{", ".join(f'count("{name}")' for name in columns)}]) AS null_rows
FROM (SELECT unnest([{", ".join(RUNS)}]) AS run_at) LEFT JOIN {build_staging_sql(log)} ON archived_at <= run_at
GROUP BY run_at
""" for log, columns in ((log, (*LOGS[log].columns, "archived_at")) for log in LOGS))

BATCHES_AFTER_PURGE = _union_all(f"""
SELECT '{log}' AS log_name, unnest(['staging', 'mart']) AS layer, archived_at,
    count(*) FILTER (expired AND NOT held) AS rows_purged,
    count(*) FILTER (expired AND held) AS rows_held,
    count(*) FILTER (held OR NOT expired) AS rows_left,
    min(time) FILTER (NOT held AND NOT expired) AS oldest_unheld
FROM (SELECT unnest([{", ".join(RUNS)}]) AS archived_at) LEFT JOIN (
    SELECT archived_at, {_TIME_COLUMNS[log]} AS time, user_name IS NOT DISTINCT FROM 'SVC_LOADER' AS held,
        coalesce(time < '2024-01-17' AND archived_at < {APRIL}, false) AS expired
    FROM {build_staging_sql(log)}
) USING (archived_at)
GROUP BY archived_at
""" for log in (*_EVENT_LOGS, "sessions"))
