"""Reference implementations of the reports in DuckDB SQL, over one view per log.

These queries favor simplicity over scalability. The tests compare the report output against their
results.
"""

from trailkeep.plans.plain_sql import build_staging_sql

STATEMENTS = "(SELECT DISTINCT ON (query_id) * FROM query_history)"
LOGINS = "(SELECT DISTINCT ON (event_id) * FROM login_history)"

METERED_HOURS = """(
    FROM warehouse_metering_history
    WHERE warehouse_id IS NOT NULL AND start_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY warehouse_id, start_time
        ORDER BY visible_from DESC, credits_used DESC NULLS LAST,
            credits_attributed_compute_queries DESC NULLS LAST
    ) = 1
)"""

_COLUMN_WRITES = """(
    SELECT query_id, query_start_time, edge.source_object, edge.source_column,
        entry.object_name AS target_object, edge.column_name AS target_column
    FROM (
        SELECT *, unnest(entry.column_sources) AS edge
        FROM (
            SELECT query_id, query_start_time, unnest(objects_modified) AS entry FROM access_history
        )
    )
    WHERE edge.source_object || edge.source_column || target_object || target_column IS NOT NULL
)"""

_PII_COLUMNS = """(
    SELECT object_database || '.' || object_schema || '.' || object_name AS full_name,
        column_name, visible_from, visible_to
    FROM tag_references
    WHERE tag_name = 'PERSONAL_DATA' AND object_deleted IS NULL
        AND full_name IS NOT NULL AND column_name IS NOT NULL
)"""

_DEPENDENCY_EDGES = """
    SELECT referenced_object_id, referencing_object_id FROM object_dependencies
    WHERE visible_to IS NULL
        AND referenced_object_id IS NOT NULL AND referencing_object_id IS NOT NULL
"""

_ACTIVE_GRANT_PREDICATE = (
    "visible_to IS NULL AND deleted_on IS NULL AND grantee_name IS NOT NULL"
)


def _build_shortest_paths_sql(edges_sql: str) -> str:
    """Build a BFS subquery for the minimum `depth` from each `source` to each other `target`."""
    return f"""(
    WITH RECURSIVE edges (source, target) AS ({edges_sql}),
    paths (source, target, depth) USING KEY (source, target) AS (
        SELECT DISTINCT source, target, 1 FROM edges WHERE source <> target
        UNION ALL
        SELECT DISTINCT paths.source, edges.target, paths.depth + 1
        FROM paths JOIN edges ON paths.target = edges.source
        WHERE paths.source <> edges.target AND NOT EXISTS (
            FROM recurring.paths AS known
            WHERE known.source = paths.source AND known.target = edges.target
        )
    )
    FROM paths
)"""


ACCESS_SUMMARY = """
WITH entries AS (
    SELECT query_id, query_start_time, user_name, 'direct' AS access_kind,
        unnest(direct_objects_accessed).object_name AS object_name,
        unnest(direct_objects_accessed).column_names AS column_names
    FROM access_history
    UNION ALL
    SELECT query_id, query_start_time, user_name, 'base',
        unnest(base_objects_accessed).object_name, unnest(base_objects_accessed).column_names
    FROM access_history
    UNION ALL
    SELECT query_id, query_start_time, user_name, 'write', unnest(objects_modified).object_name,
        [edge.column_name FOR edge IN unnest(objects_modified).column_sources]
    FROM access_history
)
SELECT object_name, access_kind, user_name, count(DISTINCT query_id) AS queries,
    min(query_start_time) AS first_access, max(query_start_time) AS last_access,
    len(list_distinct(flatten(list(column_names)))) AS columns_touched
FROM entries
WHERE object_name IS NOT NULL
GROUP BY ALL
"""

TAGGED_READS = f"""
WITH reads AS (
    SELECT *, entry.object_name AS object_name, unnest(entry.column_names) AS column_name
    FROM (SELECT *, unnest(base_objects_accessed) AS entry FROM access_history)
)
SELECT user_name, object_name, reads.column_name, count(DISTINCT query_id) AS queries,
    count(DISTINCT query_id) FILTER (coalesce(len([
        policy FOR policy IN policies_referenced
        IF policy.policy_kind = 'MASKING_POLICY'
            AND policy.object_name = reads.object_name AND policy.column_name = reads.column_name
    ]), 0) = 0) AS unmasked_queries
FROM reads JOIN {_PII_COLUMNS} AS tags
    ON object_name = full_name AND reads.column_name = tags.column_name
WHERE tags.visible_from <= query_start_time
    AND (tags.visible_to IS NULL OR tags.visible_to > query_start_time)
GROUP BY ALL
"""

DDL_CHANGES = f"""
WITH records AS (
    SELECT DISTINCT query_id, query_start_time, user_name, object_modified_by_ddl AS text
    FROM access_history
    WHERE text IS NOT NULL
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS change FROM records
)
SELECT query_id, query_start_time, parsed.user_name, role_name,
    coalesce(json_type(change) = 'OBJECT', false) AS readable,
    CASE json_type(change, 'objectDomain') WHEN 'VARCHAR' THEN change ->> 'objectDomain' END
        AS object_domain,
    CASE json_type(change, 'objectName') WHEN 'VARCHAR' THEN change ->> 'objectName' END
        AS object_name,
    CASE json_type(change, 'operationType') WHEN 'VARCHAR' THEN change ->> 'operationType' END
        AS operation
FROM parsed LEFT JOIN {STATEMENTS} USING (query_id)
"""

SESSION_AUDIT_TRAIL = f"""
WITH latest AS (
    SELECT DISTINCT ON (session_id) * FROM sessions ORDER BY visible_from DESC
)
SELECT latest.session_id, latest.user_name, created_on, is_open, client_ip,
    count(query_id) AS queries, count(*) FILTER (execution_status <> 'SUCCESS') AS failed_queries,
    coalesce(sum(bytes_scanned), 0)::BIGINT AS bytes_scanned, max(start_time) AS last_query_start
FROM latest
LEFT JOIN {LOGINS} ON event_id = login_event_id
LEFT JOIN {STATEMENTS} AS statements ON statements.session_id = latest.session_id
GROUP BY ALL
"""

USER_TIMELINE = """
WITH events (user_name, event_time, kind, event_ref) AS (
    SELECT user_name, event_timestamp, 'login', event_id::VARCHAR FROM login_history
    UNION
    SELECT user_name, created_on, 'session', session_id::VARCHAR FROM sessions
    UNION
    SELECT user_name, start_time, 'query', query_id FROM query_history
)
SELECT user_name, row_number() OVER in_order AS seq, event_time, kind, event_ref,
    date_diff('microsecond', lag(event_time) OVER in_order, event_time) AS gap_micros
FROM events
WHERE user_name IS NOT NULL AND event_time IS NOT NULL
WINDOW in_order AS (
    PARTITION BY user_name
    ORDER BY event_time, list_position(['login', 'session', 'query'], kind), event_ref
)
"""

EGRESS = f"""
SELECT user_name, outbound_data_transfer_cloud AS cloud, outbound_data_transfer_region AS region,
    count(*) AS queries, coalesce(sum(rows_unloaded), 0)::BIGINT AS rows_unloaded,
    coalesce(sum(outbound_data_transfer_bytes), 0)::BIGINT AS outbound_bytes,
    min(start_time) AS first_start, max(start_time) AS last_start
FROM {STATEMENTS} AS statements
WHERE statements.rows_unloaded > 0 OR outbound_data_transfer_bytes > 0
GROUP BY ALL
"""

CREDIT_ROLLUP = f"""
SELECT
    CASE grouping(warehouse_id, usage_day) WHEN 0 THEN 'day' WHEN 1 THEN 'warehouse'
        ELSE 'account' END AS rollup_level,
    warehouse_id, usage_day, count(*) AS hour_count, coalesce(sum(credits_used), 0) AS credits,
    coalesce(sum(credits_attributed_compute_queries), 0) AS query_credits,
    query_credits / nullif(credits, 0) AS query_share
FROM (SELECT *, start_time::DATE AS usage_day FROM {METERED_HOURS})
GROUP BY ROLLUP (warehouse_id, usage_day)
"""

CREDITS_PER_USER = f"""
WITH claims AS (
    SELECT hours.warehouse_id, hours.start_time, coalesce(credits_used, 0) AS credits, user_name,
        date_diff(
            'microsecond',
            greatest(statements.start_time, hours.start_time),
            least(statements.end_time, hours.start_time + INTERVAL 1 HOUR)
        ) AS overlap
    FROM {METERED_HOURS} AS hours
    LEFT JOIN (FROM {STATEMENTS} WHERE end_time > start_time) AS statements
        ON statements.warehouse_id = hours.warehouse_id
        AND statements.start_time < hours.start_time + INTERVAL 1 HOUR
        AND statements.end_time > hours.start_time
), shares AS (
    SELECT *, overlap / sum(overlap) OVER (PARTITION BY warehouse_id, start_time) AS share
    FROM claims
)
SELECT warehouse_id, user_name, sum(credits * share) AS credits FROM shares GROUP BY ALL
"""

ROLE_HOLDERS_PER_MONTH = """
SELECT as_of, grantee_name AS user_name, role, min(created_on) AS held_since
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH) AS m (as_of)
JOIN grants_to_users ON created_on <= as_of AND (deleted_on IS NULL OR deleted_on > as_of)
WHERE visible_to IS NULL AND grantee_name IS NOT NULL AND role IS NOT NULL
GROUP BY ALL
"""

UNGRANTED_ROLE_USE = f"""
SELECT query_id, user_name, role_name, start_time,
    max(deleted_on) FILTER (deleted_on <= start_time) AS last_revoked_on
FROM {STATEMENTS}
LEFT JOIN (FROM grants_to_users WHERE visible_to IS NULL)
    ON grantee_name = user_name AND role = role_name
WHERE user_name IS NOT NULL AND role_name IS NOT NULL AND start_time IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (
    created_on <= start_time AND (deleted_on IS NULL OR deleted_on > start_time)
) = 0
"""

SHORT_LIVED_GRANTS = f"""
SELECT grantee_name AS user_name, role AS role_name, granted_by, created_on, deleted_on,
    count(DISTINCT query_id) AS queries
FROM grants_to_users AS grants
LEFT JOIN query_history AS statements
    ON statements.user_name = grantee_name AND statements.role_name = role
    AND start_time >= created_on AND start_time < deleted_on
WHERE grants.visible_to IS NULL AND grantee_name IS NOT NULL AND role IS NOT NULL
    AND deleted_on > created_on AND deleted_on <= created_on + INTERVAL 7 DAYS
GROUP BY ALL
"""

UNUSED_SELECT_GRANTS = f"""
WITH reads AS (
    SELECT role_name, query_start_time, unnest(direct_objects_accessed).object_name AS object_name
    FROM access_history LEFT JOIN {STATEMENTS} USING (query_id)
), unused AS (
    SELECT grantee_name AS role_name,
        table_catalog || '.' || table_schema || '.' || name AS object_name
    FROM grants_to_roles
    WHERE {_ACTIVE_GRANT_PREDICATE} AND privilege = 'SELECT' AND object_name IS NOT NULL
    EXCEPT
    SELECT role_name, object_name FROM reads
)
SELECT *, (SELECT max(query_start_time) FROM reads WHERE reads.object_name = unused.object_name)
    AS last_read_by_anyone
FROM unused
"""

INHERITED_ROLES = f"""
WITH inheritance AS (
    SELECT grantee_name, name FROM grants_to_roles WHERE {_ACTIVE_GRANT_PREDICATE} AND granted_on = 'ROLE'
)
SELECT source AS role_name, target AS inherited_role, depth FROM {_build_shortest_paths_sql("FROM inheritance")}
"""

EFFECTIVE_PRIVILEGES = f"""
WITH grants AS (
    FROM (FROM grants_to_roles UNION ALL BY NAME FROM grants_to_database_roles) WHERE {_ACTIVE_GRANT_PREDICATE}
), inheritance AS (
    SELECT grantee_name, name FROM grants WHERE granted_on IN ('ROLE', 'DATABASE_ROLE')
), held AS (
    SELECT grantee_name AS user_name, role FROM grants_to_users WHERE {_ACTIVE_GRANT_PREDICATE}
), usable AS (
    SELECT *, 0 AS hops FROM held
    UNION
    SELECT user_name, target, depth FROM held JOIN {_build_shortest_paths_sql("FROM inheritance")} ON role = source
)
SELECT user_name, privilege, granted_on, table_catalog, table_schema, name, min(hops) AS hops
FROM usable JOIN grants ON role = grantee_name
WHERE granted_on NOT IN ('ROLE', 'DATABASE_ROLE')
GROUP BY ALL
"""

COLUMN_LINEAGE = f"""
SELECT source_object, source_column, target_object, target_column,
    count(DISTINCT query_id) AS queries,
    min(query_start_time) AS first_written, max(query_start_time) AS last_written
FROM {_COLUMN_WRITES}
GROUP BY ALL
"""

PII_PROPAGATION = f"""
WITH RECURSIVE reached (object_name, column_name, hops) USING KEY (object_name, column_name) AS (
    SELECT DISTINCT full_name, column_name, 0 FROM {_PII_COLUMNS} WHERE visible_to IS NULL
    UNION ALL
    SELECT DISTINCT target_object, target_column, hops + 1
    FROM reached JOIN {_COLUMN_WRITES}
        ON source_object = object_name AND source_column = column_name
    WHERE NOT EXISTS (
        FROM recurring.reached AS known
        WHERE known.object_name = target_object AND known.column_name = target_column
    )
)
FROM reached
"""

TRANSITIVE_DEPENDENTS = f"""
SELECT source AS object_id, target AS dependent_id, depth FROM {_build_shortest_paths_sql(_DEPENDENCY_EDGES)}
"""

DEPENDENCY_COMPONENTS = f"""
WITH RECURSIVE edges (source, target) AS ({_DEPENDENCY_EDGES}),
links AS (FROM edges UNION SELECT target, source FROM edges),
reached (object_id, lower_id) AS (
    SELECT source, source FROM links GROUP BY source HAVING source <= min(target)
    UNION
    SELECT target, lower_id FROM reached JOIN links ON object_id = source WHERE lower_id < target
)
SELECT object_id, min(lower_id) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY object_id
"""

CALL_TREES = f"""
SELECT source AS query_id, count(*) AS descendants, max(depth) AS levels,
    coalesce(sum(total_elapsed_time), 0)::BIGINT AS descendant_elapsed_ms
FROM {_build_shortest_paths_sql("SELECT parent_query_id, query_id FROM access_history")}
LEFT JOIN {STATEMENTS} AS statements ON statements.query_id = target
GROUP BY source
"""

FAILURE_BURSTS = f"""
WITH failures AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (
        PARTITION BY user_name ORDER BY event_timestamp
    ) AS pause
    FROM {LOGINS}
    WHERE is_success = 'NO' AND user_name IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTES) OVER (
        PARTITION BY user_name ORDER BY event_timestamp
    ) AS burst
    FROM failures
), bursts AS (
    SELECT user_name, min(event_timestamp) AS first_failure, max(event_timestamp) AS last_failure,
        count(*) AS failures, count(DISTINCT client_ip) AS addresses
    FROM numbered
    GROUP BY user_name, burst
)
SELECT *, EXISTS (
    FROM login_history AS later
    WHERE later.user_name = bursts.user_name AND is_success = 'YES'
        AND event_timestamp BETWEEN last_failure AND last_failure + INTERVAL 10 MINUTES
) AS then_success
FROM bursts
WHERE failures >= 5
"""

CLIENT_IP_HISTORY = f"""
SELECT user_name, client_ip, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
    count(*) AS logins,
    rank() OVER (PARTITION BY user_name ORDER BY first_seen) - 1 AS earlier_addresses
FROM {LOGINS}
WHERE is_success = 'YES'
    AND user_name IS NOT NULL AND client_ip IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY user_name, client_ip
"""

LOGIN_REVIEW = f"""
WITH holders AS (
    SELECT grantee_name AS user_name, count(DISTINCT role) AS roles
    FROM grants_to_users
    WHERE {_ACTIVE_GRANT_PREDICATE} AND role IS NOT NULL
    GROUP BY ALL
)
SELECT user_name, roles, count(*) FILTER (is_success = 'YES') AS successes,
    count(*) FILTER (is_success = 'NO') AS failures,
    count(*) FILTER (
        is_success = 'YES' AND first_authentication_factor = 'PASSWORD'
        AND second_authentication_factor IS NULL
    ) AS password_only,
    max(event_timestamp) FILTER (is_success = 'YES') AS last_success,
    last_success IS NULL OR last_success < TIMESTAMP '2024-03-01' AS dormant
FROM holders LEFT JOIN {LOGINS} USING (user_name)
GROUP BY user_name, roles
"""

DAILY_WORKLOAD = f"""
SELECT start_time::DATE AS usage_day, warehouse_id, query_type, count(*) AS queries,
    count(*) FILTER (execution_status <> 'SUCCESS') AS failed_queries,
    sum(coalesce(total_elapsed_time, 0))::BIGINT AS elapsed_ms,
    sum(
        coalesce(queued_provisioning_time, 0) + coalesce(queued_repair_time, 0)
        + coalesce(queued_overload_time, 0)
    )::BIGINT AS queued_ms,
    sum(
        coalesce(bytes_spilled_to_local_storage, 0) + coalesce(bytes_spilled_to_remote_storage, 0)
    )::BIGINT AS spilled_bytes
FROM {STATEMENTS}
GROUP BY ALL
"""

QUERY_PATTERN_COSTS = rf"""
SELECT
    (query_text)
        .regexp_replace('''[^'']*''', '?', 'g')
        .regexp_replace('(^|[^A-Za-z_0-9])[0-9]+', '\1?', 'g')
        .regexp_replace('[ \t\r\n]+', ' ', 'g')
        .trim(' ')
        .regexp_replace('\?([, ]*\?)+', '?', 'g')
        .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shape,
    count(*) AS queries, count(DISTINCT user_name) AS users,
    coalesce(sum(total_elapsed_time), 0)::BIGINT AS elapsed_ms, min(query_id) AS example_query_id
FROM {STATEMENTS}
WHERE query_text IS NOT NULL
GROUP BY shape
"""

PEAK_CONCURRENCY = f"""
WITH running AS (
    SELECT query_id, warehouse_id, start_time, end_time FROM {STATEMENTS}
    WHERE end_time > start_time
), loads AS (
    SELECT own.query_id, own.warehouse_id, own.start_time, count(*) AS load
    FROM running AS own JOIN running AS other ON own.warehouse_id = other.warehouse_id
        AND other.start_time <= own.start_time AND other.end_time > own.start_time
    GROUP BY ALL
)
SELECT warehouse_id, start_time::DATE AS usage_day, count(*) AS queries, max(load) AS peak,
    first(start_time ORDER BY load DESC, start_time) AS peak_at
FROM loads
GROUP BY ALL
"""

MONTHLY_USER_AUDIT = f"""
WITH accesses AS MATERIALIZED {build_staging_sql("access_history")}, events AS (
    SELECT event_timestamp AS time, user_name, event_id, is_success FROM {build_staging_sql("login_history")}
    UNION ALL BY NAME
    SELECT start_time AS time, user_name, query_id FROM {build_staging_sql("query_history")}
    UNION ALL BY NAME
    SELECT created_on AS time, grantee_name AS user_name, role FROM {build_staging_sql("grants_to_users")}
    UNION ALL BY NAME
    SELECT query_start_time AS time, user_name FROM accesses
    UNION ALL BY NAME
    SELECT query_start_time AS time, user_name, query_id AS reader
    FROM (
        SELECT *, unnest(entry.column_names) AS column_read
        FROM (SELECT *, unnest(base_objects_accessed) AS entry FROM accesses)
    ) JOIN {build_staging_sql("tag_references")} ON tag_name = 'PERSONAL_DATA' AND column_read = column_name
        AND entry.object_name = object_database || '.' || object_schema || '.' || object_name
)
SELECT date_trunc('month', time)::DATE AS audit_month, user_name,
    count(DISTINCT event_id) AS logins,
    count(DISTINCT event_id) FILTER (is_success = 'NO') AS failed_logins,
    count(DISTINCT query_id) AS statements,
    count(DISTINCT role) AS roles_granted,
    count(DISTINCT reader) AS personal_reads
FROM events
WHERE time IS NOT NULL AND user_name IS NOT NULL
GROUP BY ALL
"""


def _build_object_names_sql(entries_sql: str) -> str:
    return f"""coalesce([
        entry.object_name FOR entry IN {entries_sql} IF entry.object_name IS NOT NULL
            AND entry.object_domain IN ('TABLE', 'VIEW', 'MATERIALIZED VIEW')
    ], [])"""


UNUSED_OBJECTS = f"""
WITH RECURSIVE statements AS (
    SELECT query_id, query_start_time AS time, {_build_object_names_sql("objects_modified")} AS written,
        {_build_object_names_sql("list_concat(direct_objects_accessed, base_objects_accessed)")} AS seen
    FROM access_history
), feeds AS (
    SELECT referenced_database || '.' || referenced_schema || '.' || referenced_object_name AS base,
        referencing_database || '.' || referencing_schema || '.' || referencing_object_name AS fed
    FROM object_dependencies WHERE visible_to IS NULL AND base || fed IS NOT NULL
    UNION
    SELECT unnest(seen), fed FROM (SELECT seen, unnest(written) AS fed FROM statements)
), used (object_name) AS (
    SELECT unnest(seen) FROM statements WHERE len(written) = 0 AND time >= '2024-03-01'
    UNION
    SELECT base FROM feeds JOIN used ON fed = object_name
)
SELECT object_name, max(read_at) AS last_read, max(written_at) AS last_write,
    count(DISTINCT query_id) AS writes
FROM (
    SELECT unnest(seen) AS object_name, time AS read_at FROM statements
    UNION ALL BY NAME
    SELECT unnest(written) AS object_name, time AS written_at, query_id FROM statements
    UNION ALL BY NAME
    SELECT unnest([base, fed]) AS object_name FROM feeds
) ANTI JOIN used USING (object_name)
GROUP BY ALL
"""

ROLE_ATTRIBUTED_READS = f"""
WITH RECURSIVE grants AS MATERIALIZED (
    SELECT *, coalesce(granted_on IN ('ROLE', 'DATABASE_ROLE'), false) AS inherits,
        coalesce(deleted_on, 'infinity') AS ended_on
    FROM (FROM grants_to_roles UNION ALL BY NAME FROM grants_to_database_roles)
    WHERE visible_to IS NULL
), reads AS MATERIALIZED (
    SELECT DISTINCT query_id, unnest({_build_object_names_sql("direct_objects_accessed")}) AS object_name,
        start_time, statements.user_name, role_name
    FROM access_history JOIN {STATEMENTS} AS statements USING (query_id)
    WHERE start_time IS NOT NULL AND role_name IS NOT NULL
), chains (role_name, start_time, roles) AS (
    SELECT DISTINCT role_name, start_time, [role_name] FROM reads
    UNION
    SELECT role_name, start_time, list_append(roles, name)
    FROM chains JOIN grants ON inherits AND grantee_name = roles[-1]
        AND created_on <= start_time AND start_time < ended_on AND NOT list_contains(roles, name)
), nearest AS (
    SELECT query_id, object_name, min({{'hops': len(roles) - 1, 'role': grantee_name}}) AS way
    FROM reads JOIN chains USING (role_name, start_time) JOIN grants ON grantee_name = roles[-1]
        AND object_name = table_catalog || '.' || table_schema || '.' || name
    WHERE NOT inherits AND privilege IN ('SELECT', 'OWNERSHIP')
        AND created_on <= start_time AND start_time < ended_on
    GROUP BY ALL
)
SELECT reads.*, way.role AS via_role, way.hops::INT AS hops
FROM reads LEFT JOIN nearest USING (query_id, object_name)
"""
