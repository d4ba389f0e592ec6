"""Schemas, keys and freshness columns for the ten usage logs of a warehouse account.

The archive uses only the column names defined here and preserves the source's data types. The
declared types are for inputs that need an explicit schema: CSV files and file streams.
"""

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class LogSpec:
    """Specification of a source log.

    `key` is the natural key, shared by all duplicates and versions of a record. `loaded_at` is the
    column used to measure source freshness. In an `immutable` log, rows with the same key are
    duplicates.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...]
    loaded_at: str | None
    immutable: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    def schema(self, use_ltz: bool = False) -> StructType:
        """Return the declared schema, with timestamps as `timestamp_ltz` if `use_ltz` is set."""
        ddl = ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )
        return StructType.fromDDL(ddl.replace("_ntz", "_ltz") if use_ltz else ddl)


_OBJECTS_READ_TYPE = (
    "array<struct<object_domain:string,object_name:string,column_names:array<string>>>"
)
_OBJECTS_WRITTEN_TYPE = (
    "array<struct<object_domain:string,object_name:string,column_sources:"
    "array<struct<column_name:string,source_object:string,source_column:string>>>>"
)
_POLICIES_TYPE = "array<struct<object_name:string,column_name:string,policy_name:string,policy_kind:string>>"

# Each log's columns, in the order in which the archive stores them.
_QUERY_HISTORY_SCHEMA = {
    "query_id": "string",
    "query_text": "string",
    "database_id": "bigint",
    "database_name": "string",
    "schema_id": "bigint",
    "schema_name": "string",
    "query_type": "string",
    "session_id": "bigint",
    "authn_event_id": "bigint",
    "user_name": "string",
    "role_name": "string",
    "role_type": "string",
    "warehouse_id": "bigint",
    "warehouse_name": "string",
    "warehouse_size": "string",
    "warehouse_type": "string",
    "cluster_number": "bigint",
    "query_tag": "string",
    "execution_status": "string",
    "error_code": "string",
    "error_message": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "total_elapsed_time": "bigint",
    "bytes_scanned": "bigint",
    "percentage_scanned_from_cache": "double",
    "bytes_written": "bigint",
    "bytes_written_to_result": "bigint",
    "bytes_read_from_result": "bigint",
    "rows_produced": "bigint",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "rows_deleted": "bigint",
    "rows_unloaded": "bigint",
    "bytes_deleted": "bigint",
    "partitions_scanned": "bigint",
    "partitions_total": "bigint",
    "bytes_spilled_to_local_storage": "bigint",
    "bytes_spilled_to_remote_storage": "bigint",
    "bytes_sent_over_the_network": "bigint",
    "compilation_time": "bigint",
    "execution_time": "bigint",
    "queued_provisioning_time": "bigint",
    "queued_repair_time": "bigint",
    "queued_overload_time": "bigint",
    "transaction_blocked_time": "bigint",
    "outbound_data_transfer_cloud": "string",
    "outbound_data_transfer_region": "string",
    "outbound_data_transfer_bytes": "bigint",
    "inbound_data_transfer_cloud": "string",
    "inbound_data_transfer_region": "string",
    "inbound_data_transfer_bytes": "bigint",
    "list_external_files_time": "bigint",
    "credits_used_cloud_services": "double",
}
_ACCESS_HISTORY_SCHEMA = {
    "query_id": "string",
    "query_start_time": "timestamp_ntz",
    "user_name": "string",
    "direct_objects_accessed": _OBJECTS_READ_TYPE,
    "base_objects_accessed": _OBJECTS_READ_TYPE,
    "objects_modified": _OBJECTS_WRITTEN_TYPE,
    "object_modified_by_ddl": "string",
    "policies_referenced": _POLICIES_TYPE,
    "parent_query_id": "string",
    "root_query_id": "string",
    "event_source": "string",
    "additional_properties": "string",
}
_LOGIN_HISTORY_SCHEMA = {
    "event_id": "bigint",
    "event_timestamp": "timestamp_ntz",
    "event_type": "string",
    "user_name": "string",
    "client_ip": "string",
    "reported_client_type": "string",
    "reported_client_version": "string",
    "first_authentication_factor": "string",
    "second_authentication_factor": "string",
    "is_success": "string",
    "error_code": "bigint",
    "error_message": "string",
    "related_event_id": "bigint",
    "connection": "string",
    "client_private_link_id": "string",
    "first_authentication_factor_id": "string",
    "second_authentication_factor_id": "string",
    "login_details": "string",
}
_SESSIONS_SCHEMA = {
    "session_id": "bigint",
    "created_on": "timestamp_ntz",
    "user_name": "string",
    "authentication_method": "string",
    "login_event_id": "bigint",
    "client_application_version": "string",
    "client_application_id": "string",
    "client_environment": "string",
    "client_build_id": "string",
    "client_version": "string",
    "access_time": "timestamp_ntz",
    "is_open": "boolean",
    "closed_reason": "string",
}
_GRANTS_TO_USERS_SCHEMA = {
    "created_on": "timestamp_ntz",
    "deleted_on": "timestamp_ntz",
    "role": "string",
    "granted_to": "string",
    "grantee_name": "string",
    "granted_by": "string",
}
_GRANTS_TO_DATABASE_ROLES_SCHEMA = {
    "created_on": "timestamp_ntz",
    "modified_on": "timestamp_ntz",
    "privilege": "string",
    "granted_on": "string",
    "name": "string",
    "table_catalog": "string",
    "table_schema": "string",
    "granted_to": "string",
    "grantee_name": "string",
    "grant_option": "boolean",
    "granted_by": "string",
    "deleted_on": "timestamp_ntz",
    "granted_by_role_type": "string",
}
_GRANTS_TO_ROLES_SCHEMA = {
    **_GRANTS_TO_DATABASE_ROLES_SCHEMA,
    "object_instance": "string",
}
_OBJECT_DEPENDENCIES_SCHEMA = {
    "referenced_database": "string",
    "referenced_schema": "string",
    "referenced_object_name": "string",
    "referenced_object_id": "bigint",
    "referenced_object_domain": "string",
    "referencing_database": "string",
    "referencing_schema": "string",
    "referencing_object_name": "string",
    "referencing_object_id": "bigint",
    "referencing_object_domain": "string",
    "dependency_type": "string",
}
_TAG_REFERENCES_SCHEMA = {
    "tag_database": "string",
    "tag_schema": "string",
    "tag_id": "bigint",
    "tag_name": "string",
    "tag_value": "string",
    "object_database": "string",
    "object_schema": "string",
    "object_id": "bigint",
    "object_name": "string",
    "object_deleted": "timestamp_ntz",
    "domain": "string",
    "column_id": "bigint",
    "column_name": "string",
    "apply_method": "string",
}
_WAREHOUSE_METERING_HISTORY_SCHEMA = {
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "warehouse_id": "bigint",
    "warehouse_name": "string",
    "credits_used": "double",
    "credits_used_compute": "double",
    "credits_used_cloud_services": "double",
    "credits_attributed_compute_queries": "double",
}

# A query can have several access rows that differ in any column, and none supersedes another.
_ACCESS_KEY = tuple(_ACCESS_HISTORY_SCHEMA)
_ROLE_GRANT_KEY = ("created_on", "role", "grantee_name")
_PRIVILEGE_KEY = (
    "created_on",
    "privilege",
    "granted_on",
    "name",
    "table_catalog",
    "table_schema",
    "granted_to",
    "grantee_name",
)
_DEPENDENCY_KEY = tuple(_OBJECT_DEPENDENCIES_SCHEMA)
_TAG_KEY = tuple(_TAG_REFERENCES_SCHEMA)
_METERING_KEY = ("start_time", "warehouse_id")

# Identifies a tag assignment on an object or column across all of its versions.
TAG_ASSIGNMENT_KEY = ("tag_id", "object_id", "column_id")

# Logs that record timestamped events. The other logs describe long-lived state.
ACTIVITY_LOGS = (
    "query_history",
    "access_history",
    "login_history",
    "sessions",
    "warehouse_metering_history",
)

LOGS = {
    log.name: log
    for log in (
        LogSpec(
            "query_history",
            _QUERY_HISTORY_SCHEMA,
            ("query_id",),
            "start_time",
            immutable=True,
        ),
        LogSpec(
            "access_history",
            _ACCESS_HISTORY_SCHEMA,
            _ACCESS_KEY,
            "query_start_time",
            immutable=True,
        ),
        LogSpec(
            "login_history",
            _LOGIN_HISTORY_SCHEMA,
            ("event_id",),
            "event_timestamp",
            immutable=True,
        ),
        LogSpec("sessions", _SESSIONS_SCHEMA, ("session_id",), "created_on"),
        LogSpec(
            "grants_to_users", _GRANTS_TO_USERS_SCHEMA, _ROLE_GRANT_KEY, "created_on"
        ),
        LogSpec(
            "grants_to_roles", _GRANTS_TO_ROLES_SCHEMA, _PRIVILEGE_KEY, "modified_on"
        ),
        LogSpec(
            "grants_to_database_roles",
            _GRANTS_TO_DATABASE_ROLES_SCHEMA,
            _PRIVILEGE_KEY,
            "created_on",
        ),
        LogSpec(
            "object_dependencies",
            _OBJECT_DEPENDENCIES_SCHEMA,
            _DEPENDENCY_KEY,
            None,
            immutable=True,
        ),
        LogSpec(
            "tag_references",
            _TAG_REFERENCES_SCHEMA,
            _TAG_KEY,
            "object_deleted",
            immutable=True,
        ),
        LogSpec(
            "warehouse_metering_history",
            _WAREHOUSE_METERING_HISTORY_SCHEMA,
            _METERING_KEY,
            "start_time",
        ),
    )
}
