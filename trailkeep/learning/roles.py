"""Mine least-privilege roles from observed reads, to replace broader grants.

A role is a bundle of objects from one database, and a user may have several. Bundles are disjoint,
so the roles need one grant per object. The initial bundles group objects with similar reader
counts. Two steps then alternate: assign users their best-fitting bundles, within their budget of
unread objects, and reassign each object to the bundle that its readers have. Reads not covered by a
user's bundles become direct grants. No pairwise comparison of users is needed.
"""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.measures import total
from trailkeep.operators.joins import join_by_key, join_many_to_many
from trailkeep.operators.running import RunningAggregate, with_running_aggregates
from trailkeep.reports.access import objects_read
from trailkeep.reports.grants import get_active_select_grants, resolve_effective_roles
from trailkeep.session import materialize, materialize_measuring
from trailkeep.sources.capture import LogReader, open_logs

# Stop when an iteration improves coverage by no more than this fraction of all reads.
_MIN_IMPROVEMENT = 0.01


def get_required_access(accesses: DataFrame) -> DataFrame:
    """Return the distinct (`user_name`, `object_name`) pairs for directly accessed objects."""
    return (
        objects_read(accesses, "direct_objects_accessed", "user_name")
        .dropna()
        .distinct()
    )


def mine_roles(
    required_access: DataFrame, max_excess: float = 2.0, bundle_size: int = 16
) -> tuple[DataFrame, DataFrame]:
    """Return the (`proposed_role`, `object_name`) and (`proposed_role`, `user_name`) mappings.

    Including reads that no role covers, no user is granted more than `max_excess` times as many
    objects as they read. A larger `bundle_size` gives fewer roles but lower coverage.
    """
    if max_excess < 1:
        raise ValueError("a user cannot be granted less than they read")
    database = F.substring_index("object_name", ".", 1)
    required_access, num_reads = materialize_measuring(
        required_access.withColumn("database", database), F.count("*")
    )
    bundles = _bundle_by_readership(required_access, bundle_size)
    best = None
    best_coverage = -math.inf
    while True:
        assignments, coverage = materialize_measuring(
            _assign_bundles(required_access, bundles, max_excess), total("uses")
        )
        improvement = coverage - best_coverage
        if improvement > 0:
            best = (bundles, assignments)
            best_coverage = coverage
        if improvement <= _MIN_IMPROVEMENT * num_reads:
            bundles, assignments = best
            assigned_bundles = bundles.join(
                assignments.select("proposed_role").distinct(), "proposed_role"
            )
            return assigned_bundles.drop("database"), assignments.select(
                "proposed_role", "user_name"
            )
        bundles = _reassign_objects(required_access, assignments, max_excess)


def _bundle_by_readership(required_access: DataFrame, bundle_size: int) -> DataFrame:
    """Bundle each database's objects by descending reader count.

    Ties are broken by MinHash, so objects with identical readers sort together.
    """
    objects = required_access.groupBy("database", "object_name").agg(
        (-F.count("*")).alias("rarity"),
        F.min(F.xxhash64("user_name")).alias("min_hash"),
    )
    order_by = ["rarity", "min_hash", "object_name"]
    ranked = with_running_aggregates(
        objects, ["database"], order_by, place=RunningAggregate(F.sum, F.lit(1))
    )
    role_name = F.concat_ws("_READ_", "database", F.ceil(F.col("place") / bundle_size))
    return materialize(
        ranked.select(role_name.alias("proposed_role"), "database", "object_name")
    )


def _assign_bundles(
    required_access: DataFrame, bundles: DataFrame, max_excess: float
) -> DataFrame:
    """Greedily assign bundles, lowest unread fraction first, within each user's excess budget."""
    bundle_sizes = bundles.groupBy("proposed_role").agg(F.count("*").alias("objects"))
    usage_counts = (
        join_by_key(required_access.drop("database"), bundles, ["object_name"])
        .groupBy("user_name", "database", "proposed_role")
        .agg(F.count("*").alias("uses"))
    )
    unread = F.col("objects") - F.col("uses")
    candidates = join_by_key(usage_counts, bundle_sizes, ["proposed_role"])
    candidates = materialize(candidates.withColumn("misfit", unread / F.col("objects")))
    order_by = ["misfit", "proposed_role"]
    cumulative = with_running_aggregates(
        candidates, ["user_name"], order_by, unread=RunningAggregate(F.sum, unread)
    )
    read_counts = required_access.groupBy("user_name").agg(F.count("*").alias("reads"))
    within_budget = F.col("unread") <= (max_excess - 1) * F.col("reads")
    assignments = join_by_key(cumulative, read_counts, ["user_name"]).filter(
        within_budget
    )
    return assignments.select("user_name", "database", "proposed_role", "uses")


def _reassign_objects(
    required_access: DataFrame, assignments: DataFrame, max_excess: float
) -> DataFrame:
    """Move each object to the bundle assigned to most of its readers and the fewest other users."""
    member_counts = assignments.groupBy("proposed_role").agg(
        F.count("*").alias("members")
    )
    reader_counts = (
        join_many_to_many(required_access, assignments, ["user_name", "database"])
        .groupBy("database", "object_name", "proposed_role")
        .agg(F.count("*").alias("readers"))
    )
    gain = F.col("readers") - F.col("members") / (max_excess + 1)
    return materialize(
        join_by_key(reader_counts, member_counts, ["proposed_role"])
        .groupBy("database", "object_name")
        .agg(
            F.max(F.struct(gain, "proposed_role"))["proposed_role"].alias(
                "proposed_role"
            )
        )
    )


def propose_roles(
    accesses: DataFrame,
    user_grants: DataFrame,
    role_grants: DataFrame,
    max_excess: float = 2.0,
) -> DataFrame:
    """Propose grants that cover every read, one per row. `entry_kind` gives the grant type:

    - 'object': grants `object_name` to `proposed_role`
    - 'member': grants `proposed_role` to `user_name`
    - 'direct': grants `object_name` to `user_name`, because no role containing it fits the user

    Rows with a user also include the number of objects that the user reads, would be granted under
    the proposal, and is granted by their current roles.
    """
    required_access = materialize(get_required_access(accesses))
    bundles, assignments = mine_roles(required_access, max_excess)
    role_access = materialize(
        join_many_to_many(assignments, bundles, ["proposed_role"])
    )
    direct_grants = materialize(
        required_access.join(role_access, ["user_name", "object_name"], "anti")
    )
    effective_roles = resolve_effective_roles(user_grants, role_grants)
    access_by_metric = {
        "objects_read": required_access,
        "objects_proposed": role_access.drop("proposed_role").unionByName(
            direct_grants
        ),
        "objects_granted_now": join_many_to_many(
            effective_roles, get_active_select_grants(role_grants), ["role"]
        ),
    }
    user_metrics = (
        _union_with_labels(access_by_metric, "measure")
        .select("user_name", "object_name", "measure")
        .distinct()
        .groupBy("user_name")
        .agg(
            *(
                F.count_if(F.col("measure") == name).alias(name)
                for name in access_by_metric
            )
        )
    )
    grants = _union_with_labels(
        {"object": bundles, "member": assignments, "direct": direct_grants},
        "entry_kind",
    )
    return join_by_key(grants, user_metrics, ["user_name"], "left").select(
        "entry_kind", "proposed_role", "user_name", "object_name", *access_by_metric
    )


def _union_with_labels(dfs: dict[str, DataFrame], label_column: str) -> DataFrame:
    labeled_dfs = (
        df.withColumn(label_column, F.lit(label)) for label, df in dfs.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs)


def least_privilege_role_mining(
    spark: SparkSession, data: str | LogReader
) -> DataFrame:
    """Propose roles covering all reads in the access log, and compare them with current grants."""
    logs = open_logs(spark, data)
    return propose_roles(
        logs.history("access_history"),
        logs.current("grants_to_users"),
        logs.current("grants_to_roles"),
    )
