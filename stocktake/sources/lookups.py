"""Manually maintained lookup tables for user groups and storage nodes."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, max_by, monotonically_increasing_id, struct

from stocktake.sinks.workspace import materialize_and_maybe_broadcast
from stocktake.sources.small import SMALL_TABLE_MAX_BYTES, is_broadcastable

GROUP_FIELDS = "user_group_id bigint, user_group_name string"
NODE_FIELDS = (
    "node_id bigint, node_name string, node_kind string, node_technology string"
)


@dataclass(frozen=True)
class Lookups:
    """Raw rows of both lookup tables, deduplicated on access by keeping the highest ``line_no`` per id.

    A lookup may be omitted if no key needs it. An id missing from its lookup is labelled "unknown",
    or fails the job if ``strict`` is set.

    A lookup of up to ``max_broadcast_bytes`` is broadcast without any shuffle. A larger one uses
    a shuffle join, where adaptive query execution handles skewed ids.
    """

    group_lines: DataFrame | None = None
    node_lines: DataFrame | None = None
    strict: bool = False
    max_broadcast_bytes: int = SMALL_TABLE_MAX_BYTES

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        groups_path: str | None = None,
        nodes_path: str | None = None,
        strict: bool = False,
    ) -> "Lookups":
        """Read headerless CSV lookups: ``id,name`` for groups, ``id,name,kind,technology`` for nodes."""
        return cls(
            _read_lookup_csv(spark, groups_path, GROUP_FIELDS) if groups_path else None,
            _read_lookup_csv(spark, nodes_path, NODE_FIELDS) if nodes_path else None,
            strict,
        )

    @property
    def missing_keys(self) -> set[str]:
        """The keys that cannot be derived because their lookup was omitted."""
        lookups_by_key = {
            "br_user_group": self.group_lines,
            "node_kind": self.node_lines,
        }
        return {key for key, df in lookups_by_key.items() if df is None}

    def pinned(self) -> "Lookups":
        """Return a materialized copy, so edits to the source files cannot affect a long-running job."""
        groups_df, nodes_df = (
            None if df is None else materialize_and_maybe_broadcast(df, "list")
            for df in (self.group_lines, self.node_lines)
        )
        return replace(self, group_lines=groups_df, node_lines=nodes_df)

    def groups(self) -> DataFrame:
        """Return one row per ``br_user_group_id`` with its ``br_user_group``."""
        if self.group_lines is None:
            raise ValueError("br_user_group needs the list of user groups")
        groups_df = self._last_lines(
            self.group_lines, "user_group_id", "user_group_name"
        )
        return groups_df.toDF("br_user_group_id", "br_user_group")

    def nodes(self) -> DataFrame:
        """Return one row per ``node_id`` with its ``node_kind`` and ``node_technology``."""
        return self._node_fields("node_kind", "node_technology")

    def node_names(self) -> DataFrame:
        """Return one row per ``node_id`` with its ``node_name`` from the lookup."""
        return self._node_fields("node_name")

    def _node_fields(self, *fields: str) -> DataFrame:
        if self.node_lines is None:
            raise ValueError(f"{fields[0]} needs the list of nodes")
        return self._last_lines(self.node_lines, "node_id", *fields)

    def _last_lines(
        self, lookup_df: DataFrame, id_column: str, *fields: str
    ) -> DataFrame:
        agg_exprs = [max_by(field, "line_no").alias(field) for field in fields]
        if is_broadcastable(lookup_df, self.max_broadcast_bytes):
            return broadcast(lookup_df.coalesce(1).groupBy(id_column).agg(*agg_exprs))
        return lookup_df.groupBy(id_column).agg(*agg_exprs)


NO_LOOKUPS = Lookups()


def _read_lookup_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return spark.read.csv(path, schema=schema, escape='"').withColumn(
        "line_no", sort_key
    )
