"""Surrogate key and referential integrity checks for a published warehouse."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starmart.operators.checks import count_missing_ids, count_orphan_rows
from starmart.plans.warehouse import SURROGATE_KEYS, Warehouse
from starmart.workspace import materialize, run_concurrently

# Maps each foreign key (table, column) to the parent (table, column) it references.
FOREIGN_KEYS = {
    ("baby_names_fact", "birth_state_code"): ("state_ref", "state_code"),
    ("storms_location_dim", "storm_state_code"): ("state_ref", "state_code"),
    ("storms_severity_dim", "category"): ("wind_scale_ref", "category"),
    ("storms_metadata_fact", "severity_id"): ("storms_severity_dim", "severity_id"),
    ("storms_metadata_fact", "location_id"): ("storms_location_dim", "location_id"),
    ("storms_baby_names_fact", "baby_name_id"): ("baby_names_fact", "baby_name_id"),
    ("storms_baby_names_fact", "storm_meta_id"): (
        "storms_metadata_fact",
        "storm_meta_id",
    ),
}


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Check every surrogate key for gaps and every foreign key for orphan rows.

    Raise if the latest build is incomplete, since the tables may then come from different builds.
    """
    tables = _load_audit_columns(warehouse)

    def with_check_labels(
        result_df: DataFrame, table: str, column: str, check_kind: str
    ) -> DataFrame:
        labels = {"table_name": table, "column_name": column, "check_kind": check_kind}
        return result_df.select(
            *[lit(value).alias(name) for name, value in labels.items()], "*"
        )

    check_results = [
        with_check_labels(
            count_missing_ids(tables[table], column), table, column, "dense_id"
        )
        for table, column in SURROGATE_KEYS.items()
    ] + [
        with_check_labels(
            count_orphan_rows(tables[table], column, tables[parent], key),
            table,
            column,
            "reference",
        )
        for (table, column), (parent, key) in FOREIGN_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, check_results)


def is_defect() -> Column:
    """Flag audit rows with violations, except unknown state codes, which originate in the sources."""
    return (col("violations") > 0) & ~col("column_name").endswith("state_code")


def _load_audit_columns(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Scan each table once and materialize only the columns that the checks need."""
    audit_columns: dict[str, set[str]] = {}
    for table, column in (
        *SURROGATE_KEYS.items(),
        *FOREIGN_KEYS,
        *FOREIGN_KEYS.values(),
    ):
        audit_columns.setdefault(table, set()).add(column)

    snapshot = warehouse.snapshot(*audit_columns)

    def materialize_columns(table: str) -> DataFrame:
        return materialize(snapshot[table].select(*sorted(audit_columns[table])), table)

    projected_dfs = run_concurrently(
        warehouse.spark,
        *[partial(materialize_columns, table) for table in audit_columns],
    )
    return dict(zip(audit_columns, projected_dfs))
