"""Incremental storm loads into a published warehouse, preserving existing surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.operators.joins import lookup_join
from starmart.operators.keys import add_surrogate_key
from starmart.plans import storms
from starmart.plans.namesakes import storms_baby_names_fact
from starmart.plans.warehouse import Warehouse
from starmart.workspace import materialize, run_concurrently


def add_storms(warehouse: Warehouse, tracks_df: DataFrame, load_id: str) -> bool:
    """Atomically load raw storm rows into the three storm dimensions and both storm fact tables.

    The result matches a full rebuild from all rows, except that new surrogate keys continue from
    the existing ones. Fact tables are append-only. The load is idempotent: if `load_id` has already
    been applied, nothing is written and False is returned.
    """
    snapshot = warehouse.snapshot()
    if any(name.startswith(f"{load_id}-") for name in warehouse.ledger.extensions()):
        return False
    observations_df = materialize(storms.storms_by_name_dim(tracks_df), "observations")
    phases_df = materialize(storms.build_storm_phases(observations_df), "storm_phases")
    winds_df = storms.get_peak_winds(phases_df)
    years_df = storms.get_latest_years(phases_df)
    severity_df, location_df, fact_count, pair_count = run_concurrently(
        warehouse.spark,
        lambda: _upsert_dimension(
            snapshot["storms_severity_dim"],
            winds_df,
            storms.SEVERITY_KEY,
            storms.WIND_COLUMN,
        ),
        lambda: _upsert_dimension(
            snapshot["storms_location_dim"], years_df, storms.LOCATION_KEY, "storm_year"
        ),
        snapshot["storms_metadata_fact"].count,
        snapshot["storms_baby_names_fact"].count,
    )

    # The two dimension keys uniquely identify a phase.
    phase_key = ["severity_id", "location_id"]
    joined_df = storms.join_phases_to_dimensions(phases_df, severity_df, location_df)
    new_phases_df = lookup_join(
        joined_df,
        snapshot["storms_metadata_fact"].select(*phase_key),
        phase_key,
        "left_anti",
    )
    new_facts_df = add_surrogate_key(
        new_phases_df, storms.FACT_ORDER, "storm_meta_id", start=fact_count
    )
    pairs_df = storms_baby_names_fact(snapshot["baby_names_fact"], new_facts_df)
    template_df = snapshot["storms_by_name_dim"].limit(0)
    tables = {
        "storms_by_name_dim": observations_df.unionByName(template_df, True).to(
            template_df.schema
        ),
        "storms_severity_dim": severity_df,
        "storms_location_dim": location_df,
        "storms_metadata_fact": new_facts_df,
        "storms_baby_names_fact": pairs_df.withColumn(
            pairs_df.columns[0], pairs_df[0] + pair_count
        ),
    }
    warehouse.extend(load_id, tables)
    return True


def _upsert_dimension(
    dim_df: DataFrame, updates_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Upsert rows: existing keys take the max `value_col`, new keys get the next ids in key order."""
    id_col = dim_df.columns[0]
    union_df = dim_df.unionByName(updates_df, allowMissingColumns=True)
    merged_df = union_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in (id_col, value_col)]
    )
    merged_df = materialize(merged_df.select(*dim_df.columns), "merged_dimension")
    existing_df = merged_df.filter(col(id_col).isNotNull())
    new_df = merged_df.filter(col(id_col).isNull())
    return existing_df.unionByName(
        add_surrogate_key(new_df.drop(id_col), keys, id_col, start=existing_df.count())
    )
