"""Warehouse recovery: preview what a full refresh would change, or repair the stored tables without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from bonebed.fossils.columns import CLEAN_COLUMNS
from bonebed.fossils.inputs import raw_rows, read_star_tables
from bonebed.fossils.rules import build_cleaning_spec
from bonebed.fossils.star import COLLECTION, FACT, LOCATION, STAR, load_order_key
from bonebed.functions.aggregates import sum_or_zero
from bonebed.functions.predicates import all_not_null
from bonebed.operators.cleaning import clean, union_with_source
from bonebed.operators.constraints import (
    Rule,
    enforce,
    first_broken,
    screen,
    split_by_reason,
    value_rules,
)
from bonebed.operators.dimensions import (
    Tables,
    build_dimension,
    flatten,
    deduplicate_dimension,
)
from bonebed.operators.joins import lookup_join, intersect_keys, split_by_key_membership
from bonebed.operators.profiling import row_counts
from bonebed.plans.loading import loadable_and_rejected
from bonebed.schema import Table
from bonebed.session import run_concurrently
from bonebed.sources.outputs import report_figures
from bonebed.sources.scratch import materialize, new_output_folder, temporary_tables
from bonebed.sources.warehouse import Warehouse

# One reject table per star table, holding the rows rejected during a repair and the reason.
REJECT_TABLES = {
    table.name: Table.of(f"rejected_{table.name}", {**table.types, "reason": "string"})
    for table in STAR.tables
}

_COMPARED_COLUMNS = sorted(set(CLEAN_COLUMNS) - {FACT.key})


def reconcile(star: Tables, raw: DataFrame) -> DataFrame:
    """Diff the stored star schema against a full refresh from ``raw``, returning one row per id in either.

    The status is new, same, changed, rejected (in the raw data but not loadable) or gone (no longer in the raw data).
    Surrogate keys are not compared, so none are assigned to the refreshed rows. Only ids present on both sides need a
    column comparison, so the other rows are counted without being joined.
    """
    loadable, _ = loadable_and_rejected(clean(raw, build_cleaning_spec()))
    collection_dim = materialize(
        build_dimension(loadable, COLLECTION, load_order_key())
    )
    common_keys = intersect_keys(loadable, star[FACT.name], FACT.key)
    _, refreshed = split_by_key_membership(loadable, common_keys, FACT.key)
    stored_only, facts = split_by_key_membership(star[FACT.name], common_keys, FACT.key)
    refreshed = lookup_join(
        refreshed.drop(*COLLECTION.attributes),
        collection_dim,
        [COLLECTION.key],
        row_id=[FACT.key],
    )
    refreshed = refreshed.select(FACT.key, struct(*_COMPARED_COLUMNS).alias("fresh"))
    matched = lookup_join(
        flatten({**star, FACT.name: facts}, STAR, CLEAN_COLUMNS, how="left"),
        refreshed,
        [FACT.key],
        keys_like=facts,
    )

    column_bits = {name: 1 << index for index, name in enumerate(_COMPARED_COLUMNS)}
    diff_mask = sum(
        when(col(name).eqNullSafe(col("fresh")[name]), 0).otherwise(column_bits[name])
        for name in column_bits
    )
    unmatched = stored_only.select(FACT.key, lit(0))
    ids_by_source = {
        "stored": matched.select(FACT.key, diff_mask.alias("differences")).union(
            unmatched
        ),
        "fresh": loadable.select(FACT.key),
        "raw": raw.select(FACT.key),
    }
    counts = [
        sum_or_zero(lit(1), col("seen_in") == name).alias(f"{name}_rows")
        for name in ids_by_source
    ]
    ids = (
        union_with_source(ids_by_source, "seen_in")
        .groupBy(FACT.key)
        .agg(*counts, bit_or("differences").alias("differences"))
    )
    status = expr(
        "CASE WHEN stored_rows = 0 THEN 'new' WHEN raw_rows = 0 THEN 'gone' WHEN fresh_rows = 0 THEN 'rejected'"
        " WHEN differences > 0 THEN 'changed' ELSE 'same' END"
    )
    changed_names = concat_ws(
        ",",
        *[
            when(col("differences").bitwiseAND(bit) > 0, name)
            for name, bit in column_bits.items()
        ],
    )
    changed_columns = when(status == "changed", changed_names).alias("changed_columns")
    in_either_star = ids.filter("stored_rows + fresh_rows > 0")
    return in_either_star.select(
        FACT.key, status.alias("status"), "stored_rows", changed_columns
    )


def run_repair(star: Tables, warehouse: Warehouse) -> None:
    """Repair the star schema to satisfy all constraints, and write it and the rejected rows in one warehouse load.

    In dimensions, nulls are filled with defaults, rows that are still invalid are rejected, and duplicates are merged
    under the smallest key. Facts are remapped to the merged keys and deduplicated. Facts that violate a rule or still
    have a duplicate id are rejected.
    """

    def repair_dimension(table: Table) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the repaired dimension, its rejected rows, and a mapping from each valid key to its merged key."""
        df = star[table.name].fillna(
            {field.name: field.default for field in table.fields if field.default}
        )
        if table == LOCATION:
            df = df.withColumn("has_valid_coords", all_not_null("lat", "lng"))
        valid, rejected = split_by_reason(
            df.withColumn("reason", first_broken(value_rules(table.fields)))
        )
        if not table.numbered:
            return (
                valid,
                rejected,
                valid.select(table.key, col(table.key).alias("merged_key")),
            )
        deduplicated = materialize(deduplicate_dimension(valid, table))
        merged = lookup_join(
            valid,
            deduplicated.withColumnRenamed(table.key, "merged_key"),
            table.attributes,
            null_safe=True,
        )
        return (
            deduplicated,
            rejected,
            materialize(merged.select(table.key, "merged_key")),
        )

    with temporary_tables():
        tables, facts, rules = {}, star[FACT.name], value_rules(FACT.fields)
        for table, result in zip(
            STAR.dimensions,
            run_concurrently(warehouse.spark, repair_dimension, STAR.dimensions),
        ):
            tables[table.name], tables[REJECT_TABLES[table.name].name], key_mapping = (
                result
            )
            key_updates = {
                table.key: coalesce("merged_key", table.key),
                f"lost_{table.key}": isnull("merged_key"),
            }
            facts = lookup_join(
                facts,
                key_mapping,
                [table.key],
                keys_like=star[FACT.name],
                row_id=[FACT.key],
            )
            facts = facts.withColumns(key_updates).drop("merged_key")
            rules.append(Rule("reference", table.key, col(f"lost_{table.key}")))
        tables[FACT.name], tables[REJECT_TABLES[FACT.name].name] = split_by_reason(
            screen(facts, FACT.key, rules)
        )
        enforce(tables, STAR.tables)
        load = warehouse.start_load()
        run_concurrently(
            warehouse.spark, lambda name: load.replace(name, tables[name]), tables
        )
        load.finish()
    counts = {"before": row_counts(star), "after": row_counts(warehouse.read_all())}
    report_figures(warehouse.spark, warehouse.root, "row counts", counts)


def reconcile_star_with_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which occurrences a full refresh would add, drop or change, and which columns would change."""
    return reconcile(read_star_tables(spark, data_dir), raw_rows(spark, data_dir))


def repair_stored_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a repaired copy of the stored star schema and return its facts with the attributes a repair may fill in."""
    target = target or new_output_folder(spark, "repair")
    warehouse = Warehouse(
        spark, f"{target}/warehouse", [*STAR.tables, *REJECT_TABLES.values()]
    )
    run_repair(read_star_tables(spark, data_dir), warehouse)
    output_columns = [
        *FACT.columns,
        "genus",
        "state",
        "has_valid_coords",
        "late_interval",
        "formation",
    ]
    return flatten(warehouse.read_all(), STAR, output_columns)
