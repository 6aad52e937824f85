"""Build a star schema from flat rows, load it incrementally, and denormalize it.

``position`` is an expression for a row's load order. Keys are assigned in that order rather than in physical
storage order, so the same input rows always produce the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from bonebed.operators.cleaning import find_duplicate_keys
from bonebed.operators.joins import lookup_join, prefilter_by_keys, null_safe_anti_join
from bonebed.operators.ordering import ascending, first_per_key, number_rows
from bonebed.operators.sizes import fits_broadcast, estimate_size_in_bytes
from bonebed.schema import Star, Table
from bonebed.session import run_concurrently
from bonebed.sources.scratch import materialize

Tables = Mapping[str, DataFrame]

_NARROW_COLUMNS = 4


def build_dimension(
    rows: DataFrame,
    table: Table,
    position: Column,
    stored: DataFrame | None = None,
    after_key: int = 0,
) -> DataFrame:
    """Return the dimension members that occur in ``rows`` and are not already in ``stored``.

    In a numbered dimension, each distinct attribute tuple is a member (nulls compare equal). Members get
    consecutive surrogate keys above ``after_key`` in order of first appearance. Otherwise the rows supply a
    natural key, and each member takes the attributes of its first row.
    """
    if not table.numbered:
        candidates = rows.select(*table.columns, position.alias("_position")).dropna(
            subset=table.key
        )
        members = first_per_key(
            candidates, [table.key], ["_position", *table.attributes]
        )
        return (
            members
            if stored is None
            else null_safe_anti_join(members, stored, [table.key])
        ).select(table.columns)

    members = rows.groupBy(*table.attributes).agg(F.min(position).alias("_position"))
    if stored is not None:
        members = null_safe_anti_join(members, stored, table.attributes)
    sort_order = ascending("_position", *table.attributes)
    return number_rows(members, sort_order, table.key, after=after_key).select(
        table.columns
    )


def deduplicate_dimension(dimension: DataFrame, table: Table) -> DataFrame:
    """Deduplicate an existing dimension by its attributes, keeping the smallest key for each tuple."""
    return dimension.groupBy(*table.attributes).agg(F.min(table.key).alias(table.key))


def add_surrogate_keys(
    rows: DataFrame, star: Star, dimensions: Tables, complete: bool = False
) -> DataFrame:
    """Add each numbered dimension's surrogate key to the rows, or null if no member matches.

    Joins are null-safe, so a row without coordinates still matches its location. Attribute tuples must be unique.

    Set ``complete`` if the dimensions contain every attribute tuple in ``rows``. A dimension too large to broadcast is
    then joined on a hash of its attributes to avoid shuffling string columns. This is exact unless two members have a
    hash collision, in which case the join falls back to the attributes themselves.
    """

    def prepare_join(table: Table) -> tuple[DataFrame, dict[str, Column], list[str]]:
        """Return the lookup DataFrame, any hash columns to add to the rows, and the join keys."""
        members = dimensions[table.name]
        hash_column = f"_hash_for_{table.key}"
        if complete and not fits_broadcast(members):
            hashed = materialize(
                members.select(_tuple_hash(table).alias(hash_column), table.key)
            )
            if find_duplicate_keys(hashed, hash_column).isEmpty():
                return hashed, {hash_column: _tuple_hash(table)}, [hash_column]
        return members, {}, table.attributes

    joins = run_concurrently(rows.sparkSession, prepare_join, star.numbered_dimensions)
    hash_columns = {
        name: expr
        for _, extra_columns, _ in joins
        for name, expr in extra_columns.items()
    }
    result = rows = rows.withColumns(hash_columns)
    # Join small dimensions first, so most string columns are pruned before a large dimension forces a shuffle.
    for members, _, join_keys in sorted(
        joins, key=lambda join: estimate_size_in_bytes(join[0])
    ):
        result = lookup_join(
            result,
            members,
            join_keys,
            null_safe=True,
            keys_like=rows,
            row_id=[star.fact.key],
        )
    return result.drop(*hash_columns)


def _tuple_hash(table: Table) -> Column:
    """Hash the attributes together with their null flags, because Spark's hash function skips nulls."""
    values = [col(name).cast(table.types[name]) for name in table.attributes]
    return xxhash64(*values, *map(isnull, values))


def build_star(
    rows: DataFrame, star: Star, position: Column, prebuilt: Tables | None = None
) -> dict[str, DataFrame]:
    """Build a new star schema with one fact per row. ``rows`` is scanned once per table, so materialize it first.

    ``prebuilt`` holds any dimensions already built from the same rows.
    """

    def get_or_build_dimension(table: Table) -> tuple[str, DataFrame]:
        if prebuilt and table.name in prebuilt:
            return table.name, prebuilt[table.name]
        members = build_dimension(rows, table, position)
        return table.name, members if table.numbered else materialize(members)

    dimensions = dict(
        run_concurrently(rows.sparkSession, get_or_build_dimension, star.dimensions)
    )
    return {
        **dimensions,
        star.fact.name: add_surrogate_keys(
            rows, star, dimensions, complete=True
        ).select(star.fact.columns),
    }


def build_star_increment(
    rows: DataFrame,
    star: Star,
    position: Column,
    stored: Tables,
    avoid_fact_keys: bool = False,
) -> dict[str, DataFrame]:
    """Return the rows to append to each table of the ``stored`` star schema. Existing members keep their keys.

    The new facts are ``rows`` with surrogate keys added and all other columns retained.

    New keys continue from the dimension's maximum key. With ``avoid_fact_keys`` they also exceed the foreign keys in
    the existing facts, so that an orphaned fact cannot end up referencing an unrelated new member.
    """

    def build_new_members(table: Table) -> tuple[str, DataFrame]:
        if not table.numbered:
            return table.name, materialize(
                build_dimension(rows, table, position, stored[table.name])
            )
        used_keys = stored[table.name].select(table.key)
        if avoid_fact_keys:
            used_keys = used_keys.union(stored[star.fact.name].select(table.key))
        max_key = used_keys.agg(F.max(table.key)).first()[0] or 0
        return table.name, build_dimension(
            rows, table, position, stored[table.name], max_key
        )

    new_members = dict(
        run_concurrently(rows.sparkSession, build_new_members, star.dimensions)
    )
    updated_dimensions = {}
    for table in star.numbered_dimensions:
        existing_members = deduplicate_dimension(
            prefilter_by_keys(stored[table.name], rows, table.attributes), table
        )
        updated_dimensions[table.name] = existing_members.unionByName(
            new_members[table.name]
        )
    return {
        **new_members,
        star.fact.name: add_surrogate_keys(
            rows, star, updated_dimensions, complete=True
        ),
    }


def flatten(
    tables: Tables, star: Star, columns: list[str], how: str = "inner"
) -> DataFrame:
    """Join the fact table to its dimensions and select ``columns``.

    Facts with an unmatched key are dropped unless ``how`` is left. A column present in both is taken from the
    fact table. Dimensions are pruned to the requested columns before their size is estimated.
    """
    facts = joined = tables[star.fact.name]
    dimensions = _prune_dimension_columns(tables, star, columns)

    # Join small, narrow dimensions first, so filters on them reduce the facts before any shuffle. Join the rest from
    # largest to smallest, so shuffles happen before the facts have gained many string columns.
    def get_join_priority(key: str) -> tuple[bool, int]:
        is_small_and_narrow = (
            fits_broadcast(dimensions[key])
            and len(dimensions[key].columns) <= _NARROW_COLUMNS
        )
        return not is_small_and_narrow, -estimate_size_in_bytes(dimensions[key])

    for key in sorted(dimensions, key=get_join_priority):
        joined = lookup_join(
            joined, dimensions[key], [key], how, keys_like=facts, row_id=[star.fact.key]
        )
    return joined.select(columns)


def count_facts(
    tables: Tables, star: Star, columns: list[str], count_as: str = "facts"
) -> DataFrame:
    """Count the rows ``flatten`` would return for each combination of ``columns``, without shuffling fact rows.

    Broadcastable dimensions are joined first. The facts are then pre-aggregated by the remaining dimensions' keys.
    """
    facts = joined = tables[star.fact.name]
    dimensions = _prune_dimension_columns(tables, star, columns)
    large_dimension_keys = [
        key for key in dimensions if not fits_broadcast(dimensions[key])
    ]
    for key in dimensions:
        if key not in large_dimension_keys:
            joined = lookup_join(joined, dimensions[key], [key], "inner")
    grain = [
        name
        for name in joined.columns
        if name in columns or name in large_dimension_keys
    ]
    counts = joined.groupBy(grain).agg(count("*").alias(count_as))
    for key in large_dimension_keys:
        counts = lookup_join(
            counts, dimensions[key], [key], "inner", keys_like=facts, row_id=grain
        )
    return counts.groupBy(columns).agg(F.sum(count_as).alias(count_as))


def _prune_dimension_columns(
    tables: Tables, star: Star, columns: list[str]
) -> dict[str, DataFrame]:
    """Return the dimensions by key column, each pruned to its key and the requested columns not in the fact table."""
    required_columns = set(columns) - set(tables[star.fact.name].columns)
    return {
        table.key: tables[table.name].select(
            table.key, *[name for name in table.attributes if name in required_columns]
        )
        for table in star.dimensions
    }
