"""Consistency of the table declarations the loaders rely on."""

from __future__ import annotations

from orderlake.plans.lake import processed_schema
from orderlake.specs import INCREMENTAL_RULES, PROCESSED_COLUMNS, PROCESSED_FROM_RAW, RAW_TABLES


def test_incremental_rules_use_processed_columns():
    for table, rule in INCREMENTAL_RULES.items():
        assert PROCESSED_FROM_RAW[table] == rule.raw
        assert set(rule.compare) <= set(PROCESSED_COLUMNS[table]), table
        # the pruning column must be compared, or pruning history could drop a match
        assert rule.prune_on is None or rule.prune_on in rule.compare, table


def test_declared_constraints_name_real_columns():
    for name, spec in RAW_TABLES.items():
        cols = set(spec.columns)
        assert set(spec.not_null) <= cols and set(spec.max_length) <= cols, name
        assert spec.primary_key is None or spec.primary_key in cols, name
        assert ("load_date" in cols) == spec.batched, name


def test_processed_schemas_cover_every_processed_column():
    for table, cols in PROCESSED_COLUMNS.items():
        assert [f.name for f in processed_schema(table).fields] == cols
