"""Check each query against its DuckDB reference SQL, where one is defined."""

import importlib

import pytest

from holdfast.queries import design, design_sql, profiling, profiling_sql
from holdfast.queries.catalog import QUERIES
from tests.support import RESULT_SCHEMAS, assert_same_rows

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := vars(importlib.import_module(f"{query.__module__}_sql")).get(
            name.upper()
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(tables, name):
    expected = tables.sql(STATEMENTS[name])
    assert_same_rows(tables.run(QUERIES[name]), expected)


def test_feature_passport_job(tables):
    feature_profiles = tables.run(profiling.feature_passport_job)
    for row in feature_profiles:
        has_levels = row["family"] in ("categorical", "identifier_or_device")
        assert (row.pop("top_levels") is not None) == has_levels
    assert_same_rows(feature_profiles, tables.sql(profiling_sql.PASSPORT_FIGURES))


def test_field_selection_template(tables):
    template_rows = tables.run(design.field_selection_template)
    instructions = {
        (r["suggested_business_decision"], r.pop("selection_instruction"))
        for r in template_rows
    }
    assert len(instructions) == len(dict(instructions)) and all(
        dict(instructions).values()
    )
    assert_same_rows(template_rows, tables.sql(design_sql.SELECTION_FORM_FIELDS))


def test_every_query_has_declared_schema():
    assert RESULT_SCHEMAS.keys() == QUERIES.keys()
