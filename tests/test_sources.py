"""Test that the schema of every source file is validated before any output is published."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, StringType, StructField, StructType
from tallyhouse.plans.tables import orders_clean
from tallyhouse.plans.warehouse import warehouse_build
from tallyhouse.sources.readers import read_evolved_orders, read_with_schema
from tallyhouse.sources.schema import REVISION_SCHEMA, SOURCE_SCHEMA, SchemaMismatch
from tests.samples import SOURCE_SCHEMA_V2, order, write_table


def build_schema_without_column(
    name: str, *replacements: StructField, layout: StructType = SOURCE_SCHEMA
) -> StructType:
    return StructType(
        [*(field for field in layout if field.name != name), *replacements]
    )


INVALID_SCHEMAS = {
    "missing": build_schema_without_column("gmv"),
    "text": build_schema_without_column("gmv", StructField("gmv", StringType())),
    "other scale": build_schema_without_column(
        "gmv", StructField("gmv", DecimalType(12, 4))
    ),
}


@pytest.fixture
def folder(tmp_path):
    """Create a source directory containing one valid Parquet file."""
    path = tmp_path / "raw_orders.parquet"
    path.mkdir()
    write_table(path, "a", [order()], SOURCE_SCHEMA)
    return path


@pytest.mark.parametrize("fault", INVALID_SCHEMAS)
@pytest.mark.parametrize("job", [orders_clean, warehouse_build])
def test_schema_mismatch_in_second_file_fails_job_before_write(
    spark, folder, tmp_path, job, fault
):
    write_table(folder, "b [late]", [order(gmv=None)], INVALID_SCHEMAS[fault])
    with pytest.raises(SchemaMismatch):
        job(spark, str(tmp_path), str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize("name", ["order_id", "date", "zone", "discount", "revised_at"])
def test_missing_column_error_names_column_and_file(spark, tmp_path, name):
    write_table(tmp_path, "a", [order()], REVISION_SCHEMA)
    write_table(
        tmp_path,
        "b",
        [order()],
        build_schema_without_column(name, layout=REVISION_SCHEMA),
    )
    with pytest.raises(SchemaMismatch, match=f"{name} is missing in .*b.parquet"):
        read_with_schema(spark, str(tmp_path), REVISION_SCHEMA)


def test_extreme_values_and_empty_files_pass_validation(spark, folder):
    write_table(
        folder,
        "b",
        [order("9999-12-30", order_id=2**63 - 1, gmv=Decimal("9999999999"))],
        SOURCE_SCHEMA,
    )
    write_table(folder, "c", [], SOURCE_SCHEMA)
    assert read_with_schema(spark, str(folder), SOURCE_SCHEMA).count() == 2


def test_schema_evolution_allows_dropping_descriptive_columns_but_not_amounts(
    spark, tmp_path
):
    write_table(tmp_path, "described", [order(channel="app")], SOURCE_SCHEMA_V2)
    write_table(
        tmp_path,
        "unpriced",
        [order()],
        build_schema_without_column("discount", layout=SOURCE_SCHEMA_V2),
    )
    assert (
        read_evolved_orders(spark, str(tmp_path / "described.parquet")).columns
        == SOURCE_SCHEMA_V2.names
    )
    with pytest.raises(SchemaMismatch, match="discount is missing"):
        read_evolved_orders(spark, str(tmp_path / "unpriced.parquet"))
