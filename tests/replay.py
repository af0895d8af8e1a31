"""Build the eight warehouse tables in DuckDB from any cleaned orders, using a full load or incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from duckdb import DuckDBPyConnection

from tallyhouse import sql
from tallyhouse.models.orders import COLUMN_RENAMES
from tests.comparison import connect

_DATE_COLUMNS = {
    "customer_snapshot": "last_order_date",
    "customer_tiers": "last_order_date",
}
_SNAPSHOT_SQL = """
    SELECT
        customer_id, running_gross_revenue AS total_gross_revenue, running_cltv AS total_cltv,
        running_total_orders AS total_orders, acquisition_campaign, last_campaign_engaged, first_order_date,
        order_date AS last_order_date, last_order_id
    FROM ({}) AS entry
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY entry.order_date, last_order_id, index_id)
        = count(*) OVER (PARTITION BY customer_id)"""
_TIERS_SQL = """
    SELECT
        customer_id, last_order_date, total_orders AS order_count, total_gross_revenue,
        tier(percent_rank() OVER (ORDER BY last_order_date), 'Active', 'Dormant', 'Churned') AS activity_status,
        tier(percent_rank() OVER (ORDER BY total_orders), 'Power Buyers', 'Regular Buyers', 'One-Time Buyers')
            AS frequency_segment,
        tier(percent_rank() OVER (ORDER BY total_gross_revenue), 'High-Value Customers', 'Mid-Tier Customers',
            'Bargain Shoppers') AS monetary_segment
    FROM ({})"""


def register_source_view(connection: DuckDBPyConnection, source_query: str) -> None:
    """Expose the result of a cleaned-orders query as the `raw_orders` view that the SQL statements read."""
    rename_clause = ", ".join(f"{new} AS {old}" for old, new in COLUMN_RENAMES.items())
    connection.sql(f"CREATE OR REPLACE TABLE chosen AS {source_query}")
    connection.sql(
        f"CREATE OR REPLACE VIEW raw_orders AS SELECT * RENAME ({rename_clause}) FROM chosen UNION ALL BY NAME"
        " SELECT 1 AS load_no, '' AS cuisine, '' AS cashback_expiration_date WHERE false"
    )


def connect_with_cleaned_tables(data_dir: str, *tables: str) -> DuckDBPyConnection:
    """Return a connection with each source table copied to `cleaned_<table>` using the cleaned column names."""
    connection = connect(data_dir)
    rename_clause = ", ".join(f"{old} AS {new}" for old, new in COLUMN_RENAMES.items())
    for table in tables:
        connection.sql(
            f"CREATE TABLE cleaned_{table} AS SELECT * RENAME ({rename_clause}) FROM {table}"
        )
    return connection


def run_incremental_loads(
    connection: DuckDBPyConnection, source_queries: Sequence[str]
) -> None:
    """Run one load per cleaned-orders query, writing the results to the `stored_<name>` tables."""
    connection.sql(
        "CREATE MACRO tier(rank, top, mid, low) AS if(rank >= 0.7, top, if(rank >= 0.3, mid, low))"
    )
    for run_no, source_query in enumerate(source_queries, start=1):
        _run(connection, run_no, source_query)


def _run(connection: DuckDBPyConnection, run_no: int, source_query: str) -> None:
    def build_incremental_query(
        table: str,
        source: str,
        inclusive: bool = False,
        date_column: str = "order_date",
    ) -> str:
        watermark = f"(SELECT max({_DATE_COLUMNS.get(table, 'order_date')}) FROM stored_{table})"
        condition = (
            f"{date_column} >= coalesce({watermark}, DATE '1900-01-01')"
            if inclusive
            else f"{date_column} > {watermark}"
        )
        columns = "COLUMNS(lambda name: name != 'run_no')"
        return f"SELECT {columns} FROM {source} WHERE {condition if run_no > 1 else 'true'}"

    def write_batch(table: str, query: str, upsert_key: str | None = None) -> None:
        connection.sql(
            f"CREATE OR REPLACE TABLE batch AS SELECT *, {run_no} AS run_no FROM ({query})"
        )
        connection.sql(
            f"CREATE TABLE IF NOT EXISTS stored_{table} AS FROM batch LIMIT 0"
        )
        if upsert_key:
            connection.sql(
                f"DELETE FROM stored_{table} WHERE {upsert_key} IN (SELECT {upsert_key} FROM batch)"
            )
        connection.sql(f"INSERT INTO stored_{table} BY NAME FROM batch")

    write_batch(
        "orders_clean",
        build_incremental_query("orders_clean", f"({source_query})", inclusive=True),
    )
    write_batch(
        "orders_fact",
        build_incremental_query("orders_fact", "stored_orders_clean", inclusive=True),
    )
    for ledger in ("customer_ledger", "partner_ledger", "campaign_ledger"):
        register_source_view(
            connection, build_incremental_query(ledger, "stored_orders_clean")
        )
        write_batch(ledger, sql.statement(ledger))
    write_batch(
        "customer_snapshot",
        _SNAPSHOT_SQL.format(
            build_incremental_query("customer_snapshot", "stored_customer_ledger")
        ),
        "customer_id",
    )
    tiers_input_query = build_incremental_query(
        "customer_tiers", "stored_customer_snapshot", date_column="last_order_date"
    )
    write_batch("customer_tiers", _TIERS_SQL.format(tiers_input_query), "customer_id")
    register_source_view(connection, "FROM stored_orders_fact")
    month_filter = (
        "month >= (SELECT min(month) FROM stored_growth_monthly)"
        if run_no > 1
        else "true"
    )
    write_batch(
        "growth_monthly",
        f"FROM ({sql.statement('growth_monthly')}) WHERE {month_filter}",
        "month",
    )
