"""Source records for the tests. All names, ids and amounts are synthetic, including the malformed ones."""

from __future__ import annotations

import collections
import csv
import datetime
import io
import itertools
import random
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.sources import schema
from tallyhouse.storage import TableSpec, Warehouse

SOURCE_SCHEMA_V2 = StructType(
    [
        *(column for column in schema.SOURCE_SCHEMA if column.name != "cuisine"),
        StructField("channel", StringType()),
    ]
)

_record_numbers = itertools.count(1)


def day(iso_date: str | None) -> datetime.date | None:
    return datetime.date.fromisoformat(iso_date) if iso_date else None


def order(date: str | None = "2024-01-10", **overrides: object) -> dict:
    """Build an order with auto-incrementing ids and a default customer and partner. Amounts may be plain numbers."""
    record_id = next(_record_numbers)
    defaults = {
        "index_id": record_id,
        "order_id": record_id,
        "customer_id": 1,
        "load_no": 1,
        "gmv": 10,
    }
    record = (
        defaults
        | {"date": day(date), "store_name": "Soup Stop", "branch_name": "Harbour"}
        | overrides
    )
    amounts = {
        name: Decimal(str(record[name]))
        for name in schema.AMOUNT_COLUMNS
        if record.get(name) is not None
    }
    return record | amounts


def _to_arrow_table(records: Iterable[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession,
    records: Iterable[dict],
    spark_schema: StructType = schema.SOURCE_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(records, spark_schema), spark_schema)


def write_table(
    data_dir: Path, name: str, records: Iterable[dict], spark_schema: StructType
) -> str:
    pq.write_table(_to_arrow_table(records, spark_schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_orders(data_dir: Path, records: Iterable[dict]) -> str:
    return write_table(data_dir, "raw_orders", records, schema.DELIVERED_SCHEMA)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    rows = (tuple(row) for row in df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def count_rows_in_files(files: Iterable[str], required_column: str) -> int:
    """Count the rows in the local Parquet files whose schema contains `required_column`."""
    footers = (pq.read_metadata(unquote(urlparse(file).path)) for file in files)
    return sum(
        footer.num_rows for footer in footers if required_column in footer.schema.names
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_counts = collections.Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


def with_injected_failure(warehouse: Warehouse, spec: TableSpec) -> Warehouse:
    """Return a warehouse at the same path whose next update of `spec` fails just before publishing."""
    pending_failures = [spec]

    def fail_once(current_spec):
        if current_spec in pending_failures:
            pending_failures.clear()
            raise OSError("made to fail")

    return Warehouse(warehouse.spark, warehouse.path, before_publishing=fail_once)


def odd_orders(seed: int = 1, count: int = 600) -> list[dict]:
    """Generate skewed orders with random nulls. The hot customer, partner, campaign and date each cover about a third."""
    rng = random.Random(seed)

    def sample_skewed(hot_value: object, other_values: Sequence) -> object:
        roll = rng.random()
        return (
            None
            if roll < 0.06
            else hot_value if roll < 0.4 else rng.choice(other_values)
        )

    def sample_amount(*common_amounts: float) -> float | None:
        return sample_skewed(
            rng.choice(common_amounts), [0, -3.5, 0.01, round(rng.uniform(1, 90), 2)]
        )

    dates = [
        str(day("2023-11-20") + datetime.timedelta(days=offset))
        for offset in range(0, 400, 4)
    ]
    partners = [
        ("ab", "c"),
        ("a", "bc"),
        ("Café", "Dock"),
        ("CAFÉ ", "dock"),
        ("Cafe", "Dock"),
        ("", ""),
        ("x", None),
    ]
    campaigns = [
        "NO PROMO",
        "no promo",
        "Spring",
        "Spring 2",
        "Autumn",
        "Éclair",
        "🎉",
        "ﬁne",
    ]
    records = []
    for _ in range(count):
        date = sample_skewed("2024-02-16", dates)
        store, branch = sample_skewed(("Soup Stop", "Harbour"), partners) or (
            None,
            "Harbour",
        )
        expiry = date and str(
            day(date) + datetime.timedelta(days=rng.choice([-1, 0, 4, 30, 90]))
        )
        on_time_batch = 1 + sum(
            (date or "") > cutoff_date for cutoff_date in ("2024-03-01", "2024-08-01")
        )
        record = order(
            date,
            customer_id=sample_skewed(7, range(100, 190)),
            zone=sample_skewed("North", ["South", "north", " East"]),
            cuisine=sample_skewed("Soup", ["Pizza", "Salad"]),
            store_name=store,
            branch_name=branch,
            promo_id=sample_skewed("0", [f"P{number}" for number in range(300)]),
            promo_name=sample_skewed("Big Deal", campaigns),
            cashback_expiration_date=sample_skewed(
                expiry,
                [expiry, expiry, "0", "", "2023-02-30", "2024-1-5", "2024-01-05 "],
            ),
            load_no=10
            * (on_time_batch if rng.random() < 0.7 else rng.randint(on_time_batch, 3)),
            **{name: sample_amount(20, 7.25) for name in schema.AMOUNT_COLUMNS},
        )
        roll = rng.random()
        if roll < 0.05:
            record["order_id"] = None
        elif roll < 0.1 and records:
            record = rng.choice(records) | {
                "index_id": record["index_id"],
                "load_no": 30,
            }
        elif roll < 0.2 and records:
            record["order_id"] = rng.choice([records[0], rng.choice(records)])[
                "order_id"
            ]
        else:
            record["order_id"] = rng.randrange(10**6)
        records.append(record)
    return rng.sample(records, count)


def edge_case_revisions(orders: list[dict], seed: int = 2) -> list[dict]:
    """Generate revisions of known and unknown orders, including tied or null timestamps and exact duplicates."""
    rng = random.Random(seed)
    start = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    revisions = []
    for record in odd_orders(seed, 150):
        revised_at = rng.choice(
            [None, *(start + datetime.timedelta(hours=hours) for hours in range(4))]
        )
        order_id = rng.choice([record, *rng.sample(orders[:60], 3)])["order_id"]
        revisions.append(record | {"order_id": order_id, "revised_at": revised_at})
    return revisions + rng.choices(revisions, k=30)


def as_text(record: dict) -> dict:
    return {
        name: value if value is None or name in schema.ID_COLUMNS else str(value)
        for name, value in record.items()
    }


def as_line(record: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        record.get(name) for name in schema.SOURCE_SCHEMA.names
    )
    return buffer.getvalue()


def edge_case_text_orders(seed: int = 3) -> list[dict]:
    rng = random.Random(seed)
    amounts = [
        "",
        "  ",
        "N/A",
        "12,50",
        "1e3",
        ".5",
        "5.",
        "٣",
        "\t4",
        " +1.005 ",
        "-0.005",
        "99999999.995",
        "9" * 45,
    ]
    dates = [
        "",
        "0",
        " 2024-03-05 18:40:07 ",
        "2024-03-05 24:00:00",
        "2024-02-30",
        "31/01/2024",
        "2024-03-05T10:00:00",
    ]
    records = [as_text(record) for record in odd_orders(seed, 200)]
    for record in records[:120]:
        column = rng.choice(
            [
                "date",
                "cashback_expiration_date",
                "gmv",
                "gmv",
                "discount",
                *schema.AMOUNT_COLUMNS,
            ]
        )
        record[column] = rng.choice(dates if column.endswith("date") else amounts)
    return records


def edge_case_trials() -> list[dict]:
    """Generate two trials with duplicate rows and customers without orders. The second has no holdout group."""
    period = {"start_date": day("2024-02-16"), "end_date": day("2024-06-30")}
    trials = [
        period
        | {
            "campaign_name": campaign,
            "customer_id": customer_id,
            "held_out": campaign == "Spring" and customer_id % 2 == 0,
        }
        for campaign in ("Spring", "Autumn")
        for customer_id in (7, *range(100, 200))
    ]
    return trials + trials[:5]


def write_edge_case_tables(data_dir: Path) -> str:
    orders = odd_orders()
    v2_orders = [
        record | {"channel": "app"}
        for record in odd_orders(4, 80) + [order("2025-01-15"), order("2024-12-20")]
    ]
    lines = ["header", *map(as_line, orders[:50]), None, "", "1,2,3"]
    uploads = [
        {"file_name": "a.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]
    write_table(
        data_dir, "order_revisions", edge_case_revisions(orders), schema.REVISION_SCHEMA
    )
    write_table(data_dir, "raw_orders_v2", v2_orders, SOURCE_SCHEMA_V2)
    write_table(
        data_dir, "raw_orders_text", edge_case_text_orders(), schema.UNTYPED_SCHEMA
    )
    write_table(data_dir, "order_files", uploads + uploads[:5], schema.FILE_LINE_SCHEMA)
    write_table(data_dir, "trial_orders", orders, schema.SOURCE_SCHEMA)
    write_table(data_dir, "campaign_trials", edge_case_trials(), schema.TRIAL_SCHEMA)
    return write_orders(data_dir, orders)


def write_empty_tables(data_dir: Path) -> str:
    write_table(data_dir, "order_revisions", [], schema.REVISION_SCHEMA)
    write_table(data_dir, "raw_orders_v2", [], SOURCE_SCHEMA_V2)
    write_table(data_dir, "raw_orders_text", [], schema.UNTYPED_SCHEMA)
    write_table(data_dir, "order_files", [], schema.FILE_LINE_SCHEMA)
    write_table(data_dir, "trial_orders", [], schema.SOURCE_SCHEMA)
    write_table(data_dir, "campaign_trials", [], schema.TRIAL_SCHEMA)
    return write_orders(data_dir, [])
