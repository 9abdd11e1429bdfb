"""End-to-end job tests on CSV files, run through the CLI where a command exists. All rows are synthetic."""

import csv
import uuid
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from nightledger.jobs import layers
from nightledger.schemas import BRONZE
from nightledger.sources import files
from nightledger.sources.warehouse import Warehouse
from tests.compare import collect_rows
from tests.exports import write_landing_files

BOOKINGS_HEADER = "booking_id,customer_id,hotel_id,room_id,checkin_date,checkout_date,total_amount,currency,status,source\n"
CUSTOMERS_HEADER = "customer_id,first_name,last_name,email\n"

# These exports omit row numbers, landing timestamps and notes. The hotels file has an extra column.
FIRST_BATCH_FILES = {
    "1/hotels.csv": 'hotel_id,hotel_name,stars,country,Opened In\nH,"Two\nLines",4,IT,1999\nX,Gone,3,XX,\nN,No,3,,\n',
    "1/rooms.csv": "room_id,hotel_id,room_type_code,room_type_desc,max_occupancy\nR,H,S,Solo,4 \nR,H,D,Duo,2\n",
    "1/customers.csv": CUSTOMERS_HEADER
    + "".join(f"c,Name{i},One, \n" for i in range(20, 0, -1)),
    "1/bookings.csv": BOOKINGS_HEADER
    + "b1,c,H,R,2024-03-08,2024-03-04,400,EUR,confirmed,web\n",
    "1/payments.csv": "booking_id,amount,currency\nb1,100,EUR\nb2,50,EUR\n",
    "1/readme.txt": "Not a table.\n",
}
SECOND_BATCH_FILES = {
    "2/bookings.csv": BOOKINGS_HEADER
    + "b2,c,H,R,2024-03-06,2024-03-10,200,EUR,cancelled,web\n",
    "2/customers.csv": CUSTOMERS_HEADER + "c,Later,One,c@example.com\n",
}


def open_warehouse_in_new_catalog(spark, root):
    """Return the warehouse at ``root`` and its CLI arguments, using a unique prefix to simulate another process."""
    prefix = f"test_{uuid.uuid4().hex}_"
    return Warehouse(spark, str(root), prefix), [str(root), "--prefix", prefix]


def read_exported_rows(folder):
    return [
        row
        for path in sorted(folder.glob("*.csv"))
        for row in list(csv.reader(path.read_text().splitlines()))[1:]
    ]


def crash_once_before_marker(monkeypatch, marker_suffix):
    """Inject a one-time failure just before writing a marker file whose path ends with ``marker_suffix``."""
    original_create = files.create

    def create_or_fail(spark, path, content=""):
        if path.endswith(marker_suffix):
            monkeypatch.setattr(files, "create", original_create)
            raise RuntimeError("made-up crash")
        original_create(spark, path, content)

    monkeypatch.setattr(files, "create", create_or_fail)


def test_reload_bronze_ingests_all_csvs_with_run_start_timestamp(warehouse, tmp_path):
    landing_dir = write_landing_files(
        tmp_path,
        {
            "city_taxes.csv": "zone,rate\nNA, 2\n",
            "hotels.csv": "hotel_id\n",
            "a.txt": "x",
        },
    )
    assert layers.reload_bronze(
        warehouse, landing_dir, datetime(2025, 5, 6, 7, 8, 9)
    ) == ["city_taxes", "hotels"]
    assert collect_rows(warehouse.read(BRONZE, "city_taxes")) == [
        ("NA", " 2", None, "2025-05-06 07:08:09")
    ]
    assert warehouse.read(BRONZE, "hotels").isEmpty()
