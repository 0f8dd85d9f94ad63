"""Reading landed CSV files, in batch and as a stream.

The CSV rows are made up for the test.
"""

import datetime as dt
import gzip
import os
from decimal import Decimal

from pyspark.sql import functions as F
from marquee.sources.landing import bronze_batch_load, csv_scan
from marquee.sources.schema import BRONZE_COLUMNS


def _line(bid: str, extra: dict | None = None) -> str:
    values = {c: "" for c in BRONZE_COLUMNS}
    values.update(booking_id=bid, user_id="U1", venue_id="V1", booking_date="2026-04-20", total_amount="10.5",
                  customer_name='"Doe, Jane"', loaded_at="junk", source_file="junk")
    values.update(extra or {})
    return ",".join(values[c] for c in BRONZE_COLUMNS)


def _write(folder, name, lines, compress=False):
    os.makedirs(folder, exist_ok=True)
    text = "\n".join([",".join(c.upper() for c in BRONZE_COLUMNS)] + lines) + "\n"
    path = os.path.join(folder, name)
    if compress:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return path


def test_csv_scan_reads_plain_and_gzip_files(spark, scratch_dir):
    land = os.path.join(scratch_dir, "landing")
    _write(os.path.join(land, "2026", "04"), "a.csv", [_line("B1"), _line("B2", {"quantity": "None"})])
    _write(os.path.join(land, "2026", "05"), "b.csv.gz", [_line("B3")], compress=True)
    parsed = csv_scan(spark, land)
    rows = bronze_batch_load(parsed, dt.datetime(2026, 5, 1)).collect()
    assert sorted(r.booking_id for r in rows) == ["B1", "B2", "B3"]
    one = [r for r in rows if r.booking_id == "B1"][0]
    assert one.customer_name == "Doe, Jane" and one.total_amount == Decimal("10.50")
    assert one.source_file.endswith("a.csv") and one.loaded_at == dt.datetime(2026, 5, 1)
    assert [r.quantity for r in rows if r.booking_id == "B2"] == [None]
