"""Clean streaming bookings for the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.plans.silver import clean_bookings
from nightledger.streaming.queries import start_appending


def start_cleaning_bookings(
    raw_bookings: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Cast and clean incoming bookings and append them to the table at ``path``. The query is stateless."""
    return start_appending(clean_bookings(raw_bookings), path, interval)
