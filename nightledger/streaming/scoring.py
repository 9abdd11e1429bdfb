"""Streaming price prediction for bookings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.models.features import FEATURES, LABEL, filter_labelled
from nightledger.models.fitted import FittedModel
from nightledger.models.forest import PREDICTED_PRICE, predict_prices
from nightledger.plans.silver import clean_bookings, enrich_bookings
from nightledger.sources.loads import LoadStore
from nightledger.sources.scratch import cached
from nightledger.streaming.queries import start_updating


def start_price_scoring(
    raw_bookings: DataFrame,
    rooms: DataFrame,
    hotels: DataFrame,
    model: FittedModel,
    store: LoadStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each eligible booking with its predicted price.

    The cleaned ``rooms`` and ``hotels`` are read for every micro-batch, so they should be materialized tables.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            predictions = predict_prices(batch_df, model)
            store.append(
                "scored",
                predictions.select(
                    "booking_id", "duration_of_stay", LABEL, PREDICTED_PRICE
                ),
            )

    labelled_df = filter_labelled(
        enrich_bookings(clean_bookings(raw_bookings), rooms, hotels)
    )
    return start_updating(
        labelled_df.select("booking_id", *FEATURES, LABEL),
        store,
        process_batch,
        interval,
    )


def read_scored_bookings(store: LoadStore) -> DataFrame:
    """Read the predictions written by :func:`start_price_scoring`."""
    return store.history("scored")
