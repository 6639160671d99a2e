"""Jobs that train a model on the tables in a data directory, save it, and return predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerferry.functions.dates import midnight_literal
from ledgerferry.models import load_duration, quote_win, segments, ticket_resolution
from ledgerferry.models.fitting import save_model
from ledgerferry.reports.booked import DEFAULT_AS_OF
from ledgerferry.sources.erp import Erp
from ledgerferry.sources.folder import read_load_log
from ledgerferry.sources.scratch import materialize
from ledgerferry.sources.store import open_store

# By default, train on data before the as-of year and score data from January 1 onward.
DEFAULT_CUTOFF = date(DEFAULT_AS_OF.year, 1, 1)


def quote_win_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on quotes dated before the cutoff and predict the win probability of later quotes."""
    erp = Erp(spark, data_dir)
    is_before_cutoff = col("datep") < midnight_literal(cutoff)
    model = quote_win.fit(erp.quotes.filter(is_before_cutoff), erp.third_parties)
    save_model(spark, model, target, "quote_win_model")
    return quote_win.score(
        model, erp.quotes.filter(~is_before_cutoff), erp.third_parties
    )


def ticket_resolution_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on tickets closed before the cutoff and predict durations for those opened since."""
    tickets = Erp(spark, data_dir).tickets
    model = ticket_resolution.fit(
        tickets.filter(col("date_close") < midnight_literal(cutoff))
    )
    save_model(spark, model, target, "ticket_resolution_model")
    return ticket_resolution.score(
        model, tickets.filter(col("datec") >= midnight_literal(cutoff))
    )


def load_duration_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Regress load time on table and row counts to plan migration windows and detect slow loads."""
    loads = materialize(load_duration.successful_loads(read_load_log(spark, data_dir)))
    coefficients = load_duration.fit(loads)
    open_store(spark, target, "load_duration_model").commit(
        {}, coefficients=coefficients
    )
    return loads.select("*", load_duration.predicted_seconds(coefficients))


def client_segments(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster clients into four segments by recency, frequency and revenue."""
    return segments.segment(segments.compute_rfm(Erp(spark, data_dir), as_of))
