"""Entry points for running the streaming jobs on a dataset directory.

Each replays a stored table in several increments, restarting the job from its checkpoint for each increment, and
returns the job's final output.
"""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airside.dataset import Dataset
from airside.operators.events import is_malformed, live_events, parse_events
from airside.plans import batch
from airside.plans.warehouse import Warehouse
from airside.schema import EVENT_FIELDS, FLIGHT_KEY, LIVE_EVENT_SCHEMA, MONTH_KEY
from airside.sources.database import get_session_database
from airside.sources.replay import replay
from airside.sources.scratch import passing_folder, create_scratch_folder
from airside.sources.tables import Table
from airside.sources.versioned import create_write_session
from airside.streaming.history import DelayScoring, HistoryComparison
from airside.streaming.progress import StreamRunner
from airside.streaming.sequences import StatusChanges, WarnedCancellations
from airside.streaming.sessions import DisruptionSessions
from airside.streaming.totals import NoisyFlights
from airside.streaming.upserts import DistinctEvents, StatusBoard
from airside.streaming.windows import AirlineKpis, BusiestRoutes

log = logging.getLogger(__name__)


def parse_flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each status message into a typed row with a ``malformed`` flag."""
    parsed = parse_events(Dataset(spark, data_dir).records())
    return parsed.select(*LIVE_EVENT_SCHEMA.names, is_malformed().alias("malformed"))


def _replay(
    source_df: DataFrame, arrival: str, start_query: Callable[..., StreamingQuery]
) -> None:
    """Replay a table, calling ``start_query`` with the stream and a ``progress`` runner once per increment."""
    with passing_folder(source_df.sparkSession, "replay") as temp_dir:
        replay(
            source_df,
            arrival,
            f"{temp_dir}/landing",
            partial(start_query, progress=StreamRunner(f"{temp_dir}/checkpoint")),
        )
