"""Incrementally maintain the aggregate states as events are inserted."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.conform import get_loadable_rows, with_load_time
from cartlake.operators.states import build_states
from cartlake.schema import KAFKA_POSITION_COLUMNS
from cartlake.sources.warehouse import Warehouse
from cartlake.streaming.runner import DEFAULT_TRIGGER, MicroBatch, start_foreach_batch
from cartlake.streaming.sinks import Appender


def start_aggregate_view(
    lake_stream: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a stream that appends each batch's loadable rows and their partial aggregate states.

    The stream is stateless and never rereads earlier rows, so it accepts arbitrarily late data. It writes to the
    same tables that a daily load overwrites and `compact_states` compacts.
    """
    event_sink = Appender(warehouse.events)
    state_sink = Appender(warehouse.states)

    def write_batch(batch: MicroBatch) -> None:
        # Rereading the staged files is cheaper than decoding the batch again or caching it.
        # Events are committed last, so a replay finds either all staged files or fully written states.
        staged = event_sink.stage(batch.rows, batch, arranged=True)
        state_sink.append(build_states(staged.read()), batch)
        event_sink.commit(staged)

    return start_foreach_batch(
        with_load_time(get_loadable_rows(lake_stream).drop(*KAFKA_POSITION_COLUMNS)),
        write_batch,
        checkpoint,
        trigger,
    )
