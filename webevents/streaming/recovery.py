"""The visits in progress that a stopped session stream holds, read from its checkpoint alone.

A start under a new run id, or with a changed plan, begins without state. Recovering these sessions first keeps their
events in the results. Executors read the state partitions in parallel, and the checkpoint is left as it is.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    col,
    flatten,
    lit,
    log,
    shiftright,
    size,
    timestamp_millis,
    transform,
    try_divide,
    when,
)

from webevents.folders import FileSystemClient
from webevents.operators.windows import SPAN
from webevents.schemas import SESSIONS_SCHEMA, TIME, schema
from webevents.sinks.files import create_empty_df

OPEN_SESSIONS_SCHEMA = schema(SESSIONS_SCHEMA, watermark=TIME)

SESSION_OPERATOR = "sessionWindowStateStoreSaveExec"

# Layout of the HyperLogLog sketch used by ``approx_count_distinct`` at the default precision.
SKETCH_WORD = "MS["
REGISTERS = 512
REGISTERS_PER_WORD = 10
REGISTER_BITS = 6


def open_sessions(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Return the sessions not yet emitted as of the last committed batch, with the ``watermark`` at that point.

    A user may have multiple open sessions. Returns an empty DataFrame if no batch has been committed.
    """
    batch_ids = [
        int(name)
        for name in FileSystemClient(spark, checkpoint_dir).names(
            f"{checkpoint_dir}/commits"
        )
        if name.isdigit()
    ]
    if not batch_ids:
        return create_empty_df(spark, OPEN_SESSIONS_SCHEMA)
    metadata_df = spark.read.load(checkpoint_dir, "state-metadata")
    session_operator = metadata_df.filter(
        col("operatorName") == SESSION_OPERATOR
    ).first()
    if session_operator is None:
        raise ValueError(f"{checkpoint_dir} is not the checkpoint of a session stream")
    last_commit = (
        spark.read.json(
            f"{checkpoint_dir}/commits/{max(batch_ids)}", "nextBatchWatermarkMs long"
        )
        .dropna()
        .first()
    )
    state_df = spark.read.load(
        checkpoint_dir,
        "statestore",
        operatorId=session_operator.operatorId,
        batchId=max(batch_ids),
    )
    value = col("value")
    sketch = array(
        *(
            value[name]
            for name in state_df.schema["value"].dataType.names
            if name.startswith(SKETCH_WORD)
        )
    )
    return state_df.withColumn("registers", _unpack_registers(sketch)).select(
        value["user_id"].alias("user_id"),
        value[SPAN]["start"].alias("session_start"),
        value[SPAN]["end"].alias("session_end"),
        value["count"].alias("events_in_session"),
        _estimate_cardinality(col("registers")).alias("distinct_pages"),
        value["sum"].alias("session_revenue"),
        timestamp_millis(lit(last_commit.nextBatchWatermarkMs)).alias("watermark"),
    )


def _unpack_registers(sketch: Column) -> Column:
    def unpack_word(word: Column) -> Column:
        shifts = range(0, REGISTERS_PER_WORD * REGISTER_BITS, REGISTER_BITS)
        return array(
            *(
                shiftright(word, shift).bitwiseAND((1 << REGISTER_BITS) - 1)
                for shift in shifts
            )
        )

    return F.slice(flatten(transform(sketch, unpack_word)), 1, REGISTERS)


def _estimate_cardinality(registers: Column) -> Column:
    """Compute the HyperLogLog estimate, using linear counting for small cardinalities (Flajolet et al., 2007)."""
    harmonic_sum = aggregate(
        registers, lit(0.0), lambda acc, register: acc + F.pow(0.5, register)
    )
    raw_estimate = 0.7213 / (1 + 1.079 / REGISTERS) * REGISTERS**2 / harmonic_sum
    zero_count = REGISTERS - size(array_remove(registers, 0))
    use_linear_counting = (raw_estimate <= 2.5 * REGISTERS) & (zero_count > 0)
    return F.round(
        when(
            use_linear_counting, REGISTERS * log(try_divide(lit(REGISTERS), zero_count))
        ).otherwise(raw_estimate)
    ).cast("long")
