"""Settings for the streaming application."""

from dataclasses import dataclass, replace
from datetime import datetime

from webevents.functions.times import micros
from webevents.operators.metrics import GEO_WINDOW, PAGE_WINDOW, RESULTS
from webevents.operators.sessions import SESSION_GAP
from webevents.operators.windows import WATERMARK_DELAY
from webevents.sinks.files import DEFAULT_LAYOUT, FileLayout
from webevents.sources.topics import EARLIEST, LATEST, StartPosition, Topic

ARCHIVE_OUTPUT = "events_raw"
OUTPUTS = (ARCHIVE_OUTPUT, *RESULTS)

# Trigger interval that starts each micro-batch as soon as data is available.
ZERO_TRIGGER_INTERVAL = "0 seconds"


@dataclass(frozen=True)
class StreamSettings:
    """Source, processing and sink configuration for the streaming application.

    Attributes:
        source: The topic to read.
        output_root: Results are written to ``<output_root>[/<run_id>]/<name>/<format>``.
        checkpoint_root: Checkpoints are written to ``<checkpoint_root>[/<run_id>]/<name>``. Defaults to
            ``<output_root>/_chk``.
        run_id: Isolates a run's state and outputs. If unset, each run resumes from the previous checkpoint.
        start_position: ``"earliest"``, ``"latest"`` or a record timestamp. Ignored when resuming from a checkpoint.
        trigger_interval: Time between micro-batches. None processes all available data and then stops.
        batch_cap: Maximum number of messages per micro-batch. None means no limit.
        outputs: The outputs to write, chosen from the archive and the three results.
        parse_once: Stream the results from the archive, so the topic is read and parsed once instead of once per
            output. Results then lag the archive by one trigger. Cannot be changed for an existing checkpoint.
        files: Output file formats, sizes and compression.
        by_date: Partition outputs by date, using the start time for result rows and the record timestamp for events.
        taps: Print a sample of raw messages and parsed events from every micro-batch.
        clock_tolerance: Maximum clock skew. If set, results fall back to the record timestamp when the event time is
            ahead of it by more than this.
        state_partitions: Number of state store partitions per result. None uses the session's shuffle partition
            count. Cannot be changed for an existing checkpoint.
        state_on_disk: Store state in RocksDB, so it need not fit in memory. Cannot be changed for an existing
            checkpoint.
        state_changelog: Enable RocksDB changelog checkpointing, which saves only each batch's state changes. Disable
            it for very large batches, so each partition flushes its write buffer on commit.
    """

    source: Topic
    output_root: str
    checkpoint_root: str | None = None
    run_id: str | None = None
    start_position: StartPosition = EARLIEST
    page_window: str = PAGE_WINDOW
    geo_window: str = GEO_WINDOW
    session_gap: str = SESSION_GAP
    watermark_delay: str = WATERMARK_DELAY
    trigger_interval: str | None = "30 seconds"
    batch_cap: int | None = 3000
    outputs: tuple[str, ...] = OUTPUTS
    parse_once: bool = False
    files: FileLayout = DEFAULT_LAYOUT
    by_date: bool = False
    taps: bool = False
    clock_tolerance: str | None = None
    state_partitions: int | None = None
    state_on_disk: bool = False
    state_changelog: bool = True

    def __post_init__(self) -> None:
        if not self.outputs or not set(self.outputs) <= set(OUTPUTS):
            raise ValueError(f"outputs must be taken from {OUTPUTS}")
        if self.parse_once and ARCHIVE_OUTPUT not in self.outputs:
            raise ValueError(f"parse_once needs the output {ARCHIVE_OUTPUT!r}")
        start = self.start_position
        if start not in (EARLIEST, LATEST) and not (
            isinstance(start, datetime) and start.tzinfo
        ):
            raise ValueError(
                f"start_position must be {EARLIEST!r}, {LATEST!r} or a time with a zone"
            )
        if min(map(micros, (self.page_window, self.geo_window, self.session_gap))) == 0:
            raise ValueError("windows and the session gap must be longer than zero")
        if any(
            count is not None and count < 1
            for count in (self.batch_cap, self.state_partitions)
        ):
            raise ValueError("batch_cap and state_partitions must be at least 1")

    @property
    def output_folder(self) -> str:
        return self._of_run(self.output_root)

    @property
    def checkpoint_folder(self) -> str:
        return self._of_run(self.checkpoint_root or f"{self.output_root}/_chk")

    def bounded(self) -> "StreamSettings":
        """Return a copy configured to process all available messages in a single batch and then stop."""
        return replace(self, trigger_interval=None, batch_cap=None)

    def for_production(self) -> "StreamSettings":
        """Return a copy configured for production.

        Starts from the latest offsets and uses longer windows, a longer watermark delay, date partitioning, compressed
        CSV and on-disk state. Messages are parsed once. Batch size is unlimited, because a limit could let the job
        silently fall behind.
        """
        return replace(
            self,
            run_id=None,
            start_position=LATEST,
            page_window="1 minute",
            geo_window="5 minutes",
            watermark_delay="5 minutes",
            trigger_interval="1 minute",
            batch_cap=None,
            parse_once=ARCHIVE_OUTPUT in self.outputs,
            by_date=True,
            state_on_disk=True,
            files=replace(self.files, csv_compression="gzip"),
        )

    def _of_run(self, root: str) -> str:
        return f"{root}/{self.run_id}" if self.run_id else root
