"""Tests for the CLI, from synthetic event generation through output compaction."""

import shlex
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.support import BASE_TIME, get_data_file_mtimes, read_table_rows
from webevents.cli import build_parser, build_stream_settings
from webevents.sinks.files import FileLayout
from webevents.sources.topics import KafkaTopic
from webevents.streaming.settings import StreamSettings


def parse(command: str):
    return build_parser().parse_args(shlex.split(command))


def test_stream_defaults():
    settings = build_stream_settings(parse("stream --output-root out"))
    assert settings == StreamSettings(KafkaTopic("kafka:9092", "events"), "out")
    assert (settings.page_window, settings.geo_window) == ("20 seconds", "30 seconds")
    assert (settings.session_gap, settings.watermark_delay) == (
        "30 minutes",
        "10 seconds",
    )
    assert (settings.trigger_interval, settings.batch_cap) == ("30 seconds", 3000)
    assert settings.checkpoint_folder == "out/_chk"


def test_config_precedence_is_cli_then_env_then_production_defaults(monkeypatch):
    env_vars = {
        "OUTPUT_PATH": "out",
        "KAFKA_TOPIC": "clicks",
        "PAGE_WINDOW": "2 minutes",
        "GEO_WINDOW": "1 hour",
    }
    for name, value in {
        **env_vars,
        "KAFKA_STARTING_OFFSETS": BASE_TIME.isoformat(),
    }.items():
        monkeypatch.setenv(name, value)
    assert build_stream_settings(
        parse("stream --production --geo-window '9 minutes' --writers 3")
    ) == replace(
        StreamSettings(KafkaTopic(name="clicks"), "out").for_production(),
        start_position=BASE_TIME,
        page_window="2 minutes",
        geo_window="9 minutes",
        files=FileLayout(writers=3, csv_compression="gzip"),
    )


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        parse("query --help")
    assert "purchase_funnel\n    Per day, the sessions" in capsys.readouterr().out


def test_commands_run_end_to_end(spark, awkward_dir, tmp_path, capsys):
    def run_cli(command: str) -> str:
        args = parse(command.replace("~", str(tmp_path)))
        args.run(spark, args)
        return capsys.readouterr().out

    run_cli(f"publish --folder ~/topic --events {awkward_dir}/outbox_events.parquet")
    run_cli("produce --folder ~/topic --rate 40 --count 40")
    run_cli(
        "stream --folder ~/topic --output-root ~/out --once --by-date --state-partitions 2"
    )
    archived_count = len(read_table_rows(awkward_dir, "outbox_events")) + 40
    assert f"|events_raw|parquet|{archived_count}|" in run_cli(
        "status --output-root ~/out"
    ).replace(" ", "")
    assert (
        run_cli(
            "compact sessions --output-root ~/out --before 2025-03-12 --target ~/compact"
        )
        == "compacted 1 dates\n"
    )
    assert "2025-03-11" in run_cli(
        "backfill --archive ~/out/events_raw/parquet --target ~/rebuilt"
    )
    assert run_cli(
        "import-csv --files ~/out/page_metrics/csv --target ~/imported"
    ).startswith("imported")
    assert get_data_file_mtimes(tmp_path / "imported" / "table=accepted")
    run_cli(f"query session_gap_sweep --data {awkward_dir} --target ~/gaps")
    assert pq.read_table(tmp_path / "gaps").num_rows == 4
