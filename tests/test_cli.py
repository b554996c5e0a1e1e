"""Tests for the CLI, run within the test Spark session."""

import json
import os
import signal
from datetime import timedelta

import pytest

from docmirror import catalog, cli
from docmirror.sources.collection import DOCUMENTS
from docmirror.sources.store import Store


@pytest.fixture
def own_signal_handlers():
    handlers = {
        signum: signal.getsignal(signum) for signum in (signal.SIGTERM, signal.SIGINT)
    }
    yield
    for signum, handler in handlers.items():
        signal.signal(signum, handler)


def test_every_job_has_subcommand_with_job_defaults():
    parser = cli.build_parser()
    for name, job in catalog.jobs().items():
        args = parser.parse_args([name, "--source", "tables"])
        assert all(
            vars(args)[option.name] == option.default
            for option in catalog.get_job_options(job)
        )


def test_daemon_interval_defaults_to_five_minutes_and_is_configurable():
    def parse_interval(*flags):
        argv = ["daemon", "--source", "tables", "--target", "copy", *flags]
        return cli.build_parser().parse_args(argv).every

    assert (parse_interval(), parse_interval("--every", "90s")) == (
        timedelta(minutes=5),
        timedelta(seconds=90),
    )


@pytest.mark.parametrize(
    "flags", ["--lookback 10", "--clock 2025-06-30T12:00Z", "--mode merge"]
)
def test_rejects_invalid_option_values(flags):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(f"sync --target copy {flags}".split())


def test_full_load_then_sync_passes_reconciliation(spark, run, odd_dir, tmp_path):
    path_args = (
        f"--source {odd_dir} --target {tmp_path}/copy --state {tmp_path}/mark.json"
    )
    run(f"full-load {path_args} --clock 2025-06-16")
    run(f"sync {path_args} --clock 2025-06-30T12:00 --lookback 10m")
    assert json.loads((tmp_path / "mark.json").read_text()) == {
        "last_sync": "2025-06-30T12:00:00"
    }
    assert len(Store(spark, f"{tmp_path}/copy").version().folders(DOCUMENTS)) <= 3
    for check in ("reconcile_customers", "reconcile_orders", "reconcile_lines"):
        run(
            f"{check} --source {odd_dir} --collection {tmp_path}/copy --output {tmp_path}/{check}"
        )
        assert spark.read.parquet(f"{tmp_path}/{check}").isEmpty()


def test_superseded_folders_are_printed_one_per_line(spark, run, tmp_path, capsys):
    store = Store(spark, str(tmp_path))
    store.save("numbers", spark.range(1))
    superseded_dirs = store.version().folders("numbers")
    store.save("numbers", spark.range(2))
    run(f"superseded --target {tmp_path}")
    assert capsys.readouterr().out.splitlines() == superseded_dirs


@pytest.mark.usefixtures("own_signal_handlers")
def test_daemon_finishes_current_run_on_sigterm(
    spark, run, odd_dir, tmp_path, monkeypatch
):
    follow_feeds = cli.follow_feeds

    def follow_feeds_with_sigterm(*args):
        os.kill(os.getpid(), signal.SIGTERM)
        return follow_feeds(*args)

    monkeypatch.setattr(cli, "follow_feeds", follow_feeds_with_sigterm)
    run(f"daemon --source {odd_dir} --target {tmp_path}")
    assert not Store(spark, str(tmp_path)).read(DOCUMENTS).isEmpty()
