from types import SimpleNamespace

import pytest

from tallyhouse import cli
from tallyhouse.session import CHECKPOINT_DIR_SETTING, get_shared_dir
from tallyhouse.sources.stored import StoredTable
from tests.sale_rows import sale, write_sales_file


class FakeSparkContext:
    """Minimal SparkContext stub for testing checkpoint directory selection with any master."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cluster_requires_checkpoint_dir_setting():
    cluster_session = SimpleNamespace(sparkContext=FakeSparkContext("yarn"), conf={})
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(cluster_session)
    cluster_session.conf[CHECKPOINT_DIR_SETTING] = "hdfs:///shared"
    assert get_shared_dir(cluster_session) == "hdfs:///shared"


def test_local_mode_falls_back_to_temp_dir():
    assert get_shared_dir(
        SimpleNamespace(sparkContext=FakeSparkContext("local[2]"), conf={})
    )


def test_report_is_printed_or_saved(spark, run, small_dir, tmp_path, capsys):
    command = ["top_priced_sales", "--data-dir", small_dir, "--count", 3]
    run(*command)
    assert "|position|" in capsys.readouterr().out
    run(*command, "--save-to", tmp_path, "--save-format", "csv")
    assert StoredTable(spark, str(tmp_path)).read().count() == 3


def test_job_accepts_paths_and_options(run, tmp_path):
    source = write_sales_file(tmp_path / "source" / "sales.csv", [sale("a", 1)])
    run(
        "refresh_sales",
        "--source",
        source,
        "--output",
        tmp_path / "out",
        "--table-format",
        "orc",
    )
    assert list((tmp_path / "out" / "summary").rglob("*.orc"))


def test_help_lists_jobs_and_reports(run, capsys):
    with pytest.raises(SystemExit):
        run("--help")
    help_text = capsys.readouterr().out
    assert "keep_standings_current" in help_text and "smooth_trend_band" in help_text
    assert "read_sales" not in help_text
