from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import cli
from tallyhouse.plans.league.results import MATCH_SCHEMA
from tallyhouse.plans.sales.monthly_lines import LINE_SCHEMA
from tallyhouse.sources.files import Folder
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming import cases, infections, league, sales
from tallyhouse.streaming.runner import STATE_STORE_CONFIG
from tests.comparison import assert_rows
from tests.sale_rows import line, sale, create_sales_df


class FileStreamHarness:
    """Write source files one at a time and run streaming jobs against an output directory."""

    def __init__(self, spark, root):
        self.spark = spark
        self.source = str(root / "in")
        self.output = str(root / "out")

    def deliver(self, schema, *rows):
        self.spark.createDataFrame(rows, schema).repartition(1).write.parquet(
            self.source, "append"
        )

    def run(self, job, *args, **kwargs):
        return job(self.spark, self.source, self.output, *args, **kwargs)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


@pytest.fixture(
    params=["before the write is published", "after the write is published"]
)
def stop_once(request, monkeypatch):
    """Return a runner that fails a job's next micro-batch before or after the table commit."""
    move_to = Folder.move_to

    def failing_move_to(folder, target):
        if request.param.startswith("after"):
            move_to(folder, target)
        raise OSError("power cut")

    def run_with_failure(feed, job, *args):
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "move_to", failing_move_to)
            with pytest.raises(StreamingQueryException, match="power cut"):
                feed.run(job, *args)

    return run_with_failure


def test_stale_update_does_not_overwrite_or_undelete_sale(spark, feed, stop_once):
    snapshot_df = create_sales_df(
        spark, [sale("a", 1), sale("a", 1), sale("b", 2), sale("c", 3)]
    )
    feed.deliver(
        LINE_SCHEMA,
        line(1, 6, sale("a", 10, status="C")),
        line(2, 6, sale("b", 0, status="D")),
    )
    current_df = feed.run(sales.keep_sales_current, snapshot_df)
    assert_rows(current_df.select("transaction_id", "price"), [("a", 10), ("c", 3)])

    late_lines = [
        line(3, 5, sale("a", 5)),
        line(4, 5, sale("b", 5)),
        line(5, 5, sale("d", 5)),
    ]
    feed.deliver(
        LINE_SCHEMA, *late_lines, line(6, 5, ["short"]), line(7, 5, sale("", 1))
    )
    stop_once(feed, sales.keep_sales_current, snapshot_df)
    current_df = feed.run(sales.keep_sales_current, snapshot_df)
    expected = [("a", 10, 1), ("c", 3, None), ("d", 5, 5)]
    assert_rows(current_df.select("transaction_id", "price", "line_id"), expected)
    quarantine_df = spark.read.parquet(f"{feed.output}/quarantine")
    assert_rows(
        quarantine_df.select("line_id", "reason"), [(6, "malformed"), (7, "no_id")]
    )


def test_new_sales_are_deduplicated_per_month_across_restarts(feed, stop_once):
    feed.deliver(LINE_SCHEMA, line(1, 4, sale("a", 10)), line(2, 4, sale("a", 10)))
    assert_rows(feed.run(sales.summarise_new_sales), [(2020, "D", 1, 10)])

    resent = [line(3, 4, sale("a", 10)), line(4, 5, sale("a", 10))]
    feed.deliver(
        LINE_SCHEMA,
        *resent,
        line(5, 5, sale("b", "POA", "F")),
        line(6, 5, sale("c", 1, status="C")),
    )
    stop_once(feed, sales.summarise_new_sales)
    feed.deliver(LINE_SCHEMA, line(7, 5, sale("a", 10)))
    summary_df = feed.run(sales.summarise_new_sales, files_per_batch=1)
    assert_rows(summary_df, [(2020, "D", 2, 20), (2020, "F", 1, None)])


def test_scoring_resumes_with_persisted_model(spark, feed, any_limits):
    training_df = create_sales_df(
        spark, [sale("a", 100, year=2000), sale("b", 110, year=2001)]
    )
    feed.deliver(
        LINE_SCHEMA, line(1, 4, sale("c", 7, year=2003)), line(2, 4, sale("d", 7, "O"))
    )
    assert_rows(feed.run(sales.score_new_sales, training_df), [(1, "c", 7, 130.0)])

    feed.deliver(
        LINE_SCHEMA, line(3, 4, sale("c", 7, year=2003)), line(4, 4, sale("e", 8, "F"))
    )
    scores_df = feed.run(sales.score_new_sales, training_df.limit(0))
    assert_rows(scores_df, [(1, "c", 7, 130.0), (3, "c", 7, 130.0), (4, "e", 8, None)])


def test_new_result_reranks_teams_that_did_not_play(feed, stop_once):
    first_match = (1, "s", None, "Ash", "Birch", 1, 0)
    feed.deliver(
        MATCH_SCHEMA, first_match, first_match, (2, "s", None, "Ash", "Elm", 0, 0)
    )
    assert feed.run(league.keep_standings_current).count() == 4

    feed.deliver(MATCH_SCHEMA, first_match, (1, "s", None, "Cedar", "Birch", 5, 0))
    stop_once(feed, league.keep_standings_current)
    assert_rows(
        feed.run(league.keep_standings_current).select(
            "league_id", "position", "team", "played"
        ),
        [
            (1, 1, "Cedar", 1),
            (1, 2, "Ash", 1),
            (1, 3, "Birch", 2),
            (2, 1, "Ash", 1),
            (2, 2, "Elm", 1),
        ],
    )


def test_unaffected_season_partitions_are_not_read_or_rewritten(spark, feed):
    matches = [(1, season, None, "Ash", "Elm", 1, 0) for season in ("old", "2/3")]
    feed.deliver(MATCH_SCHEMA, *matches)
    feed.run(league.keep_standings_current)
    # Corrupt the old season's file so that any attempt to read it fails.
    (old_file,) = Path(feed.output, "standings").glob("section=old*/*.parquet")
    old_file.write_text("not Parquet")

    feed.deliver(MATCH_SCHEMA, (1, "2/3", None, "Elm", "Ash", 4, 0))
    feed.run(league.keep_standings_current)
    assert old_file.read_text() == "not Parquet"
    (partition_dir,) = Path(feed.output, "standings").glob("section=2*")
    standings_df = spark.read.parquet(str(partition_dir)).select(
        "position", "team", "played"
    )
    assert_rows(standings_df, [(1, "Elm", 2), (2, "Ash", 2)])


def test_streaming_job_runs_from_cli(spark, feed, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    feed.deliver(MATCH_SCHEMA, (1, "s", None, "Ash", "Birch", 1, 0))
    cli.main(
        ["keep_standings_current", "--source", feed.source, "--output", feed.output]
    )
    assert spark.read.parquet(f"{feed.output}/standings").count() == 2


def test_weekly_cases_include_late_reports_and_ignore_duplicates(spark, feed):
    monday = date(2020, 3, 2)
    next_year = date(2021, 3, 1)
    on_time = ("H1", None, monday, 5, datetime(2020, 3, 9, 23, 59))
    feed.deliver(
        cases.REPORT_SCHEMA,
        on_time,
        ("H1", None, next_year, None, datetime(2021, 3, 2)),
    )
    feed.run(cases.keep_weekly_cases_current)

    feed.deliver(
        cases.REPORT_SCHEMA,
        on_time,
        ("H2", None, date(2020, 3, 8), -1, datetime(2021, 4, 1)),
    )
    feed.deliver(cases.REPORT_SCHEMA, (*on_time[:4], datetime(2020, 5, 1)))
    weekly_df = feed.run(cases.keep_weekly_cases_current)
    assert_rows(
        weekly_df, [(None, monday, 2, 1, 4, 5), (None, next_year, 1, 0, None, None)]
    )
    assert [spark.conf.get(key, None) for key in STATE_STORE_CONFIG] == [None] * len(
        STATE_STORE_CONFIG
    )


def test_latest_release_takes_precedence_even_with_missing_values(feed):
    schema = "study_id long, released_on date, survey_date date, "
    schema += "isle__lower double, isle__central double, isle__upper double"
    survey_date = date(2021, 1, 1)
    old_release = date(2021, 1, 8)
    new_release = date(2021, 1, 15)
    latest_row = (1, new_release, survey_date, None, 0.2, float("nan"))
    feed.deliver(schema, latest_row)
    feed.run(infections.keep_latest_estimates, regions=["isle"])

    feed.deliver(schema, (1, old_release, survey_date, 0.5, 0.6, 0.7))
    feed.deliver(schema, latest_row)
    infections.fold_estimates(feed.spark, feed.output)
    latest_df = feed.run(
        infections.keep_latest_estimates, regions=["isle"], files_per_batch=1
    )
    assert_rows(latest_df, [(1, survey_date, "isle", new_release, None, 0.2, None, 2)])


def test_empty_source_directory_produces_empty_table(feed, tmp_path):
    (tmp_path / "in").mkdir()
    assert_rows(feed.run(league.keep_standings_current), [])
    feed.deliver(MATCH_SCHEMA, (1, "s", None, "Ash", "Birch", 1, 0))
    assert feed.run(league.keep_standings_current).count() == 2


def test_stream_fails_when_table_batch_id_is_ahead_of_checkpoint(spark, feed):
    StoredTable(spark, f"{feed.output}/summary").overwrite(
        spark.range(1), note={"batch_id": 5}
    )
    feed.deliver(LINE_SCHEMA, line(1, 4, sale("a", 10)))
    with pytest.raises(StreamingQueryException, match="ahead of the stream"):
        feed.run(sales.summarise_new_sales)
