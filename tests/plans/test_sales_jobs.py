import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.sales import loading, merging, monthly_lines, monthly_summary
from tallyhouse.plans.sales.model import score_price_model
from tallyhouse.plans.sales.records import build_cleaning_step
from tallyhouse.plans.sales.sql import MONTHLY_SUMMARY_SQL
from tallyhouse.sources.stored import StoredTable
from tests.comparison import assert_matches_sql, assert_rows, collect_values
from tests.sale_rows import (
    line,
    create_lines_df,
    sale,
    create_sales_df,
    write_sales_file,
)

SALES = [
    sale("a", 100),
    sale("a", 100),
    sale("b", " 20 ", "F", 2021),
    sale("c", "POA", "Flat"),
]
APRIL, MAY, JUNE = (date(2023, month, 1) for month in (4, 5, 6))


@pytest.fixture
def source(tmp_path):
    return write_sales_file(tmp_path / "source" / "complete.csv", SALES)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_load_is_idempotent_and_preserves_existing_columns(
    spark, source, output, caplog
):
    caplog.set_level(logging.INFO, "tallyhouse")
    StoredTable(spark, f"{output}/clean").overwrite(spark.range(1).toDF("legacy"))
    for partition_by_year in (False, True):
        clean_df = loading.load_sales(
            spark, source, output, partition_by_year=partition_by_year
        )
        assert_rows(
            clean_df.select(
                "legacy", "price", "property_type_code", "transaction_year"
            ),
            [(None, 100, "D", 2020)] * 2
            + [(None, 20, "F", 2021), (None, None, "Flat", 2020)],
        )
        assert_rows(spark.read.parquet(f"{output}/raw"), SALES)
        assert spark.read.parquet(f"{output}/clean").count() == len(SALES)
    assert "Loaded 4 sales as struct<transaction_id:string" in caplog.text


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("job", [loading.load_sales, loading.refresh_sales])
def test_lines_with_wrong_field_count_are_logged_and_kept(
    spark, tmp_path, caplog, job, multiline
):
    malformed_rows = [sale("short", 1)[:15], [*sale("long", 2), "surplus"]]
    source = write_sales_file(
        tmp_path / "source" / "sales.csv", [*SALES, *malformed_rows]
    )
    job(spark, source, str(tmp_path / "out"), multiline=multiline)
    malformed_df = spark.read.parquet(f"{tmp_path}/out/misfits").select("misfit_line")
    assert_rows(malformed_df, [line(0, 1, fields)[2:] for fields in malformed_rows])
    assert spark.read.parquet(f"{tmp_path}/out/raw").count() == 6
    assert "2 lines do not have 16 fields" in caplog.text


def test_file_summary_expands_property_type_codes(spark, source):
    assert_rows(
        loading.summarise_sales_files(spark, source),
        [
            ("2020", "Detached", 2, 200),
            ("2021", "Flat", 1, 20),
            ("2020", "Flatlat", 1, None),
        ],
    )


def test_price_model_fits_noiseless_linear_data_exactly(spark, tmp_path):
    sales = [
        sale(
            f"{type_code}{year}",
            100 + 10 * (year - 2000) - 30 * (type_code == "F"),
            type_code,
            year,
        )
        for year in range(2000, 2020)
        for type_code in "DF"
    ]
    source = write_sales_file(
        tmp_path / "source" / "sales.csv", [*sales, sale("garage", 1, "O")]
    )
    metrics_df = score_price_model(spark, source).selectExpr(
        "train_rows + test_rows", "mse", "r2"
    )
    assert_rows(metrics_df, [(40, 0.0, 1.0)])


@pytest.mark.parametrize(
    "bad", [sale("a", "POA"), sale("a", 1, year=20)], ids=["price", "date"]
)
def test_strict_cleaning_raises_on_failed_cast(spark, bad):
    clean_strict = build_cleaning_step(strict=True)
    assert len(create_sales_df(spark, SALES[:3]).transform(clean_strict).collect()) == 3
    with pytest.raises(Exception, match="Cannot convert"):
        create_sales_df(spark, [bad]).transform(clean_strict).collect()


@pytest.mark.parametrize("table_format", ["parquet", "csv"])
def test_refresh_resumes_from_failed_stage(
    spark, source, output, table_format, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        failing_predicate = (
            "if(transaction_id = 'c', raise_error('executor lost'), true)"
        )
        patch.setattr(
            loading, "typed_sales", lambda raw_df: raw_df.filter(failing_predicate)
        )
        loading.refresh_sales(spark, source, output, table_format=table_format)
    assert not StoredTable(spark, f"{output}/clean").exists()

    row_counts = {}
    tables = loading.refresh_sales(
        spark, source, output, table_format=table_format, report=row_counts.__setitem__
    )
    assert row_counts == {"raw": 4, "clean": 4, "summary": 3}
    assert tables["raw"].unused_folders() == []
    assert_rows(
        loading.control_totals(tables),
        [("raw", 16, 4, 4, None), ("clean", 11, 4, 4, 220), ("summary", 4, 3, 4, 220)],
    )


def test_refresh_detects_new_source_files(spark, source, output, tmp_path):
    loading.refresh_sales(spark, source, output)
    write_sales_file(tmp_path / "source" / "more.csv", [sale("d", 5)])
    loading.refresh_sales(spark, source, output)
    summary_df = spark.read.parquet(f"{output}/summary")
    assert_rows(
        summary_df, [(2020, "D", 3, 205), (2021, "F", 1, 20), (2020, "Flat", 1, None)]
    )


def test_quarantine_preserves_raw_lines_and_counts_reconcile(spark, output):
    lines = [
        line(1, 4, sale("a", 7)),
        line(2, 4, sale("b", "POA")),
        (3, APRIL, '"cut off'),
    ]
    result = monthly_lines.quarantine_lines(create_lines_df(spark, lines), output)
    nonzero_counts = {
        verdict: count for verdict, count in result.verdict_counts.items() if count
    }
    assert nonzero_counts == {"ok": 1, "bad_price": 1, "bad_quoting": 1}
    accepted_df = result.accepted.read().select("line_id", "price", "transaction_date")
    assert_rows(accepted_df, [(1, 7, date(2020, 6, 1))])
    quarantined_df = result.quarantine.read().select(
        "line_id", "file_month", "raw_line", "verdict"
    )
    assert_rows(quarantined_df, [(*lines[1], "bad_price"), (*lines[2], "bad_quoting")])


def test_merge_reports_counts_and_ignores_stale_or_replayed_lines(spark, output):
    lines = [
        line(1, 5, sale("a", 150, status="C")),
        line(2, 4, sale("a", 140, status="C")),
        line(3, 5, sale("b", 0, status="D")),
        line(4, 5, sale("new", 9, status="C")),
        line(5, 5, sale("never there", 0, status="D")),
        line(6, 5, sale("c", 1, status="X")),
        line(7, 5, ["too", "short"]),
    ]
    stale_lines = [line(8, 4, sale("b", 1)), line(9, 4, sale("never there", 1))]
    table = merging.open_sales_table(spark, output)
    for batch, counts in [
        (lines, (1, 1, 1, 2)),
        (lines, (0, 0, 0, 2)),
        (stale_lines, (0, 0, 0, 0)),
    ]:
        merging.write_initial_load(create_sales_df(spark, SALES), table)
        assert merging.merge_lines(
            create_lines_df(spark, batch), table
        ) == merging.MergeCounts(*counts)
        assert_rows(
            merging.read_current_sales(table).select(
                "transaction_id", "price", "line_id"
            ),
            [("a", "150", 1), ("c", "POA", None), ("new", "9", 4)],
        )
        merging.fold_sales(spark, output)


def test_incremental_summary_matches_full_recompute(spark, awkward_dir, output):
    raw_df = spark.read.parquet(f"{awkward_dir}/price_paid.parquet")
    lines_df = monthly_lines.read_lines(spark, awkward_dir)
    for month in sorted(collect_values(lines_df.select("file_month").distinct())):
        month_df = lines_df.filter(lines_df.file_month == month)
        assert monthly_summary.refresh_monthly_summary(raw_df, month_df, output) == [
            month
        ]
        raw_df = raw_df.filter("raise_error('read again') IS NULL")
    unreadable_df = lines_df.withColumn(
        "raw_line", F.raise_error("parsed again").cast("string")
    )
    assert monthly_summary.refresh_monthly_summary(raw_df, unreadable_df, output) == []
    summary_df = monthly_summary.read_monthly_summary(spark, output)
    assert_matches_sql(summary_df, MONTHLY_SUMMARY_SQL, awkward_dir)


@pytest.mark.parametrize("with_history", [False, True])
def test_late_arriving_line_recomputes_its_month_and_later_months(
    spark, output, with_history
):
    raw_df = create_sales_df(spark, [sale("a", 100)])
    lines = [line(month, month, sale(f"new {month}", 1)) for month in (4, 5, 6)]
    monthly_summary.refresh_monthly_summary(
        raw_df, create_lines_df(spark, lines), output
    )

    late_batch = [*lines * with_history, line(7, 5, sale("a", "POA", "F", status="C"))]
    recomputed_months = monthly_summary.refresh_monthly_summary(
        raw_df, create_lines_df(spark, late_batch), output
    )
    assert recomputed_months == [MAY, JUNE]
    assert monthly_summary.get_applied_months(spark, output) == [APRIL, MAY, JUNE]
    assert_rows(
        monthly_summary.read_monthly_summary(spark, output).drop("transaction_year"),
        [
            (APRIL, "D", 2, 101),
            (MAY, "D", 2, 2),
            (MAY, "F", 1, None),
            (JUNE, "D", 3, 3),
            (JUNE, "F", 1, None),
        ],
    )
