"""Tests for the reports and the pipeline on sample, edge-case and empty tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import __main__ as command_line
from tallyhouse.llm import reports, sql
from tallyhouse.sources.tables import read_table
from tests.comparison import assert_matches_sql, collect_values
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, generate_text

REPORTS = [
    reports.near_duplicates,
    reports.exact_duplicates,
    reports.repeated_passages,
    reports.personal_data,
    reports.leaked_secrets,
    reports.quality_scores,
    reports.language_model_scores,
    reports.toxicity_scores,
    reports.benchmark_contamination,
    reports.source_mix,
]
CLASHING_NAMES = (
    "variant listed_doc_id listed_variant row label score spans kept topic tokens margin_0 fitted "
    "probability Selected _key_0 n_tokens good a.b"
).split()

# Documents that each stage should remove. The insults are synthetic test data.
LEAKED_TEXT = generate_text(500, 30)
REMOVED_ROWS_BY_STAGE = {
    "toxicity": [(100, f"{generate_text(100, 40)} you stupid m0r0n, shut up, idiot")],
    "exact_dedup": [
        (101, generate_text(1, 90)),
        (2, generate_text(2, 90)),
        (None, generate_text(3, 90)),
        (102, None),
    ],
    "near_dedup": [(103, replace_random_words(generate_text(4, 90), 0, 1))],
    "decontamination": [
        (104, f"{generate_text(104, 300)} {LEAKED_TEXT}"),
        (None, f"{LEAKED_TEXT} {generate_text(105, 50)}"),
    ],
}
CLEAN_ROWS = [(n, generate_text(n, 90)) for n in range(40)]
CLEAN_ROWS += [
    (40, " "),
    (41, generate_text(41, 60_000)),
    (None, generate_text(42, 90)),
    (5, generate_text(43, 90)),
]


def write_tables(data_dir, rows, *, empty=False):
    ids, texts = zip(*rows)
    tables = {
        "documents": {
            **{name: [name] * len(rows) for name in CLASHING_NAMES},
            "doc_id": ids,
            "text": texts,
            "lang": [["en", "de", None][(doc_id or 0) % 3] for doc_id in ids],
            "source": [["web", None][(doc_id or 0) % 2] for doc_id in ids],
        },
        "labels": {
            "doc_id": [1, 2, 2, 3, None, 999],
            "quality": [1, 0, 1, None, 1, 0],
            "toxic": [0, 0, 0, None, 1, 1],
        },
        "benchmark": {
            "item_id": [1, 1, None, 2],
            "text": [LEAKED_TEXT, LEAKED_TEXT, "", None],
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns).slice(0, 0 if empty else None),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (reports.exact_duplicates, sql.EXACT_DUPLICATES_SQL),
        (reports.near_duplicates, sql.NEAR_DUPLICATES_SQL),
        (reports.repeated_passages, sql.REPEATED_PASSAGES_SQL),
        (reports.benchmark_contamination, sql.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["exact", "near", "passages", "leaks"],
)
def test_report_matches_reference_sql(spark, medium_dir, report, statement):
    assert_matches_sql(report(spark, medium_dir), statement, medium_dir)


def test_contamination_report_matches_reference_sql_on_short_items(spark, tmp_path):
    data_dir = write_tables(tmp_path, CLEAN_ROWS[:10])
    items = [
        " ".join(text.split()[20 : 20 + doc_id]) for doc_id, text in CLEAN_ROWS[:7]
    ]
    pq.write_table(
        pa.table({"item_id": range(7), "text": items}), f"{data_dir}/benchmark.parquet"
    )
    report = reports.benchmark_contamination(spark, data_dir)
    assert report.filter("doc_id BETWEEN 1 AND 6 AND contaminated").count() == 6
    assert_matches_sql(report, sql.BENCHMARK_CONTAMINATION_SQL, data_dir)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (reports.near_duplicates, sql.NEAR_DUPLICATES_SQL),
        (reports.repeated_passages, sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["near", "passages"],
)
def test_prefiltering_does_not_affect_results(
    spark, medium_dir, limit_broadcasts, report, statement
):
    limit_broadcasts(1000)
    assert_matches_sql(report(spark, medium_dir), statement, medium_dir)


@pytest.mark.parametrize(
    ("report", "label", "accuracy"),
    [
        (reports.quality_scores, "quality", 0.97),
        (reports.toxicity_scores, "toxic", 0.92),
    ],
)
def test_classifier_is_accurate_on_held_out_labels(
    spark, medium_dir, report, label, accuracy
):
    predictions = report(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    held_out_accuracy = predictions.filter("held_out").selectExpr(
        f"avg(int(predicted = {label}))"
    )
    assert held_out_accuracy.first()[0] >= accuracy


@pytest.mark.parametrize("empty", [False, True], ids=["awkward", "empty"])
@pytest.mark.parametrize("report", REPORTS)
def test_report_returns_one_row_per_input_row(spark, tmp_path, report, empty):
    rows = [
        *CLEAN_ROWS,
        *CLEAN_ROWS[:3],
        (None, None),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    result = report(spark, write_tables(tmp_path, rows, empty=empty)).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        () if empty else next(zip(*rows))
    )
    nullable_columns = {"item_id", "lang", "source"}
    for row in (row.asDict() for row in result if row.doc_id is not None):
        assert all(
            row[name] is not None and row[name] == row[name]
            for name in set(row) - nullable_columns
        )


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        [
            *CLEAN_ROWS,
            *(row for rows in REMOVED_ROWS_BY_STAGE.values() for row in rows),
        ],
    )
    docs = read_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        stage_output = spark.read.parquet(f"{data_dir}/{name}")
        assert stage_output.dtypes == docs.dtypes
        before, after = Counter(docs.collect()), Counter(stage_output.collect())
        assert not after - before
        removed = Counter((row.doc_id, row.text) for row in (before - after).elements())
        assert (
            removed == Counter(REMOVED_ROWS_BY_STAGE[name])
            if name in REMOVED_ROWS_BY_STAGE
            else removed and after
        )
        docs = stage_output


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path, CLEAN_ROWS, empty=True))
    assert collect_values(result.select("doc_id")) == []


def test_report_runs_from_command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    data_dir = write_tables(tmp_path, [(1, LEAKED_TEXT), (2, "clean")])
    output_path = f"{tmp_path}/saved"
    command_line.main(
        ["benchmark_contamination", "--data-dir", data_dir, "--save-to", output_path]
    )
    assert collect_values(
        spark.read.parquet(output_path).filter("contaminated").select("doc_id")
    ) == [1]
