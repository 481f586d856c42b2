"""End-to-end tests for the workplace jobs, using synthetic exports and survey responses."""

from __future__ import annotations

from pathlib import Path

import pytest

from tallyweave.cli import main
from tallyweave.operators.columns import MissingColumnsError
from tallyweave.plans.workplace import uploads
from tallyweave.plans.workplace.association import run_association_job
from tallyweave.plans.workplace.respondents import open_responses
from tallyweave.plans.workplace.study import run_workplace_study
from tallyweave.sources.csv_files import MalformedCsvError
from tests.comparison import read_csv_rows, rows
from tests.tables import write_tables

EXPORT = """\
ReasonForLeaving,StressLevelScore,JobSatisfactionScore
Resignation,2,1
Resignation,5,2
" resignation ",4,3
RESIGNATION,12,5
Resignation,-1,4
Retirement,3,4
Retirement,abc,2
,7,1
None,7,1
Layoff,6,
"""
HEADER = "Stress_Level,Access_to_Mental_Health_Resources\n"
ANSWERS = (
    HEADER + "High,No\n" * 30 + "Low,no\n" * 10 + "Medium,Yes\n" * 20 + "Low, Y\n" * 20
)


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(content: str) -> str:
        path = tmp_path / f"input-{len(list(tmp_path.iterdir()))}.csv"
        path.write_text(content)
        return str(path)

    return write_csv


def columns(table_dir: Path) -> dict[str, list]:
    def parse_cell(cell: str) -> float | str:
        return round(float(cell), 6) if cell[-1:].isdigit() else cell

    csv_rows = read_csv_rows(table_dir)
    return {name: [parse_cell(row[name]) for row in csv_rows] for name in csv_rows[0]}


def test_association_job_writes_counts_and_diagnostics(spark, csv_file, tmp_path):
    responses = open_responses(spark, csv_file(ANSWERS + "low,Yes\nLow,None\n"))
    run_association_job(responses, str(tmp_path))
    assert columns(tmp_path / "low_stress_rates") == {
        "access_group": ["No Access", "Access"],
        "not_low_stress": [30, 20],
        "low_stress": [10, 20],
        "total": [40, 40],
        "low_stress_rate": [0.25, 0.5],
    }
    expected = {
        "observed_counts": [[30, 20], [10, 20]],
        "expected_counts": [[25, 25], [15, 15]],
        "residuals": [[1, -1], [-1.290994, 1.290994]],
        "cell_contributions": [[1, 1], [1.666667, 1.666667]],
    }
    assert {
        name: list(columns(tmp_path / name).values())[1:] for name in expected
    } == expected
    assert columns(tmp_path / "association_test")["p_value"] == [0.037667] * 2
    lower_bounds = columns(tmp_path / "wilson_intervals")["lower_percent"]
    assert lower_bounds == pytest.approx([14.1870, 35.1993], abs=1e-4)


def test_numeric_csv_responses_are_parsed_as_numbers(spark, csv_file, tmp_path):
    responses = open_responses(spark, csv_file(HEADER + "1,1.0\n2,0.0\n9,\nNA,1.0\n"))
    result = run_association_job(responses, str(tmp_path), charts=False).tables[
        "association_test"
    ]
    assert rows(result.select("access_group", "scale", "low_stress", "chi_square")) == [
        ("Access", "continuous", 1, None),
        ("No Access", "continuous", 1, None),
    ]


def test_missing_access_column_produces_empty_tables(spark, csv_file, tmp_path):
    responses = open_responses(spark, csv_file("Stress_Level\nLow\nHigh\n"))
    report = run_association_job(responses, str(tmp_path), charts=False)
    assert [read_csv_rows(Path(path)) for path in report.paths.values()] == [[]] * 5


def test_study_rerun_overwrites_previous_output(spark, csv_file, tmp_path):
    args = (spark, csv_file(EXPORT), csv_file(ANSWERS), str(tmp_path / "out"))
    first_run = rows(run_workplace_study(*args).tables["written"])
    (tmp_path / "out" / "residuals" / "part-left-by-a-stopped-run.csv").write_text(
        "a\n1\n"
    )
    assert rows(run_workplace_study(*args).tables["written"]) == first_run
    assert {name for name, _, _ in first_run} == {
        path.name for path in (tmp_path / "out").iterdir()
    }
    assert len(first_run) == 7


@pytest.mark.parametrize("heading", ["StressLevelScore", "Stress_Level"])
def test_study_fails_on_missing_column_before_writing(
    spark, csv_file, tmp_path, heading
):
    inputs = [
        csv_file(content.replace(heading, "Other")) for content in (EXPORT, ANSWERS)
    ]
    with pytest.raises(MissingColumnsError, match=heading):
        run_workplace_study(spark, *inputs, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("damaged", [0, 1], ids=["export", "answers"])
@pytest.mark.parametrize(
    "records",
    [
        ('"Layoff,3,5', '"Low,no'),
        ('Layoff,3,"5', 'Low,"no'),
        ("Layoff,3,5,2", "Low,,no"),
    ],
    ids=["open quote first", "open quote last", "surplus field"],
)
@pytest.mark.parametrize("times", [1, 2])
def test_study_fails_on_malformed_csv_and_reports_filename(
    spark, csv_file, tmp_path, damaged, records, times
):
    contents = [EXPORT, ANSWERS]
    contents[damaged] = contents[damaged].replace(
        "\n", f"\n{records[damaged]}\n", times
    )
    inputs = list(map(csv_file, contents))
    with pytest.raises(MalformedCsvError, match=Path(inputs[damaged]).name):
        run_workplace_study(spark, *inputs, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_applies_options_and_prints_test_statistics(
    spark, csv_file, tmp_path, capsys
):
    export = csv_file(EXPORT.replace("StressLevelScore", "Strain") + "retirement,7,2\n")
    io_args = [
        "--attrition",
        export,
        "--responses",
        csv_file(ANSWERS),
        "--output",
        str(tmp_path),
    ]
    options = "--cohort Retirement --cuts 7 4 --method pearson --column stress_level_score Strain"
    main(["workplace", *io_args, *options.split()])
    names, values = (
        line.split("|")[1:-1] for line in capsys.readouterr().out.split("\n")[-6:-3:2]
    )
    actual = {
        name.strip(): round(float(value), 4) for name, value in zip(names, values)
    }
    assert actual == {
        **{"members": 2, "low_low": 0, "low_high": 1, "high_low": 1, "high_high": 0},
        **{"slope": -0.5, "intercept": 5.5},
        **{
            "n": 80,
            "chi_square": 5.3333,
            "dof": 1,
            "p_value": 0.0209,
            "cramers_v": 0.2582,
        },
    }


def test_ingest_records_skipped_files_and_quarantined_lines(spark, tmp_path, caplog):
    files = {
        1: [
            '\ufeff"Stress_Level",Stress_Level',
            "3,Low",
            "",
            '"cut',
            "1,2,3",
            '"NA"',
            "-1",
        ],
        2: ["stress_level", '"cut'],
    }
    lines = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, records in files.items()
        for line_no, line in enumerate(records, 10)
    ]
    out = tmp_path / "out"
    result = uploads.survey_csv_ingest(
        spark, write_tables(tmp_path, export_lines=lines), str(out)
    )
    assert rows(result) == [(1, 11, 3, None), (1, 15, None, None), (1, 16, 0, None)]
    assert rows(spark.read.parquet(str(out / "quarantined_lines"))) == [
        (1, 13, "broken quoting", '"cut'),
        (1, 14, "surplus fields", "1,2,3"),
    ]
    skipped_df = spark.read.parquet(str(out / "skipped_files"))
    assert rows(skipped_df) == [(2, ["stress_level"], ["Stress_Level"])]
    assert "2 lines were quarantined" in caplog.text
