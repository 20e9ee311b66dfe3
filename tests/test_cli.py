from datetime import date, datetime

from bordereau.cli import build_parser, main
from bordereau.definitions import get_sql_definitions
from bordereau.jobs import JOBS
from tests.support import collect_sorted_rows


def parse_command_line(command_line: str):
    return build_parser(now=datetime(2026, 3, 1, 2)).parse_args(command_line.split())


def test_every_sql_definition_has_a_registered_job():
    assert set(get_sql_definitions()) <= set(JOBS)


def test_default_report_dates_are_relative_to_current_time():
    assert parse_command_line("experience_report in").as_of == date(2026, 2, 28)
    assert parse_command_line("month_end_close in").run_at == datetime(2026, 3, 1, 2)
    assert parse_command_line("refresh_report_periods in").first_run == date(
        2026, 2, 28
    )
    assert parse_command_line("report_restatements in").reported_on == date(2026, 1, 10)
    assert parse_command_line("cat_exposure_movement in").opening_date == date(
        2025, 12, 31
    )


def test_options_are_parsed_to_job_parameter_types():
    options = parse_command_line(
        "reconcile_policy_billing in --run-at 2025-01-02T03:00 --exceptions A B"
    )
    assert (options.run_at, options.exceptions, options.settling_minutes) == (
        datetime(2025, 1, 2, 3),
        ["A", "B"],
        30,
    )
    assert parse_command_line(
        "ingest_policy_documents in --load-cuts 2024-05-06"
    ).load_cuts == [date(2024, 5, 6)]
    assert (
        parse_command_line("pending_signatures in --with-contacts").with_contacts
        is True
    )


def test_job_result_is_written_to_the_output_folder(spark, book, target):
    expired_policy = {
        "policy_number": "AVPA000000001",
        "policy_status": "Expired",
        "bind_date": "2024-01-01",
    }
    source = book(policy_current=[expired_policy | {"expiration_date": "2025-01-01"}])
    main(
        [
            "lapsed_policies",
            source,
            "--as-of",
            "2025-01-31",
            "--output",
            target,
            "--format",
            "csv",
        ]
    )
    assert collect_sorted_rows(spark.read.csv(target, header=True), "days_lapsed") == [
        ("30",)
    ]
