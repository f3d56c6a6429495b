import pytest

from reelmart.cli import JOBS, build_parser, main


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert "--output" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "option", "value"),
    [
        ("refresh_star in --cutoffs", "cutoffs", []),
        (
            "export_sales_extract in --months 2023-01 2023-02",
            "months",
            ["2023-01", "2023-02"],
        ),
        ("merge_rental_changes in --through 12", "through", 12),
        ("process_returns in --strict", "strict", True),
        ("revoke_impact in", "role", "manager"),
    ],
)
def test_options_match_job_parameters(command, option, value):
    assert getattr(build_parser().parse_args(command.split()), option) == value


def test_result_is_printed_or_written_to_output(spark, shop, target, capsys):
    assert main(["search_films", shop, "--text", "love"]) == 0
    assert "100% Love" in capsys.readouterr().out
    assert main(["sales_by_month", shop, "--output", target]) == 0
    assert spark.read.parquet(target).count() == 2


def test_rejected_write_prints_error_and_exits_nonzero(spark, shop, capsys):
    assert main(["stamp_returned_copies", shop, "--target-dir", shop]) == 1
    assert "Refusing to write" in capsys.readouterr().err
