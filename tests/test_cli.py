import pytest

from doorstep import cli
from doorstep.plans import get_sql_definition
from doorstep.sources.tables import read_table
from tests.support import assert_matches_sql


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert "courier_time_trend" in cli.QUERIES and "save_model" not in cli.QUERIES
    assert all(f"  {name}\n      " in stdout for name in cli.QUERIES)


def test_run_as_of_date_defaults_to_today_and_can_be_overridden(
    spark, tiny_dir, tmp_path
):
    command = [
        "run",
        "slowest_customer_areas",
        "--input",
        tiny_dir,
        "--output",
        str(tmp_path),
    ]
    report_path = str(tmp_path / "slowest_customer_areas")
    cli.main(command)
    assert spark.read.parquet(report_path).isEmpty()
    cli.main([*command, "--as-of", "2025-06-25"])
    assert_matches_sql(
        spark.read.parquet(report_path),
        tiny_dir,
        get_sql_definition("slowest_customer_areas"),
    )


def test_train_with_parameter_overrides_then_score_batch_and_stream(
    spark, tiny_dir, tmp_path, capsys
):
    (tmp_path / "settings.yml").write_text("lasso_regression:\n  alpha: 1000\n")
    train_args = [
        "train",
        "--input",
        tiny_dir,
        "--output",
        f"{tmp_path}/run",
        "--last",
        "train",
    ]
    train_args += [
        "--models",
        "lasso_regression",
        "--parameters",
        f"{tmp_path}/settings.yml",
    ]
    cli.main(train_args)
    cli.main(train_args)
    assert capsys.readouterr().out == "fitted: lasso_regression\nfitted: nothing\n"

    model_args = ["--model", f"{tmp_path}/run/models/lasso_regression"]
    read_table(spark, tiny_dir, "eta_requests").write.parquet(
        f"{tmp_path}/feeds/eta_requests"
    )
    cli.main(
        ["score", "--input", tiny_dir, *model_args, "--output", f"{tmp_path}/batch"]
    )
    stream_args = ["stream", "scoring", "--feeds", f"{tmp_path}/feeds"]
    cli.main([*stream_args, *model_args, "--output", f"{tmp_path}/live"])
    for output_dir in ("batch", "live"):
        responses_df = spark.read.parquet(f"{tmp_path}/{output_dir}/responses")
        assert responses_df.count() == 300
        assert responses_df.select("y_pred").dropna().distinct().count() == 1


@pytest.mark.parametrize(
    "command",
    [
        ["run", "no_such_report", "--input", "tables"],
        ["train", "--output", "run", "--parameters", "no-such-file.yml"],
        ["stream", "courier-trend", "--feeds", "feeds", "--output", "trend"],
    ],
)
def test_exits_on_invalid_or_missing_arguments(command):
    with pytest.raises(SystemExit):
        cli.main(command)
