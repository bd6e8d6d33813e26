import inspect
from datetime import date, datetime

import pytest

from tests.rows import line, values, write_tables
from tillroll import cli
from tillroll.operators.forecaster import BoostingParams
from tillroll.plans import catalog, models, reports, sql, warehouse


def test_every_job_has_docstring_and_no_required_options():
    for job in cli.get_all_jobs().values():
        assert inspect.getdoc(job)
        inspect.signature(job).bind("spark", "data_dir")
        assert cli.parse_job_options(job, []) == {}
    assert set(sql.list_sql_jobs()) <= set(cli.get_all_jobs())


def test_options_are_parsed_to_declared_types():
    options = cli.parse_job_options(
        reports.custom_report, ['scope={"start": "2026-01-02", "tiers": ["plus"]}']
    )
    assert (options["scope"].start, options["scope"].tiers) == (
        date(2026, 1, 2),
        ["plus"],
    )
    assert cli.parse_job_options(
        catalog.lookup_transactions, ["basket_id=7", "transaction_id=null"]
    ) == {
        "basket_id": "7",
        "transaction_id": None,
    }
    run_time = datetime(2026, 10, 1, 1)
    assert cli.parse_job_options(
        warehouse.replay_prior_year, ["run_times=2026-10-01T01:00"]
    ) == {"run_times": run_time}
    assert cli.parse_job_options(
        warehouse.replay_prior_year, ['run_times=["2026-10-01T01:00"]']
    ) == {"run_times": [run_time]}
    grid_option = 'grid=[{"n_estimators": 5, "max_depth": 2, "learning_rate": 0.1}]'
    assert cli.parse_job_options(models.tune_forecaster, [grid_option]) == {
        "grid": [BoostingParams(5, 2, 0.1)]
    }


def test_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["top_products", "anywhere", "colour=red"])
    assert "no option 'colour'" in capsys.readouterr().err


def test_result_is_printed_or_written_to_parquet(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data",
        pos_transactions=[line(), line(product_id="P2", sales_amount=999)],
    )
    cli.main(["top_products", data_dir, "limit=1"])
    stdout = capsys.readouterr().out
    assert "name of P2" in stdout and "name of P1" not in stdout
    cli.main(["daily_sales", data_dir, "--output", str(tmp_path / "out")])
    assert values(spark.read.parquet(str(tmp_path / "out")), "sales_amount") == [1099]
