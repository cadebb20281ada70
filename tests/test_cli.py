from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from paystrata.cli import main
from paystrata.jobs import discover_jobs
from paystrata.plans.control.notices import read_outbox
from tests.support import collect_multiset


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_accepts_job_specific_options_and_writes_output(
    spark, odd_inputs, tmp_path
):
    main(
        [
            "top_customers_by_city",
            "--data",
            odd_inputs,
            "--top",
            "2",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert set(
        collect_multiset(spark.read.parquet(str(tmp_path / "top")).select("spend_rank"))
    ) == {(1,), (2,)}


def test_announce_option_notifies_contact_on_success_and_failure(
    spark, odd_inputs, tmp_path, lake
):
    path_args = [
        "--data",
        odd_inputs,
        "--lake",
        str(Path(lake.log).parent),
        "--output",
        str(tmp_path / "rules"),
    ]
    command = [
        "fact_rule_violations",
        *path_args,
        "--announce",
        "1",
        "--announce-env",
        "trial",
    ]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert collect_multiset(
        read_outbox(spark, lake).select("recipient", "subject")
    ) == {
        ("b@mail.invalid", f" [trial]fact_rule_violations:[{status}]"): count
        for status, count in {"InProgress": 2, "Completed": 1, "Failed": 1}.items()
    }


@pytest.mark.parametrize(
    "options",
    [[], ["--data", "d", "--conf", "no-value"], ["--data", "d", "--announce", "1"]],
)
def test_rejects_incomplete_options(options):
    with pytest.raises(SystemExit, match="2"):
        main(["run_summary", *options])
