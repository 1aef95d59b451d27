import pytest

from fallow import Campaign, open_snapshot
from fallow.cli import main
from fallow.jobs import all_jobs
from fallow.jobs.selection import eligible_patrons
from fallow.sources.schemas import ACCOUNTS, HOLDS, LOANS
from tests.support.tables import (
    settings,
    collect_unique_tuples,
    utc,
    write_snapshot,
    write_table,
)


@pytest.fixture(autouse=True)
def keep_the_time_zone(spark):
    time_zone_key = "spark.sql.session.timeZone"
    with settings(spark, {time_zone_key: spark.conf.get(time_zone_key)}):
        yield


def test_passes_options_to_job(spark, sample, output):
    options = [
        "--as-of",
        "2022-01-01",
        "--default-years",
        "3",
        "--overrides",
        "O'VELM=9",
        "--save",
        output,
    ]
    main(["eligible_patrons", sample, *options])
    campaign = Campaign(
        as_of=utc("2022-01-01"), default_years=3, overrides={"O'VELM": 9}
    )
    assert collect_unique_tuples(spark.read.parquet(output)) == collect_unique_tuples(
        eligible_patrons(spark, sample, campaign)
    )


def test_reads_account_list_from_csv(spark, tmp_path, output):
    accounts = [{"id": user, "profile": 10} for user in (1, 5, 6)]
    source = write_snapshot(tmp_path / "in", {ACCOUNTS: accounts})
    requests_path = tmp_path / "requests.csv"
    result_dir = f"{tmp_path}/result"
    requests_path.write_text("user_id,heir_id\n5,6\n9,\n")
    common_args = [source, "--as-of", "2024-01-01", "--save"]

    main(["dry_run", *common_args, f"{result_dir}/dry", "--ids", str(requests_path)])
    assert collect_unique_tuples(spark.read.parquet(f"{result_dir}/dry")) == {
        (5, "purged"),
        (9, "missing"),
    }
    options = ["--requests", str(requests_path), "--output", output]
    options += ["--column-defaults", '{"standing": 4}']
    main(["erase_named_accounts", *common_args, f"{result_dir}/real", *options])
    outcomes = collect_unique_tuples(spark.read.parquet(f"{result_dir}/real"))
    assert outcomes == {(5, 6, "purged", 0), (9, 1, "missing", 0)}
    standings_df = (
        open_snapshot(spark, output)[ACCOUNTS].select("id", "standing").dropna()
    )
    assert collect_unique_tuples(standings_df) == {(5, 4)}


def test_streaming_job_processes_backlog_and_prints_result(tmp_path, output, capsys):
    for table in (LOANS, HOLDS):
        write_table(
            f"{tmp_path}/inbox/{table}/first.parquet", table, [{"id": 1, "usr": 4711}]
        )
    main(["track_last_activity", "--inbox", f"{tmp_path}/inbox", "--output", output])
    assert "|4711|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_missing_source_table_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="table container_user_bucket is missing"):
        main(["bucket_members", str(tmp_path), "--bucket-id", "5"])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert all_jobs().keys() <= set(capsys.readouterr().out.split())
