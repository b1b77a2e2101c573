import json

import pytest

from protonflow.cli import find_jobs, main
from tests.builders import event, write_tables
from tests.compare import collect_sorted_rows


def test_compare_rates_runs_with_settings_file(spark, tmp_path, capsys):
    write_tables(tmp_path, ntuple_events=[event(1, 11), event(2, 11)])
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"cuts": "symmetric", "time_range": {"first": 10, "last": 11}})
    )
    arguments = [
        "compare_rates",
        str(tmp_path / "ntuple_events.parquet"),
        f"--settings={settings_path}",
    ]
    main([*arguments, f"--output={tmp_path / 'out'}", "--option", "output_format=csv"])
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    assert csv_path.read_text().split() == [
        "timestamp,n_all,n_cut1",
        "10,0,0",
        "11,2,2",
    ]
    assert "n_cut1" in capsys.readouterr().out


def test_save_option_writes_result_to_parquet(spark, tmp_path):
    data_dir = write_tables(tmp_path, ntuple_events=[event(n) for n in range(5)])
    main(
        [
            "preview_events",
            data_dir,
            "--option",
            "n_rows=2",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")).select("event_id")
    ) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job", "data"], "invalid choice"),
        (
            ["hit_maps", "data", "--option", "seed=1"],
            "unexpected keyword argument 'seed'",
        ),
        (["cut_flow", "data", "--settings", "absent.json"], "absent.json"),
    ],
)
def test_reports_invalid_arguments_before_spark_starts(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


def test_invalid_paths_and_schemas_exit_with_error_message(spark, empty_data, capsys):
    cases = {
        "does not exist": ["cut_flow", f"{empty_data}/absent"],
        "exists already": ["cut_flow", empty_data, "--save", empty_data],
        "event_info_ is missing": [
            "compare_rates",
            f"{empty_data}/simulated_events.parquet",
        ],
    }
    for expected_error, arguments in cases.items():
        with pytest.raises(SystemExit, match="1"):
            main(arguments)
        assert expected_error in capsys.readouterr().err


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in find_jobs())
