"""Tests for the CLI and settings validation."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from nightaudit.cli import main
from nightaudit.settings import IngestSettings, SettingsError
from tests.support.samples import make_document, make_raw_record

FOLDERS = {
    "inventory_folder": "rooms",
    "reservations_folder": "feed",
    "store_folder": "store",
}


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("{", "cannot read"),
        ("[]", "JSON object"),
        (
            json.dumps({"store_folder": "store"}),
            "missing settings: inventory_folder, reservations",
        ),
        (json.dumps(FOLDERS | {"seperator": ";"}), "unknown settings: seperator"),
        (json.dumps(FOLDERS | {"column_separator": ""}), "non-empty text"),
        (json.dumps(FOLDERS | {"store_folder": None}), "non-empty text"),
        (json.dumps(FOLDERS | {"column_separator": '"'}), "double quote"),
        (json.dumps(FOLDERS | {"row_separator": ","}), "cannot contain row_separator"),
        (json.dumps(FOLDERS | {"store_folder": "feed/"}), "different folders"),
    ],
)
def test_rejects_invalid_settings(tmp_path, text, complaint):
    (tmp_path / "settings.json").write_text(text)
    with pytest.raises(SettingsError, match=complaint):
        IngestSettings.from_file(tmp_path / "settings.json")


def test_cli_end_to_end(spark, tmp_path, capsys):
    for folder, name, content in [
        ("rooms", "a.csv", "hotel_id,room_type_id,quantity\n1,DBL,4\n"),
        ("feed", "a.json", make_document(make_raw_record())),
    ]:
        (tmp_path / folder).mkdir()
        (tmp_path / folder / name).write_text(content)
    folders = {key: str(tmp_path / name) for key, name in FOLDERS.items()}
    (tmp_path / "settings.json").write_text(json.dumps(folders))
    settings_arg = f"--settings={tmp_path}/settings.json"
    data_arg = f"--data={tmp_path}/store"

    main(["run-once", settings_arg])
    assert capsys.readouterr().out.count("success") == 2

    report_args = [
        "report",
        data_arg,
        "--hotel-id=1",
        "--from-date=2026-05-01",
        "--to-date=2026-05-02",
    ]
    main(
        [
            *report_args,
            "--exclude-dates=2026-05-02,2026-05-09",
            f"--export-folder={tmp_path}",
        ]
    )
    with open(capsys.readouterr().out.strip()) as file:
        assert file.read().splitlines()[1:] == ["1,2026-05-01,100.0,100.0,100.0"]
    with pytest.raises(SystemExit):
        main([*report_args, "--export-type=PDF"])
    assert "bad export_type: 'PDF'" in capsys.readouterr().err

    statement = (
        "select sum(total_net_revenue) from view_kpi join inventory using (hotel_id)"
    )
    main(["sql", data_arg, statement])
    assert "300.00" in capsys.readouterr().out

    main(
        [
            "query",
            "top_revenue_nights",
            data_arg,
            "--count=2",
            f"--output={tmp_path}/top",
        ]
    )
    assert pq.read_table(tmp_path / "top").num_rows == 2
    main(["query", "version_history", data_arg, f"--output={tmp_path}/history"])
    assert pq.read_table(tmp_path / "history").num_rows == 1

    main(["maintain", settings_arg, "refresh-current"])
    assert (tmp_path / "store" / "current_reservations").is_dir()
