"""Loading files from storage: whole files or nothing, lines ended by line feeds alone."""

import json

from citydesk.plans.extract_folder import load_extract_folder
from citydesk.schema import RAW_COLUMNS


def _line(key, **fields):
    return json.dumps({"unique_key": key, "created_date": f"2026-01-0{key}", **fields}, ensure_ascii=False)


# Made-up extract files; the bad ones are damaged on purpose.
FILES = {
    "a+1 %.ndjson": [_line("1", latitude="40.5", longitude="-73.9"), "", _line("1"), " \t", _line("2", closed_date="é x\r\u0085")],
    "copy.ndjson": [_line("1"), _line("2")],
    "cut.ndjson": [_line("3")] * 400 + ['{"unique_key": "4'],
    "trailing.ndjson": [_line("5") + " x"],
    "number.ndjson": [_line("5"), '{"unique_key": 5}'],
    "return.ndjson": [_line("5") + "\r" + _line("6")],
    "blank.ndjson": ["", "  "],
}


def test_folder_load(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    for name, lines in FILES.items():
        (folder / name).write_bytes("".join(line + "\n" for line in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # files are read in several splits
    try:
        report = load_extract_folder(spark, str(folder), str(tmp_path / "layers"))
        got = {r.file_name: tuple(r)[1:] for r in report.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    none = (False, 0, 0, None, None, 0, 0)
    assert got == {
        "a+1 %.ndjson": (True, 3, 2, "2026-01-01", "2026-01-02", 2, 2),
        "copy.ndjson": (True, 2, 2, "2026-01-01", "2026-01-02", 2, 2),
        "blank.ndjson": (True, *none[1:]),
        **dict.fromkeys(("cut.ndjson", "trailing.ndjson", "number.ndjson", "return.ndjson"), none),
    }
    table = spark.newSession().table("raw.request_extract")
    assert table.columns == RAW_COLUMNS
    assert sorted(r.unique_key for r in table.collect()) == ["1", "1", "1", "2", "2"]
    assert table.where("closed_date IS NOT NULL").first().closed_date == "é x\r\u0085"
    spark.sql("DROP TABLE raw.request_extract")
