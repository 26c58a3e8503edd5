"""Readers that take names and types from the files."""

from larkspur.sources.inferred import read_csv_with_header, read_json_lines


def test_csv_types_hold_for_all_files(spark, tmp_path):
    # The second file has the only word and the only decimal number; one column is empty in both.
    (tmp_path / "a.csv").write_text("host,at,load,speed,gone\n7,2016-06-01T00:00:00.000001Z,1,5,\n7,,2,,\n")
    (tmp_path / "b.csv").write_text("host,at,load,speed,gone\nm1,2016-06-01T02:00:00+02:00,1.5,-3e2,\n")
    found = read_csv_with_header(spark, str(tmp_path), "at")
    assert found.dtypes == [("host", "string"), ("at", "timestamp"), ("load", "double"), ("speed", "double"), ("gone", "double")]
    seconds = found.selectExpr("host", "unix_micros(at)", "load", "speed", "gone").collect()
    start = 1464739200 * 10**6
    assert sorted(map(tuple, seconds), key=str) == sorted(
        [("7", start + 1, 1.0, 5.0, None), ("7", None, 2.0, None, None), ("m1", start, 1.5, -300.0, None)], key=str
    )


def test_json_types_come_from_the_data(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"track_id": 1, "t": "2017-01-02T03:04:05.123456Z", "x": 1.0, "y": 2}\n')
    (tmp_path / "b.json").write_text('{"track_id": 2, "t": null, "x": 3.0, "y": 0.5}\n{"track_id": 2}\n')
    found = read_json_lines(spark, str(tmp_path), "t")
    assert dict(found.dtypes) == {"t": "timestamp", "track_id": "bigint", "x": "double", "y": "double"}
    assert found.count() == 3 and found.where("unix_micros(t) = 1483326245123456").count() == 1
    assert "missing" in read_json_lines(spark, str(tmp_path), "missing").columns
