"""Types found in CSV files without a declared schema."""

import pytest

from formwatch.sources.csv import read_csv_detected, write_csv

FIELDS = {
    "long": ["7", "-7", "+9223372036854775807"],
    "double": ["7", "7.5", "-.5e-3", "1E5", "9223372036854775808"],
    "timestamp": ["2015-01-31 20:15:00", "2015-01-31T20:15", "2015-01-31 20:15:00.123456"],
    "string": ["7", " 7"],
}
MORE_TEXT = [["2015-01-31"], ["2015-02-31 20:15:00"], ["NaN"], ["1,5"], ["true"], ["7", "7.5", "x"], ["1e"], ["."], [None, ""]]


@pytest.mark.parametrize("fields,kind", [(f, k) for k, f in FIELDS.items()] + [(f, "string") for f in MORE_TEXT])
def test_types(spark, tmp_path, fields, kind):
    """The last row alone can turn a column to text; NULL and empty fields never do."""
    rows = [("a, b\n\"c\"", None), ("x", ""), *(("x", f) for f in fields)]
    path = str(tmp_path / "file")
    write_csv(spark.createDataFrame(rows, "other string, `odd.name` string").coalesce(1), path)
    loaded, columns = read_csv_detected(spark, path)
    assert [(c.name, c.filled, c.data_type) for c in columns] == [
        ("other", len(rows), "string"), ("odd.name", sum(f not in (None, "") for f in fields), kind)]
    values = [r[1] for r in loaded.collect()]
    assert sum(v not in (None, "") for v in values) == columns[1].filled
    if kind == "long":
        assert values == [None, None, 7, -7, 2**63 - 1]


def test_without_rows(spark, tmp_path):
    path = str(tmp_path / "file")
    write_csv(spark.createDataFrame([], "a long, b string").coalesce(1), path)
    assert [(c.name, c.filled, c.data_type) for c in read_csv_detected(spark, path)[1]] == [
        ("a", 0, "string"), ("b", 0, "string")]
