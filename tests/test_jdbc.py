"""Table transfer over JDBC, with stand-ins for Spark's reader and writer."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from tallyframe.sources import jdbc

URL = "jdbc:none"


class Reader:
    """Answers ``spark.read.jdbc`` with set bounds and notes each call."""

    def __init__(self, bounds=(3, 90), schema="b long, A string"):
        self.bounds, self.schema, self.calls = bounds, schema, []

    def jdbc(self, url, table, **options):
        self.calls.append((table, options))
        return SimpleNamespace(first=lambda: self.bounds, schema=StructType.fromDDL(self.schema))


def test_read_is_split_over_the_whole_key_range():
    reader = Reader()
    jdbc.read_table_parallel(SimpleNamespace(read=reader), URL, "staff", "id", 6, {"user": "me"})
    (bounds, _), (table, options) = reader.calls
    assert "MIN(id)" in bounds and "MAX(id)" in bounds and "FROM staff" in bounds
    assert table == "staff"
    assert options == {"column": "id", "lowerBound": 3, "upperBound": 91, "numPartitions": 6,
                       "properties": {"user": "me"}}


def test_empty_table_is_read_without_ranges():
    reader = Reader(bounds=(None, None))
    jdbc.read_table_parallel(SimpleNamespace(read=reader), URL, "staff", "id", 6)
    assert reader.calls[-1] == ("staff", {"properties": {}})


class Frame:
    """The parts of a DataFrame that an append uses."""

    def __init__(self, reader):
        self.sparkSession, self.columns, self.notes = SimpleNamespace(read=reader), ["a", "B", "extra"], {}
        self.write = self

    def select(self, *columns):
        self.notes["columns"] = columns
        return self

    def repartition(self, count):
        self.notes["tasks"] = count
        return self

    def option(self, name, value):
        self.notes[name] = value
        return self

    def jdbc(self, url, table, mode, properties):
        self.notes["written"] = (url, table, mode)


def test_append_only_inserts_in_the_order_of_the_target():
    frame = Frame(Reader())
    jdbc.append_rows(frame, URL, "staff", 4)
    assert frame.notes == {"columns": ("B", "a"), "tasks": 4, "numPartitions": 4, "written": (URL, "staff", "append")}


def test_append_to_a_missing_table_writes_nothing():
    class Missing:
        def jdbc(self, *args, **options):
            raise LookupError("no such table")

    frame = Frame(Missing())
    with pytest.raises(LookupError):
        jdbc.append_rows(frame, URL, "staff", 4)
    assert not frame.notes
