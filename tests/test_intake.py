"""Tests for ingesting order files and database tables. The edge-case field values are synthetic."""

import re
import uuid
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.builders import product, table
from toteflow.schemas import PRODUCTS
from toteflow.sources.order_files import FileFormat
from toteflow.sources.tables import Warehouse


def record(fields, delimiter=","):
    return delimiter.join(
        "" if field is None else '"' + field.replace('"', '""') + '"'
        for field in fields
    )


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture(params=["whole files", "split files"])
def layout(request, configure):
    if request.param == "whole files":
        return FileFormat()
    request.getfixturevalue("sliced")
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    return FileFormat()


def make_csv_line(number, name):
    return ",".join([str(number), name, *"x" * 14, "5"])


def parse_records_sequentially(text):
    """Parse CSV text sequentially and yield (record, has 17 fields) pairs.

    A quoted multiline record is accepted if it has 17 fields, unless its first and last lines
    each have 17 fields on their own. Otherwise, the current line is parsed as a single record.
    """
    field_pattern = re.compile(r'("(?:[^"]|"")*+"(?=[,\n])|[^,\n]*)([,\n])')

    def parse_fields(text, offset=0):
        matches = [field_pattern.match(text, offset)]
        while matches[-1][2] == ",":
            matches.append(field_pattern.match(text, matches[-1].end()))
        return [match[1] for match in matches]

    offset = 0
    while offset < len(text):
        fields = parse_fields(text, offset)
        lines = ",".join(fields).split("\n")
        first_line_fields = parse_fields(lines[0] + "\n")
        last_line_fields = parse_fields(lines[-1] + "\n")
        fields = (
            fields
            if len(fields) == 17
            and not len(first_line_fields) == len(last_line_fields) == 17
            else first_line_fields
        )
        yield ",".join(fields), len(fields) == 17
        offset += len(",".join(fields)) + 1


def test_warehouse_reads_table_from_catalog(spark):
    table(spark, "products", [product(1)]).withColumn(
        "extra", lit(1)
    ).createOrReplaceTempView("master_view")
    assert Warehouse(spark, products="table:master_view")["products"].schema == PRODUCTS
    with pytest.raises(ValueError, match="produce"):
        Warehouse(spark, produce="table:master_view")
