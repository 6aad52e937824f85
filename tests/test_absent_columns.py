from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bonebed.fossils.inputs import clean_rows, read_table
from bonebed.sources import files
from bonebed.streaming.inbox import clean_stream

SCHEMA = "id bigint, age double, name string, seen timestamp"
SEEN_AT = datetime(2024, 3, 1, tzinfo=UTC)
ROWS = pa.table(
    {"id": [1, None], "age": [66.0, None], "name": ["a", None], "seen": [SEEN_AT, None]}
)


def write_parts(folder, *parts: pa.Table) -> str:
    folder.mkdir()
    for i, part in enumerate(parts):
        pq.write_table(part, folder / f"part-{i}.parquet")
    return str(folder)


@pytest.mark.parametrize("column", ROWS.column_names)
@pytest.mark.parametrize("lacking", range(3))
def test_detects_column_missing_from_any_part_file(spark, tmp_path, column, lacking):
    path = write_parts(
        tmp_path / "table",
        *[ROWS.drop(column) if i == lacking else ROWS for i in range(3)],
    )
    assert files.find_missing_columns(
        spark.read.schema(SCHEMA).parquet(path), path
    ) == [column]


def test_all_null_column_is_not_reported_missing(spark, tmp_path):
    path = write_parts(tmp_path / "table", ROWS, ROWS.slice(1), ROWS.slice(0, 0))
    assert (
        files.find_missing_columns(spark.read.schema(SCHEMA).parquet(path), path) == []
    )


@pytest.mark.parametrize("lacking", range(2))
def test_cleaning_raises_when_one_part_file_lacks_country_column(
    spark, small_data, tmp_path, lacking
):
    table = pq.read_table(f"{small_data}/dinos.parquet")
    write_parts(
        tmp_path / "dinos.parquet",
        *[table.drop("cc") if i == lacking else table for i in range(2)],
    )
    with pytest.raises(ValueError, match="lacks the columns cc$"):
        clean_rows(spark, str(tmp_path), only="dinos")
    with pytest.raises(ValueError, match="lacks the columns cc$"):
        clean_stream(spark, str(tmp_path))
    assert read_table(
        spark, str(tmp_path), "dinos", needs=["genus"]
    ).count() == 2 * len(table)
