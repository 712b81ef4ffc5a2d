"""Write equity curves as result files in the format that the experiment comparison reads."""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    ifnull,
    lit,
    sort_array,
    struct,
)

from tickloom.filesystem import Folder
from tickloom.operators.run_results import DATE_COLUMN, PREFERRED_SUFFIX, VALUE_COLUMN
from tickloom.session import register_module_by_value

register_module_by_value(__name__)


def write_result_files(curves_df: DataFrame, root: str, folder: Column) -> None:
    """Write one result file of dates and account values per `folder`, ordered by `step`.

    Spark's writers cannot set file names, so tasks write through Arrow, which supports mounted
    folders, HDFS, S3, Google Cloud Storage and Azure. Each file is fully written before it replaces
    any existing one, so task retries and job reruns are idempotent.
    """
    fields = (
        ifnull(col(c).cast("string"), lit("")) for c in (DATE_COLUMN, VALUE_COLUMN)
    )
    lines = sort_array(
        collect_list(struct("step", concat_ws(",", *fields).alias("line")))
    )
    content = concat_ws(
        "\n", lit(f"{DATE_COLUMN},{VALUE_COLUMN}"), lines["line"], lit("")
    )
    files_df = curves_df.groupBy(folder.cast("string").alias("folder")).agg(
        content.alias("content")
    )
    root_uri = quote(Folder(curves_df.sparkSession, root).location(), safe="/:@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri.replace("s3a://", "s3://", 1))
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{base_path}/{row['folder']}{PREFERRED_SUFFIX}"
                temp_path = f"{path}.{uuid.uuid4().hex}.draft"
                fs.create_dir(path.rpartition("/")[0])
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(row["content"].encode())
                fs.move(temp_path, path)
            yield batch.select(["folder"])

    files_df.mapInArrow(write_partition, "folder string").write.format("noop").mode(
        "append"
    ).save()
