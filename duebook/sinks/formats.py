"""Report file formats, configured for lossless write/read round trips."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from duebook.sinks.folders import Folder


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, str | bool] = field(default_factory=dict)
    read_options: Mapping[str, str | bool] = field(default_factory=dict)

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Write one file per partition. Reading the files in name order preserves the sort order of ``df``."""
        df.write.format(self.name).options(**self.write_options).save(folder.path)

    def read(self, folder: Folder, schema: StructType | str) -> DataFrame:
        return (
            folder.spark.read.format(self.name)
            .options(**self.read_options)
            .schema(schema)
            .load(folder.path)
        )


# RFC 4180 quoting, which spreadsheets expect: quotes are escaped by doubling and backslashes are literal.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
}

PARQUET = FileFormat("parquet")

CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    # Nulls are written as empty fields and empty strings as "". Spark reads both as null unless nullValue
    # is set to something else, so use a random sentinel that can't occur in the data.
    read_options={
        **_CSV_DIALECT,
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
)


def resolve_format(name: str | FileFormat) -> FileFormat:
    """Look up a supported format by name. A :class:`FileFormat` instance is returned unchanged."""
    if isinstance(name, FileFormat):
        return name
    supported = {file_format.name: file_format for file_format in (PARQUET, CSV)}
    if name not in supported:
        raise ValueError(
            f"reports are written as {' or '.join(supported)}, not as {name}"
        )
    return supported[name]
