"""Dated drops of raw files: declared datasets and the landing zone that holds them.

A drop is one folder of files delivered together and named by its ``file_date``. Each dataset
declares its format, reader options and schema; nothing is inferred, so a file that does not
fit gives NULL fields rather than a changed table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Dataset:
    """One raw dataset of a drop.

    ``file`` is a file or folder name inside the drop. For CSV, columns are bound by position
    to ``schema`` and a header line, if declared, is skipped; for JSON, fields are bound by name.
    """

    name: str
    file: str
    format: str
    schema: StructType | str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class DropZone:
    """Landing zone: ``root`` plus a layout that places a dataset of a drop.

    The default layout is one folder per drop, ``<root>/<file_date>/<file>``. Zones written by a
    partitioned writer use ``"{file}/file_date={file_date}"`` instead.
    """

    root: str
    layout: str = "{file_date}/{file}"

    def path(self, dataset: Dataset, file_date: str) -> str:
        return f"{self.root.rstrip('/')}/" + self.layout.format(
            file_date=file_date, file=dataset.file
        )

    def read(self, spark: SparkSession, dataset: Dataset, file_date: str) -> DataFrame:
        """Reads one drop of one dataset and no other drop.

        A drop that delivers no file for the dataset reads as no rows, with the declared schema.
        """
        try:
            return (
                spark.read.format(dataset.format)
                .schema(dataset.schema)
                .options(**dataset.options)
                .load(self.path(dataset, file_date))
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], dataset.schema)
