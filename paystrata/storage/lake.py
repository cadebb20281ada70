"""Data lake paths for job output."""

import uuid
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from paystrata.settings import get_shared_folder


@dataclass(frozen=True)
class Lake:
    """Root path of each lake layer. Layers can be in separate containers or buckets."""

    landing: str
    bronze: str
    silver: str
    gold: str
    log: str
    metadata: str
    scratch: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        return cls(
            **{layer.name: f"{root.rstrip('/')}/{layer.name}" for layer in fields(cls)}
        )


def open_lake(spark: SparkSession, lake: Lake | str | None = None) -> Lake:
    """Resolve a job's ``lake`` argument.

    Passing the lake of an earlier run resumes the job from its checkpoints. If omitted, the job starts
    from scratch in a new folder under the cluster's shared folder.
    """
    if isinstance(lake, Lake):
        return lake
    return Lake.under(
        lake or f"{get_shared_folder(spark)}/paystrata-{uuid.uuid4().hex}"
    )
