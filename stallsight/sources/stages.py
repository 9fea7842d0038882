"""Stage-level caching that lets a multi-stage job resume without reusing results from different inputs."""

import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from stallsight.sources import files
from stallsight.sources.sinks import current_version_path, output_exists


class StageCache:
    """Tags each stage's output with a fingerprint of the input files, stage settings and upstream stages."""

    def __init__(self, spark: SparkSession, out: str, inputs: Sequence[str]):
        self._spark, self._out = spark, out
        input_files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(list(inputs))
        )
        self._lineage = [
            input_files_df.agg(
                bit_xor(xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        ]

    def run(
        self, output_name: str, stage_fn: Callable[[], object], **settings: object
    ) -> None:
        """Run ``stage_fn`` unless its output is cached for these inputs and settings. It must write ``output_name`` last."""
        path = f"{self._out}/{output_name}"
        self._lineage.append(settings)
        marker_file = (
            "_made_from_"
            + hashlib.sha256(
                json.dumps(self._lineage, sort_keys=True).encode()
            ).hexdigest()
        )
        if not output_exists(self._spark, path) or marker_file not in files.list_names(
            self._spark, self._version(path)
        ):
            stage_fn()
            files.write_bytes(self._spark, f"{self._version(path)}/{marker_file}", b"")
        self._lineage.append(self._version(path))

    def _version(self, path: str) -> str:
        return current_version_path(self._spark, path)
