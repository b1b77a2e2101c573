"""Pipeline stage checkpoints, validated against the inputs that produced them.

Each stage is written to a staging path along with a manifest of its inputs, then renamed once
complete. An interrupted run can therefore resume in the same folder: it reuses completed stages and
rejects those built from different inputs. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.sources.files import read_files, save
from protonflow.sources.folders import Folder

# Spark's readers ignore names that start with an underscore.
_RECORD, _DRAFTS = "_stage.json", "_drafts"


class StageCheckpoints:
    """Checkpoints in ``folder``, each depending on its own inputs and on the previous stage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._previous: str | None = None

    def run(
        self, name: str, inputs: Mapping[str, str], compute: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Return the next stage's output, computing it only if no checkpoint exists.

        ``inputs`` describes every dependency other than the previous stage. ``compute`` receives a
        directory for any models it fits; the same inputs always map to the same directory.
        """
        lineage = {**inputs, "the stage before": self._previous}
        if name not in self._folder.names():
            checkpoint_id = uuid.uuid4().hex
            inputs_hash = uuid.uuid5(
                uuid.NAMESPACE_OID, json.dumps(inputs, sort_keys=True)
            ).hex
            staging_dir = f"{_DRAFTS}/{name}-{checkpoint_id}"
            save(
                compute(self._path(f"models/{name}-{inputs_hash}")),
                self._path(staging_dir),
            )
            manifest = {"identity": checkpoint_id, "made_from": lineage}
            self._folder.publish_text(
                f"{staging_dir}/{_RECORD}", json.dumps(manifest, indent=1)
            )
            self._folder.publish(staging_dir, name)

        if _RECORD not in self._folder.names(name):
            raise ValueError(f"{self._path(name)} exists, but is no saved stage")
        manifest = json.loads(self._folder.read_text(f"{name}/{_RECORD}"))
        if changed := sorted(
            {key for key, _ in lineage.items() ^ manifest["made_from"].items()}
        ):
            raise ValueError(
                f"{self._path(name)} was made before a change in {' and '.join(changed)}; "
                "choose a new output folder"
            )
        self._previous = manifest["identity"]
        return read_files(self._spark, self._path(name))

    def _path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"


def fingerprint_table(df: DataFrame) -> str:
    """Hash a table's file names, sizes and modification times without reading any data columns."""
    metadata_cols = "file_name", "file_size", "file_modification_time"
    files_df = df.select(*(f"_metadata.{name}" for name in metadata_cols)).distinct()
    n_files, digest = files_df.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64(*metadata_cols)))
    ).first()
    return f"{n_files} files, digest {digest}"
