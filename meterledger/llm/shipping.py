"""Make this package importable in the Python workers of a session."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parent.parent
# Application id -> folder of the archive that the driver serves until it exits.
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application.

    Operators with Python functions call this, so they also run where the
    package is installed on the driver only.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    folder = tempfile.TemporaryDirectory(prefix="meterledger-code-")
    archive = Path(folder.name).resolve() / "meterledger.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in PACKAGE.rglob("*.py"):
            out.write(path, path.relative_to(PACKAGE.parent))
    context.addPyFile(str(archive))
    _shipped[context.applicationId] = folder
