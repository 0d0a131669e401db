"""Make the library importable in the executors' Python workers."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from starloom.runtime.filesystem import OwnedFolder, qualified, write_bytes
from starloom.runtime.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts = WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package to the executors once per application, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        folder = OwnedFolder(spark, get_shared_folder(spark), "library")
        zip_path = qualified(spark, f"{folder.path}/{folder.name}.zip")
        write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_contexts.add(sc)
