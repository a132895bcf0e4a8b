"""Makes the package importable in the executors' Python workers."""

import io
import threading
import uuid
import zipfile
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import SparkSession

from quayside.sources.files import Folder
from quayside.sources.scratch import shared_folder

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_ARCHIVE_NAME = "quayside-workers.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors, once per application.

    The archive is staged in the shared folder so that replacement executors can also fetch it. A package
    that was itself imported from an archive is skipped, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            folder = Folder(spark, f"{shared_folder(spark)}/code-{uuid.uuid4().hex}")
            folder.publish(_ARCHIVE_NAME, _zip_package())
            sc.addPyFile(quote(f"{folder.path}/{_ARCHIVE_NAME}", safe=":/@"))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
