"""Distribution of this package to executors, so Python workers can import it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallyhall.plans.scratch import new_scratch_path
from tallyhall.sources.files import Location

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package as a zip on shared storage, so executors can import it without having it installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_location = Location(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
    zip_location.write_bytes(buffer.getvalue())
    zip_location.remove_on_exit()
    context.addPyFile(str(zip_location))
    _shipped_contexts.add(context)
