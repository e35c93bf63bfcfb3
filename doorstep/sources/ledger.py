"""Track the completion status and lineage of outputs.

Each output directory contains a small lineage file that is invalidated before any data changes and
populated after the last file is written. A partial output therefore never appears complete, even
if it was overwriting a complete one.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from doorstep.sources import files

_LINEAGE_FILE = "_MADE_FROM.json"


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Fingerprint a table's files by path, size and modification time, without reading any data."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    ((count, digest),) = listing.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).collect()
    return f"{count} files, digest {digest}"


def read_lineage(spark: SparkSession, folder: str) -> Any:
    """Return the lineage of the output in ``folder``, or ``None`` if it is missing or incomplete."""
    path = files.join(folder, _LINEAGE_FILE)
    try:
        return files.read_json(spark, path) if files.exists(spark, path) else None
    except (json.JSONDecodeError, Py4JJavaError):
        # The lineage file is truncated. Checksummed file systems raise before JSON parsing does.
        return None


def is_up_to_date(spark: SparkSession, folder: str, ingredients: Any) -> bool:
    """Return whether ``folder`` has a complete output whose lineage equals ``ingredients``."""
    return read_lineage(spark, folder) == json.loads(json.dumps(ingredients))


@contextmanager
def making(spark: SparkSession, folder: str, ingredients: Any) -> Iterator[None]:
    """Invalidate an output's lineage on entry and record ``ingredients`` if the block succeeds."""
    path = files.join(folder, _LINEAGE_FILE)
    files.write_json(spark, path, None)
    yield
    files.write_json(spark, path, ingredients)
