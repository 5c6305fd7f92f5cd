"""Skip unreadable input files without suppressing other errors.

Spark's ``ignoreCorruptFiles`` does not report which files it skips. Here a file is skipped only
after Spark names it in an error, so every skip is recorded and any other error still fails the job.
"""

import re
from collections.abc import Callable, Collection
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Result = TypeVar("Result")

_READ_ERROR = re.compile(
    r"\[FAILED_READ_FILE[.\w]*\] .*? reading file (?P<path>\S+)\. .*"
)


def retry_skipping_unreadable_files(
    read_fn: Callable[[Collection[str]], Result],
) -> tuple[Result, dict[str, str]]:
    """Call ``read_fn`` with the paths to skip until it succeeds. Return (result, errors by path)."""
    skipped = {}
    while True:
        try:
            return read_fn(list(skipped)), skipped
        except Exception as error:
            match = _READ_ERROR.search(str(error))
            if not match or match["path"] in skipped:
                raise
            skipped[match["path"]] = match[0]


def exclude_files(df: DataFrame, paths: Collection[str]) -> DataFrame:
    """Filter the given paths out of a file source so that Spark does not open them."""
    for path in paths:
        df = df.filter(~F.col("_metadata.file_path").endswith(urlsplit(path).path))
    return df


def is_missing_input_error(error: BaseException) -> bool:
    """Return whether the error indicates a missing table or collector file, or an unreachable host."""
    if isinstance(error, AnalysisException):
        return error.getCondition() == "PATH_NOT_FOUND"
    return isinstance(error, FileNotFoundError | ConnectionError | TimeoutError)
