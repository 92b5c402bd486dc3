"""The few helpers that run in Python on executors.

Everything else runs as built-in Spark expressions. Two need Python's ``unicodedata``
(NFC normalization) and ``json`` (telling several whole documents from trailing garbage),
and run only on small, pre-reduced inputs: distinct text pairs, and song files whose first
JSON value is followed by more text. The others list folders and open files: millions of
small ones, which would each cost Spark's readers a place in the driver's memory, and event
files whose names start with ``_`` or ``.``, which those readers pass over.

The module is shipped to executors by value, so workers need no installed copy of
the package to run them.
"""

from __future__ import annotations

import io
import itertools
import json
import sys
import unicodedata
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON_SPACE = " \t\n\r"


def loose_text(value: str | None) -> str | None:
    """Lower case, trailing U+0020 removed, then Unicode NFC."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.lower().rstrip(" "))


def _reject_constant(name: str):
    raise ValueError(f"not strict JSON: {name}")


def _reject_duplicate_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise ValueError("duplicate key")
    return dict(pairs)


def document_reason(body: str) -> str:
    """Why a text is not exactly one strict JSON object.

    ``multiple_documents`` for two or more complete values separated by white
    space, ``not_an_object`` for one value of another kind, otherwise ``malformed``.
    """
    decoder = json.JSONDecoder(parse_constant=_reject_constant, object_pairs_hook=_reject_duplicate_keys)
    i, n, values, first = 0, len(body), 0, None
    while i < n and body[i] in _JSON_SPACE:
        i += 1
    while i < n:
        try:
            value, end = decoder.raw_decode(body, i)
        except ValueError:
            return "malformed"
        if values == 0:
            first = value
        values += 1
        j = end
        while j < n and body[j] in _JSON_SPACE:
            j += 1
        if j < n and j == end:
            return "malformed"
        i = j
    if values >= 2:
        return "multiple_documents"
    if values == 1 and not isinstance(first, dict):
        return "not_an_object"
    return "malformed"


@F.pandas_udf(T.StringType())
def near_key(texts: pd.Series) -> pd.Series:
    """``loose_text`` of each value."""
    return texts.map(loose_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def document_reason_udf(bodies: pd.Series) -> pd.Series:
    """``document_reason`` of each body."""
    return bodies.map(document_reason, na_action="ignore")


LINES_PER_BATCH = 10_000


def _system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a Hadoop path, and the path's name there."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    scheme, rest = path.split("://", 1)
    return pyarrow.fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{quote(rest)}")


def _open(path: str):
    """A byte stream of the file at a Hadoop path."""
    system, name = _system(path)
    return system.open_input_stream(name)


def folder_content(recursive: bool):
    """A function that gives ``(path, is_folder)`` for what is in the folders in ``path``, or ``recursive`` below them."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            system, name = _system(path)
            name = name.rstrip("/")
            found = system.get_file_info(pyarrow.fs.FileSelector(name, recursive=recursive))
            for at in range(0, len(found), LINES_PER_BATCH):
                some = found[at : at + LINES_PER_BATCH]
                folders = [f.type == pyarrow.fs.FileType.Directory for f in some]
                yield pd.DataFrame({"path": [path + f.path[len(name) :] for f in some], "is_folder": folders})

    return listed


def file_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(path, line)`` for every line of the files in ``path``, in order."""
    for path in (p for batch in batches for p in batch["path"]):
        with _open(path) as raw, io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="\n") as text:
            while lines := list(itertools.islice(text, LINES_PER_BATCH)):
                yield pd.DataFrame({"path": path, "line": [line.removesuffix("\n") for line in lines]})


BYTES_PER_BATCH = 1 << 22


def file_bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(path, value)`` with the whole content, in bytes, of every file in ``path``."""
    paths, bodies, size = [], [], 0
    for path in (p for batch in batches for p in batch["path"]):
        with _open(path) as raw:
            bodies.append(raw.read())
        paths.append(path)
        size += len(bodies[-1])
        if size >= BYTES_PER_BATCH or len(paths) >= LINES_PER_BATCH:
            yield pd.DataFrame({"path": paths, "value": bodies})
            paths, bodies, size = [], [], 0
    if paths:
        yield pd.DataFrame({"path": paths, "value": bodies})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
