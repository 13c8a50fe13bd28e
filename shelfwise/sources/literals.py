"""Python-literal catalogue dumps -> strict JSON lines.

The dump holds one Python dict literal per line (single quotes, ``u''``
prefixes, ``\\x``/``\\u`` escapes, ``None``/``True``/``False``, tuples).  No
Spark reader understands that syntax, so each line goes through
``ast.literal_eval`` in an Arrow UDF; nothing is ever
evaluated.  Gzip dumps are not splittable, so callers should repartition
the lines before converting.
"""

from __future__ import annotations

import ast
import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's task code by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_LITERAL = "not_literal"
NOT_DICT = "not_dict"

#: Lines that are Python objects at the same time.
LINES_AT_ONCE = 500

_RESULT = T.StructType([T.StructField("json", T.StringType()),
                        T.StructField("reason", T.StringType())])


def _is_unicode(text: str) -> bool:
    try:
        text.encode()
    except UnicodeEncodeError:
        return False
    return True


def literal_to_json(line: str | None) -> tuple[str | None, str | None]:
    """(json, None) for a safe dict literal, else (None, reason)."""
    if line is None:
        return None, NOT_LITERAL
    try:
        value = ast.literal_eval(line)
    except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
        return None, NOT_LITERAL
    if not isinstance(value, dict):
        return None, NOT_DICT
    try:
        text = json.dumps(value, ensure_ascii=False, allow_nan=False)
        # older dumps write a character as two surrogates, which only an escape can hold
        return (text if _is_unicode(text) else json.dumps(value, allow_nan=False)), None
    except (TypeError, ValueError, RecursionError):
        return None, NOT_LITERAL


def _convert(lines: pa.Array) -> pa.Array:
    """``(json, reason)`` of each line, a few lines at a time so that memory holds few of them as Python objects."""
    chunks = []
    for start in range(0, len(lines), LINES_AT_ONCE):
        found = [literal_to_json(line) for line in lines.slice(start, LINES_AT_ONCE).to_pylist()]
        chunks.append(pa.StructArray.from_arrays(
            [pa.array([pair[part] for pair in found], pa.string()) for part in (0, 1)], _RESULT.names))
    return pa.concat_arrays(chunks) if chunks else pa.array([], pa.struct([(name, pa.string()) for name in _RESULT.names]))


def convert_dump_lines(raw: DataFrame) -> DataFrame:
    """Adds ``json`` (strict JSON text or null) and ``reason`` (why dropped)."""
    # so marked, it runs once a line and not again for each filter on its result
    convert = F.arrow_udf(_convert, _RESULT).asNondeterministic()
    converted = raw.withColumn("_conv", convert("value"))
    return converted.select(*[c for c in raw.columns], F.col("_conv.json").alias("json"),
                            F.col("_conv.reason").alias("reason"))


def normalize_dump(raw: DataFrame) -> DataFrame:
    """(file, line_no, dumped_at, json) for every line that is a safe dict literal."""
    return (convert_dump_lines(raw).where(F.col("json").isNotNull())
            .select("file", "line_no", "dumped_at", "json"))


def dump_rejects(raw: DataFrame) -> DataFrame:
    """(file, line_no, reason) for the lines the converter drops."""
    return (convert_dump_lines(raw).where(F.col("json").isNull())
            .select("file", "line_no", "reason"))
