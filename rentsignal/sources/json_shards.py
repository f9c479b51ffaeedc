"""Column-major JSON listing files to typed rows.

Each file body is one object ``{column: {row_key: value}}``. A task reads a body
once and emits a row per row key, so cost grows with the file's size and no
shuffle or pivot is needed. Values stay text until Spark casts them. A file is
the unit of parallelism: many files spread over many tasks.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rows import parse_time

TEXT_COLUMNS = ("building_id", "created", "description", "display_address",
                "manager_id", "street_address")
ARRAY_COLUMNS = ("features", "photos")
BODY_COLUMNS = ("listing_id", "bathrooms", "bedrooms", "building_id", "created", "description",
                "display_address", "features", "latitude", "longitude", "manager_id", "photos",
                "price", "street_address")
PARSED_COLUMNS = BODY_COLUMNS + ("file_name",)
ROWS_PER_BATCH = 5_000


def _text(value) -> str | None:
    """A JSON value as text; numbers as they were written."""
    if value is None:
        return None
    if not isinstance(value, str):
        value = json.dumps(value)
    return value.encode("utf-8", "replace").decode()  # half of an escaped surrogate pair is no character


def _reject(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _parsed_rows(batches):
    """(file_name, row_key, broken, columns) for every listing, and one broken row per invalid body."""
    kinds = [pa.list_(pa.string()) if c in ARRAY_COLUMNS else pa.string() for c in BODY_COLUMNS]
    for batch in batches:
        for name, body in zip(*batch.columns):  # a batch holds many files: only one at a time is taken out of it
            name, body = name.as_py(), body.as_py()
            try:
                columns = json.loads(body or "", parse_float=str, parse_int=str, parse_constant=_reject)
            except (ValueError, RecursionError):
                nothing = [pa.array([None], kind) for kind in kinds]
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([None], pa.string()), pa.array([True]), *nothing],
                                                 names=["file_name", "row_key", "broken", *BODY_COLUMNS])
                continue
            held = {c: v for c, v in columns.items() if isinstance(v, dict)} if isinstance(columns, dict) else {}
            keys = list(held.get("listing_id", {}))
            for start in range(0, len(keys), ROWS_PER_BATCH):
                some = keys[start:start + ROWS_PER_BATCH]
                arrays = [pa.array([name] * len(some)), pa.array([_text(k) for k in some]), pa.array([False] * len(some))]
                for column, kind in zip(BODY_COLUMNS, kinds):
                    values = [held.get(column, {}).get(k) for k in some]
                    if column in ARRAY_COLUMNS:
                        values = [[_text(x) for x in v] if isinstance(v, list) else None for v in values]
                    else:
                        values = [_text(v) for v in values]
                    arrays.append(pa.array(values, kind))
                yield pa.RecordBatch.from_arrays(arrays, names=["file_name", "row_key", "broken", *BODY_COLUMNS])


def parse_files(files: DataFrame) -> DataFrame:
    """Every listing of every file as text, and a row marked ``broken`` for a body that is not valid JSON."""
    columns = ", ".join(f"{c} {'array<string>' if c in ARRAY_COLUMNS else 'string'}" for c in BODY_COLUMNS)
    return files.select("file_name", "body").mapInArrow(_parsed_rows, f"file_name string, row_key string, broken boolean, {columns}")


def quarantined_files(files: DataFrame) -> DataFrame:
    """Names of files whose body is not valid JSON."""
    return parse_files(files).where("broken").select("file_name")


def exploded_rows(files: DataFrame) -> DataFrame:
    """Every (file, row key) with a listing id, typed, before duplicate resolution."""
    def whole(name: str, kind: str):
        return F.coalesce(F.col(name).try_cast(kind), F.col(name).try_cast("double").try_cast(kind)).alias(name)

    typed = {name: whole(name, kind) for name, kind in (("listing_id", "bigint"), ("bedrooms", "int"))}
    typed |= {name: F.col(name).try_cast("double").alias(name) for name in ("bathrooms", "latitude", "longitude", "price")}
    typed["created"] = parse_time(F.col("created")).alias("created")
    rows = parse_files(files).where("not broken").select(
        "file_name", F.col("row_key").try_cast("decimal(38,0)").alias("row_key_num"),
        *[typed.get(c, F.col(c)) for c in BODY_COLUMNS])
    return rows.where(F.col("listing_id").isNotNull())


def keep_first_delivery(rows: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One row per listing_id: smallest file_name, then smallest numeric row key.

    The rule depends only on the row's own origin, never on arrival order, so
    batch and streaming intake produce the same table.
    """
    payload = payload or [c for c in rows.columns if c not in ("listing_id", "file_name", "row_key_num")]
    best = rows.groupBy("listing_id").agg(
        F.min_by(F.struct("file_name", "row_key_num", *payload),
                 F.struct("file_name", "row_key_num")).alias("r"))
    return best.select("listing_id", "r.*")


def parse_listing_files(files: DataFrame) -> DataFrame:
    """Parsed, typed, de-duplicated listings with the file they came from."""
    kept = keep_first_delivery(exploded_rows(files))
    return kept.select(*PARSED_COLUMNS)


def run_shard_intake(files: DataFrame, out_dir: str) -> None:
    """Write ``parsed/`` and ``quarantine/`` under ``out_dir``.

    Files are partitioned by name hash; a rerun only parses names missing from
    the ``parsed_files`` log, so files already parsed are not parsed again.
    """
    log_dir = os.path.join(out_dir, "parsed_files")
    spark = files.sparkSession
    try:
        done = spark.read.parquet(log_dir).select("file_name")
        todo = files.join(done, "file_name", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        todo = files  # the first run has no log yet
    rows = exploded_rows(todo)
    rows.write.mode("append").parquet(os.path.join(out_dir, "rows"))
    quarantined_files(todo).write.mode("append").parquet(os.path.join(out_dir, "quarantine"))
    todo.select("file_name").write.mode("append").parquet(log_dir)
    current = keep_first_delivery(spark.read.parquet(os.path.join(out_dir, "rows")))
    current.select(*PARSED_COLUMNS).write.mode("overwrite").parquet(os.path.join(out_dir, "parsed"))
