"""Versioned snapshot tables on plain Parquet.

A table is a folder with one sub-folder per version, ``<path>/version=N/``.
Writing a version is an ordinary Spark Parquet write; Spark's job commit puts
a ``_SUCCESS`` marker in the folder last, so a version counts as readable only
once that marker exists and a write that did not finish is never read.
Earlier versions are never touched.  One writer per table at a time.

A version is either a full copy or a change set, which holds only the rows that
replace others by their key or are new (see ``write_changes``).  Readers get whole
rows either way: a change set is merged with the full copy before it when read.  So a
batch of corrections writes in proportion to its own rows.  Once the change sets
since the last full copy hold ``FOLD_SHARE`` of its rows, ``fold`` stores a merged
copy beside the versions, which keeps later reads short.  A change set can also be
withdrawn: a new version leaves it out, as if it had never been written.

Markers are empty folders named after what they say.  They are made before the
version they speak of and count only once that version is committed.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.relational import is_small
from kestrel.sources import files

CHANGES_DIR = "_change_sets"
FOLDED_DIR = "_folded"
#: A boolean column of change sets: the key is absent from the last full version.
NEW = "_new"
#: Share of the rows of a full copy that later change sets may hold before a fold.
FOLD_SHARE = 0.25

_CHANGE_MARK = re.compile(r"^version=(\d+)\.rows=(\d*)\.(key|without)=(.*)$")
_ANY_VERSION = re.compile(r"version=(\d+)")
_VERSION_DIR = re.compile(r"^version=(\d+)$")
_ROWS_MARK = re.compile(r"^_rows=(\d+)$")
SUCCESS_MARKER = "_SUCCESS"


def _version_dirs(spark: SparkSession, path: str) -> dict[int, bool]:
    """Every version folder under ``path``, mapped to whether it is committed."""
    out: dict[int, bool] = {}
    for entry in files.list_entries(spark, path):
        m = _VERSION_DIR.match(entry.name)
        if entry.is_dir and m:
            out[int(m.group(1))] = files.exists(spark, f"{path}/{entry.name}/{SUCCESS_MARKER}")
    return out


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Readable versions, ascending."""
    return sorted(v for v, ok in _version_dirs(spark, path).items() if ok)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={int(version)}"


def next_version(spark: SparkSession, path: str) -> int:
    """The number after the highest that a version or a marker has, finished or not.

    So what an unfinished run left behind is never taken for part of a later version.
    """
    used = [-1, *_version_dirs(spark, path)]
    for folder in files.list_entries(spark, path):
        if folder.is_dir and folder.name.startswith("_"):
            names = (e.name for e in files.list_entries(spark, f"{path.rstrip('/')}/{folder.name}"))
            used += [int(m[1]) for m in map(_ANY_VERSION.search, names) if m]
    return max(used) + 1


def write_snapshot(df: DataFrame, path: str, version: int | None = None) -> int:
    """Write ``df`` as a version of the table at ``path`` and return its number.

    Without ``version`` it takes the next number, so an abandoned write is never
    reused or removed.
    """
    spark = df.sparkSession
    version = next_version(spark, path) if version is None else version
    # The row count is gathered by the write itself and kept as an empty
    # marker folder, so the history needs no scan of the data.
    rows = Observation("snapshot_rows")
    df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(version_path(path, version))
    files.make_dir(spark, f"{version_path(path, version)}/_rows={int(rows.get['rows'])}")
    return version


@dataclass(frozen=True)
class ChangeSet:
    """What is known of a version that is no full copy."""

    rows: int | None  # of the whole table as of this version, if counted
    key: str | None = None
    without: int | None = None  # the version that this one withdraws


def change_sets(spark: SparkSession, path: str) -> dict[int, ChangeSet]:
    """The versions that are change sets or withdrawals, committed or not."""
    found = {}
    for entry in files.list_entries(spark, f"{path.rstrip('/')}/{CHANGES_DIR}"):
        if m := _CHANGE_MARK.match(entry.name):
            key, without = (unquote(m[4]), None) if m[3] == "key" else (None, int(m[4]))
            found[int(m[1])] = ChangeSet(int(m[2]) if m[2] else None, key, without)
    return found


def _mark_changes(spark: SparkSession, path: str, version: int, rows: int | None, what: str) -> None:
    counted = "" if rows is None else int(rows)
    files.make_dir(spark, f"{path.rstrip('/')}/{CHANGES_DIR}/version={int(version)}.rows={counted}.{what}")


def write_changes(changes: DataFrame, path: str, version: int, key: str, rows: int | None = None) -> int:
    """Write ``version`` as the newest version with ``changes`` made to it.

    ``changes`` has the table's columns and the flag ``NEW``, and no key twice.  Where
    the key is in the table, all rows with it take the values of the change;
    otherwise, and for every null key, the row is added.  ``rows`` is the number of
    rows that the table then has, if the caller knows it.
    """
    _mark_changes(changes.sparkSession, path, version, rows, f"key={quote(key, safe='')}")
    write_snapshot(changes, path, version)
    return version


def withdraw(spark: SparkSession, path: str, version: int) -> int:
    """Make a new version without the change set ``version``; returns its number.

    Rows that this change set changed last return to the latest change that remains,
    else to the full copy, and rows that only it added disappear.
    """
    sets, committed = change_sets(spark, path), committed_versions(spark, path)
    later_copies = [v for v in committed if v > version and v not in sets]
    if version not in committed or version not in sets or sets[version].key is None or later_copies:
        raise ValueError(f"version {version} of {path} is no change set since the last full version")
    new = next_version(spark, path)
    _mark_changes(spark, path, new, None, f"without={version}")
    write_snapshot(read_changes(spark, path, [version]).drop("version").limit(0), path, new)
    return new


def _parts(spark: SparkSession, path: str, version: int) -> tuple[str, list[int], str]:
    """The full copy that ``version`` builds on, the change sets since, and their key."""
    committed = [v for v in committed_versions(spark, path) if v <= version]
    sets = {v: s for v, s in change_sets(spark, path).items() if v in committed}
    gone = {s.without: v for v, s in sets.items() if s.without is not None}
    full = max(v for v in committed if v not in sets)
    copy = version_path(path, full)
    for v, done in _version_dirs(spark, f"{path.rstrip('/')}/{FOLDED_DIR}").items():
        undone = any(change <= v < when for change, when in gone.items())
        if done and full < v <= version and not undone:
            full, copy = v, version_path(f"{path.rstrip('/')}/{FOLDED_DIR}", v)
    since = [v for v in sorted(sets) if v > full and sets[v].key is not None and v not in gone]
    return copy, since, next((s.key for s in sets.values() if s.key), "")


def current_parts(spark: SparkSession, path: str) -> tuple[int, list[int], str | None]:
    """The last full version, the change sets that count since, and their key.

    Merged copies beside the versions are left out of account."""
    committed = committed_versions(spark, path)
    sets = {v: s for v, s in change_sets(spark, path).items() if v in committed}
    gone = {s.without for s in sets.values()}
    full = max(v for v in committed if v not in sets)
    since = [v for v in sorted(sets) if v > full and sets[v].key is not None and v not in gone]
    return full, since, next((sets[v].key for v in since), None)


def read_changes(spark: SparkSession, path: str, versions: list[int], schema: T.StructType | None = None) -> DataFrame:
    """The rows of some change sets, with ``NEW`` and their ``version``."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(NEW, T.BooleanType())]))
    return reader.parquet(*[version_path(path, v) for v in versions])


def changes_between(spark: SparkSession, path: str, before: int, after: int) -> DataFrame:
    """The rows of all change sets that only one of two versions counts."""
    sets = change_sets(spark, path)
    made = [v for v in committed_versions(spark, path) if before < v <= after]
    if any(v not in sets for v in made):
        raise ValueError(f"{path} has a full version between {before} and {after}")
    return read_changes(spark, path, sorted({v if sets[v].without is None else sets[v].without for v in made}))


def _merged(
    spark: SparkSession, path: str, copy: str, since: list[int], key: str, schema: T.StructType | None = None
) -> DataFrame:
    """A full copy with change sets applied to it, and the flag ``NEW`` of each row."""
    full = spark.read.parquet(copy) if schema is None else None
    if schema is None:
        schema = T.StructType([f for f in full.schema.fields if f.name != NEW])
    flagged = T.StructType([*schema.fields, T.StructField(NEW, T.BooleanType())])
    # A column that a file lacks reads as null: no row of a full version is new.
    full = spark.read.schema(flagged).parquet(copy).withColumn(NEW, F.coalesce(NEW, F.lit(False)))
    if not since:
        return full
    changes = read_changes(spark, path, since, schema)
    whole = F.struct(*flagged.fieldNames())
    latest = changes.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
    latest = latest.agg(F.max_by(whole, "version").alias("_change"))
    side = F.broadcast(latest) if is_small(latest) else latest
    hit = F.col("_key").isNotNull()
    kept = (
        full.join(side, F.col(key) == F.col("_key"), "left")
        .where(~(hit & F.col(NEW)))  # a new row comes from its latest change alone
        .select(*(F.when(hit, F.col("_change")[c]).otherwise(F.col(c)).alias(c) for c in flagged.fieldNames()))
    )
    added = latest.where(F.col("_change")[NEW]).select("_change.*")
    return kept.union(added).union(changes.where(F.col(key).isNull()).select(*flagged.fieldNames()))


def read_current_flagged(spark: SparkSession, path: str) -> DataFrame:
    """The newest version with ``NEW``, as a later change of each row must have it."""
    return _merged(spark, path, *_parts(spark, path, committed_versions(spark, path)[-1]))


def fold(spark: SparkSession, path: str, share: float = FOLD_SHARE) -> bool:
    """Store a merged copy of the newest version if the change sets since the last
    copy hold at least ``share`` of its rows; returns whether it did."""
    newest = committed_versions(spark, path)[-1]
    copy, since, key = _parts(spark, path, newest)
    if not since or read_changes(spark, path, since).count() < share * spark.read.parquet(copy).count():
        return False
    target = version_path(f"{path.rstrip('/')}/{FOLDED_DIR}", newest)
    if files.exists(spark, target):
        return False  # left by a run that stopped; the next version gets its own
    _merged(spark, path, copy, since, key).write.mode("errorifexists").parquet(target)
    return True


def write_beside(df: DataFrame, path: str, what: str, version: int) -> None:
    """Store ``df`` with a version that is about to be written; it counts once that
    version is committed (see ``read_beside``)."""
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/_{what}/version={int(version)}")


def read_beside(spark: SparkSession, path: str, what: str, schema: T.StructType | str) -> DataFrame:
    """All rows stored as ``what`` with committed versions, and their ``version``."""
    base = f"{path.rstrip('/')}/_{what}"
    committed = set(committed_versions(spark, path))
    stored = [f"{base}/version={v}" for v, done in _version_dirs(spark, base).items() if done and v in committed]
    wanted = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not stored:
        return spark.createDataFrame([], T.StructType([*wanted.fields, T.StructField("version", T.IntegerType())]))
    return spark.read.option("basePath", base).schema(wanted).parquet(*stored)


def row_count(spark: SparkSession, path: str, version: int) -> int:
    """Rows of the table as of ``version``, from its markers if it has them."""
    changed = change_sets(spark, path).get(version)
    known = changed.rows if changed else _recorded_rows(spark, path, version)
    return read_version(spark, path, version).count() if known is None else known


def read_version(
    spark: SparkSession, path: str, version: int | str = "earliest", schema: T.StructType | None = None
) -> DataFrame:
    """Rows of one readable version; ``earliest`` and ``latest`` name the ends.

    Only the folders that make up the version are read.  A caller that knows
    the table's schema passes it, which skips reading Parquet footers to infer it.
    """
    versions = committed_versions(spark, path)
    if not versions:
        raise ValueError(f"no readable version under {path}")
    if version == "earliest":
        chosen = versions[0]
    elif version == "latest":
        chosen = versions[-1]
    else:
        chosen = int(version)
        if chosen not in versions:
            raise ValueError(f"version {chosen} is not a readable version of {path}; readable: {versions}")
    if chosen in change_sets(spark, path):
        return _merged(spark, path, *_parts(spark, path, chosen), schema).drop(NEW)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(path, chosen))


def read_as_of(spark: SparkSession, path: str, version: int | str = "earliest") -> DataFrame:
    """Time travel: the rows of ``version``, by default the earliest readable one."""
    return read_version(spark, path, version)


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    return read_version(spark, path, "latest", schema)


def _recorded_rows(spark: SparkSession, path: str, version: int) -> int | None:
    for e in files.list_entries(spark, version_path(path, version)):
        m = _ROWS_MARK.match(e.name)
        if e.is_dir and m:
            return int(m.group(1))
    return None


def snapshot_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per readable version, newest first: ``version``, ``row_count``
    and ``written_at``, the time its commit marker was written.

    Row counts come from the markers written with each version; versions
    written without one are counted in a single aggregation over just those
    folders.  The version list comes from the folder names, so an empty
    version is listed with 0 rows.
    """
    versions = committed_versions(spark, path)
    sets = change_sets(spark, path)
    recorded = {v: row_count(spark, path, v) if v in sets else _recorded_rows(spark, path, v) for v in versions}
    marks = [
        (
            v,
            recorded[v],
            dt.datetime.fromtimestamp(files.modified_ms(spark, f"{version_path(path, v)}/{SUCCESS_MARKER}") / 1000, dt.timezone.utc),
        )
        for v in versions
    ]
    schema = T.StructType(
        [
            T.StructField("version", T.IntegerType(), False),
            T.StructField("row_count", T.LongType(), True),
            T.StructField("written_at", T.TimestampType(), True),
        ]
    )
    listing = spark.createDataFrame(marks, schema)
    uncounted = [v for v in versions if recorded[v] is None]
    if not uncounted:
        return listing.orderBy(F.col("version").desc())
    counts = spark.read.option("basePath", path).parquet(*[version_path(path, v) for v in uncounted])
    counts = counts.groupBy(F.col("version").cast("int").alias("version")).agg(F.count(F.lit(1)).alias("_counted"))
    return (
        listing.join(counts, "version", "left")
        .select("version", F.coalesce("row_count", "_counted", F.lit(0).cast("long")).alias("row_count"), "written_at")
        .orderBy(F.col("version").desc())
    )
