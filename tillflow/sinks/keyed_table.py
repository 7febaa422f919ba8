"""The keyed result table, kept as files: an equal key overwrites.

Parquet has no MERGE, so the table is merge-on-read. Each write lands in its
own folder named by the writer (a stable name, such as a hash of the stream's
checkpoint) and its batch number, and a replayed batch overwrites its own
folder, so replays change nothing. Each row carries a version; a read keeps,
for each key, the row with the highest version.

Compaction rewrites the table as one generation, with one row per key, so that
reads resolve only what was written since. The rows go to a new folder, then one
small record names it and the writes it contains; readers follow the latest record,
so they see the same rows before, during and after, and a rewrite that fails leaves
the old table in force. An existing Parquet table can be adopted as the first
generation where it lies.

The table can also be declared in the session catalog (namespace and table
created if missing), with the key and version recorded as table properties.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.ranges import in_ranges, merged_ranges
from tillflow.operators.keyed import apply_newer_writes, exact_distinct, latest_per_key
from tillflow.session import join_path
from tillflow.sinks.files import matching_files, read_record, write_record

VERSION_COLUMN = "_version"


def writer_name(checkpoint: str) -> str:
    """A stable writer name for a stream, from its checkpoint location."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


@dataclass(frozen=True)
class Generation:
    """One rewrite of a table: where its rows lie, and which batches of each writer they contain."""

    number: int
    rows: str
    versioned: bool
    contains: dict[str, list[list[int]]]


class KeyedTable:
    """A keyed table in a folder, resolved to the latest version per key on read.

    ``immutable`` declares that a key is only ever written with one row, as
    when the key is derived from a message position and the row from the
    message, so equal keys are plain copies.
    """

    def __init__(self, path: str, schema: T.StructType, key: str | list[str] = "id",
                 version_type: T.DataType = T.LongType(), immutable: bool = False):
        self.path = path.rstrip("/")
        self.immutable = immutable
        self.schema = schema
        self.key = key
        self.version_type = version_type

    @property
    def writes_path(self) -> str:
        return join_path(self.path, "writes")

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(VERSION_COLUMN, self.version_type)])

    def write(self, df: DataFrame, writer: str, batch_id: int, version: Column | None = None) -> None:
        """Write one batch; writing the same (writer, batch_id) again replaces it."""
        v = version if version is not None else F.lit(int(batch_id))
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
                        v.cast(self.version_type).alias(VERSION_COLUMN))
        out.write.mode("overwrite").parquet(self.batch_path(writer, batch_id))

    def versions(self, spark: SparkSession, writer: str | None = None) -> DataFrame:
        """Every written row with its version, before resolution."""
        path = join_path(self.writes_path, f"writer={writer}") if writer else self.writes_path
        return (
            spark.read.schema(self.stored_schema)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(path)
        )

    def batch_path(self, writer: str, batch_id: int) -> str:
        return join_path(self.writes_path, f"writer={writer}", f"batch={int(batch_id):020d}")

    def read(self, spark: SparkSession, writer: str | None = None) -> DataFrame:
        """The table: the latest version of each key; with ``writer``, of its writes only.

        For an ``immutable`` table every version of a key holds the same row
        (a replayed message parses to the same row), so a hash distinct of
        whole rows resolves it; see :func:`exact_distinct`.
        """
        generation = None if writer else self.generation(spark)
        if generation:
            return self._since(spark, generation).select(*self.schema.names)
        versions = self.versions(spark, writer)
        if self.immutable:
            return exact_distinct(versions.drop(VERSION_COLUMN))
        latest = latest_per_key(versions, self.key, VERSION_COLUMN, keep_version=False)
        return latest.select(*[f.name for f in self.schema.fields])

    def generation(self, spark: SparkSession) -> Generation | None:
        """The generation in force, if the table was ever adopted or compacted."""
        records = matching_files(spark, join_path(self.path, "generations", "*.json"))
        for record in sorted(records, reverse=True):
            text = read_record(spark, record)
            if text.endswith("}\n"):  # else it is still being written
                return Generation(**json.loads(text))
        return None

    def generation_rows(self, spark: SparkSession, generation: Generation) -> DataFrame:
        """The rows of a generation as stored, without resolving anything."""
        return spark.read.parquet(generation.rows).select(*self.schema.names)

    def adopt(self, spark: SparkSession, rows: str) -> Generation:
        """Make an existing Parquet table, one row per key, the first generation of an empty table.

        Its files are read where they lie; any write to this table overrides them.
        """
        if self.generation(spark):
            raise ValueError(f"{self.path} already has rows of its own")
        return self._put_in_force(spark, Generation(1, rows, False, {}))

    def read_versions(self, spark: SparkSession) -> DataFrame:
        """The versions of the rows in force and of all writes since; one column."""
        generation = self.generation(spark)
        resolved = self._since(spark, generation) if generation else self.versions(spark)
        return resolved.select(VERSION_COLUMN)

    def compact(self, spark: SparkSession) -> Generation:
        """Rewrite the table as a new generation with one row per key; returns the one in force.

        Batches still being written stay outside and are resolved on read, as are
        later ones. A batch that a generation contains may be replayed without effect; new
        rows need a new batch. Compacting again without new writes changes nothing.
        """
        before = self.generation(spark)
        batches = self._complete_batches(spark)
        contained = before.contains if before else {}
        contains = {
            writer: [*map(list, merged_ranges([*contained.get(writer, []), *((b, b) for b in numbers)]))]
            for writer, numbers in batches.items()
        }
        if before and before.versioned and not self._paths_since(spark, before):
            return before
        rows = join_path(self.path, "generations", uuid.uuid4().hex)
        if before:
            resolved = self._since(spark, before)
        else:
            paths = [self.batch_path(w, b) for w, numbers in batches.items() for b in numbers]
            written = self._written(spark, paths)
            resolved = latest_per_key(written, self.key, VERSION_COLUMN)
        resolved.select(*self.stored_schema.names).write.parquet(rows)
        return self._put_in_force(spark, Generation((before.number if before else 0) + 1, rows, True, contains))

    def _put_in_force(self, spark: SparkSession, generation: Generation) -> Generation:
        record = join_path(self.path, "generations", f"{generation.number:010d}.json")
        write_record(spark, record, json.dumps(asdict(generation)) + "\n")
        return generation

    def _complete_batches(self, spark: SparkSession) -> dict[str, list[int]]:
        """Numbers of the batches that each writer wrote to their end."""
        found: dict[str, list[int]] = {}
        for marker in matching_files(spark, join_path(self.writes_path, "writer=*", "batch=*", "_SUCCESS")):
            writer, batch = marker.split("/")[-3:-1]
            found.setdefault(writer.removeprefix("writer="), []).append(int(batch.removeprefix("batch=")))
        return found

    def _paths_since(self, spark: SparkSession, generation: Generation) -> list[str]:
        """Folders of complete batches that a generation does not contain."""
        return [
            self.batch_path(writer, batch)
            for writer, numbers in self._complete_batches(spark).items()
            for batch in numbers
            if not in_ranges(batch, generation.contains.get(writer, []))
        ]

    def _written(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        reader = spark.read.schema(self.stored_schema)
        return reader.parquet(*paths) if paths else spark.createDataFrame([], self.stored_schema)

    def _since(self, spark: SparkSession, generation: Generation) -> DataFrame:
        """A generation with all later writes applied, versions included."""
        rows = spark.read.parquet(generation.rows)
        if not generation.versioned:
            rows = rows.withColumn(VERSION_COLUMN, F.lit(None).cast(self.version_type))
        rows = rows.select(*self.stored_schema.names)
        paths = self._paths_since(spark, generation)
        if not paths:
            return rows
        return apply_newer_writes(rows, self._written(spark, paths), self.key, VERSION_COLUMN)

    def has_batch(self, spark: SparkSession, writer: str, batch_id: int) -> bool:
        """Whether this batch was written to its end."""
        marker = spark._jvm.org.apache.hadoop.fs.Path(join_path(self.batch_path(writer, batch_id), "_SUCCESS"))
        return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)

    def create(self, spark: SparkSession) -> None:
        """Make the table's folder exist, so an empty table reads as empty."""
        spark.createDataFrame([], self.stored_schema).write.mode("append").parquet(
            self.batch_path("init", 0)
        )


def ensure_table(spark: SparkSession, table: KeyedTable, namespace: str, name: str,
                 namespace_location: str | None = None) -> str:
    """Create the namespace and the catalog table over ``table`` if missing.

    Returns the qualified table name. The key and version column are kept as
    table properties, so readers know how to resolve the versions. Without
    ``namespace_location`` a new namespace goes to the session's warehouse.
    """
    table.create(spark)
    where = f" LOCATION '{namespace_location}'" if namespace_location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{where}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.stored_schema.fields)
    location = table.writes_path.replace("'", "\\'")
    key = table.key if isinstance(table.key, str) else ",".join(table.key)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({columns}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true', pathGlobFilter '*.parquet') "
        f"LOCATION '{location}' "
        f"TBLPROPERTIES ('primary_key' = '{key}', 'version_column' = '{VERSION_COLUMN}', "
        f"'copies_only' = '{str(table.immutable).lower()}')"
    )
    return f"`{namespace}`.`{name}`"


def catalog_keyed_table(spark: SparkSession, qualified_name: str, schema: T.StructType,
                        key: str | list[str], immutable: bool = False) -> KeyedTable:
    """The keyed table behind a catalog table, at the location the catalog names."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").collect()
    location = next(r["data_type"] for r in described if r["col_name"] == "Location")
    return KeyedTable(location.rstrip("/").removesuffix("/writes"), schema, key=key, immutable=immutable)


def register_table(spark: SparkSession, location: str, namespace: str, key: str,
                   namespace_location: str | None = None, fmt: str = "parquet") -> str:
    """Declare an existing stored table in the catalog (created if missing), with its key.

    The table is external: it points at ``location`` and dropping it never
    touches the data. Its name is derived from the location, so two stores
    never share a catalog entry. Returns the qualified name.
    """
    where = f" LOCATION '{namespace_location}'" if namespace_location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{where}")
    name = "stored_" + hashlib.sha1(location.encode("utf-8")).hexdigest()[:12]
    path = location.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` USING {fmt} LOCATION '{path}' "
        f"TBLPROPERTIES ('primary_key' = '{key}')"
    )
    return f"`{namespace}`.`{name}`"


def scan_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Read a catalog keyed table resolved to the latest row per key."""
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()}
    raw = spark.table(qualified_name)
    key = props.get("primary_key")
    version = props.get("version_column")
    if not key or not version:
        return raw
    schema = T.StructType([f for f in raw.schema.fields if f.name != version])
    copies = props.get("copies_only") == "true"
    return catalog_keyed_table(spark, qualified_name, schema, key.split(","), immutable=copies).read(spark)


def describe_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Columns of a catalog table as ``DESCRIBE TABLE`` lists them, with the key flagged.

    The version column of a keyed table is bookkeeping and is left out; the
    key comes from the table's ``primary_key`` property.
    """
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()}
    keys = set((props.get("primary_key") or "").split(","))
    hidden = {props.get("version_column")}
    described = spark.sql(f"DESCRIBE TABLE {qualified_name}").collect()
    rows = []
    for r in described:
        if not r.col_name or r.col_name.startswith("#"):
            break
        if r.col_name in hidden:
            continue
        rows.append((len(rows) + 1, r.col_name, r.data_type, r.col_name in keys))
    schema = "position INT, col_name STRING, data_type STRING, is_key BOOLEAN"
    return spark.createDataFrame(rows, schema)


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """Select a namespace and list its tables with their number of columns and their key.

    Afterwards its tables can be named without it. A missing namespace is an error;
    temporary views, which belong to no namespace, are left out.
    """
    spark.sql(f"USE `{namespace}`")
    rows = []
    for found in spark.sql(f"SHOW TABLES IN `{namespace}`").where("not isTemporary").collect():
        columns = describe_table(spark, f"`{namespace}`.`{found.tableName}`").collect()
        keys = ",".join(c.col_name for c in columns if c.is_key)
        rows.append((namespace.lower(), found.tableName.lower(), len(columns), keys or None))
    return spark.createDataFrame(rows, "namespace STRING, table_name STRING, column_count INT, key_column STRING")
