"""Show where the keys of raw JSON objects drift from those that the loads take."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenhouse import schemas
from listenhouse.sources import raw_files, typed_load
from listenhouse.workspace import checkpoint_root


def _json_type(value: Column) -> Column:
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (
        F.when(kind == "VOID", "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(F.startswith(kind, F.lit("OBJECT")), "object")
        .when(F.startswith(kind, F.lit("ARRAY")), "array")
        .otherwise("number")
    )


def key_types(objects: DataFrame, loaded: Sequence[str]) -> DataFrame:
    """How many objects have each top-level key with a value of each JSON type.

    ``objects`` has ``_v``, an object, and ``file_date``, a text or NULL. ``loaded`` names the
    keys that a load takes; they also get a row of type ``missing`` for the objects without
    them. All is counted per file date first, in one pass over ``objects``, so only those counts
    are compared.
    """
    checkpoint_root(objects.sparkSession)
    keys = F.map_entries(F.try_variant_get("_v", "$", "map<string,variant>"))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    # An entry without a key counts the object itself.
    entries = objects.select("file_date", F.inline(F.concat(keys, itself)).alias("key_name", "value"))
    counts = entries.groupBy("file_date", "key_name", _json_type(F.col("value")).alias("json_type")).agg(F.count("*").alias("records")).checkpoint()
    found = counts.where("key_name IS NOT NULL")
    wanted = F.explode(F.array(*map(F.lit, loaded))).alias("key_name")
    expected = counts.where("key_name IS NULL").select("file_date", wanted, "records")
    present = found.where(F.col("key_name").isin(*loaded)).withColumn("records", -F.col("records")).select(*expected.columns)
    missing = expected.union(present).groupBy("file_date", "key_name").agg(F.sum("records").alias("records")).where("records > 0")
    return (
        found.unionByName(missing.withColumn("json_type", F.lit("missing")))
        .groupBy("key_name", "json_type")
        .agg(F.sum("records").alias("records"), F.min("file_date").alias("first_date"), F.max("file_date").alias("last_date"))
        .withColumn("loaded", F.col("key_name").isin(*loaded))
    )


def raw_schema_drift(spark: SparkSession, event_tree: str, song_tree: str, paths: Sequence[str]) -> DataFrame:
    """The keys of both raw trees with their JSON types, and since and until when files have them.

    A renamed key shows as a loaded one that goes ``missing`` and one that isn't ``loaded``, from
    the same ``first_date`` on. Lines of event files without a date in their name, and what isn't
    an object, are left out. Songs have no file dates. ``paths`` are the events' JSON paths.
    """
    dated = raw_files.dated_lines(raw_files.read_event_lines(spark, event_tree))
    events = dated.select("_v", F.concat_ws("-", *schemas.FILE_DATE_COLUMNS).alias("file_date"))
    documents = raw_files.classified_documents(raw_files.read_song_files(spark, song_tree)).where("_state = 'object'")
    songs = documents.select("_v", F.lit(None).cast("string").alias("file_date"))
    names = [re.fullmatch(r"\$(?:\.|\[')(.*?)(?:'\])?", path)[1] for path in paths]
    columns = "tree", "key_name", "json_type", "records", "loaded", "first_date", "last_date"
    found = [
        key_types(objects, loaded).withColumn("tree", F.lit(tree)).select(*columns)
        for tree, objects, loaded in (("events", events, names), ("songs", songs, [r.name for r in typed_load.song_rules()]))
    ]
    return found[0].union(found[1])
