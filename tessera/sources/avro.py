"""Layers kept as Avro directories, each read under a schema file that lies outside the data.

The schema file decides what is read: fields match by name in any order, fields that it does not name are ignored, and
fields that the data lacks take the default it declares.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
_TYPES = {
    T.LongType: "long", T.IntegerType: "int", T.StringType: "string", T.DoubleType: "double", T.BinaryType: "bytes", T.BooleanType: "boolean",
    T.TimestampType: {"type": "long", "logicalType": "timestamp-micros"},
}


def avro_schema(columns: T.StructType, name: str) -> str:
    """The Avro schema of flat rows, in which every field may be NULL and is so by default."""
    fields = [{"name": c.name, "type": ["null", _TYPES[type(c.dataType)]], "default": None} for c in columns]
    return json.dumps({"type": "record", "name": name, "fields": fields}, indent=1)


def write_layer(layer: DataFrame, folder: str, schema_file: str, name: str) -> None:
    """Write all rows and columns as Avro files to a new folder, and their schema to a file of its own."""
    schema = avro_schema(layer.schema, name)
    layer.write.format(AVRO_FORMAT).option("avroSchema", schema).save(folder)
    context = layer.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(schema_file)
    out = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path, False)
    out.write(bytearray(schema.encode()))
    out.close()


def read_layer(spark: SparkSession, folder: str, schema_file: str) -> DataFrame:
    """Read an Avro directory in place under the schema in ``schema_file``."""
    schema = spark.read.text(schema_file, wholetext=True).first()[0]
    return spark.read.format(AVRO_FORMAT).option("avroSchema", schema).load(folder)
