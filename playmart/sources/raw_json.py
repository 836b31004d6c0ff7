"""Parsing raw JSON text (log lines, song files) into typed rows, quarantining bad input.

Text is parsed into Spark's VARIANT type, a JVM-native parse, so the JSON type
of every field can be checked per row: a field given the wrong JSON type (``ts``
as a string, say) sends its row to quarantine instead of silently becoming
null. The text is parsed as the first element of an array whose second is an end
mark, so anything after the first object moves or hides the mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schemas import LOG_FIELDS, SONG_FIELDS

# How each field may be written in JSON, and what it becomes.
STRING = "string"  # a JSON string
TEXT_OR_INT = "text_or_int"  # a JSON string, or an integer kept as its decimal text
LONG = "long"  # a JSON integer
INT = "int"  # a JSON integer within 32 bits
DOUBLE = "double"  # any JSON number
DIGITS_LONG = "digits_long"  # an integer, or a string of digits read as that integer
DIGITS_INT = "digits_int"  # the same within 32 bits

END_MARK = "<end of text>"

LOG_KINDS = {
    "artist": STRING,
    "auth": STRING,
    "firstName": STRING,
    "gender": STRING,
    "itemInSession": INT,
    "lastName": STRING,
    "length": DOUBLE,
    "level": STRING,
    "location": STRING,
    "method": STRING,
    "page": STRING,
    "registration": LONG,
    "sessionId": DIGITS_LONG,
    "song": STRING,
    "status": INT,
    "ts": LONG,
    "userAgent": STRING,
    "userId": TEXT_OR_INT,
}

SONG_KINDS = {
    "song_id": STRING,
    "title": STRING,
    "year": DIGITS_INT,
    "duration": DOUBLE,
    "artist_id": STRING,
    "artist_name": STRING,
    "artist_location": STRING,
    "artist_latitude": DOUBLE,
    "artist_longitude": DOUBLE,
    "num_songs": INT,
}

_SQL_TYPE = {LONG: "bigint", INT: "int", DOUBLE: "double", STRING: "string", TEXT_OR_INT: "string"}


def _type_name(obj: str, name: str) -> Column:
    """The JSON type of one field as Spark names it (BIGINT, STRING, ...), null when absent."""
    return F.expr(f"schema_of_variant(variant_get({obj}, '$.{name}'))")


def _type_ok(t: Column, obj: str, name: str, kind: str) -> Column:
    text = F.expr(f"try_variant_get({obj}, '$.{name}', 'string')")
    as_int = F.expr(f"try_variant_get({obj}, '$.{name}', 'int')")
    absent = t.isNull() | (t == "VOID")
    rules = {
        STRING: t == "STRING",
        TEXT_OR_INT: t.isin("STRING", "BIGINT") | t.rlike(r"^DECIMAL\(\d+,0\)$"),
        LONG: t == "BIGINT",
        INT: (t == "BIGINT") & as_int.isNotNull(),
        DOUBLE: t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
        DIGITS_LONG: (t == "BIGINT")
        | ((t == "STRING") & text.rlike("^[0-9]+$") & text.try_cast("bigint").isNotNull()),
        DIGITS_INT: ((t == "BIGINT") & as_int.isNotNull())
        | ((t == "STRING") & text.rlike("^[0-9]+$") & text.try_cast("int").isNotNull()),
    }
    return absent | rules[kind]


def _value(obj: str, name: str, kind: str) -> Column:
    if kind in (DIGITS_LONG, DIGITS_INT):
        target = "bigint" if kind == DIGITS_LONG else "int"
        return F.expr(f"TRY_CAST(try_variant_get({obj}, '$.{name}', 'string') AS {target})")
    return F.expr(f"try_variant_get({obj}, '$.{name}', '{_SQL_TYPE[kind]}')")


def parse_objects(rows: DataFrame, text: str, kinds: dict[str, str], keep: list[str]) -> DataFrame:
    """Parse ``text`` as exactly one JSON object per row.

    Returns ``keep`` columns, one typed column per field of ``kinds`` and a
    ``reason`` that is null for good rows and names the fault otherwise.
    The parse, the per-field JSON types and the fault list are each computed
    once per row, in successive projections.
    """
    marked = F.expr(f"""try_parse_json(concat('[', `{text}`, ',"{END_MARK}"]'))""")
    parsed = rows.select(*keep, marked.alias("_arr")).select(
        *keep,
        F.col("_arr").isNull().alias("_invalid"),
        F.expr(f"try_variant_get(_arr, '$[1]', 'string') IS DISTINCT FROM '{END_MARK}'").alias("_several"),
        F.expr("variant_get(_arr, '$[0]')").alias("_obj"),
    )
    typed = parsed.select(
        *keep, "_invalid", "_several", "_obj",
        F.expr("schema_of_variant(_obj)").alias("_shape"),
        *[_type_name("_obj", name).alias(f"_t_{i}") for i, name in enumerate(kinds)],
    )
    wrong = [
        F.when(~_type_ok(F.col(f"_t_{i}"), "_obj", name, kind), F.lit(name))
        for i, (name, kind) in enumerate(kinds.items())
    ]
    checked = typed.select(
        *keep, "_invalid", "_several", "_obj", "_shape", F.concat_ws(",", *wrong).alias("_wrong")
    )
    reason = (
        F.when(F.col("_invalid"), F.lit("invalid_json"))
        .when(F.col("_several"), F.lit("text_after_the_first_value"))
        .when(F.col("_obj").isNull() | ~F.col("_shape").startswith("OBJECT"), F.lit("not_an_object"))
        .when(F.col("_wrong") != "", F.concat(F.lit("wrong_type:"), F.col("_wrong")))
    )
    values = [_value("_obj", name, kind).alias(name) for name, kind in kinds.items()]
    return checked.select(*keep, *values, reason.alias("reason"))


def blank(text: str) -> Column:
    """A line that is empty or only white space."""
    return F.col(text).rlike(r"^\s*$")


def _split(parsed: DataFrame, good: list[Column], bad: list[Column], store: str | None) -> tuple[DataFrame, DataFrame]:
    """Good rows (null reason) and quarantined rows of a parse, as two DataFrames.

    With a folder to ``store`` them in, all rows are parsed once and written
    there, the quarantined ones below ``quarantined=true``. Without one, each side is
    a generator over a zero- or one-element array rather than a filter: a filter
    on ``reason`` would be pushed below the parse and would inline the parse into
    its condition once per field reference.
    """
    ok = F.col("reason").isNull()
    if store:
        names = [parsed.select(*side).columns for side in (good, bad)]
        text = [F.when(~ok, F.col(c)).alias(c) for c in names[1] if c not in names[0]]
        rows = parsed.select(*good, *text, (~ok).alias("quarantined"))
        rows.write.partitionBy("quarantined").parquet(store)
        held = parsed.sparkSession.read.schema(rows.schema).parquet(store)
        return held.where("not quarantined").select(*names[0]), held.where("quarantined").select(*names[1])
    empty_good = F.array().cast(f"array<struct<{_struct_ddl(parsed, good)}>>")
    empty_bad = F.array().cast(f"array<struct<{_struct_ddl(parsed, bad)}>>")
    goods = parsed.select(F.inline(F.when(ok, F.array(F.struct(*good))).otherwise(empty_good)))
    bads = parsed.select(F.inline(F.when(~ok, F.array(F.struct(*bad))).otherwise(empty_bad)))
    return goods, bads


def _struct_ddl(df: DataFrame, cols: list[Column]) -> str:
    schema = df.select(F.struct(*cols).alias("s")).schema["s"].dataType
    return ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in schema.fields)


def scan_log_jsonl(inbox: DataFrame, carry: list[str] | None = None, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Log inbox lines to (events, quarantine).

    Blank lines give nothing. Events carry source_file, line_no and the log
    fields in the log schema's types, plus any ``carry`` columns of the inbox
    (such as arrived_at); quarantine rows carry source_file, line_no, the line
    and the reason. Both are kept in the folder ``store``, if one is given.
    """
    carry = carry or []
    lines = inbox.where(~blank("line"))
    parsed = parse_objects(lines, "line", LOG_KINDS, ["source_file", "line_no", "line", *carry])
    good = [F.col("source_file"), F.col("line_no")]
    good += [F.col(f.name).cast(f.dataType).alias(f.name) for f in LOG_FIELDS]
    good += [F.col(c) for c in carry]
    bad = [F.col(c) for c in ["source_file", "line_no", "line", "reason"]]
    return _split(parsed, good, bad, store)


def scan_song_json(inbox: DataFrame, carry: list[str] | None = None, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Song inbox bodies to (song records, quarantine), one object per file; see ``scan_log_jsonl``."""
    carry = carry or []
    parsed = parse_objects(inbox, "body", SONG_KINDS, ["source_file", "body", *carry])
    good = [F.col("source_file")] + [F.col(f.name).cast(f.dataType).alias(f.name) for f in SONG_FIELDS]
    good += [F.col(c) for c in carry]
    bad = [F.col(c) for c in ["source_file", *carry, "body", "reason"]]
    return _split(parsed, good, bad, store)


def scan_json_tree(song_inbox: DataFrame, log_inbox: DataFrame) -> DataFrame:
    """Inventory of arrived ``.json`` files: kind, arrival time and line count."""
    songs = song_inbox.groupBy("source_file").agg(
        F.lit("song").alias("kind"), F.min("arrived_at").alias("arrived_at"), F.lit(1).cast("long").alias("lines")
    )
    logs = log_inbox.groupBy("source_file").agg(
        F.lit("log").alias("kind"),
        F.min("arrived_at").alias("arrived_at"),
        F.count_distinct("line_no").cast("long").alias("lines"),
    )
    return songs.unionByName(logs).where(F.col("source_file").endswith(".json"))


SCAN_JSON_TREE_SQL = """
SELECT source_file, 'song' AS kind, min(arrived_at) AS arrived_at, CAST(1 AS BIGINT) AS lines
FROM song_inbox WHERE source_file LIKE '%.json' GROUP BY source_file
UNION ALL
SELECT source_file, 'log' AS kind, min(arrived_at) AS arrived_at, count(DISTINCT line_no) AS lines
FROM log_inbox WHERE source_file LIKE '%.json' GROUP BY source_file"""
