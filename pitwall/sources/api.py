"""Jobs over archived API responses: validation and flattening of documents.

Each response row carries one JSON document as text. Documents are parsed on
the executors with ``from_json`` against declared schemas (all leaves strings),
flattened with ``explode`` and typed with strict parsers. Only the latest valid
document of each series, season (and round) is used; it is picked by its fetch
time and id, and only the documents picked are moved.

The ingest functions take all archived responses, or with ``validated`` the
accepted documents that ``write_validated`` stored, which are not checked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name_sql, integer_sql, number_sql
from pitwall.functions.schemas import (
    CONSTRUCTOR_STANDINGS_DOCUMENT,
    CONSTRUCTORS_DOCUMENT,
    DRIVER_STANDINGS_DOCUMENT,
    DRIVERS_DOCUMENT,
    RACES_DOCUMENT,
)
from pitwall.operators.latest import latest_rows_with_body
from pitwall.session import work_folder

# Files that a write keeps open at once instead of sorting its rows by partition.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

RESPONSE_COLUMNS = (
    "response_id",
    "series",
    "season",
    "round_number",
    "endpoint",
    "http_status",
    "fetched_at",
)

REJECT_HTTP_STATUS = "http_status"
REJECT_INVALID_JSON = "invalid_json"
REJECT_NO_MRDATA = "no_mrdata"


# Why a response is not a usable document, or NULL when it is one. The first
# failing test gives the reason: a status other than 200, then a body that is
# not one complete JSON object, then an object without an ``MRData`` object.
# The parser stops at the end of a value, so the body is read inside two others:
# as the only member of an object and as the only element of an array. Text
# after the body breaks at least one of them. Single quotes, which the parser
# takes by default, are switched off; whitespace, key order and non-ASCII text do
# not matter. Reading ``MRData`` as an empty struct, which skips its members,
# fails for anything but an object (a string spelling "{}" included).
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'broken')"
REJECTION_REASON_SQL = f"""CASE
    WHEN http_status IS NULL OR http_status <> 200 THEN '{REJECT_HTTP_STATUS}'
    WHEN from_json(concat('{{"body":', payload, '}}'), 'STRUCT<body: STRUCT<>, broken: STRING>', {_STRICT_JSON}).broken IS NOT NULL
        OR json_object_keys(payload) IS NULL
        OR json_array_length(concat('[', payload, ']')) IS DISTINCT FROM 1 THEN '{REJECT_INVALID_JSON}'
    WHEN from_json(payload, 'STRUCT<MRData: STRUCT<>>').MRData IS NULL THEN '{REJECT_NO_MRDATA}'
END"""


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every response with a ``reason`` column, NULL for accepted documents."""
    return responses.withColumn("reason", F.expr(REJECTION_REASON_SQL))


def validate_api_responses(responses: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected response_id with its reason.

    The payload is dropped before de-duplication, so exact copies of a row
    collapse without moving their bodies through the shuffle.
    """
    return (
        classify_responses(responses)
        .filter("reason IS NOT NULL")
        .select(*RESPONSE_COLUMNS, "reason")
        .distinct()
    )


def response_verdicts(responses: DataFrame) -> DataFrame:
    """Every stored response's place in its file and its ``reason``, without its body."""
    placed = responses.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return classify_responses(placed).select(*RESPONSE_COLUMNS, "file", "row", "reason")


def first_accepted(responses: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row of each accepted response_id, found by ``response_verdicts``.

    The rows to leave out are few: surplus copies and bodies that are no documents. Bodies are
    neither parsed again nor moved while these places fit a broadcast.
    """
    usable = verdicts.filter("reason IS NULL")
    copied = usable.groupBy("response_id").agg(
        F.min(F.struct("file", "row")).alias("kept"), F.count("*").alias("copies")
    ).filter("copies > 1")
    surplus = usable.join(copied, "response_id").filter("struct(file, row) != kept").select("file", "row")
    broken = verdicts.filter("http_status = 200 AND reason IS NOT NULL").select("file", "row")
    leave_out = surplus.unionByName(broken)
    received = responses.filter("http_status = 200").select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    return received.join(leave_out, ["file", "row"], "left_anti").select(responses.columns)


def write_validated(responses: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write the accepted documents and the quarantine (rejected responses
    with their reason), both partitioned by endpoint.

    Bodies are parsed once, into a table of verdicts that both sets are taken from.
    Each write replaces its folder, so running again, or again after a stop
    part-way, leaves the same two sets: every distinct response_id lands in
    exactly one of them.
    """
    spark = responses.sparkSession
    judged = response_verdicts(responses)
    place = work_folder(spark, "response-verdicts")
    judged.write.parquet(place)
    verdicts = spark.read.schema(judged.schema).parquet(place)
    open_files = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "16")  # more than endpoints: bodies needn't be sorted by them
    try:
        first_accepted(responses, verdicts).write.mode("overwrite").partitionBy("endpoint").parquet(accepted_path)
    finally:
        spark.conf.set(OPEN_FILES, open_files)
    rejected = verdicts.filter("reason IS NOT NULL").select(*RESPONSE_COLUMNS, "reason").distinct()
    rejected.write.mode("overwrite").partitionBy("endpoint").parquet(quarantine_path)


def accepted_responses(responses: DataFrame) -> DataFrame:
    """The valid documents that every other job over the archive reads."""
    return classify_responses(responses).filter("reason IS NULL").drop("reason")


def latest_documents(
    responses: DataFrame, endpoint: str, per_round: bool, validated: bool = False, by: tuple[str, ...] = ()
) -> DataFrame:
    """The latest valid document of an endpoint per series and season (and round,
    and the columns ``by``).

    Latest means greatest ``fetched_at``, then greatest ``response_id``. The
    endpoint is chosen before any body is parsed.
    """
    keys = ["series", "season", *(["round_number"] if per_round else []), *by]
    docs = responses.filter(F.col("endpoint") == F.lit(endpoint))
    if per_round:
        docs = docs.filter("round_number IS NOT NULL")
    usable = docs if validated else accepted_responses(docs)
    return latest_rows_with_body(docs, usable, keys, ["fetched_at"], "response_id")


def season_rounds(responses: DataFrame, validated: bool = False) -> DataFrame:
    """Rounds 1..n of each series and season, n read from the latest race-count
    document. A missing or non-integer count, or n <= 0, lists no rounds."""
    docs = latest_documents(responses, "races", per_round=False, validated=validated)
    total = f"from_json(payload, '{RACES_DOCUMENT}').MRData.total"
    counted = docs.selectExpr("series", "season", f"{integer_sql(total)} AS n").filter("n > 0")
    return counted.selectExpr("series", "season", "explode(sequence(CAST(1 AS BIGINT), n)) AS round_number")


def ingest_drivers(responses: DataFrame, validated: bool = False) -> DataFrame:
    """One row per driver item of the latest driver list of each series and season."""
    docs = latest_documents(responses, "drivers", per_round=False, validated=validated)
    items = docs.selectExpr(
        "series",
        "season",
        f"explode(from_json(payload, '{DRIVERS_DOCUMENT}').MRData.DriverTable.Drivers) AS d",
    )
    return items.selectExpr(
        "series",
        "season",
        "d.driverId AS driver_id",
        "d.code AS driver_code",
        "d.permanentNumber AS permanent_number",
        "d.givenName AS given_name",
        "d.familyName AS family_name",
        f"{full_name_sql('d.givenName', 'd.familyName')} AS full_name",
        "d.dateOfBirth AS date_of_birth",
        "d.nationality AS nationality",
        "d.url AS wikipedia_url",
    )


def ingest_constructors(responses: DataFrame, validated: bool = False) -> DataFrame:
    """One row per team item of the latest team list of each series and season."""
    docs = latest_documents(responses, "constructors", per_round=False, validated=validated)
    items = docs.selectExpr(
        "series",
        "season",
        f"explode(from_json(payload, '{CONSTRUCTORS_DOCUMENT}').MRData.ConstructorTable.Constructors) AS c",
    )
    return items.selectExpr(
        "series",
        "season",
        "c.constructorId AS constructor_id",
        "c.name AS name",
        "c.nationality AS nationality",
        "c.url AS wikipedia_url",
    )


def _standings_items(
    docs: DataFrame, schema: str, items_field: str, carry: tuple[str, ...], keep_empty: bool
) -> DataFrame:
    """One row per item of the first standings list (``s``); with ``keep_empty``
    a document without items gives one row with ``s`` NULL."""
    explode = "explode_outer" if keep_empty else "explode"
    items = f"get(from_json(payload, '{schema}').MRData.StandingsTable.StandingsLists, 0).{items_field}"
    return docs.selectExpr("series", "season", "round_number", *carry, f"{explode}({items}) AS s")


# Position, points and wins: a missing key or JSON null reads as 0, other text
# that is not a number as NULL.
STANDING_NUMBERS_SQL = (
    f"{integer_sql("coalesce(s.position, '0')")} AS position",
    f"{number_sql("coalesce(s.points, '0')")} AS points",
    f"{integer_sql("coalesce(s.wins, '0')")} AS wins",
)


def flatten_driver_standings(
    docs: DataFrame, carry: tuple[str, ...] = (), keep_empty: bool = False
) -> DataFrame:
    """Driver standings rows of standings documents (series, season,
    round_number, payload); ``carry`` names document columns kept at the end.

    With ``keep_empty`` a document without items still gives one row, and a
    ``has_item`` column tells it apart, so a consumer can see that a round was
    emptied rather than left unchanged.
    """
    items = _standings_items(docs, DRIVER_STANDINGS_DOCUMENT, "DriverStandings", carry, keep_empty)
    extra = (*carry, "s IS NOT NULL AS has_item") if keep_empty else carry
    return items.selectExpr(
        "series",
        "season",
        "round_number",
        "s.Driver.driverId AS driver_id",
        "s.Driver.code AS driver_code",
        *STANDING_NUMBERS_SQL,
        *extra,
    )


def flatten_constructor_standings(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    items = _standings_items(
        docs, CONSTRUCTOR_STANDINGS_DOCUMENT, "ConstructorStandings", carry, False
    )
    return items.selectExpr(
        "series",
        "season",
        "round_number",
        "s.Constructor.constructorId AS constructor_id",
        "s.Constructor.name AS constructor_name",
        *STANDING_NUMBERS_SQL,
        *carry,
    )


def ingest_driver_standings(responses: DataFrame, validated: bool = False) -> DataFrame:
    """Driver standings as published after each round: the first standings list
    of the latest document per series, season and round. Nothing is re-ranked."""
    docs = latest_documents(responses, "driverstandings", per_round=True, validated=validated)
    return flatten_driver_standings(docs)


def ingest_constructor_standings(responses: DataFrame, validated: bool = False) -> DataFrame:
    """Team standings as published after each round."""
    return flatten_constructor_standings(
        latest_documents(responses, "constructorstandings", per_round=True, validated=validated)
    )
