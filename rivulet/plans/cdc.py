"""Change-data jobs: decode change messages, route them by the sync config into wide-column cells,
and replicate the latest row images of source tables.

Messages are ordered by (partition, offset, position in data). A source table's changes stay in one
topic partition, so this is each table's change order. A redelivered message (byte-equal value at a
later offset) is ignored: only its first delivery counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.keys import joined_key, salted_key
from rivulet.functions.messages import decode_change_messages
from rivulet.operators.cells import CELL_COLUMNS, cells_of, explode_cells, latest_row_images, put_cells
from rivulet.session import work_dir, write_counts
from rivulet.sources.tables import read_table
from rivulet.sources.topics import read_topic

RUNNING = 2  # sync config status: 0 new, 1 ready, 2 running
ROW_OPS = ["INSERT", "UPDATE", "DELETE"]
REPLICA_KEYS = ["database", "table", "pk"]

# DuckDB: parsed change messages (m) and their data rows (change_rows).
CHANGE_ROWS_SQL = r"""
m AS (
  SELECT partition, "offset", timestamp, value, j->>'$.database' AS database, j->>'$.table' AS "table",
         upper(j->>'$.type') AS op,
         json_transform(j->'$.data', '["MAP(VARCHAR, VARCHAR)"]') AS data,
         json_transform(j->'$.pkNames', '["VARCHAR"]') AS pk_names
  FROM (SELECT partition, "offset", timestamp, value, TRY_CAST(decode(value) AS JSON) AS j FROM canal_topic)
  WHERE json_type(j) = 'OBJECT'),
change_rows AS (
  SELECT partition, "offset", timestamp, database, "table", op, CAST(g - 1 AS INTEGER) AS pos, data[g] AS "row", pk_names
  FROM m, generate_series(1, len(data)) t(g)),
first_delivery AS (
  SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY value ORDER BY partition, "offset") = 1),
unique_rows AS (
  SELECT c.* FROM change_rows c JOIN first_delivery f ON f.partition = c.partition AND f."offset" = c."offset")"""

CDC_DECODE_SQL = f"""WITH {CHANGE_ROWS_SQL}
SELECT partition, "offset", pos, database, "table", op, "row" FROM change_rows"""

CDC_CHANGE_COUNTS_SQL = f"""WITH {CHANGE_ROWS_SQL}
SELECT database, "table", op, count(*) AS messages, CAST(sum(coalesce(len(data), 0)) AS BIGINT) AS rows
FROM m GROUP BY database, "table", op"""

CDC_LATEST_ROW_IMAGES_SQL = f"""WITH {CHANGE_ROWS_SQL},
keyed AS (SELECT *, array_to_string(list_transform(pk_names, lambda k: coalesce("row"[k], '')), '|') AS pk
          FROM unique_rows WHERE op IN ('INSERT', 'UPDATE', 'DELETE'))
SELECT database, "table", pk, "row" FROM keyed
QUALIFY row_number() OVER (PARTITION BY database, "table", pk ORDER BY partition DESC, "offset" DESC, pos DESC) = 1
  AND op <> 'DELETE'"""

FLOW_CONFIG_CURRENT_SQL = """
SELECT database_name, table_name, flow_id, hbase_table, row_key, status, status = 2 AS syncing
FROM sync_flows
QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY updated_at DESC, flow_id DESC) = 1"""

# DuckDB: changes routed to a running config (routed), and their cells.
ROUTED_CELLS_SQL = f"""{CHANGE_ROWS_SQL},
routed AS (
  SELECT u.*, f.hbase_table AS target, f.family, f.uppercase_qualifier, f.row_key AS key_setting, f.status,
         '' || substr(md5(jk), 1, 8) || '_' || jk AS row_key
  FROM (SELECT u.*, f.flow_id FROM unique_rows u
        LEFT JOIN LATERAL (SELECT flow_id FROM sync_flows s
                           WHERE s.database_name = u.database AND s.table_name = u."table" AND s.updated_at <= u.timestamp
                           ORDER BY updated_at DESC, flow_id DESC LIMIT 1) f ON true) u
  JOIN sync_flows f ON f.flow_id = u.flow_id,
  LATERAL (SELECT array_to_string(list_transform(string_split(trim(f.row_key), ','),
                                                 lambda c: coalesce(u."row"[c], '')), '|') AS jk)
  WHERE f.status = 2),
cells AS (
  SELECT partition, "offset", pos, op, target, row_key, family,
         CASE WHEN uppercase_qualifier THEN upper(e.key) ELSE e.key END AS qualifier, e.value AS value
  FROM routed, LATERAL (SELECT unnest(map_entries("row")) AS e) WHERE e.value IS NOT NULL)"""

CDC_INCREMENTAL_SYNC_SQL = f"""WITH {ROUTED_CELLS_SQL}
SELECT target, row_key, family, qualifier, value FROM cells WHERE op = 'INSERT'
QUALIFY row_number() OVER (PARTITION BY target, row_key, family, qualifier ORDER BY partition DESC, "offset" DESC, pos DESC) = 1"""

CDC_APPLY_CHANGES_SQL = f"""WITH {ROUTED_CELLS_SQL},
latest AS (SELECT target, row_key, partition, "offset", pos, op FROM routed WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
           QUALIFY row_number() OVER (PARTITION BY target, row_key ORDER BY partition DESC, "offset" DESC, pos DESC) = 1)
SELECT c.target, c.row_key, c.family, c.qualifier, c.value
FROM cells c JOIN latest l ON l.target = c.target AND l.row_key = c.row_key AND l.partition = c.partition
  AND l."offset" = c."offset" AND l.pos = c.pos
WHERE l.op <> 'DELETE'"""


def canal_topic(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, root, "canal_topic")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages: per distinct value bytes keep the first (partition, offset).

    The grouping is on the value itself (exact, no hash collisions), in one pass over the topic.
    """
    rest = [c for c in messages.columns if c not in ("partition", "offset", "value")]
    first = messages.groupBy("value").agg(F.min(F.struct("partition", "offset", *rest)).alias("_first"))
    return first.select("_first.*", "value").select(messages.columns)


def change_rows(messages: DataFrame) -> DataFrame:
    """One row per data element of each parsed message: ..., pos (from 0), row (map, nulls kept)."""
    return messages.where("parsed").select(
        "partition",
        "offset",
        "timestamp",
        "database",
        "table",
        "op",
        "pk_names",
        F.posexplode("data").alias("pos", "row"),
    ).withColumn("pos", F.col("pos").cast("int"))


def decoded_messages(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    """Decoded change messages; with ``dedupe`` redeliveries are dropped on the raw bytes first, so
    each message is parsed once."""
    topic = canal_topic(spark, root)
    return decode_change_messages(first_deliveries(topic) if dedupe else topic)


def cdc_decode(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Every data element of every parsed change message, repeats kept. The numbers of parsed and
    unparsable messages go to ``report_dir``."""
    messages = decoded_messages(spark, root, dedupe=False)
    write_counts(messages, "parsed", report_dir or work_dir(spark, "cdc_decode_report"))
    rows = change_rows(messages)
    return rows.select("partition", "offset", "pos", "database", "table", "op", "row")


def cdc_decode_report(spark: SparkSession, root: str) -> dict[str, int]:
    r = decode_change_messages(canal_topic(spark, root)).agg(
        F.count_if("parsed").alias("parsed"), F.count_if(~F.col("parsed")).alias("unparsable")
    ).first()
    return r.asDict()


def cdc_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages and changed rows per (database, table, op), repeats counted."""
    msgs = decoded_messages(spark, root, dedupe=False).where("parsed")
    return msgs.groupBy("database", "table", "op").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.array_size("data"), F.lit(0))).cast("bigint").alias("rows"),
    )


def _order() -> F.Column:
    return F.struct(F.lit(1).alias("phase"), "partition", "offset", "pos")


def replica_changes(messages: DataFrame) -> DataFrame:
    """INSERT/UPDATE/DELETE rows as whole-row images per ``REPLICA_KEYS``, with their order."""
    return change_rows(messages).where(F.col("op").isin(ROW_OPS)).select(
        "database",
        "table",
        joined_key(F.transform("pk_names", lambda k: F.col("row")[k])).alias("pk"),
        _order().alias("order"),
        (F.col("op") == "DELETE").alias("is_delete"),
        "row",
    )


def cdc_latest_row_images(spark: SparkSession, root: str) -> DataFrame:
    """Latest full row image per (database, table, primary key); deleted rows removed."""
    return latest_row_images(replica_changes(decoded_messages(spark, root)), REPLICA_KEYS).select(*REPLICA_KEYS, "row")


# ---------------------------------------------------------------- sync configuration


def flow_versions(flows: DataFrame) -> DataFrame:
    """Config versions per exact (database_name, table_name) as validity intervals
    ``[valid_from, valid_to)``; for equal ``updated_at`` the larger flow_id wins.

    The config table is small and bounded, so this window (partitioned by source table) is cheap.
    """
    per_time = flows.withColumn(
        "_rank",
        F.row_number().over(
            Window.partitionBy("database_name", "table_name", "updated_at").orderBy(F.col("flow_id").desc())
        ),
    ).where(F.col("_rank") == 1).drop("_rank")
    nxt = F.lead("updated_at").over(Window.partitionBy("database_name", "table_name").orderBy("updated_at"))
    return per_time.withColumn("valid_from", F.col("updated_at")).withColumn("valid_to", nxt)


def flow_config_current(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Latest config per source table as of a time (default: end of time) and whether it syncs.

    The config table is read fresh on every call (no cache), so a streaming batch sees edits.
    """
    flows = read_table(spark, root, "sync_flows")
    if as_of is not None:
        flows = flows.where(F.col("updated_at") <= F.to_timestamp(F.lit(as_of)))
    latest = flows.groupBy("database_name", "table_name").agg(
        F.max_by(
            F.struct("flow_id", "hbase_table", "row_key", "status"), F.struct("updated_at", "flow_id")
        ).alias("f")
    )
    return latest.select(
        "database_name",
        "table_name",
        "f.flow_id",
        "f.hbase_table",
        "f.row_key",
        "f.status",
        (F.col("f.status") == RUNNING).alias("syncing"),
    )


def route_by_config(rows: DataFrame, flows: DataFrame) -> DataFrame:
    """Attach to each change row the config version in force at its record timestamp.

    Exact match on database and table; each row falls in exactly one validity interval, so the join
    never multiplies rows.
    """
    versions = flow_versions(flows).select(
        F.col("database_name").alias("database"),
        F.col("table_name").alias("table"),
        "valid_from",
        "valid_to",
        F.col("hbase_table").alias("target"),
        "family",
        "uppercase_qualifier",
        F.col("row_key").alias("key_setting"),
        "status",
    )
    v = versions
    cond = (
        (rows["database"] == v["database"])
        & (rows["table"] == v["table"])
        & (rows["timestamp"] >= v["valid_from"])
        & (v["valid_to"].isNull() | (rows["timestamp"] < v["valid_to"]))
    )
    return rows.join(v, cond, "inner").drop(v["database"]).drop(v["table"])


def config_row_key(row: str = "row", setting: str = "key_setting") -> F.Column:
    """Salted row key from the config's comma-separated key columns (setting trimmed, then split).

    A syncing config without a key setting is an error: the job fails rather than invent keys.
    """
    cols = F.split(F.trim(F.col(setting)), ",")
    key = salted_key(joined_key(F.transform(cols, lambda c: F.col(row)[c])))
    return F.when(
        F.col(setting).isNull(),
        F.raise_error(F.concat(F.lit("sync config has no row_key for target "), F.coalesce(F.col("target"), F.lit("?")))),
    ).otherwise(key)


def syncing_rows(spark: SparkSession, root: str, flows: DataFrame | None = None) -> DataFrame:
    """Deduplicated change rows routed to a running config, with their salted row key."""
    if flows is None:
        flows = read_table(spark, root, "sync_flows")
    rows = change_rows(decoded_messages(spark, root))
    routed = route_by_config(rows, flows).where(F.col("status") == RUNNING)
    return routed.withColumn("row_key", config_row_key())


def incremental_cells(routed: DataFrame) -> DataFrame:
    """INSERT rows as cell puts with their change order."""
    inserts = routed.where(F.col("op") == "INSERT").select(
        "target",
        "row_key",
        _order().alias("order"),
        cells_of(F.col("row"), F.col("family"), F.col("uppercase_qualifier")).alias("cells"),
    )
    return explode_cells(inserts, ["target", "row_key", "order"])


def cdc_incremental_sync(spark: SparkSession, root: str) -> DataFrame:
    """Final cell store after applying every routed INSERT; a later put of a cell overwrites it."""
    return put_cells(incremental_cells(syncing_rows(spark, root))).select(*CELL_COLUMNS)


def row_image_changes(routed: DataFrame) -> DataFrame:
    """INSERT/UPDATE/DELETE rows as whole-row images per (target, row_key), with their order."""
    return routed.where(F.col("op").isin(ROW_OPS)).select(
        "target",
        "row_key",
        _order().alias("order"),
        (F.col("op") == "DELETE").alias("is_delete"),
        cells_of(F.col("row"), F.col("family"), F.col("uppercase_qualifier")).alias("cells"),
    )


def cdc_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Final cells after inserts, updates (replace the row's cells) and deletes (remove the row)."""
    latest = latest_row_images(row_image_changes(syncing_rows(spark, root)), ["target", "row_key"])
    return explode_cells(latest).select(*CELL_COLUMNS)


def column_mapped_cells(routed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Cells of routed INSERT/UPDATE rows with per-column family and qualifier overrides.

    ``mapping`` has (database, table, column, family, qualifier); a column without a mapping, or with an
    empty family or qualifier, keeps the config's. The mapping is a small configuration table.
    """
    rows = routed.where(F.col("op").isin("INSERT", "UPDATE")).select(
        "database",
        "table",
        "target",
        "row_key",
        _order().alias("order"),
        "family",
        "uppercase_qualifier",
        F.explode(F.map_entries("row")).alias("e"),
    ).where(F.col("e.value").isNotNull())
    m = mapping.dropDuplicates(["database", "table", "column"]).select(
        "database", "table", F.col("column").alias("_col"),
        F.nullif("family", F.lit("")).alias("_family"), F.nullif("qualifier", F.lit("")).alias("_qualifier"),
    )
    joined = rows.join(
        m,
        (rows["database"] == m["database"]) & (rows["table"] == m["table"]) & (F.col("e.key") == m["_col"]),
        "left",
    )
    default_q = F.when(F.col("uppercase_qualifier"), F.upper("e.key")).otherwise(F.col("e.key"))
    cells = joined.select(
        "target",
        "row_key",
        "order",
        F.coalesce("_family", "family").alias("family"),
        F.coalesce("_qualifier", default_q).alias("qualifier"),
        F.col("e.value").alias("value"),
    )
    return put_cells(cells).select(*CELL_COLUMNS)


def column_mapping_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the synced tables, with the families and qualifiers that ``sync_column_map`` sets."""
    return column_mapped_cells(syncing_rows(spark, root), read_table(spark, root, "sync_column_map"))
