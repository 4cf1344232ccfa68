"""Jobs over the raw export files: typed load with quarantine, raw text read, merge into the
panel, and a pipe-delimited extract.

Jobs that produce a table write it under the shared checkpoint folder and return the table
read back, so the returned DataFrame is what a downstream consumer would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.scalar import debit_bucket
from panelforge.plans.common import DEDUPED_SQL, records, sql_with
from panelforge.session import materialize, output_path
from panelforge.sources import export
from panelforge.sources.delimited import read_delimited, write_delimited
from panelforge.sources.tables import read_export_lines, read_panel
from panelforge.spec import EXPORT_COLUMNS

EXPECTED = [c for c, _ in EXPORT_COLUMNS]


def _export_sql_parts():
    """Reference statements for the export parse, assuming every file shares the header order."""
    cleaned = """cleaned AS (
    SELECT file_name, line_no, line, received_at,
           CASE WHEN suffix(t0, chr(13)) THEN left(t0, length(t0) - 1) ELSE t0 END AS text
    FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t0
          FROM export_lines)
)"""
    kinds = """kinds AS (
    SELECT *, string_split(text, '|') AS fields,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN regexp_full_match(text, '\\s*') THEN 'blank'
                WHEN regexp_full_match(text, '\\s*\\(\\s*[0-9]+\\s+rows?\\s+affected\\s*\\)\\s*') THEN 'footer'
                ELSE 'data' END AS kind
    FROM cleaned
)"""
    vals = ",\n           ".join(
        f"CASE WHEN trim(fields[{i + 1}]) IN ('', 'NULL') THEN NULL ELSE trim(fields[{i + 1}]) END AS \"v_{c}\""
        for i, c in enumerate(EXPECTED))
    valued = f"""valued AS (
    SELECT file_name, line_no, line, received_at, len(fields) AS n, {vals}
    FROM kinds WHERE kind = 'data'
)"""
    checks = []
    for c, t in EXPORT_COLUMNS:
        v = f'"v_{c}"'
        if c == "client_id":
            checks.append(f"coalesce(regexp_full_match({v}, '[+-]?[0-9]+') AND try_cast({v} AS BIGINT) IS NOT NULL, false)")
        elif c == "Month":
            checks.append(f"coalesce(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL, false)")
        elif c == "Target":
            checks.append(f"coalesce({v} IN ('0', '1'), false)")
        elif t in ("bigint", "double"):
            checks.append(f"({v} IS NULL OR regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))")
    checked = f"""checked AS (
    SELECT *, CASE WHEN n <> {len(EXPECTED)} THEN 'field_count'
                   WHEN NOT ({' AND '.join(checks)}) THEN 'bad_value' END AS reason
    FROM valued
)"""
    typed = []
    for c, t in EXPORT_COLUMNS:
        v = f'"v_{c}"'
        if t == "date":
            typed.append(f"CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) AS \"{c}\"")
        elif t == "bigint":
            typed.append(f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN CAST({v} AS BIGINT) "
                         f"ELSE CAST(trunc(CAST({v} AS DOUBLE)) AS BIGINT) END AS \"{c}\"")
        elif t == "double":
            typed.append(f"CAST({v} AS DOUBLE) AS \"{c}\"")
        else:
            typed.append(f"{v} AS \"{c}\"")
    return cleaned, kinds, valued, checked, ",\n       ".join(typed)


_CLEANED, _KINDS, _VALUED, _CHECKED, _TYPED = _export_sql_parts()

LOAD_PANEL_EXPORT_SQL = sql_with(_CLEANED, _KINDS, _VALUED, _CHECKED, body=f"""
SELECT {_TYPED}, file_name, line_no, received_at FROM checked WHERE reason IS NULL""")

EXPORT_LINE_REJECTS_SQL = sql_with(_CLEANED, _KINDS, _VALUED, _CHECKED, body="""
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL""")

PARSE_EXPORT_RAW_SQL = sql_with(_CLEANED, _KINDS, body="SELECT " + ", ".join(
    f'fields[{i + 1}] AS "{c}"' for i, c in enumerate(EXPECTED)
) + ", file_name, line_no FROM kinds WHERE kind IN ('data', 'footer')")


def load_export(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Checks footers, writes typed records and the quarantine under ``out_dir``, reads both back."""
    spark = lines.sparkSession
    export.check_footers(lines)
    parsed = export.parse(lines)
    export.typed_records(parsed).write.mode("errorifexists").parquet(f"{out_dir}/records")
    export.rejects(parsed).write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    return spark.read.parquet(f"{out_dir}/records"), spark.read.parquet(f"{out_dir}/rejects")


def load_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid export data lines as typed panel records, written as a table; bad lines quarantined."""
    records_df, _ = load_export(read_export_lines(spark, data_dir), output_path(spark, "panel-export"))
    return records_df


def export_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the export load: rejected data lines with their reason."""
    return export.rejects(export.parse(read_export_lines(spark, data_dir)))


def parse_export_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines split into all-text columns as written, for profiling before typing."""
    return export.raw_rows(read_export_lines(spark, data_dir))


# --- merge into the panel ---------------------------------------------------------------------

def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Merge by key: the latest update (``received_at``, then ``line_no``) replaces the target row.

    One aggregate over the union picks the winner per key with a min over a priority struct,
    so the merge is one shuffle, combines map-side, and gives the same table when re-run.
    Target rows carry ``source``; a target without it counts as 'panel'.
    """
    cols = [c for c in target.columns if c not in ("source",)]
    rest = [c for c in cols if c not in keys]
    tgt = target.select(
        *keys, F.lit(1).alias("_prio"), F.lit(None).cast("long").alias("_t"), F.lit(None).cast("long").alias("_l"),
        *rest, (F.col("source") if "source" in target.columns else F.lit("panel")).alias("source"),
    )
    upd = updates.select(
        *keys, F.lit(0).alias("_prio"),
        (-F.unix_micros("received_at")).alias("_t"), (-F.col("line_no")).alias("_l"),
        *rest, F.lit("export").alias("source"),
    )
    best = tgt.unionByName(upd).groupBy(*keys).agg(
        F.min(F.struct("_prio", "_t", "_l", *rest, "source")).alias("_w")
    )
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest], F.col("_w.source").alias("source"))


# Exported records as ``exported`` and the latest of each client and month as ``best``.
EXPORTED_SQL = (_CLEANED, _KINDS, _VALUED, _CHECKED, f"""exported AS (
    SELECT {_TYPED}, file_name, line_no, received_at FROM checked WHERE reason IS NULL
)""", """best AS (
    SELECT * FROM exported
    QUALIFY row_number() OVER (PARTITION BY client_id, "Month"
                               ORDER BY received_at DESC, line_no DESC, file_name DESC) = 1
)""")

UPSERT_PANEL_EXPORT_SQL = sql_with(DEDUPED_SQL, *EXPORTED_SQL, body=f"""
SELECT {', '.join('b."' + c + '"' for c in EXPECTED)}, 'export' AS source FROM best b
UNION ALL
SELECT {', '.join('d."' + c + '"' for c in EXPECTED)}, 'panel' AS source FROM deduped d
WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.client_id = d.client_id AND b."Month" = d."Month")""")


def add_version(months: DataFrame, table: str, version: int) -> None:
    """Writes whole months of the panel as a new version in the kept table at ``table``."""
    months.write.mode("errorifexists").partitionBy("Month").parquet(f"{table}/version={version}")


def current_panel(spark: SparkSession, table: str) -> DataFrame:
    """The kept panel table: every month in its latest version."""
    stored = spark.read.parquet(table)
    latest = stored.groupBy("Month").agg(F.max("version").alias("version"))
    return stored.join(latest, ["Month", "version"]).select(*EXPECTED, "source")


# Hashed keys of up to so many updates are sent to every task.
BROADCAST_KEYS = 5_000_000


def merge_into_panel(spark: SparkSession, table: str, updates: DataFrame) -> None:
    """Merges export records into the kept panel table by client and month.

    Only the months that ``updates`` touches are read and written again, as a new version beside the
    old ones, and nothing is deleted.  Repeating a merge leaves the same rows.  One merge may run at a
    time; if one stops while it writes, remove its version's folder before the next.
    """
    touched = updates.select("Month").distinct()
    months = current_panel(spark, table).join(touched, "Month", "left_semi")
    version = spark.read.parquet(table).agg(F.max("version")).first()[0] + 1
    keys = ["client_id", "Month"]
    updated = updates.select(F.xxhash64(*keys).alias("_updated")).distinct()
    if updated.count() > BROADCAST_KEYS:
        add_version(upsert(months, updates, keys), table, version)
        return
    # Records that no update can match stay where they are; only the others are shuffled and compared by key.
    may_match = F.xxhash64(*keys) == F.col("_updated")
    others = months.join(F.broadcast(updated), may_match, "left_anti")
    matched = months.join(F.broadcast(updated), may_match, "left_semi")
    add_version(others.unionByName(upsert(matched, updates, keys)), table, version)


def upsert_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated panel, kept as a table by month, with the export's records merged into it."""
    table = output_path(spark, "panel")
    add_version(records(spark, data_dir).select(*EXPECTED, F.lit("panel").alias("source")), table, 0)
    merge_into_panel(spark, table, materialize(export.typed_records(export.parse(read_export_lines(spark, data_dir)))))
    return current_panel(spark, table)


# --- delimited extract -------------------------------------------------------------------------

WRITE_DELIMITED_EXTRACT_SQL = """
SELECT client_id,
       CAST(CASE WHEN SavingAccount_Debits_Transactions BETWEEN 5 AND 6 THEN 1
                 WHEN SavingAccount_Debits_Transactions > 6 THEN 2 ELSE 3 END AS INTEGER) AS bucket
FROM customer_months"""


def write_delimited_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row's client id and debit bucket, written as UTF-8 '|' text with a header,
    and read back."""
    panel = read_panel(spark, data_dir)
    out = panel.select("client_id", debit_bucket("SavingAccount_Debits_Transactions").alias("bucket"))
    path = output_path(spark, "debit-buckets")
    write_delimited(out, path, sep="|")
    return read_delimited(spark, path, sep="|", schema="client_id bigint, bucket int")

