"""Reviews of the panel before it is used: faulty records, drift between months, what an export
would change, and region spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.ranking import running_sums
from panelforge.operators.similarity import similar_texts
from panelforge.plans.common import DEDUPED_SQL, records, sql_with
from panelforge.plans.export_jobs import EXPORTED_SQL
from panelforge.session import materialize, output_path
from panelforge.sources import export
from panelforge.sources.tables import read_export_lines, read_panel, read_region_aliases
from panelforge.spec import BANK_PANEL, EXPORT_COLUMNS, OPERATION_FIELDS, PANEL_COLUMNS, TRANSACTION_FIELDS

SPEC = BANK_PANEL
_NAMES = [c for c, _ in PANEL_COLUMNS]

# --- faulty records ----------------------------------------------------------------------------

DATE_COLUMNS = ("First_product_dt", "Last_product_dt")
FLAG_COLUMNS = tuple(_NAMES[_NAMES.index("CreditCard_CoBranding"):_NAMES.index("Email") + 1])
COUNT_COLUMNS = (*OPERATION_FIELDS, *TRANSACTION_FIELDS)


def _good_date(c: str) -> Column:
    """The date written in ``c``; null unless it is an existing ISO date other than the placeholder."""
    written = F.col(c).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (F.col(c) != "1900-01-01")
    return F.when(written, F.col(c).try_cast("date"))


def _any(conditions) -> Column:
    """True when any condition is; a condition on a null value is not."""
    out = F.lit(False)
    for condition in conditions:
        out = out | F.coalesce(condition, F.lit(False))
    return out


def record_faults() -> Column:
    """The faults of a panel record as an array; empty for a sound one."""
    first, last = (_good_date(c) for c in DATE_COLUMNS)
    found = {
        "bad_date": _any(F.col(c).isNotNull() & _good_date(c).isNull() for c in DATE_COLUMNS),
        "date_order": _any([first > last]),
        "future_date": _any(d > F.last_day("Month") for d in (first, last)),
        "bad_flag": _any(~F.col(c).isin("Yes", "No") for c in FLAG_COLUMNS),
        "negative_count": _any(F.col(c) < 0 for c in COUNT_COLUMNS),
    }
    return F.array_compact(F.array(*[F.when(is_so, F.lit(name)) for name, is_so in found.items()]))


def _faults_sql() -> str:
    def good(c):
        return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {c} <> '1900-01-01' "
                f"THEN try_cast({c} AS DATE) END")

    first, last = (good(c) for c in DATE_COLUMNS)
    month_end = 'last_day("Month")'
    tests = {
        "bad_date": " OR ".join(f"({c} IS NOT NULL AND ({good(c)}) IS NULL)" for c in DATE_COLUMNS),
        "date_order": f"({first}) > ({last})",
        "future_date": f"({first}) > {month_end} OR ({last}) > {month_end}",
        "bad_flag": " OR ".join(f"{c} NOT IN ('Yes', 'No')" for c in FLAG_COLUMNS),
        "negative_count": " OR ".join(f"{c} < 0" for c in COUNT_COLUMNS),
    }
    return sql_with(DEDUPED_SQL, body="\nUNION ALL\n".join(
        f"""SELECT client_id, "Month", src_row, '{name}' AS fault FROM deduped WHERE {test}"""
        for name, test in tests.items()))


QUARANTINE_FAULTY_RECORDS_SQL = _faults_sql()


def quarantine_faulty_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fault of every faulty panel record; sound and faulty records go to a table each.

    Records are judged after the first delivery of a client's month is chosen, so a faulty record
    is not replaced by a later delivery.
    """
    out = output_path(spark, "panel-quality")
    judged = materialize(records(spark, data_dir).select("*", record_faults().alias("faults")))
    judged.where(F.size("faults") == 0).drop("faults").write.parquet(f"{out}/sound")
    judged.where(F.size("faults") > 0).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select(
        "client_id", "Month", "src_row", F.explode("faults").alias("fault"))


# --- drift -------------------------------------------------------------------------------------

DRIFT_COLUMNS = tuple(_NAMES[_NAMES.index("Operations_ATM"):])
TENTHS = range(1, 10)
SMALLEST_SHARE = 0.0001
NULL_BIN = -1
BINS = (NULL_BIN, *range(len(TENTHS) + 1))

_drift_values = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in DRIFT_COLUMNS)
PANEL_DRIFT_REPORT_SQL = sql_with(DEDUPED_SQL, f"""long AS (
    SELECT "Month", "column", value FROM (SELECT "Month", {_drift_values} FROM deduped)
    UNPIVOT INCLUDE NULLS (value FOR "column" IN ({', '.join(DRIFT_COLUMNS)}))
)""", """base AS (
    SELECT "column", value, count(*) OVER (PARTITION BY "column" ORDER BY value) AS upto,
           count(*) OVER (PARTITION BY "column") AS n
    FROM long WHERE "Month" = DATE '2019-01-01' AND value IS NOT NULL
)""", """edges AS (
    SELECT DISTINCT "column", edge FROM (
        SELECT "column", k, min(value) AS edge FROM base, range(1, 10) t(k) WHERE 10 * upto >= k * n GROUP BY ALL)
)""", """edge_lists AS (SELECT "column", list(edge) AS edges FROM edges GROUP BY "column")""", """binned AS (
    SELECT "Month", "column", CASE WHEN value IS NULL THEN -1
                                   ELSE coalesce(len(list_filter(edges, lambda e: e < value)), 0) END AS bin
    FROM long LEFT JOIN edge_lists USING ("column")
)""", """shares AS (
    SELECT m."Month", m."column", b.bin, m.n AS "rows",
           (SELECT count(*) FROM binned x WHERE x."Month" = m."Month" AND x."column" = m."column" AND x.bin = b.bin) / m.n AS share
    FROM (SELECT "Month", "column", count(*) AS n FROM binned GROUP BY ALL) m, range(-1, 10) b(bin)
)""", body="""
SELECT s."Month", s."column", any_value(s."rows") AS "rows", max(s.share) FILTER (WHERE s.bin = -1) AS null_share,
       sum((greatest(s.share, 0.0001) - greatest(q.share, 0.0001))
           * ln(greatest(s.share, 0.0001) / greatest(q.share, 0.0001))) AS psi
FROM shares s JOIN shares q ON q."column" = s."column" AND q.bin = s.bin AND q."Month" = DATE '2019-01-01'
GROUP BY s."Month", s."column" """)


def _tenths(values: DataFrame) -> dict[str, list[float]]:
    """The distinct tenths of every numeric column's values; a column without values has none."""
    counts = values.unpivot([], list(DRIFT_COLUMNS), "column", "value").where("value IS NOT NULL").groupBy(
        "column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_sums(counts, ["value"], ["n"], ["column"])
    edges = ranked.groupBy("column").agg(F.array_distinct(F.array(*[
        F.min(F.when(F.col("cum_n") * 10 >= F.col("tot_n") * k, F.col("value"))) for k in TENTHS])).alias("edges"))
    return {r["column"]: r["edges"] for r in edges.collect()}


def panel_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of every numeric column and month against the anchor month.

    Bins end at the tenths of the anchor month's values; nulls are a bin of their own.  Only that month's
    values are counted one by one, the others just by their bins.  Without records at the anchor there is
    nothing to compare with and ``psi`` is null.
    """
    panel = records(spark, data_dir, DRIFT_COLUMNS).select("Month", *[F.col(c).cast("double").alias(c) for c in DRIFT_COLUMNS])
    at_anchor = F.col("Month") == F.lit(SPEC.anchor)
    edges = _tenths(panel.where(at_anchor))

    def bin_of(c: str) -> Column:
        below = sum([(F.col(c) > F.lit(e)).cast("int") for e in edges.get(c, [])], F.lit(0))
        return F.when(F.col(c).isNull(), F.lit(NULL_BIN)).otherwise(below)

    binned = panel.select("Month", *[bin_of(c).alias(c) for c in DRIFT_COLUMNS]).unpivot("Month", list(DRIFT_COLUMNS), "column", "bin")
    shares = materialize(
        binned.groupBy("Month", "column").agg(F.count(F.lit(1)).alias("rows"), F.array(*[
            F.count_if(F.col("bin") == b) / F.count(F.lit(1)) for b in BINS]).alias("p")))
    base = shares.where(at_anchor).select("column", F.col("p").alias("q"))

    def term(p, q):
        p, q = F.greatest(p, F.lit(SMALLEST_SHARE)), F.greatest(q, F.lit(SMALLEST_SHARE))
        return (p - q) * F.log(p / q)

    psi = F.aggregate(F.zip_with("p", "q", term), F.lit(0.0), lambda total, x: total + x)
    return shares.join(base, "column", "left").select(
        "Month", "column", "rows", F.col("p")[0].alias("null_share"), psi.alias("psi"))


# --- what an export would change ---------------------------------------------------------------

KEYS = ("client_id", "Month")
VALUE_COLUMNS = tuple(c for c, _ in EXPORT_COLUMNS if c not in KEYS)

# The changed keys and columns without the values, whose text form differs between engines.
EXPORT_CHANGES_SQL = sql_with(DEDUPED_SQL, *EXPORTED_SQL, body="\nUNION ALL\n".join(
    f"""SELECT client_id, "Month", '{c}' AS "column",
       CASE WHEN d.{c} IS NULL THEN 'filled' WHEN b.{c} IS NULL THEN 'emptied' ELSE 'changed' END AS change
FROM deduped d JOIN best b USING (client_id, "Month") WHERE d.{c} IS DISTINCT FROM b.{c}""" for c in VALUE_COLUMNS))


def export_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of a panel record that the latest exported record of its key would change."""
    panel = records(spark, data_dir, VALUE_COLUMNS).select(*KEYS, F.struct(*VALUE_COLUMNS).alias("old"))
    exported = export.typed_records(export.parse(read_export_lines(spark, data_dir)))
    latest = exported.groupBy(*KEYS).agg(
        F.max(F.struct("received_at", "line_no", "file_name", F.struct(*VALUE_COLUMNS).alias("new"))).alias("_last")
    ).select(*KEYS, F.col("_last.new").alias("new"))

    def change(c: str) -> Column:
        old, new = F.col(f"old.{c}"), F.col(f"new.{c}")
        kind = F.when(old.isNull(), "filled").when(new.isNull(), "emptied").otherwise("changed")
        return F.when(~old.eqNullSafe(new), F.struct(
            F.lit(c).alias("column"), kind.alias("change"),
            old.cast("string").alias("old_value"), new.cast("string").alias("new_value")))

    return panel.join(latest, list(KEYS)).select(
        *KEYS, F.inline(F.array_compact(F.array(*[change(c) for c in VALUE_COLUMNS]))))


# --- region spellings --------------------------------------------------------------------------

SPELLING_SIMILARITY = 0.6

REVIEW_REGION_SPELLINGS_SQL = f"""
WITH spellings AS (
    SELECT Region AS spelling, count(*) AS records FROM customer_months WHERE Region IS NOT NULL GROUP BY Region
), aliases AS (
    SELECT alias, min(region) AS region FROM region_aliases WHERE alias IS NOT NULL GROUP BY alias
), padded AS (
    SELECT text, ' ' || lower(trim(text)) || ' ' AS p
    FROM (SELECT spelling AS text FROM spellings UNION SELECT alias FROM aliases)
), pairs AS (
    SELECT text, list_distinct([substr(p, i, 2) FOR i IN range(1, length(p))]) AS pairs FROM padded
), compared AS (
    SELECT s.spelling, a.alias, a.region, len(list_intersect(x.pairs, y.pairs)) AS common, len(x.pairs) + len(y.pairs) AS total
    FROM spellings s JOIN pairs x ON x.text = s.spelling
    JOIN aliases a ON a.alias <> s.spelling JOIN pairs y ON y.text = a.alias
), nearest AS (
    SELECT spelling, alias, region, common / (total - common) AS similarity FROM compared
    WHERE common / (total - common) >= {SPELLING_SIMILARITY}
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY similarity DESC, alias) = 1
)
SELECT s.spelling, s.records, a.region AS mapped_region, n.alias AS similar_alias, n.region AS suggested_region, n.similarity
FROM spellings s LEFT JOIN aliases a ON a.alias = s.spelling LEFT JOIN nearest n ON n.spelling = s.spelling"""


def review_region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region spelling delivered, the region it is mapped to, and the one its nearest other alias suggests.

    A spelling without a mapped region is missing from the alias table and takes the suggestion, if there
    is one; where the two differ, the alias table deserves a look.
    """
    spellings = read_panel(spark, data_dir).where("Region IS NOT NULL").groupBy(F.col("Region").alias("spelling")).agg(
        F.count(F.lit(1)).alias("records"))
    aliases = read_region_aliases(spark, data_dir).where("alias IS NOT NULL").groupBy("alias").agg(
        F.min("region").alias("region"))
    nearest = (similar_texts(spellings, aliases, "spelling", "alias", SPELLING_SIMILARITY)
               .where("left_text <> right_text").join(aliases, F.col("right_text") == F.col("alias"))
               .groupBy(F.col("left_text").alias("spelling"))
               .agg(F.min(F.struct(-F.col("similarity"), "alias", "region", "similarity")).alias("best")))
    return (spellings.join(aliases.select(F.col("alias").alias("spelling"), F.col("region").alias("mapped_region")),
                           "spelling", "left")
            .join(nearest, "spelling", "left")
            .select("spelling", "records", "mapped_region", F.col("best.alias").alias("similar_alias"),
                    F.col("best.region").alias("suggested_region"), "best.similarity"))
