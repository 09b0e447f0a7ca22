"""Jobs over a delivered product export (``food_export``: chunk, line number, line).

The export is checked line by line with the load rule, loaded one row per
product code into the keyed product table, compared with the table, and
scored with a saved model straight from the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_long
from ..operators.features import complete_rows
from ..operators.ordered import max_before
from ..schema import FOOD_ROLES
from ..session import run_dir
from ..sources.delimited import (
    accepted_rows,
    classify_lines,
    ingest_export,
    rejected_lines,
)
from ..sources.keyed import VersionedTable, load_keyed_table
from ..functions.sqltext import ident
from ..sources.tables import food_export_layout, read_table, scan_table, table_path
from .inputs import scored
from .saved_models import stored_model


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "food_export")


def _layout(spark: SparkSession, folder: str):
    return food_export_layout(spark, table_path(spark, folder, "food"))


def export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the export lines that cannot be loaded, with reason and column.

    The rejected lines are written to a quarantine table under the run's
    folder and returned as stored.
    """
    rejects = rejected_lines(_lines(spark, folder), _layout(spark, folder))
    path = f"{run_dir(spark, 'export_rejects')}/quarantine"
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def export_out_of_order_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines carrying an older revision of a code than an earlier line.

    The running maximum per code is computed per (code, chunk) and stitched
    across chunks, so a hot code spreads over its chunks.
    """
    layout = _layout(spark, folder)
    rows = accepted_rows(_lines(spark, folder), layout).select(
        "chunk_id", "line_no", "code", parse_long(F.col("last_modified_t")).alias("t")
    )
    marked = max_before(rows, "code", "chunk_id", ["line_no"], "t", out="newest_before")
    return marked.where(F.col("t") < F.col("newest_before")).select(
        "chunk_id", "line_no", "code", "t", "newest_before"
    )


def export_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each chunk's header against the expected column names; count its data lines."""
    layout = _layout(spark, folder)
    expected = F.array(*[F.lit(c.name) for c in layout])
    per_chunk = _lines(spark, folder).groupBy("chunk_id").agg(
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("header"),
        F.count(F.when(F.col("line_no") > 0, F.lit(1))).alias("data_lines"),
    )
    fields = F.split(F.col("header"), "\t", -1)
    same = F.zip_with(fields, expected, lambda a, b: a.eqNullSafe(b))
    first_bad = F.array_position(same, False).cast("int")
    mismatch = F.when(F.col("header").isNull(), F.lit(1)).when(first_bad > 0, first_bad)
    return per_chunk.select(
        "chunk_id",
        mismatch.isNull().alias("ok"),
        mismatch.alias("mismatch"),
        "data_lines",
    )


def export_code_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, loadable lines and distinct line texts per product code."""
    checked = classify_lines(_lines(spark, folder), _layout(spark, folder))
    return checked.groupBy("code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("accepted"),
        F.count_distinct("line").alias("distinct_lines"),
    )


def export_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per chunk, data lines that load and lines rejected for each reason.

    ``outcome`` is ``loaded`` or the reject reason; one aggregation over the
    checked lines.
    """
    checked = classify_lines(_lines(spark, folder), _layout(spark, folder))
    return checked.groupBy("chunk_id", F.coalesce("reason", F.lit("loaded")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def export_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines occurring more than once, with copy count and first position."""
    lines = _lines(spark, folder).where(F.col("line_no") > 0)
    return (
        lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("chunk_id", "line_no")).alias("first"),
        )
        .where(F.col("copies") > 1)
        .select("line", "copies", F.col("first.chunk_id").alias("first_chunk_id"),
                F.col("first.line_no").alias("first_line_no"))
    )


def ingested_export(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The rows a load of the export leaves, one per code (not stored), with all or the given columns."""
    return ingest_export(_lines(spark, folder), _layout(spark, folder), columns=columns)


def ingest_food_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export into a keyed product table and return the stored rows.

    One row per code (greatest integer ``last_modified_t``, then latest
    position); the label column the load does not set is null.
    """
    food_schema = read_table(spark, folder, "food").schema
    lines = _lines(spark, folder)
    layout = _layout(spark, folder)
    from ..sources.delimited import revision_order

    rows = accepted_rows(lines, layout)
    table = VersionedTable(spark, f"{run_dir(spark, 'ingest_food_export')}/food")
    return load_keyed_table(rows, table, "code", revision_order(), schema=food_schema)


def keyed_store_load_and_scan(
    spark: SparkSession, folder: str, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Bulk-load the export into a keyed store, then scan it back for training.

    With the default format the store is a Parquet snapshot under the run's
    folder. A keyed database is used by passing its connector format and
    options (for Cassandra: ``fmt="org.apache.spark.sql.cassandra"`` with
    ``keyspace`` and ``table``); the scan then reads the same reference.
    Returns the training columns of the complete rows the scan yields.
    """
    food_schema = read_table(spark, folder, "food").schema
    from ..sources.delimited import revision_order
    from ..sources.keyed import conform, one_per_key

    rows = one_per_key(accepted_rows(_lines(spark, folder), _layout(spark, folder)), "code", revision_order())
    rows = conform(rows, food_schema)
    if fmt == "parquet":
        table = VersionedTable(spark, f"{run_dir(spark, 'keyed_store')}/food")
        table.write(rows, 0)
        scanned = scan_table(spark, table.path(0), "parquet")
    else:
        rows.write.format(fmt).options(**options).mode("append").save()
        scanned = scan_table(spark, "", fmt, **options)
    return complete_rows(scanned, FOOD_ROLES)


def export_vs_food_diff(spark: SparkSession, folder: str, chunk: int = 40) -> DataFrame:
    """Classify each code as new, changed, same or absent between table and export.

    One full outer join on the code; columns compare null-safely (NaN equals
    NaN). The per-column comparisons are summed in chunks so each generated
    expression stays small.
    """
    layout = _layout(spark, folder)
    export = ingest_export(_lines(spark, folder), layout)
    food = read_table(spark, folder, "food")
    names = [c.name for c in layout if c.name != "code"]
    e = export.selectExpr("code", "true AS _in_e", *[f"{ident(n)} AS {ident('e_' + n)}" for n in names])
    f = food.selectExpr("code", "true AS _in_f", *[f"{ident(n)} AS {ident('f_' + n)}" for n in names])
    j = e.join(f, "code", "full")
    sums = []
    for start in range(0, len(names), chunk):
        part = names[start : start + chunk]
        terms = " + ".join(
            f"CASE WHEN {ident('e_' + n)} <=> {ident('f_' + n)} THEN 0 ELSE 1 END" for n in part
        )
        sums.append(f"({terms}) AS _d{start}")
    diffs = j.selectExpr("code", "_in_e", "_in_f", *sums)
    total = " + ".join(f"_d{start}" for start in range(0, len(names), chunk))
    return diffs.selectExpr(
        "code",
        "CASE WHEN _in_f IS NULL THEN 'new' WHEN _in_e IS NULL THEN 'absent' "
        f"WHEN ({total}) > 0 THEN 'changed' ELSE 'same' END AS status",
        f"CAST(CASE WHEN _in_e AND _in_f THEN {total} END AS INT) AS changed_columns",
    )


def score_export_with_saved_model(
    spark: SparkSession, folder: str, model_id: int = 1, saved_in: str | None = None
) -> DataFrame:
    """Label an export's products with a saved model without loading them first.

    The model comes from ``saved_in``, the place a training job saved to, or from the
    folder's model tables.
    """
    m = stored_model(spark, folder, model_id, saved_in)
    rows = complete_rows(ingested_export(spark, folder, FOOD_ROLES.columns), FOOD_ROLES)
    sc, _ = scored(rows, m)
    return sc.select("code", "prediction", "distance")
