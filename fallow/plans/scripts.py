"""Write a campaign's SQL statements to files and read them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when

from fallow.operators.scripts import (
    SCRIPT_COLUMNS,
    parse_script,
    extract_script_memberships,
)
from fallow.session import materialize, run_concurrently, union_all
from fallow.sources.files import fingerprint_files
from fallow.sources.run_folder import RunFolder

# Match database clients' CSV exports: a header, all fields double-quoted, embedded quotes doubled.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_phases(run: RunFolder, phases: Sequence[DataFrame]) -> DataFrame:
    """Write each DataFrame's non-null ``statement`` values as text to ``phase-1``, ``phase-2``, etc.

    Files within a phase can run in any order once all earlier phases have finished. Returns the
    union of all rows with a ``phase`` column.
    """

    def write_phase(phase: int) -> None:
        statements = phases[phase - 1].select("statement").dropna()
        run.produce(f"phase-{phase}", statements.write.text)

    run_concurrently(run.spark, write_phase, range(1, len(phases) + 1))
    run.mark_complete()
    return union_all(
        df.select(lit(phase).alias("phase"), "*")
        for phase, df in enumerate(phases, start=1)
    )


def write_script_csv(run: RunFolder, script: DataFrame) -> str:
    """Write a staging script's two text columns as CSV and return the output folder.

    Fails on NUL characters, which neither these files nor PostgreSQL's text type can store.
    """
    nul_error = raise_error("a bucket name holds a NUL character")
    validated_columns = (
        when(col(name).contains("\0"), nul_error).otherwise(col(name)).alias(name)
        for name in SCRIPT_COLUMNS
    )
    writer = script.select(*validated_columns).write.options(
        quoteAll=True, **_CSV_FORMAT
    )
    return run.produce("script", writer.csv)


def read_script_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in SCRIPT_COLUMNS)
    reader = spark.read.schema(schema).options(**_CSV_FORMAT)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def replay_script(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Parse a CSV staging script into the memberships that running it would create.

    Writes the result to ``memberships``, and statements matching no template to ``unrecognized``.
    Each file is read by a single task, so paginate large scripts to split them across many files.
    """
    fingerprint = fingerprint_files(spark, [path])
    run = RunFolder.start(
        spark, output, "replay_script", script=path, version=fingerprint
    )
    parsed = materialize(parse_script(read_script_csv(spark, path)))
    unrecognized = parsed.filter("form IS NULL").selectExpr("unrecognized AS statement")
    outputs = run.store_all(
        {
            "unrecognized": lambda: unrecognized,
            "memberships": lambda: extract_script_memberships(parsed),
        }
    )
    run.mark_complete()
    return outputs["memberships"]
