"""Load and validate plays delivered as one headerless CSV file per year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from slumpcast.errors import DeliveryError
from slumpcast.operators.aggregate import collect_period_stats
from slumpcast.operators.shape import move_columns_to_front, union_by_name
from slumpcast.sources import filesystem, records
from slumpcast.sources.inference import infer_types
from slumpcast.sources.quarantine import require_no_rejects, write_quarantine
from slumpcast.sources.records import LINE, REASON
from slumpcast.sources.tables import safe_overwrite_writer
from slumpcast.workspace import materialize

FILE_NAME = "file_name"
FILE_YEAR = "file_year"


@dataclass(frozen=True)
class YearlyFiles:
    """Source files for an inclusive range of years.

    ``pattern`` is a path or file name with a ``{year}`` placeholder. Each year may be a single
    file or a directory of part files.
    """

    pattern: str
    first_year: int
    last_year: int

    def __post_init__(self) -> None:
        if "{year}" not in self.pattern:
            raise ValueError(f"the pattern {self.pattern!r} has no {{year}} in it")
        if self.first_year > self.last_year:
            raise ValueError(
                f"{self.first_year} to {self.last_year} is an empty range of years"
            )

    @property
    def paths(self) -> dict[int, str]:
        years = range(self.first_year, self.last_year + 1)
        return {year: self.pattern.replace("{year}", str(year)) for year in years}


def require_all_years(spark: SparkSession, files: YearlyFiles) -> None:
    """Raise :class:`DeliveryError` if the file for any year in the range is missing."""
    if missing := [
        path for path in files.paths.values() if not filesystem.exists(spark, path)
    ]:
        raise DeliveryError(f"missing yearly files: {missing}")


def read_lines(spark: SparkSession, files: YearlyFiles) -> DataFrame:
    """Read all lines, tagged with their ``file_year``. Large files are split across tasks."""
    require_all_years(spark, files)
    return union_by_name(
        spark.read.text(path).select(
            F.lit(year).alias(FILE_YEAR), F.col("value").alias(LINE)
        )
        for year, path in files.paths.items()
    )


def _validate_field_count(
    rejected_df: DataFrame, line_counts: Observation, n_fields: int
) -> None:
    """Raise if, in every non-empty file, another field count is more common than ``n_fields``.

    If even one file matches the column listing, the other files are considered corrupt rather
    than the listing. Duplicate invalid lines count once, since repeats are not further evidence
    against the listing.
    """
    mismatched_df = rejected_df.filter(F.col(REASON) == "width")
    mismatches = {
        year: s.rows
        for year, s in collect_period_stats(mismatched_df, FILE_YEAR).items()
    }
    if not mismatches:
        return
    totals = {int(year): count for year, count in line_counts.get.items() if count}
    matches = {year: count - mismatches.get(year, 0) for year, count in totals.items()}
    if any(2 * matches[year] >= count for year, count in totals.items()):
        return
    widths = mismatched_df.groupBy(
        FILE_YEAR, records.count_fields(F.col(LINE)).alias("width")
    ).agg(F.count_distinct(F.xxhash64(LINE)).alias("votes"))
    most_common_mismatch = F.max(
        F.when(F.col("width") != n_fields, F.struct("votes", "width"))
    )
    stats = collect_period_stats(widths, FILE_YEAR, rival=most_common_mismatch)
    if all(s.rival and s.rival.votes > matches[year] for year, s in stats.items()):
        details = ", ".join(
            f"the file of {year} has {s.rival.width}" for year, s in stats.items()
        )
        raise DeliveryError(f"the listing has {n_fields} fields, {details}")


def load_plays(
    spark: SparkSession,
    files: YearlyFiles,
    field_names: Sequence[str],
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Load the valid lines as plays with ``game_date``, ``mlb_season`` and ``file_year``.

    All files are validated, and invalid lines are written to ``quarantine_path``, before
    returning, so input that fails validation never overwrites a valid table.
    The files are read and parsed once, so the returned plays are exactly the validated ones.

    Raises:
        DeliveryError: if a year is missing, or no file's field count matches ``field_names``.
        RejectedRowsError: if ``strict`` is set and any line is invalid.
    """
    lines = read_lines(spark, files).filter(F.col(LINE) != "")
    parsed_df = records.parse_plays(lines, field_names)
    staged_df = materialize(
        parsed_df.withColumn(LINE, F.when(records.is_invalid(), F.col(LINE)))
    )
    line_counts = Observation()
    observed_df = staged_df.observe(
        line_counts,
        *(
            F.count_if(F.col(FILE_YEAR) == year).alias(str(year))
            for year in files.paths
        ),
    )
    invalid_df = observed_df.filter(records.is_invalid()).select(
        FILE_YEAR, REASON, LINE
    )
    rejected_df = write_quarantine(invalid_df, quarantine_path)
    _validate_field_count(rejected_df, line_counts, len(field_names))
    if strict:
        require_no_rejects(rejected_df, quarantine_path)
    plays = staged_df.filter(F.col(REASON).isNull()).drop(LINE, REASON)
    return move_columns_to_front(
        plays, [name for name in plays.columns if name != FILE_YEAR]
    )


def filter_expected_files(lines: DataFrame, expected: YearlyFiles) -> DataFrame:
    """Keep only the lines whose ``file_name`` is one of the expected files."""
    return lines.filter(F.col(FILE_NAME).isin(*expected.paths.values()))


def export_lines(lines: DataFrame, expected: YearlyFiles, folder: str) -> YearlyFiles:
    """Write lines back out as text, with one directory of part files per expected yearly file."""
    export_df = filter_expected_files(lines, expected).select(FILE_NAME, LINE)
    safe_overwrite_writer(export_df, folder).partitionBy(FILE_NAME).text(folder)
    return replace(expected, pattern=f"{folder}/{FILE_NAME}={expected.pattern}")


def audit_files(
    lines: DataFrame, field_names: Sequence[str], expected: YearlyFiles
) -> DataFrame:
    """Return one row per delivered or expected file, with its status and line counts by category.

    A valid line is *misfiled* if it is not in the file for the year its game was played.
    """
    is_valid = F.col(REASON).isNull()
    year = F.year("game_date").cast("string")
    expected_file = F.replace(F.lit(expected.pattern), F.lit("{year}"), year)
    counts = {
        "total_lines": F.count("*"),
        "empty_lines": F.count_if(F.col(LINE) == ""),
        "good_lines": F.count_if(is_valid),
        "bad_lines": F.count_if(records.is_invalid()),
        "misfiled_lines": F.count_if(is_valid & (F.col(FILE_NAME) != expected_file)),
    }
    delivered_df = (
        records.parse_plays(lines, field_names)
        .groupBy(FILE_NAME)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    expected_df = lines.sparkSession.tvf.posexplode(
        F.lit(list(expected.paths.values()))
    )
    status = (
        F.when(F.col("_place").isNull(), "stray")
        .when(F.col("total_lines").isNull(), "missing")
        .otherwise("present")
    )
    return (
        delivered_df.join(expected_df.toDF("_place", FILE_NAME), FILE_NAME, "full")
        .select(FILE_NAME, status.alias("status"), *counts)
        .fillna(0, subset=list(counts))
    )


def field_types(
    lines: DataFrame, field_names: Sequence[str], expected: YearlyFiles
) -> DataFrame:
    """Infer each field's type per expected file and flag fields whose type differs across files."""
    fields_df = records.split_fields(
        filter_expected_files(lines, expected), field_names
    )
    types_df = infer_types(
        fields_df.filter(F.col(REASON).isNull()), field_names, by=[FILE_NAME]
    )
    window = Window.partitionBy("field_name")
    type_differs = F.min("inferred_type").over(window) != F.max("inferred_type").over(
        window
    )
    return types_df.withColumn("differs", type_differs)
