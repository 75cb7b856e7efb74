"""Profile raw date and status strings. Values are grouped first so each distinct string is evaluated once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import leading_date, whole_date
from duebook.functions.measures import first_matching_label, total
from duebook.functions.text import matches_any, normalize_spaces
from duebook.settings import STANDARD, Settings
from duebook.sources.schemas import INVOICES
from duebook.sources.views import Source, open_views


def date_text_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values in each date column that parse strictly, only leniently, or not at all.

    Aging reports parse dates strictly and collections reports leniently, so they disagree on ``lenient_only`` values.
    """
    date_columns = [field.source_name for field in INVOICES.fields if field.any_date]
    date_strings = (
        open_views(spark, source)
        .raw(INVOICES)
        .select(*(F.col(name).cast("string") for name in date_columns))
    )
    value_counts = (
        date_strings.unpivot([], date_columns, "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    text = F.col("text")
    parse_outcomes = {
        "missing": text.isNull(),
        "empty": text == "",
        "strict": whole_date(text).isNotNull(),
        "lenient_only": leading_date(text).isNotNull(),
    }
    return value_counts.groupBy(
        "column_name",
        first_matching_label(parse_outcomes, "unreadable").alias("verdict"),
    ).agg(
        F.sum("count").alias("invoices"),
        F.count(text).alias("distinct_values"),
        F.min(leading_date(text)).alias("first_date"),
        F.max(leading_date(text)).alias("last_date"),
    )


def status_spelling_audit(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return each status spelling with its invoice count, total amount and matching report status.

    ``near_miss`` is the status that matches only after normalizing spaces. Those amounts appear on no report.
    """

    def match_report_status(text: Column) -> Column:
        return first_matching_label(
            {
                status: matches_any(text, [status])
                for status in settings.standing_statuses
            }
        )

    invoices = open_views(spark, source).invoices
    spellings = invoices.groupBy(F.col("status").alias("spelling")).agg(
        F.count("*").alias("invoices"), total().alias("amount")
    )
    matched = match_report_status(F.col("spelling"))
    near_miss = F.when(
        matched.isNull(), match_report_status(normalize_spaces("spelling"))
    )
    return spellings.select(
        "spelling",
        matched.alias("matched"),
        near_miss.alias("near_miss"),
        "invoices",
        "amount",
    )
